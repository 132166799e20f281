"""The skip model on made-up listens where one kind of feature alone decides the skip."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyloom.operators.skips import FEATURES, skip_features, skip_prediction

SCHEMA = ("user_id long, track_id long, shared int, radio int, skipped int, "
          "listened_at timestamp_ntz, received_at timestamp_ntz")


@pytest.mark.parametrize("deciding", ["track", "user"])
def test_model_learns_from_tracks_and_users(spark, deciding):
    start = dt.datetime(2026, 3, 2, 12)
    rows = []
    for i in range(3000):
        user, track = i % 50, i // 50 % 60
        at = start + dt.timedelta(milliseconds=i)
        rows.append((user, track, 0, 0, int((track if deciding == "track" else user) % 2), at, at))
    rows.append((None, 1, None, None, None, None, start))
    scored = skip_prediction(spark.createDataFrame(rows, SCHEMA))
    right = scored.where("held_out AND skipped IS NOT NULL").agg(F.avg((F.col("predicted_skip") == F.col("skipped")).cast("int")), F.count("*")).first()
    assert right[1] > 400 and right[0] > 0.95
    assert scored.count() == len(rows)


def test_training_shuffles_no_times(spark):
    listens = spark.createDataFrame([(1, 2, 0, 1, 0, None, dt.datetime(2026, 3, 2))], SCHEMA).selectExpr("*", "1D AS label", "true AS in_train")
    node = skip_features(listens, listens, 0.5).select("label", *FEATURES)._jdf.queryExecution().optimizedPlan()
    while node.nodeName() != "Join":
        node = node.children().head()
    joined = node.output().mkString(" ") + node.children().head().output().mkString(" ")
    assert "track_id" in joined and "received_at" not in joined
