"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyloom.catalog import QUERIES


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def q(spark, folder, name):
    return QUERIES[name][0](spark, folder)


def test_track_listeners_estimate(spark, folder):
    est = dict(q(spark, folder, "approx_track_listeners").collect())
    exact = dict(q(spark, folder, "track_unique_listeners").collect())
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - v) <= max(0.05 * v, 2) for k, v in exact.items())


def test_vocabulary_estimate(spark, folder):
    est = q(spark, folder, "approx_vocabulary_size").first().est_words
    exact = q(spark, folder, "vocabulary_size").first().n_words
    assert abs(est - exact) <= 0.03 * exact


def test_distinct_callers_estimate(spark, folder):
    calls = q(spark, folder, "parse_call_log")
    exact = dict(calls.groupBy(F.to_date("start_ts")).agg(F.count_distinct("caller")).collect())
    est = dict(q(spark, folder, "approx_distinct_callers_per_day").collect())
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - v) <= max(0.05 * v, 2) for k, v in exact.items())


def _rank_ok(values, got, q_):
    values = sorted(values)
    n = len(values)
    lo = sum(v < got for v in values)
    hi = sum(v <= got for v in values)
    return got in values and hi >= (q_ - 0.01) * n and lo <= (q_ + 0.01) * n


def test_salary_quantiles_have_allowed_rank(spark, folder):
    rows = QUERIES["approx_salary_quantiles"][0](spark, folder).collect()
    data = {}
    for r in spark.read.parquet(f"{folder}/salary_records.parquet").where("salary IS NOT NULL").collect():
        data.setdefault(r.category, []).append(r.salary)
    for r in rows:
        for col, q_ in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert _rank_ok(data[r.category], getattr(r, col), q_), (r.category, col)


def test_duration_quantiles_have_allowed_rank(spark, folder):
    calls = q(spark, folder, "parse_call_log")
    data = {}
    for r in calls.collect():
        data.setdefault(r.start_ts.date(), []).append(int((r.end_ts - r.start_ts).total_seconds()))
    for r in q(spark, folder, "approx_call_duration_quantiles").collect():
        assert _rank_ok(data[r.day], r.p50_seconds, 0.5) and _rank_ok(data[r.day], r.p95_seconds, 0.95)


def test_skip_model_beats_chance_on_held_out_listens(spark, folder):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    scored = q(spark, folder, "skip_prediction")
    held = scored.where("held_out AND skipped IS NOT NULL").withColumn("label", F.col("skipped").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="skip_probability", labelCol="label").evaluate(held)
    base_rate = held.agg(F.avg("label")).first()[0]
    assert scored.count() == spark.read.parquet(f"{folder}/listens.parquet").count()
    assert auc > 0.6, (auc, base_rate)


def test_daily_sketches_roll_up_to_the_whole_period(spark, folder):
    from tallyloom.operators.listens import daily_listener_sketches, listeners_from_sketches
    log = spark.read.parquet(f"{folder}/listens.parquet")
    rolled = dict(listeners_from_sketches(daily_listener_sketches(log)).collect())
    exact = dict(log.where("listened_at IS NOT NULL").groupBy("track_id").agg(F.count_distinct("user_id")).collect())
    assert rolled.keys() == exact.keys()
    assert all(abs(rolled[k] - v) <= max(0.05 * v, 2) for k, v in exact.items())
