"""Idempotent per-day merging of track metrics into a metrics table.

The table stores each received day's additive per-track figures in its own partition.
Merging a day replaces that partition (dynamic partition overwrite), so processing a day
twice, or days out of order, leaves the same table; the per-track metrics are the sum
over the partitions.  No figures pass through the driver, and each merge touches only the
days it was given.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.listens import daily_track_metrics

METRICS = ("plays", "shares", "radio_plays", "radio_skips")
FILES_PER_DAY = 8  # at most; a day's tracks are spread over so many tasks


def merge_track_metrics(listens: DataFrame, table: str, days: Sequence[date] | None = None) -> None:
    """Upsert the per-track figures of the received ``days`` (all days when None) into ``table``.

    A named day without listens is emptied: each named day gets a row without a track, so its
    partition is replaced in any case. Readers skip that row.
    """
    day = F.to_date("received_at")
    if days is not None:
        listens = listens.where(day.isin(list(days)))
    contributions = daily_track_metrics(listens, day)
    if days:
        named = listens.sparkSession.createDataFrame([(d,) for d in days], "day date")
        contributions = contributions.unionByName(named, allowMissingColumns=True)
    (contributions.repartition("day", F.pmod(F.xxhash64("track_id"), F.lit(FILES_PER_DAY)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(table))


def read_track_metrics(spark: SparkSession, table: str) -> DataFrame:
    """``(track_id, plays, shares, radio_plays, radio_skips)`` summed over every merged day."""
    return (spark.read.parquet(table).where("track_id IS NOT NULL").groupBy("track_id")
            .agg(*[F.sum(m).cast("long").alias(m) for m in METRICS]))
