"""Streaming jobs over the listening log, call lines, corpus lines and daily weather.

Each ``*_job`` function takes a streaming DataFrame and locations for its output and
checkpoint, processes what is available and returns when done; the matching ``read_*``
function returns the current result from the output.  Run a job again with the same
checkpoint to continue after new input arrives or after a stop.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.text import tokens
from tallyloom.functions.time import wall_clock_hour, wall_clock_seconds
from tallyloom.functions.weather import COLD_DAY, HOT_DAY
from tallyloom.operators.calls import long_distance_call_minutes, parse_call_lines, quarantined_lines, valid_calls
from tallyloom.operators.weather import label_extreme_days
from tallyloom.streaming.common import run_available, sum_partials, write_batch_partition

LISTEN_SCHEMA = ("user_id long, track_id long, shared int, radio int, skipped int, "
                 "listened_at timestamp_ntz, received_at timestamp_ntz")
LISTEN_COLUMNS = ["user_id", "track_id", "shared", "radio", "skipped", "listened_at", "received_at"]


# Running play counts per track.
def track_plays_job(listens: DataFrame, table: str, checkpoint: str) -> None:
    """Add each batch's plays per track to ``table``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch.groupBy("track_id").agg(F.count(F.lit(1)).alias("plays")), table, batch_id)
    run_available(listens, checkpoint, handle)


def read_track_plays(spark: SparkSession, table: str, snapshots: str | None = None) -> DataFrame:
    """``(track_id, plays)`` over every processed batch (from the newest snapshot on, if given)."""
    return sum_partials(spark, table, ["track_id"], ["plays"], snapshots)


# Plays per track and event-time hour, late listens set aside.
def hourly_track_plays_job(listens: DataFrame, table: str, checkpoint: str, allowed_lateness_seconds: int = 2 * 3600) -> None:
    """Count on-time plays per clock hour and track, and the dropped late rows in a group without an hour.

    A listen is on time when ``listened_at`` is set and it arrived at most the allowed
    lateness after it happened.  The rule is applied per row, so the result does not
    depend on batch boundaries (a watermark's cut-off would).
    """
    last = F.col("listened_at") + F.make_dt_interval(secs=F.lit(allowed_lateness_seconds))
    on_time = F.col("listened_at").isNotNull() & (F.col("received_at") <= last)

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = (batch.groupBy(F.when(on_time, wall_clock_hour(F.col("listened_at"))).alias("window_start"),
                                F.when(on_time, F.col("track_id")).alias("track_id"))
                  .agg(F.count(F.lit(1)).alias("plays")))
        write_batch_partition(counts, table, batch_id)
    run_available(listens, checkpoint, handle)


def read_hourly_track_plays(spark: SparkSession, table: str, snapshots: str | None = None) -> DataFrame:
    """``(window_start, track_id, plays)`` over every processed batch."""
    return sum_partials(spark, table, ["window_start", "track_id"], ["plays"], snapshots).where(F.col("window_start").isNotNull())


def read_late_rows(spark: SparkSession, table: str) -> DataFrame:
    """One row ``late_rows``: listens dropped as too late so far."""
    late = spark.read.parquet(table).where(F.col("window_start").isNull())
    return late.agg(F.coalesce(F.sum("plays"), F.lit(0)).cast("long").alias("late_rows"))


# Clean listens without redelivered copies.
def listens_dedup_job(listens: DataFrame, table: str, checkpoint: str) -> None:
    """Append each distinct listen once to ``table``; nulls compare equal.

    Copies share ``received_at``, so the table is partitioned by its day, and a batch is
    compared with those days of the earlier batches that it has rows of.  The table itself
    is the memory of what was seen: a copy is dropped however late it comes, and no state
    grows with the log.  A replayed batch ignores and replaces its own earlier output.
    """
    day = F.coalesce(F.col("received_at").cast("date").cast("string"), F.lit("none"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = batch.select(*LISTEN_COLUMNS).distinct().withColumn("received_day", day)
        if batch_id > 0:
            days = [r[0] for r in batch.select(day).distinct().collect()]  # a short string for each calendar day
            seen = _clean_table(batch.sparkSession, table).where((F.col("batch_id") < batch_id) & F.col("received_day").isin(days))
            seen = seen.select(*[F.col(c).alias(f"seen_{c}") for c in LISTEN_COLUMNS])
            new = new.join(seen, reduce(and_, [F.col(c).eqNullSafe(F.col(f"seen_{c}")) for c in LISTEN_COLUMNS]), "left_anti")
        # Rebalancing gives each day few files, and a large day several writers.
        write_batch_partition(new.hint("rebalance", "received_day"), table, batch_id, partition_by=["received_day"])
    run_available(listens, checkpoint, handle)


def _clean_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(f"{LISTEN_SCHEMA}, batch_id long, received_day string").parquet(table)


def read_clean_listens(spark: SparkSession, table: str) -> DataFrame:
    """The clean listens table."""
    return _clean_table(spark, table).select(*LISTEN_COLUMNS)


# Long-distance minutes per caller from raw call lines, invalid lines quarantined.
def long_distance_minutes_job(call_lines: DataFrame, table: str, quarantine: str, checkpoint: str) -> None:
    """Add each batch's long-distance minutes per caller; write its invalid lines aside."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_call_lines(batch).persist()
        try:
            write_batch_partition(quarantined_lines(parsed), quarantine, batch_id)
            minutes = long_distance_call_minutes(valid_calls(parsed))
            write_batch_partition(minutes.groupBy("caller").agg(F.sum("minutes").alias("total_minutes")),
                                  table, batch_id)
        finally:
            parsed.unpersist()
    run_available(call_lines, checkpoint, handle)


def read_long_distance_minutes(spark: SparkSession, table: str, snapshots: str | None = None) -> DataFrame:
    """``(caller, total_minutes)`` over every processed batch."""
    return sum_partials(spark, table, ["caller"], ["total_minutes"], snapshots)


# Running word counts.
def word_count_job(lines: DataFrame, table: str, checkpoint: str, text: str = "line") -> None:
    """Add each batch's token counts to ``table``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = (batch.select(F.explode(tokens(text)).alias("word"))
                  .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
        write_batch_partition(counts, table, batch_id)
    run_available(lines, checkpoint, handle)


def read_word_count(spark: SparkSession, table: str, snapshots: str | None = None) -> DataFrame:
    """``(word, n)`` over every processed batch."""
    return sum_partials(spark, table, ["word"], ["n"], snapshots)


# Hot and cold day alerts.
def extreme_day_alerts_job(daily: DataFrame, table: str, checkpoint: str,
                           hot: float = HOT_DAY, cold: float = COLD_DAY) -> None:
    """Append ``(station_id, date, label)`` alerts for each arriving daily record."""
    alerts = label_extreme_days(daily, hot=hot, cold=cold, keep=("station_id",))
    run_available(alerts, checkpoint, sink_path=table)


def read_alerts(spark: SparkSession, table: str) -> DataFrame:
    """All alerts emitted so far."""
    return spark.read.parquet(table).select("station_id", "date", "label")


# Finished listening sessions.
LAST_MOMENT = "9999-12-31 00:00:00"


def write_marker(spark: SparkSession, markers: str, at: str) -> None:
    """Add a row without a user to ``markers``, which only moves the stream's clock on to ``at``."""
    marker = spark.range(1).select(*[F.lit(at if c.endswith("_at") else None).cast(t).alias(c) for c, t in (x.split() for x in LISTEN_SCHEMA.split(", "))])
    marker.write.mode("append").parquet(markers)


def listening_sessions_job(listens: DataFrame, markers: str, table: str, late: str, checkpoint: str,
                           gap_minutes: int = 30, allowed_lateness_seconds: int = 2 * 3600) -> None:
    """Append every session to ``table`` once, when no on-time listen can prolong it any more; count late rows in ``late``.

    Listens come in the order in which they were received. The open sessions, each with its distinct
    listens, are the state of the stream; the watermark follows the latest listen at the distance of the allowed lateness. ``markers`` is
    a folder written by :func:`write_marker`: one at ``LAST_MOMENT`` closes the sessions still open at the end of the log.
    """
    spark = listens.sparkSession
    last = F.col("listened_at") + F.make_dt_interval(secs=F.lit(allowed_lateness_seconds))
    on_time = F.coalesce(F.col("received_at") <= last, F.lit(False))
    known = listens.where(F.col("user_id").isNotNull() & F.col("listened_at").isNotNull())

    def count_late(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch.agg(F.count("*").alias("late_rows")), late, batch_id)
    run_available(known.where(~on_time), f"{checkpoint}/late", count_late)

    clock = spark.readStream.schema(LISTEN_SCHEMA).parquet(markers)
    # A timestamp made of the wall-clock seconds, so the session's time zone doesn't matter.
    moved = known.where(on_time).select(*LISTEN_COLUMNS).union(clock.select(*LISTEN_COLUMNS)).withColumn(
        "happened", F.timestamp_seconds(wall_clock_seconds(F.col("listened_at")))).withWatermark("happened", f"{allowed_lateness_seconds} seconds")
    # Half a second more, so that a listen after exactly the gap still belongs.
    window = F.session_window("happened", f"{gap_minutes * 60_000 + 500} milliseconds")
    sessions = moved.groupBy(window, "user_id").agg(F.collect_set(F.struct(*LISTEN_COLUMNS)).alias("listens"))

    def deliver(batch: DataFrame, batch_id: int) -> None:
        skips = F.aggregate("listens", F.lit(0).cast("long"), lambda n, x: n + F.coalesce(x["skipped"], F.lit(0)))
        rows = batch.where(F.col("user_id").isNotNull()).select(
            "user_id", F.array_min("listens.listened_at").alias("session_start"), F.array_max("listens.listened_at").alias("session_end"),
            F.size("listens").cast("long").alias("plays"), F.size(F.array_distinct("listens.track_id")).cast("long").alias("tracks"), skips.alias("skips"))
        write_batch_partition(rows, table, batch_id)
    run_available(sessions, f"{checkpoint}/sessions", deliver)


def read_finished_sessions(spark: SparkSession, table: str) -> DataFrame:
    """All sessions delivered so far."""
    return spark.read.parquet(table).drop("batch_id")
