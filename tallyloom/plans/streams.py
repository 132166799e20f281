"""Streaming queries: each runs its Structured Streaming job over a table read as a stream,
to the end of the available input, and returns the job's current result.

Outputs and checkpoints go to a fresh folder below the session's shared checkpoint
folder; a production deployment instead calls the jobs in :mod:`tallyloom.streaming.jobs`
with fixed locations, so that each run resumes where the previous one stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.plans.calls import LONG_DISTANCE_MINUTES_PER_CALLER_SQL
from tallyloom.plans.listens import LISTENING_SESSIONS_SQL
from tallyloom.session import fresh_dir
from tallyloom.streaming import jobs
from tallyloom.streaming.common import table_stream


def _table(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def track_plays_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Play counts per track maintained from the streamed listening log."""
    base = fresh_dir(spark, "track-plays-stream")
    jobs.track_plays_job(table_stream(spark, _table(folder, "listens")), f"{base}/plays", f"{base}/checkpoint")
    return jobs.read_track_plays(spark, f"{base}/plays")


def hourly_track_plays_stream(spark: SparkSession, folder: str) -> DataFrame:
    """On-time plays per track and event-time hour from the streamed listening log."""
    base = fresh_dir(spark, "hourly-track-plays-stream")
    jobs.hourly_track_plays_job(table_stream(spark, _table(folder, "listens")), f"{base}/plays",
                                f"{base}/checkpoint")
    return jobs.read_hourly_track_plays(spark, f"{base}/plays")


def listens_dedup_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The streamed listening log with redelivered copies dropped."""
    base = fresh_dir(spark, "listens-dedup-stream")
    jobs.listens_dedup_job(table_stream(spark, _table(folder, "listens")), f"{base}/clean", f"{base}/checkpoint")
    return jobs.read_clean_listens(spark, f"{base}/clean")


def listening_sessions_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Finished listening sessions delivered from the streamed listening log, those still open at its end included."""
    base = fresh_dir(spark, "listening-sessions-stream")
    for moment in ("1970-01-01 00:00:00", jobs.LAST_MOMENT):
        jobs.write_marker(spark, f"{base}/markers", moment)
        jobs.listening_sessions_job(table_stream(spark, _table(folder, "listens")), f"{base}/markers", f"{base}/sessions",
                                    f"{base}/late", f"{base}/checkpoint")
    return jobs.read_finished_sessions(spark, f"{base}/sessions")


def long_distance_minutes_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Long-distance minutes per caller maintained from streamed call lines."""
    base = fresh_dir(spark, "long-distance-minutes-stream")
    jobs.long_distance_minutes_job(table_stream(spark, _table(folder, "call_log")), f"{base}/minutes",
                                   f"{base}/quarantine", f"{base}/checkpoint")
    return jobs.read_long_distance_minutes(spark, f"{base}/minutes")


def word_count_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts maintained from streamed corpus lines."""
    base = fresh_dir(spark, "word-count-stream")
    jobs.word_count_job(table_stream(spark, _table(folder, "corpus_lines")), f"{base}/counts", f"{base}/checkpoint")
    return jobs.read_word_count(spark, f"{base}/counts")


def extreme_day_alerts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Hot and cold day alerts per station from streamed daily records."""
    base = fresh_dir(spark, "extreme-day-alerts-stream")
    jobs.extreme_day_alerts_job(table_stream(spark, _table(folder, "weather_daily")), f"{base}/alerts",
                                f"{base}/checkpoint")
    return jobs.read_alerts(spark, f"{base}/alerts")


# Expected-result SQL (DuckDB dialect) stating the final result of the streams above.
HOURLY_TRACK_PLAYS_SQL = """
SELECT date_trunc('hour', listened_at) AS window_start, track_id, count(*) AS plays FROM listens
WHERE listened_at IS NOT NULL AND received_at <= listened_at + INTERVAL 7200 SECOND GROUP BY 1, 2"""

LISTENS_DEDUP_SQL = "SELECT DISTINCT * FROM listens"

LONG_DISTANCE_MINUTES_SQL = LONG_DISTANCE_MINUTES_PER_CALLER_SQL

EXTREME_DAY_ALERTS_SQL = """
SELECT station_id, obs_date AS date, 'Hot day' AS label FROM weather_daily
WHERE NOT lower(tmax::VARCHAR) LIKE '%nan' AND tmax >= 40
UNION ALL
SELECT station_id, obs_date AS date, 'Cold day' AS label FROM weather_daily
WHERE NOT lower(tmin::VARCHAR) LIKE '%nan' AND tmin <= 10"""

LISTENING_SESSIONS_STREAM_SQL = LISTENING_SESSIONS_SQL.replace(
    "AND listened_at IS NOT NULL)", "AND received_at <= listened_at + INTERVAL 2 HOUR)")
