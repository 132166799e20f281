"""Queries over the listening log (``listens``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators import listens as ops
from tallyloom.operators.recommend import track_recommendations as recommend
from tallyloom.operators.merge import merge_track_metrics, read_track_metrics
from tallyloom.session import fresh_dir
from tallyloom.tables import read_table, write_table


def _listens(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listens")


def track_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Listens per track: ``(track_id, plays)``."""
    return ops.track_plays(_listens(spark, folder))


def track_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of the shared flag per track: ``(track_id, shares)``."""
    return ops.track_shares(_listens(spark, folder))


def track_radio_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of the radio flag per track: ``(track_id, radio_plays)``."""
    return ops.track_radio_plays(_listens(spark, folder))


def track_radio_skips(spark: SparkSession, folder: str) -> DataFrame:
    """Skips over radio listens per track played on radio: ``(track_id, radio_skips)``."""
    return ops.track_radio_skips(_listens(spark, folder))


def track_unique_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct listeners per track: ``(track_id, listeners)``."""
    return ops.track_unique_listeners(_listens(spark, folder))


def track_listening_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The five track metrics in one row per track."""
    return ops.track_listening_summary(_listens(spark, folder))


def track_skip_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of radio listens skipped, per track played on radio."""
    return ops.track_skip_rate(_listens(spark, folder))


def top_tracks(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` most played tracks: ``(rank, track_id, plays)``."""
    return ops.top_tracks(_listens(spark, folder), k)


def user_listening_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: plays, distinct tracks, shares, first and last listen."""
    return ops.user_listening_summary(_listens(spark, folder))


def daily_listening(spark: SparkSession, folder: str) -> DataFrame:
    """Per day a listen happened: plays, distinct listeners, distinct tracks."""
    return ops.daily_listening(_listens(spark, folder))


def track_daily_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Listens per track and day: ``(day, track_id, plays)``."""
    return ops.track_daily_plays(_listens(spark, folder))


def approx_track_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct listeners per track: ``(track_id, est_listeners)``."""
    return ops.approx_track_listeners(_listens(spark, folder))


def track_metrics_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every received day of the log into a fresh metrics table and read it back."""
    table = fresh_dir(spark, "track-metrics")
    merge_track_metrics(_listens(spark, folder), table)
    return read_track_metrics(spark, table)


def weekly_track_charts(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """Weekly charts of the ``k`` most played tracks with their movement, written as a table and read back."""
    charts = ops.weekly_track_charts(_listens(spark, folder), k)
    return write_table(charts, fresh_dir(spark, "track-charts"), "week_start", "rank")


def listening_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's sessions, split where they paused for more than half an hour."""
    return ops.listening_sessions(_listens(spark, folder))


def listener_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each week's new listeners listened in the weeks after."""
    return ops.listener_retention(_listens(spark, folder))


def track_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of tracks that the same users listen to, with confidence and lift."""
    return ops.track_affinity(_listens(spark, folder))


def track_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Up to ten tracks for each user that they haven't heard and would probably like."""
    return recommend(_listens(spark, folder))


def last_radio_play_before_listen(spark: SparkSession, folder: str) -> DataFrame:
    """Every listen with the time at which its track was last on radio before."""
    return ops.last_radio_play_before_listen(_listens(spark, folder))


def listening_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Plays and listeners by day, radio and track, at every level of detail."""
    return ops.listening_totals(_listens(spark, folder))


# Expected-result SQL (DuckDB dialect) stating what the queries above return.
TRACK_PLAYS_SQL = "SELECT track_id, count(*) AS plays FROM listens GROUP BY track_id"

TRACK_SHARES_SQL = "SELECT track_id, coalesce(sum(shared), 0)::BIGINT AS shares FROM listens GROUP BY track_id"

TRACK_RADIO_PLAYS_SQL = (
    "SELECT track_id, coalesce(sum(radio), 0)::BIGINT AS radio_plays FROM listens GROUP BY track_id")

TRACK_RADIO_SKIPS_SQL = """
SELECT track_id, coalesce(sum(skipped), 0)::BIGINT AS radio_skips FROM listens WHERE radio = 1 GROUP BY track_id"""

TRACK_UNIQUE_LISTENERS_SQL = (
    "SELECT track_id, count(DISTINCT user_id) AS listeners FROM listens GROUP BY track_id")

TRACK_LISTENING_SUMMARY_SQL = """
SELECT track_id, count(*) AS plays, coalesce(sum(shared), 0)::BIGINT AS shares,
       coalesce(sum(radio), 0)::BIGINT AS radio_plays,
       sum(CASE WHEN radio = 1 THEN coalesce(skipped, 0) END)::BIGINT AS radio_skips,
       count(DISTINCT user_id) AS listeners
FROM listens GROUP BY track_id"""

TRACK_SKIP_RATE_SQL = """
SELECT track_id, count(*) AS radio_listens, coalesce(sum(skipped), 0)::BIGINT AS radio_skips,
       coalesce(sum(skipped), 0)::DOUBLE / count(*) AS skip_rate
FROM listens WHERE radio = 1 GROUP BY track_id"""

TOP_TRACKS_SQL = """
SELECT rank::INT AS rank, track_id, plays FROM (
  SELECT track_id, plays, row_number() OVER (ORDER BY plays DESC, track_id) AS rank
  FROM (SELECT track_id, count(*) AS plays FROM listens GROUP BY track_id))
WHERE rank <= 100"""

USER_LISTENING_SUMMARY_SQL = """
SELECT user_id, count(*) AS plays, count(DISTINCT track_id) AS tracks,
       coalesce(sum(shared), 0)::BIGINT AS shares, min(listened_at) AS first_listen,
       max(listened_at) AS last_listen
FROM listens WHERE user_id IS NOT NULL GROUP BY user_id"""

DAILY_LISTENING_SQL = """
SELECT listened_at::DATE AS day, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       count(DISTINCT track_id) AS tracks
FROM listens WHERE listened_at IS NOT NULL GROUP BY 1"""

TRACK_METRICS_MERGE_SQL = """
SELECT track_id, count(*) AS plays, coalesce(sum(shared), 0)::BIGINT AS shares,
       coalesce(sum(radio), 0)::BIGINT AS radio_plays,
       coalesce(sum(CASE WHEN radio = 1 THEN coalesce(skipped, 0) END), 0)::BIGINT AS radio_skips
FROM listens GROUP BY track_id"""

TRACK_DAILY_PLAYS_SQL = """
SELECT listened_at::DATE AS day, track_id, count(*) AS plays FROM listens WHERE listened_at IS NOT NULL GROUP BY 1, 2"""

WEEKLY_TRACK_CHARTS_SQL = """
WITH played AS (
  SELECT date_trunc('week', listened_at)::DATE AS week_start, track_id, count(*) AS plays, count(DISTINCT user_id) AS listeners
  FROM (SELECT DISTINCT * FROM listens) WHERE listened_at IS NOT NULL GROUP BY 1, 2),
chart AS (SELECT * FROM (
  SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, track_id)::INT AS rank,
         track_id, plays, listeners FROM played) WHERE rank <= 100)
SELECT c.*, (SELECT p.rank FROM chart p WHERE p.track_id = c.track_id AND p.week_start = c.week_start - 7) AS previous_rank,
       (SELECT min(p.rank) FROM chart p WHERE p.track_id = c.track_id AND p.week_start <= c.week_start) AS best_rank,
       (SELECT count(*)::INT FROM chart p WHERE p.track_id = c.track_id AND p.week_start <= c.week_start) AS weeks_on_chart
FROM chart c"""

LISTENING_SESSIONS_SQL = """
WITH l AS (SELECT DISTINCT * FROM listens WHERE user_id IS NOT NULL AND listened_at IS NOT NULL),
opens AS (SELECT *, coalesce(listened_at - lag(listened_at) OVER w > INTERVAL 30 MINUTE, true)::INT AS opened
          FROM l WINDOW w AS (PARTITION BY user_id ORDER BY listened_at)),
numbered AS (SELECT *, sum(opened) OVER (PARTITION BY user_id ORDER BY listened_at) AS session FROM opens)
SELECT user_id, min(listened_at) AS session_start, max(listened_at) AS session_end, count(*) AS plays,
       count(DISTINCT track_id) AS tracks, coalesce(sum(skipped), 0)::BIGINT AS skips
FROM numbered GROUP BY user_id, session"""

LISTENER_RETENTION_SQL = """
WITH w AS (SELECT DISTINCT user_id, date_trunc('week', listened_at)::DATE AS week FROM listens
           WHERE user_id IS NOT NULL AND listened_at IS NOT NULL),
c AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY 1),
n AS (SELECT cohort_week, count(*) AS users FROM c GROUP BY 1)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later, count(*) AS listeners, count(*) / any_value(users) AS retention
FROM w JOIN c USING (user_id) JOIN n USING (cohort_week) GROUP BY 1, 2"""

TRACK_AFFINITY_SQL = """
WITH h AS (SELECT DISTINCT user_id, track_id FROM listens WHERE user_id IS NOT NULL),
u AS (SELECT count(DISTINCT user_id) AS users FROM h),
t AS (SELECT track_id, count(*) AS n FROM h GROUP BY 1 HAVING 100 * count(*) >= (SELECT users FROM u)),
p AS (SELECT a.track_id, b.track_id AS other_track_id, count(*) AS both_listeners
      FROM h a JOIN h b ON a.user_id = b.user_id AND a.track_id <> b.track_id
      WHERE a.track_id IN (SELECT track_id FROM t) AND b.track_id IN (SELECT track_id FROM t)
      GROUP BY 1, 2 HAVING 100 * count(*) >= (SELECT users FROM u))
SELECT p.track_id, other_track_id, both_listeners, both_listeners / a.n AS confidence, both_listeners / a.n / (b.n / users) AS lift
FROM p JOIN t a ON a.track_id = p.track_id JOIN t b ON b.track_id = other_track_id, u"""

LAST_RADIO_PLAY_BEFORE_LISTEN_SQL = """
WITH l AS (SELECT DISTINCT * FROM listens WHERE listened_at IS NOT NULL),
r AS (SELECT DISTINCT track_id, listened_at AS at FROM l WHERE radio = 1)
SELECT user_id, l.track_id, listened_at, radio, r.at AS last_radio_at
FROM l ASOF LEFT JOIN r ON l.track_id = r.track_id AND l.listened_at > r.at"""
