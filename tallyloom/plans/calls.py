"""Queries over the raw call-detail lines (``call_log``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators import calls as ops
from tallyloom.operators.graph import clustering, connected_components, core_numbers, page_rank
from tallyloom.tables import read_table, spread_if_set


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    return ops.parse_call_lines(spread_if_set(read_table(spark, folder, "call_log")))


def _calls(spark: SparkSession, folder: str) -> DataFrame:
    return ops.valid_calls(_parsed(spark, folder))


def parse_call_log(spark: SparkSession, folder: str) -> DataFrame:
    """Valid call lines as typed rows; invalid ones are left to :func:`call_log_quarantine`."""
    return _calls(spark, folder)


def call_log_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid call lines with their file and the reason: ``(file_name, line, reason)``."""
    return ops.quarantined_lines(_parsed(spark, folder))


def long_distance_call_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Each long-distance call with its whole minutes."""
    return ops.long_distance_call_minutes(_calls(spark, folder))


def heavy_long_distance_callers(spark: SparkSession, folder: str, min_minutes: int = 60) -> DataFrame:
    """Callers whose long-distance minutes total at least ``min_minutes``."""
    return ops.heavy_long_distance_callers(_calls(spark, folder), min_minutes)


def caller_call_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per caller: calls, long-distance calls and minutes, total minutes."""
    return ops.caller_call_summary(_calls(spark, folder))


def callee_inbound_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Per called number: calls received and their minutes."""
    return ops.callee_inbound_minutes(_calls(spark, folder))


def daily_long_distance_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Long-distance calls and minutes per day of call start."""
    return ops.daily_long_distance_minutes(_calls(spark, folder))


def hourly_call_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Calls and long-distance calls per hour of day of call start."""
    return ops.hourly_call_volume(_calls(spark, folder))


def negative_duration_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Valid calls that end before they start."""
    return ops.negative_duration_calls(_calls(spark, folder))


def top_callers(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` callers with the most long-distance minutes."""
    return ops.top_callers(_calls(spark, folder), k)


def call_duration_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Valid calls by whole-minute length: ``(minutes, calls, long_distance_calls)``."""
    return ops.call_duration_histogram(_calls(spark, folder))


def call_graph_components(spark: SparkSession, folder: str) -> DataFrame:
    """Each phone number with the smallest number of its group of connected callers."""
    members = connected_components(ops.call_edges(_calls(spark, folder)))
    return members.select(F.col("vertex").alias("phone"), "component")


def approx_distinct_callers_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct callers per day."""
    return ops.approx_distinct_callers_per_day(_calls(spark, folder))


def approx_call_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile of call seconds per day."""
    return ops.approx_call_duration_quantiles(_calls(spark, folder))


def peak_concurrent_calls(spark: SparkSession, folder: str) -> DataFrame:
    """The most calls in progress at once on each day, and when."""
    return ops.peak_concurrent_calls(_calls(spark, folder))


def cloned_number_suspects(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers that placed two or more calls at the same time."""
    return ops.cloned_number_suspects(_calls(spark, folder))


def call_graph_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """How closely each number's contacts know one another."""
    return clustering(ops.call_edges(_calls(spark, folder))).withColumnsRenamed({"vertex": "phone", "neighbours": "contacts"})


def call_graph_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """The importance of each number, where calls from important numbers weigh more."""
    return page_rank(ops.call_edges(_calls(spark, folder))).withColumnRenamed("vertex", "phone")


# Expected-result SQL (DuckDB dialect) stating what the queries above return.
_TS = "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'"
_FMT = "'%Y-%m-%d %H:%M:%S'"

PARSED_CALLS_SQL = rf"""
(SELECT file_name, line, caller, callee,
        CASE WHEN regexp_full_match(s, {_TS}) THEN try_strptime(s, {_FMT}) END AS start_ts,
        CASE WHEN regexp_full_match(e, {_TS}) THEN try_strptime(e, {_FMT}) END AS end_ts,
        CASE WHEN regexp_full_match(fl, '[+-]?[0-9]+') THEN try_cast(fl AS INT) END AS long_distance, n
 FROM (SELECT file_name, line, len(p) AS n, trim(p[1]) AS caller, trim(p[2]) AS callee, trim(p[3]) AS s,
              trim(p[4]) AS e, trim(p[5]) AS fl
       FROM (SELECT file_name, line, string_split(regexp_replace(line, '\r$', ''), '|') AS p
             FROM call_log WHERE NOT regexp_full_match(line, '\s*'))))"""

_REASON = """CASE WHEN n <> 5 THEN 'field_count' WHEN caller = '' THEN 'empty_caller'
                  WHEN callee = '' THEN 'empty_callee' WHEN start_ts IS NULL THEN 'bad_start'
                  WHEN end_ts IS NULL THEN 'bad_end' WHEN long_distance IS NULL THEN 'bad_flag' END"""


def call_core_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """How deep in the call network each number sits: ``(phone, core)``."""
    return core_numbers(ops.call_edges(_calls(spark, folder)), "src", "dst").withColumnRenamed("vertex", "phone")


VALID_CALLS_SQL = f"""
(SELECT file_name, caller, callee, start_ts, end_ts, long_distance FROM {PARSED_CALLS_SQL}
 WHERE ({_REASON}) IS NULL)"""

CALL_LOG_QUARANTINE_SQL = f"""
SELECT file_name, line, reason FROM (SELECT file_name, line, {_REASON} AS reason FROM {PARSED_CALLS_SQL})
WHERE reason IS NOT NULL"""

_MINUTES = "trunc(date_sub('second', start_ts, end_ts) / 60)::BIGINT"

PARSE_CALL_LOG_SQL = f"SELECT * FROM {VALID_CALLS_SQL}"

LONG_DISTANCE_CALL_MINUTES_SQL = f"""
SELECT file_name, caller, callee, start_ts, {_MINUTES} AS minutes
FROM {VALID_CALLS_SQL} WHERE long_distance = 1"""

LONG_DISTANCE_MINUTES_PER_CALLER_SQL = f"""
SELECT caller, sum({_MINUTES})::BIGINT AS total_minutes FROM {VALID_CALLS_SQL}
WHERE long_distance = 1 GROUP BY caller"""

HEAVY_LONG_DISTANCE_CALLERS_SQL = f"SELECT * FROM ({LONG_DISTANCE_MINUTES_PER_CALLER_SQL}) WHERE total_minutes >= 60"

CALLER_CALL_SUMMARY_SQL = f"""
SELECT caller, count(*) AS calls, count(*) FILTER (WHERE long_distance = 1) AS long_distance_calls,
       coalesce(sum({_MINUTES}) FILTER (WHERE long_distance = 1), 0)::BIGINT AS long_distance_minutes,
       sum({_MINUTES})::BIGINT AS total_minutes
FROM {VALID_CALLS_SQL} GROUP BY caller"""

CALLEE_INBOUND_MINUTES_SQL = f"""
SELECT callee, count(*) AS calls, sum({_MINUTES})::BIGINT AS total_minutes FROM {VALID_CALLS_SQL} GROUP BY callee"""

DAILY_LONG_DISTANCE_MINUTES_SQL = f"""
SELECT start_ts::DATE AS day, count(*) AS calls, sum({_MINUTES})::BIGINT AS minutes
FROM {VALID_CALLS_SQL} WHERE long_distance = 1 GROUP BY 1"""

HOURLY_CALL_VOLUME_SQL = f"""
SELECT hour(start_ts)::INT AS hour, count(*) AS calls,
       count(*) FILTER (WHERE long_distance = 1) AS long_distance_calls
FROM {VALID_CALLS_SQL} GROUP BY 1"""

NEGATIVE_DURATION_CALLS_SQL = f"SELECT * FROM {VALID_CALLS_SQL} WHERE end_ts < start_ts"

TOP_CALLERS_SQL = f"""
SELECT rank::INT AS rank, caller, total_minutes FROM (
  SELECT caller, total_minutes, row_number() OVER (ORDER BY total_minutes DESC, caller) AS rank
  FROM (SELECT caller, sum({_MINUTES})::BIGINT AS total_minutes FROM {VALID_CALLS_SQL}
        WHERE long_distance = 1 GROUP BY caller))
WHERE rank <= 20"""

CALL_GRAPH_COMPONENTS_SQL = f"""
WITH RECURSIVE e AS (SELECT caller AS a, callee AS b FROM {VALID_CALLS_SQL}
                     UNION SELECT callee, caller FROM {VALID_CALLS_SQL}),
r(vertex, seed) AS (SELECT a, a FROM e UNION SELECT e.b, r.seed FROM r JOIN e ON e.a = r.vertex)
SELECT vertex AS phone, min(seed) AS component FROM r GROUP BY 1"""

CALL_DURATION_HISTOGRAM_SQL = f"""
SELECT {_MINUTES} AS minutes, count(*) AS calls, count(*) FILTER (WHERE long_distance = 1) AS long_distance_calls
FROM {VALID_CALLS_SQL} GROUP BY 1"""

_TIMED_CALLS = f"""
(SELECT DISTINCT caller, callee, start_ts, end_ts, long_distance FROM {VALID_CALLS_SQL} WHERE end_ts > start_ts)"""

PEAK_CONCURRENT_CALLS_SQL = f"""
WITH c AS MATERIALIZED (SELECT * FROM {_TIMED_CALLS}),
t AS (SELECT start_ts AS moment FROM c UNION SELECT start_ts::DATE::TIMESTAMP FROM c),
n AS (SELECT moment, count(c.caller) AS level FROM t LEFT JOIN c ON start_ts <= moment AND moment < end_ts GROUP BY 1)
SELECT moment::DATE AS day, max(level) AS peak_calls, arg_min(moment, (-level, moment)) AS peak_at FROM n GROUP BY 1"""

CLONED_NUMBER_SUSPECTS_SQL = f"""
WITH c AS MATERIALIZED (SELECT *, row_number() OVER () AS id FROM {_TIMED_CALLS}),
p AS (SELECT a.caller, a.id, count(*) FILTER (WHERE b.id <> a.id) AS others,
             count(*) FILTER (WHERE b.start_ts <= a.start_ts) AS level
      FROM c a JOIN c b ON a.caller = b.caller AND a.start_ts < b.end_ts AND b.start_ts < a.end_ts GROUP BY 1, 2)
SELECT caller, count(*) AS calls, count(*) FILTER (WHERE others > 0) AS overlapping_calls, max(level) AS most_at_once
FROM p GROUP BY 1 HAVING max(others) > 0"""

CALL_GRAPH_CLUSTERING_SQL = f"""
WITH c AS MATERIALIZED (SELECT caller AS a, callee AS b FROM {VALID_CALLS_SQL}),
e AS MATERIALIZED (SELECT a, b FROM c WHERE a <> b UNION SELECT b, a FROM c WHERE a <> b),
t AS (SELECT x.a AS phone, count(*) AS triangles FROM e x JOIN e y ON x.a = y.a AND x.b < y.b JOIN e z ON z.a = x.b AND z.b = y.b GROUP BY 1),
n AS (SELECT phone, count(DISTINCT b) AS contacts FROM (SELECT a AS phone FROM c UNION SELECT b FROM c) LEFT JOIN e ON a = phone GROUP BY 1)
SELECT phone, contacts, coalesce(triangles, 0) AS triangles,
       CASE WHEN contacts > 1 THEN coalesce(triangles, 0) / (contacts * (contacts - 1) / 2) END AS clustering
FROM n LEFT JOIN t USING (phone)"""
