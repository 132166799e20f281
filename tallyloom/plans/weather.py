"""Queries over daily station summaries (``weather_daily``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators import weather as ops
from tallyloom.session import fresh_dir
from tallyloom.tables import read_table, write_table


def _daily(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "weather_daily")


def extreme_day_labels(spark: SparkSession, folder: str) -> DataFrame:
    """``(date, label)``: a ``Hot day`` and/or ``Cold day`` row per daily record."""
    return ops.label_extreme_days(_daily(spark, folder))


def station_yearly_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and year: highest maximum, lowest minimum, observed days."""
    return ops.station_yearly_extremes(_daily(spark, folder))


def extreme_day_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and month: distinct hot days and cold days."""
    return ops.extreme_day_counts(_daily(spark, folder))


def longest_hot_streak(spark: SparkSession, folder: str) -> DataFrame:
    """Per station: longest run of consecutive hot days and its first date."""
    return ops.longest_hot_streak(_daily(spark, folder))


def station_monthly_precipitation(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and month: total precipitation and days with a reading."""
    return ops.station_monthly_precipitation(_daily(spark, folder))


def weather_daily_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Typed daily records, one per station and day, missing readings as null."""
    return ops.weather_daily_clean(_daily(spark, folder))


def ambiguous_station_days(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct rows of station-days recorded with more than one different row."""
    return ops.ambiguous_station_days(_daily(spark, folder))


def weather_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per station: rows, repeated rows, missing readings and missing days."""
    return ops.weather_quality_report(_daily(spark, folder))


def station_daily_series(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free daily temperatures per station, written as a table and read back."""
    series = ops.station_daily_series(read_table(spark, folder, "weather_daily"))
    return write_table(series, fresh_dir(spark, "daily-series"), "station_id", "obs_date")


# Expected-result SQL (DuckDB dialect) stating what the queries above return.
def _nan(col: str) -> str:
    # DuckDB may fold isnan() to false from Parquet min/max statistics, which leave NaN out,
    # so NaN is recognised by its text form.
    return f"(lower({col}::VARCHAR) LIKE '%nan')"


def _present(col: str) -> str:
    return f"({col} IS NOT NULL AND NOT {_nan(col)} AND {col} <> -9999)"


EXTREME_DAY_LABELS_SQL = f"""
SELECT obs_date AS date, 'Hot day' AS label FROM weather_daily WHERE NOT {_nan('tmax')} AND tmax >= 40
UNION ALL
SELECT obs_date AS date, 'Cold day' AS label FROM weather_daily WHERE NOT {_nan('tmin')} AND tmin <= 10"""

STATION_YEARLY_EXTREMES_SQL = f"""
SELECT station_id, substr(obs_date, 1, 4) AS year,
       max(tmax) FILTER (WHERE {_present('tmax')}) AS max_tmax,
       min(tmin) FILTER (WHERE {_present('tmin')}) AS min_tmin,
       count(DISTINCT obs_date) AS days
FROM weather_daily GROUP BY 1, 2"""

EXTREME_DAY_COUNTS_SQL = f"""
SELECT station_id, substr(obs_date, 1, 6) AS month,
       count(DISTINCT obs_date) FILTER (WHERE {_present('tmax')} AND tmax >= 40) AS hot_days,
       count(DISTINCT obs_date) FILTER (WHERE {_present('tmin')} AND tmin <= 10) AS cold_days
FROM weather_daily GROUP BY 1, 2"""

LONGEST_HOT_STREAK_SQL = f"""
WITH hot AS (SELECT DISTINCT station_id, strptime(obs_date, '%Y%m%d')::DATE AS d FROM weather_daily
             WHERE {_present('tmax')} AND tmax >= 40),
runs AS (SELECT station_id, d, d - (row_number() OVER (PARTITION BY station_id ORDER BY d))::INT AS grp FROM hot),
streaks AS (SELECT station_id, count(*) AS n, min(d) AS start FROM runs GROUP BY station_id, grp),
best AS (SELECT station_id, n, start,
                row_number() OVER (PARTITION BY station_id ORDER BY n DESC, start) AS k FROM streaks)
SELECT s.station_id, coalesce(b.n, 0)::INT AS streak_days, b.start AS streak_start
FROM (SELECT DISTINCT station_id FROM weather_daily) s LEFT JOIN best b ON b.station_id = s.station_id AND b.k = 1"""

WEATHER_DAILY_CLEAN_SQL = f"""
SELECT station_id, strptime(obs_date, '%Y%m%d')::DATE AS obs_date, latitude, longitude,
       CASE WHEN {_nan('tmax')} OR tmax = -9999 THEN NULL ELSE tmax END AS tmax,
       CASE WHEN {_nan('tmin')} OR tmin = -9999 THEN NULL ELSE tmin END AS tmin,
       CASE WHEN {_nan('tmean')} OR tmean = -9999 THEN NULL ELSE tmean END AS tmean, precip
FROM (SELECT *, count(*) OVER (PARTITION BY station_id, obs_date) AS variants
      FROM (SELECT DISTINCT * FROM weather_daily))
WHERE variants = 1"""

WEATHER_QUALITY_REPORT_SQL = f"""
SELECT station_id, count(*) AS rows,
       count(*) - count(DISTINCT (station_id, obs_date, crx_version, longitude, latitude, tmax, tmin, tmean, precip))
         AS repeated_rows,
       count(*) FILTER (WHERE NOT {_present('tmax')}) AS missing_tmax,
       count(*) FILTER (WHERE NOT {_present('tmin')}) AS missing_tmin,
       (date_diff('day', min(strptime(obs_date, '%Y%m%d')), max(strptime(obs_date, '%Y%m%d'))) + 1
         - count(DISTINCT obs_date))::BIGINT AS missing_days
FROM weather_daily GROUP BY station_id"""

STATION_MONTHLY_PRECIPITATION_SQL = f"""
SELECT station_id, substr(obs_date, 1, 6) AS month,
       sum(precip) FILTER (WHERE {_present('precip')}) AS precip_total,
       count(*) FILTER (WHERE {_present('precip')}) AS days_with_reading
FROM (SELECT DISTINCT * FROM weather_daily) GROUP BY 1, 2"""

AMBIGUOUS_STATION_DAYS_SQL = """
SELECT station_id, obs_date, crx_version, longitude, latitude, tmax, tmin, tmean, precip
FROM (SELECT *, count(*) OVER (PARTITION BY station_id, obs_date) AS variants
      FROM (SELECT DISTINCT * FROM weather_daily))
WHERE variants > 1"""

_LINE = """CASE WHEN {0} IS NULL THEN {0}_b.v + ({0}_a.v - {0}_b.v) * (obs_date - {0}_b.d) / ({0}_a.d - {0}_b.d) END"""
_NEAREST = """last_value(CASE WHEN {0} IS NOT NULL THEN {{'d': obs_date, 'v': {0}}} END IGNORE NULLS)
       OVER (PARTITION BY station_id ORDER BY obs_date {1}) AS {0}_{2}"""
_READINGS = ("tmax", "tmin", "tmean")

STATION_DAILY_SERIES_SQL = f"""
WITH c AS ({WEATHER_DAILY_CLEAN_SQL}),
d AS (SELECT station_id, unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS obs_date FROM c GROUP BY 1),
s AS (SELECT station_id, obs_date, tmax, tmin, tmean FROM d LEFT JOIN c USING (station_id, obs_date)),
n AS (SELECT *, {', '.join(_NEAREST.format(c, *w) for c in _READINGS for w in (('', 'b'), ('DESC', 'a')))} FROM s)
SELECT station_id, obs_date, {', '.join(f'coalesce({c}, {_LINE.format(c)}) AS {c}' for c in _READINGS)},
       list_filter([{', '.join(f"CASE WHEN {_LINE.format(c)} IS NOT NULL THEN '{c}' END" for c in _READINGS)}],
                   lambda x: x IS NOT NULL) AS filled
FROM n"""
