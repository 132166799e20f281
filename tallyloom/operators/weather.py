"""Daily station weather: hot and cold day labels, extremes, streaks and data quality.

Rows: ``station_id, obs_date ('yyyyMMdd'), crx_version, longitude, latitude, tmax, tmin,
tmean, precip``.  A reading is missing when it is null, NaN or the -9999 marker; only
:func:`label_extreme_days` treats the marker as an ordinary reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.weather import COLD_DAY, HOT_DAY, MISSING_MARKER, is_present, is_reading, present_or_null

READINGS = ("tmax", "tmin", "tmean", "precip")


def label_extreme_days(df: DataFrame, date: str = "obs_date", tmax: str = "tmax", tmin: str = "tmin",
                       hot: float = HOT_DAY, cold: float = COLD_DAY, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(*keep, date, label)``: ``Hot day`` when tmax >= hot, ``Cold day`` when tmin <= cold.

    The tests are independent, so a record gives 0, 1 or 2 rows; repeated records repeat
    their labels.  Null and NaN give no label; -9999 is not special.  One scan, no shuffle.
    """
    hi, lo = F.col(tmax), F.col(tmin)
    labels = F.array_compact(F.array(
        F.when(is_reading(hi) & (hi >= hot), F.lit("Hot day")),
        F.when(is_reading(lo) & (lo <= cold), F.lit("Cold day")),
    ))
    return df.select(*keep, F.col(date).alias("date"), F.explode(labels).alias("label"))


def station_yearly_extremes(df: DataFrame) -> DataFrame:
    """Per station and year: highest tmax, lowest tmin (missing readings ignored), days."""
    return df.groupBy("station_id", F.substring("obs_date", 1, 4).alias("year")).agg(
        F.max(present_or_null(F.col("tmax"))).alias("max_tmax"),
        F.min(present_or_null(F.col("tmin"))).alias("min_tmin"),
        F.count_distinct("obs_date").alias("days"),
    )


def station_monthly_precipitation(df: DataFrame) -> DataFrame:
    """Per station and month (``yyyyMM``): total precipitation and rows with a reading.

    Missing readings (null, NaN, -9999) add nothing; repeated rows are removed first.
    """
    rows = df.dropDuplicates()
    precip = present_or_null(F.col("precip"))
    return rows.groupBy("station_id", F.substring("obs_date", 1, 6).alias("month")).agg(
        F.sum(precip).alias("precip_total"), F.count(precip).alias("days_with_reading"))


def _daily_flags(df: DataFrame, hot: float, cold: float) -> DataFrame:
    """One row per station and date with whether any of its rows is hot or cold.

    Keyed on station and date, with a partial aggregate before the shuffle, so even a
    station holding a large share of all rows is spread over many tasks; later
    per-station steps then see at most one row per day.
    """
    hot_row = is_present(F.col("tmax")) & (F.col("tmax") >= hot)
    cold_row = is_present(F.col("tmin")) & (F.col("tmin") <= cold)
    return df.groupBy("station_id", "obs_date").agg(
        F.max(hot_row.cast("int")).alias("hot"), F.max(cold_row.cast("int")).alias("cold"))


def extreme_day_counts(df: DataFrame, hot: float = HOT_DAY, cold: float = COLD_DAY) -> DataFrame:
    """Per station and month (``yyyyMM``): distinct hot days and distinct cold days."""
    days = _daily_flags(df, hot, cold)
    return days.groupBy("station_id", F.substring("obs_date", 1, 6).alias("month")).agg(
        F.sum("hot").cast("long").alias("hot_days"), F.sum("cold").cast("long").alias("cold_days"))


def longest_hot_streak(df: DataFrame, hot: float = HOT_DAY) -> DataFrame:
    """Per station: the longest run of consecutive hot calendar days and its first date.

    Gaps and islands: along each station's dates, a hot date minus the running count of
    hot dates is constant within a run of consecutive hot dates.  The earliest run wins
    ties; a station without hot days gets 0 and a null start.
    """
    days = (_daily_flags(df, hot, COLD_DAY)
            .withColumn("d", F.to_date("obs_date", "yyyyMMdd")))
    running = F.sum("hot").over(Window.partitionBy("station_id").orderBy("d")
                                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    runs = days.withColumn("run", F.when(F.col("hot") == 1, F.date_sub("d", running.cast("int"))))
    per_run = runs.groupBy("station_id", "run").agg(
        F.sum("hot").cast("int").alias("days"),
        F.min(F.when(F.col("hot") == 1, F.col("d"))).alias("start"))
    best = per_run.groupBy("station_id").agg(
        F.max(F.struct(F.col("days"), (-F.unix_date("start")).alias("neg_start"), F.col("start"))).alias("b"))
    return best.select("station_id", F.col("b.days").alias("streak_days"),
                       F.when(F.col("b.days") > 0, F.col("b.start")).alias("streak_start"))


def _distinct_days(df: DataFrame) -> DataFrame:
    """Distinct rows (NaN equal to NaN, null to null) with the number of different rows of their station-day.

    The window holds the distinct rows of one station-day, a handful at most, so no key
    can make it large.
    """
    day = Window.partitionBy("station_id", "obs_date")
    return df.dropDuplicates().withColumn("variants", F.count(F.lit(1)).over(day))


def weather_daily_clean(df: DataFrame) -> DataFrame:
    """Typed table, one row per station and day: ``obs_date`` as a date, tmax/tmin/tmean null
    where NaN or -9999, precip unchanged.

    Exact repeated rows count once.  A station-day with several different rows is ambiguous
    and left out entirely (see :func:`ambiguous_station_days`).
    """
    clean = _distinct_days(df).where(F.col("variants") == 1)
    return clean.select(
        "station_id", F.to_date("obs_date", "yyyyMMdd").alias("obs_date"), "latitude", "longitude",
        *[F.when(is_reading(F.col(c)) & (F.col(c) != F.lit(MISSING_MARKER)), F.col(c))
          .when(F.col(c).isNull(), F.lit(None).cast("double")).alias(c) for c in ("tmax", "tmin", "tmean")],
        "precip")


def ambiguous_station_days(df: DataFrame) -> DataFrame:
    """The distinct rows of station-days that have more than one different row (the quarantine)."""
    return _distinct_days(df).where(F.col("variants") > 1).drop("variants")


def weather_quality_report(df: DataFrame) -> DataFrame:
    """Per station: rows, repeated rows, missing tmax and tmin readings, and missing days.

    ``missing_days`` counts calendar days between the first and last observed date that
    have no row.  Distinct rows are counted first (keyed on the whole row, so no station
    lands in one task), then combined per station.
    """
    by_day = df.groupBy("station_id", "obs_date", *df.columns[2:]).agg(F.count(F.lit(1)).alias("copies"))
    missing = {c: F.sum((~is_present(F.col(c))).cast("long") * F.col("copies")).alias(f"missing_{c}")
               for c in ("tmax", "tmin")}
    d = F.to_date("obs_date", "yyyyMMdd")
    return by_day.groupBy("station_id").agg(
        F.sum("copies").alias("rows"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated_rows"),
        *missing.values(),
        (F.datediff(F.max(d), F.min(d)) + 1 - F.count_distinct("obs_date")).cast("long").alias("missing_days"),
    )


def station_daily_series(df: DataFrame) -> DataFrame:
    """One row for every day from a station's first to its last, gaps on the line between their neighbours.

    ``df`` holds raw rows, cleaned by :func:`weather_daily_clean`. ``filled`` names the columns
    interpolated on that day. Readings missing before the first or after the last stay null.
    """
    readings = ("tmax", "tmin", "tmean")
    clean = weather_daily_clean(df).select("station_id", "obs_date", *readings)
    station = Window.partitionBy("station_id").orderBy("obs_date")

    def reading(column: str) -> Column:
        return F.when(F.col(column).isNotNull(), F.struct(F.col("obs_date").alias("day"), F.col(column).alias("value")))

    # Only recorded days are sorted. Each then gives the days up to the next one, which lie between the same readings.
    around = clean.select(
        "*", F.lead("obs_date").over(station).alias("next_date"), *[F.last(reading(c), ignorenulls=True).over(station).alias(f"{c}_before") for c in readings],
        *[F.expr(f"lead(if({c} is null, null, struct(obs_date as day, {c} as value))) ignore nulls over (partition by station_id order by obs_date)").alias(f"{c}_after")
          for c in readings])
    until = F.coalesce(F.date_sub("next_date", 1), "obs_date")
    around = around.withColumn("recorded", F.col("obs_date")).withColumn("obs_date", F.explode(F.sequence("obs_date", until)))
    around = around.withColumns({c: F.when(F.col("obs_date") == F.col("recorded"), F.col(c)) for c in readings})

    def between(column: str) -> Column:
        before, after = F.col(f"{column}_before"), F.col(f"{column}_after")
        share = F.try_divide(F.datediff("obs_date", before["day"]), F.datediff(after["day"], before["day"]))
        return F.when(F.col(column).isNull(), before["value"] + (after["value"] - before["value"]) * share)

    lines = around.select("station_id", "obs_date", *readings, *[between(c).alias(f"{c}_line") for c in readings])
    return lines.select(
        "station_id", "obs_date", *[F.coalesce(c, f"{c}_line").alias(c) for c in readings],
        F.array_compact(F.array(*[F.when(F.col(f"{c}_line").isNotNull(), F.lit(c)) for c in readings])).alias("filled"))
