"""Hot and cold day labels, extremes and streaks."""

from __future__ import annotations

import datetime as dt
import os

from tallyloom.operators import weather
from tallyloom.plans.reports import extreme_day_report
from tests.helpers import read_text_output, write_files

SCHEMA = ("station_id string, obs_date string, crx_version string, longitude double, latitude double, "
          "tmax double, tmin double, tmean double, precip double")


def daily(spark, rows):
    return spark.createDataFrame([(s, d, "1", 0.0, 0.0, hi, lo, 0.0, 0.0) for s, d, hi, lo in rows], SCHEMA)


def test_labels_are_independent_tests(spark):
    df = daily(spark, [("s", "20200101", 40.0, 10.0), ("s", "20200102", 39.9, 10.1), ("s", "20200103", 45.0, 20.0),
                       ("s", "20200104", float("nan"), None), ("s", "20200105", 30.0, -9999.0),
                       ("s", "20200103", 45.0, 20.0)])
    got = sorted(tuple(r) for r in weather.label_extreme_days(df).collect())
    assert got == [("20200101", "Cold day"), ("20200101", "Hot day"), ("20200103", "Hot day"),
                   ("20200103", "Hot day"), ("20200105", "Cold day")]


def test_yearly_extremes_ignore_missing(spark):
    df = daily(spark, [("s", "20200101", -9999.0, float("nan")), ("s", "20200102", 12.0, 3.0),
                       ("s", "20200102", 12.0, 3.0), ("s", "20210101", None, None)])
    got = {r.year: tuple(r)[2:] for r in weather.station_yearly_extremes(df).collect()}
    assert got == {"2020": (12.0, 3.0, 2), "2021": (None, None, 1)}


def test_counts_and_longest_streak(spark):
    rows = [("a", f"202001{d:02d}", 41.0 if d in (1, 2, 3, 6, 7, 8, 10) else 20.0, 5.0) for d in range(1, 12)]
    rows += [("a", "20200209", 45.0, 20.0), ("b", "20200101", 20.0, 20.0), ("c", "20200131", 40.0, 20.0),
             ("c", "20200201", 40.0, 20.0), ("c", "20200201", -9999.0, 20.0)]
    df = daily(spark, rows)
    counts = {(r.station_id, r.month): (r.hot_days, r.cold_days) for r in weather.extreme_day_counts(df).collect()}
    assert counts[("a", "202001")] == (7, 11)
    assert counts[("b", "202001")] == (0, 0)
    streaks = {r.station_id: (r.streak_days, r.streak_start) for r in weather.longest_hot_streak(df).collect()}
    assert streaks == {"a": (3, dt.date(2020, 1, 1)), "b": (0, None), "c": (2, dt.date(2020, 1, 31))}


def test_extreme_day_report_reads_positions(spark, scratch):
    src = write_files(os.path.join(scratch, "in"), {"w.txt": "S1 20200101 2.1 -61.7 -20.18 41.0 12.0 25.0 0.0\n"
                                                             "S1 20200102 2.1 -61.7 -20.18 30.0 9.5 20.0 0.0\n"})
    out = os.path.join(scratch, "out")
    extreme_day_report(spark, src, out)
    assert sorted(read_text_output(out)) == ["20200101\tHot day", "20200102\tCold day"]


def test_clean_table_sets_aside_ambiguous_days(spark):
    nan = float("nan")
    df = daily(spark, [("s", "20200101", 41.0, nan), ("s", "20200101", 41.0, nan),   # exact copy: kept once
                       ("s", "20200102", 30.0, 5.0), ("s", "20200102", 31.0, 5.0),   # two versions: ambiguous
                       ("s", "20200103", -9999.0, 2.0)])
    clean = {r.obs_date: (r.tmax, r.tmin) for r in weather.weather_daily_clean(df).collect()}
    assert clean == {dt.date(2020, 1, 1): (41.0, None), dt.date(2020, 1, 3): (None, 2.0)}
    ambiguous = sorted(r.tmax for r in weather.ambiguous_station_days(df).collect())
    assert ambiguous == [30.0, 31.0]
    report = weather.weather_quality_report(df).first()
    assert (report.rows, report.repeated_rows, report.missing_tmax, report.missing_tmin, report.missing_days) == \
        (5, 1, 1, 2, 0)


def test_weather_clean_job_writes_both_sides(spark, scratch):
    from tallyloom.plans.reports import weather_clean_split
    src = os.path.join(scratch, "daily")
    daily(spark, [("s", "20200101", 41.0, 1.0), ("s", "20200102", 30.0, 5.0), ("s", "20200102", 31.0, 5.0)]).write.parquet(src)
    clean, quarantine = os.path.join(scratch, "clean"), os.path.join(scratch, "quarantine")
    weather_clean_split(spark, src, clean, quarantine)
    assert spark.read.parquet(clean).count() == 1 and spark.read.parquet(quarantine).count() == 2


def test_daily_series_sorts_only_recorded_days(spark):
    rows = [("a", "20200101", "1", 0.0, 0.0, 10.0, None, 1.0, 0.0), ("a", "20200103", "1", 0.0, 0.0, None, 3.0, 3.0, 0.0),
            ("a", "20200105", "1", 0.0, 0.0, 18.0, None, 7.0, 0.0), ("b", "20200101", "1", 0.0, 0.0, 5.0, 5.0, 5.0, 0.0)]
    series = weather.station_daily_series(spark.createDataFrame(rows, SCHEMA))
    assert "Join" not in series._jdf.queryExecution().optimizedPlan().toString()
    assert sorted((r.station_id, r.obs_date.day, r.tmax, r.tmin, r.tmean, r.filled) for r in series.collect()) == [
        ("a", 1, 10.0, None, 1.0, []), ("a", 2, 12.0, None, 2.0, ["tmax", "tmean"]), ("a", 3, 14.0, 3.0, 3.0, ["tmax"]),
        ("a", 4, 16.0, None, 5.0, ["tmax", "tmean"]), ("a", 5, 18.0, None, 7.0, []), ("b", 1, 5.0, 5.0, 5.0, [])]
