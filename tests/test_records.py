"""Salaries, temperatures and patents, from text records and from tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tallyloom.operators import patents, salary, temperature
from tallyloom.plans.reports import average_salary_report, max_temperature_report, subpatent_report
from tallyloom.sources.text import read_whitespace_records
from tests.helpers import read_text_output, write_files


def test_mean_is_true_mean_across_files(spark, scratch):
    src = write_files(os.path.join(scratch, "in"), {
        "a.txt": "1 ann contract 100\n2 bob contract 200\n",
        "b.txt": "\n3 cy contract 600\n\t4 dee permanent 50\n",
    })
    out = os.path.join(scratch, "out")
    average_salary_report(spark, src, out)
    assert read_text_output(out) == ["contract\t300.0", "permanent\t50.0"]


def test_malformed_records_fail_or_drop(spark, scratch):
    src = write_files(os.path.join(scratch, "in"), {"t.txt": "2001 7\n2001 x\n2002\n"})
    fields = {"year": (0, "string"), "temp": (1, "int")}
    with pytest.raises(Exception):
        read_whitespace_records(spark, src, fields).collect()
    rows = read_whitespace_records(spark, src, fields, on_error="drop").collect()
    assert [tuple(r) for r in rows] == [("2001", 7)]


def test_max_temperature_is_true_maximum_unless_floored(spark):
    df = spark.createDataFrame([("1900", -5), ("1900 ", -2), ("1901", None), ("1902", 3)], "year string, temp int")
    assert sorted(map(tuple, temperature.max_temperature(df).collect())) == [
        ("1900", -2), ("1901", None), ("1902", 3)]
    floored = dict(temperature.max_temperature(df, floor=0).collect())
    assert floored["1900"] == 0


def test_max_temperature_report(spark, scratch):
    src = write_files(os.path.join(scratch, "in"), {"t.txt": "1950 10\n1949 3\n1950 12\n"})
    out = os.path.join(scratch, "out")
    max_temperature_report(spark, src, out)
    assert read_text_output(out) == ["1949\t3", "1950\t12"]


def test_subpatent_counts_repeats_and_trims_keys(spark, scratch):
    df = spark.createDataFrame([("1", "1.1"), ("1", "1.10"), ("1", "1.1"), (" 1", None), ("", "x"), ("10", "10.1")],
                               "patent_id string, subpatent_id string")
    assert dict(patents.subpatent_count(df).collect()) == {"1": 4, "10": 1}
    assert dict(patents.distinct_subpatents(df).collect()) == {"1": 2, "10": 1}
    assert [tuple(r) for r in patents.subpatent_count_histogram(df).orderBy("n_subpatents").collect()] == [(1, 1), (4, 1)]
    src = write_files(os.path.join(scratch, "in"), {"p.txt": "2 2.1\n10 10.1\n2 2.2\n"})
    out = os.path.join(scratch, "out")
    subpatent_report(spark, src, out)
    assert read_text_output(out) == ["10\t1", "2\t2"]


def test_salary_quarantine_and_conflicts(spark):
    df = spark.createDataFrame(
        [(1, "a", " ", 10.0), (2, "b", "x", None), (3, "c", "x", -1.0), (4, "d", None, None),
         (5, "e", "x", 5.0), (5, "e", "x", 6.0), (5, "e", "x", 6.0), (6, "f", "x", 1.0)],
        "employee_id long, name string, category string, salary double")
    reasons = sorted((r.employee_id, r.reason) for r in salary.salary_quarantine(df).collect())
    assert reasons == [(1, "category"), (2, "salary_missing"), (3, "salary_negative"), (4, "category")]
    conflicts = [tuple(r) for r in salary.salary_conflicts(df).collect()]
    assert conflicts == [(5, 3, 2, 5.0, 6.0)]


def test_clean_average_normalises_and_dedupes(spark):
    df = spark.createDataFrame(
        [(1, "a", " Contract", 100.0), (1, "a", " Contract", 100.0), (2, "b", "contract", 200.0),
         (3, "c", "", 1.0), (4, "d", "contract", -5.0)],
        "employee_id long, name string, category string, salary double")
    assert [tuple(r) for r in salary.average_salary_clean(df).collect()] == [("contract", 2, 150.0)]


def test_category_stats_null_stddev_for_single_value(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 2.0), (None, None)], "category string, salary double")
    rows = {r.category: r for r in salary.salary_category_stats(df).collect()}
    assert rows["a"].n == 2 and rows["a"].stddev_salary == pytest.approx(2 ** 0.5)
    assert rows["b"].stddev_salary is None
    assert rows[None].n == 0 and rows[None].mean_salary is None


def test_fail_mode_does_not_depend_on_ansi(spark, scratch):
    src = write_files(os.path.join(scratch, "in"), {"t.txt": "2001 7\n2001 x\n"})
    fields = {"year": (0, "string"), "temp": (1, "int")}
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match=r"bad int in field 1 \(temp\)"):
            read_whitespace_records(spark, src, fields).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_delimited_records_with_strict_times(spark, scratch):
    from tallyloom.sources.text import read_delimited_records
    fields = {"caller": (0, "string"), "start_ts": (2, "timestamp_ntz"), "flag": (4, "int")}
    good = write_files(os.path.join(scratch, "good"), {"c.log": " 1 |2| 2026-02-01 10:00:00 |x| 1 \r\n\n"})
    rows = read_delimited_records(spark, good, fields).collect()
    assert [tuple(r) for r in rows] == [("1", dt.datetime(2026, 2, 1, 10, 0), 1)]
    bad = write_files(os.path.join(scratch, "bad"), {"c.log": "1|2|2026-02-01T10:00:00|x|1\n3|4|2026-02-01 10:00:00|y|1\n"})
    with pytest.raises(Exception, match=r"bad timestamp_ntz in field 2 \(start_ts\)"):
        read_delimited_records(spark, bad, fields).collect()
    assert len(read_delimited_records(spark, bad, fields, on_error="drop").collect()) == 1
