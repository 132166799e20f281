"""Record readers: nullable fields, and checks that don't depend on the columns in use."""

from __future__ import annotations

import os

import pytest

from tallyloom.functions.time import parse_wall_clock
from tallyloom.operators.patients import PATIENT_COLUMNS
from tallyloom.plans.reports import patient_release_csv, weekly_charts_report
from tallyloom.sources.sinks import write_delimited_records
from tallyloom.sources.text import read_delimited_records, read_header_csv
from tests.helpers import read_text_output, write_files


def test_empty_nullable_fields_become_null(spark, scratch):
    src = write_files(os.path.join(scratch, "in"), {"a.txt": "1|7|\n|8|0\n"})
    rows = read_delimited_records(spark, src, {"user": (0, "long?"), "track": (1, "long"), "shared": (2, "int?")})
    assert sorted(map(tuple, rows.collect()), key=repr) == [(1, 7, None), (None, 8, 0)]


def test_bad_value_fails_a_query_that_does_not_select_it(spark, scratch):
    src = write_files(os.path.join(scratch, "in"), {"a.txt": "1900|x\n"})
    rows = read_delimited_records(spark, src, {"year": (0, "int"), "temp": (1, "int?")})
    with pytest.raises(Exception, match="bad int"):
        rows.count()


def test_second_sixty_is_no_time(spark):
    rows = spark.createDataFrame([("2026-02-01 10:00:60",), ("2026-02-01 10:00:59",)], "t string")
    assert [r[0] is None for r in rows.select(parse_wall_clock(rows.t)).collect()] == [True, False]


def test_values_with_line_breaks_survive_a_round_trip(spark, scratch):
    columns = ["id", "note"]
    rows = [("1", 'two\nlines, and a "quote"'), ("2", "\r\nedge\n"), ("3", None), ("4", " plain ")]
    out = os.path.join(scratch, "out")
    write_delimited_records(spark.createDataFrame(rows, "id string, note string").coalesce(1), out, header=True)
    assert sorted(map(tuple, read_header_csv(spark, out, columns).collect())) == rows


def test_release_and_charts_from_raw_files(spark, scratch):
    # Made-up patients: five alike, one of whom has a note over two lines, and one on their own.
    lines = [f'{i},N,1/2/1980,,,,F,"flu; seen\nby, Dr X",70' if i == 3 else f"{i},N,1980-01-02,,,,f,Flu,7{i}" for i in range(5)]
    src = write_files(os.path.join(scratch, "csv"), {"p.csv": "\n".join([",".join(PATIENT_COLUMNS), *lines, "9,N,1950-01-02,,,,M,flu,70"]) + "\n"})
    out, counts = os.path.join(scratch, "released"), os.path.join(scratch, "counts")
    patient_release_csv(spark, src, out, counts)
    released = read_header_csv(spark, out, ["birth_year", "gender", "weight_band", "disease"])
    assert [tuple(r) for r in released.collect()] == [("1980", "F", "70", "flu")] * 5 and read_text_output(counts) == ["5\t1"]
    log = write_files(os.path.join(scratch, "log"), {"l.txt": "1|7|0||0|2026-03-02 10:00:00|2026-03-02 10:00:01\n|7|||||2026-03-02 10:00:01\n"})
    weekly_charts_report(spark, log, os.path.join(scratch, "charts"))
    (row,) = spark.read.parquet(os.path.join(scratch, "charts")).collect()
    assert (row["rank"], row.track_id, row.plays, row.listeners) == (1, 7, 1, 1)
