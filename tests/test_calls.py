"""Call-line parsing, per-call minutes and caller reports."""

from __future__ import annotations

import datetime as dt
import os

from tallyloom.operators import calls
from tallyloom.plans.reports import heavy_callers_report
from tests.helpers import read_text_output, write_files

# Made-up phone numbers and call lines for the tests.
LINES = [
    "100|200|2026-02-01 10:00:00|2026-02-01 10:00:59|1",     # 59 s -> 0 minutes
    "100|201|2026-02-01 11:00:00|2026-02-01 11:01:59|1",     # 119 s -> 1 minute
    "100|202|2026-02-01 12:01:30|2026-02-01 12:00:00|1",     # -90 s -> -1 minute
    "101|200|2026-02-01 12:00:00|2026-02-01 13:00:00|2",     # flag 2: not long distance
    " 102 | 200 |2026-02-28 23:30:00|2026-03-01 00:30:00| 1 \r",  # padded, CR, crosses midnight
    "",
    "   ",
    "103|200|2026-02-01 10:00:00",                          # three fields
    "103|200|2026-02-01T10:00:00|2026-02-01 10:01:00|1",    # T separator
    "103|200|2026/02/01 10:00:00|2026-02-01 10:01:00|1",    # slashes
    "103|200|2026-02-01|2026-02-01 10:01:00|1",             # date only
    "103|200|NULL|2026-02-01 10:01:00|1",
    "103|200|2026-02-30 10:00:00|2026-02-30 10:01:00|1",    # no such day
    "103|200|2026-02-01 10:00:00|2026-02-01 10:01:00|",     # empty flag
    "|200|2026-02-01 10:00:00|2026-02-01 10:01:00|1",       # empty caller
]


def parsed(spark):
    df = spark.createDataFrame([("f.log", line) for line in LINES], "file_name string, line string")
    return calls.parse_call_lines(df)


def test_valid_lines_and_quarantine_reasons(spark):
    p = parsed(spark)
    valid = calls.valid_calls(p).collect()
    assert len(valid) == 5
    padded = [r for r in valid if r.caller == "102"][0]
    assert (padded.callee, padded.long_distance) == ("200", 1)
    assert padded.start_ts == dt.datetime(2026, 2, 28, 23, 30)
    reasons = sorted(r.reason for r in calls.quarantined_lines(p).collect())
    assert reasons == ["bad_flag", "bad_start", "bad_start", "bad_start", "bad_start", "bad_start",
                       "empty_caller", "field_count"]


def test_minutes_truncate_toward_zero(spark):
    minutes = [(r.callee, r.minutes) for r in calls.long_distance_call_minutes(calls.valid_calls(parsed(spark))).collect()]
    assert sorted(minutes) == [("200", 0), ("200", 60), ("201", 1), ("202", -1)]


def test_summaries(spark):
    valid = calls.valid_calls(parsed(spark))
    summary = {r.caller: tuple(r)[1:] for r in calls.caller_call_summary(valid).collect()}
    assert summary["100"] == (3, 3, 0, 0)
    assert summary["101"] == (1, 0, 0, 60)
    negative = calls.negative_duration_calls(valid).collect()
    assert [r.callee for r in negative] == ["202"]
    daily = {r.day: (r.calls, r.minutes) for r in calls.daily_long_distance_minutes(valid).collect()}
    assert daily == {dt.date(2026, 2, 1): (3, 0), dt.date(2026, 2, 28): (1, 60)}
    hours = {r.hour: (r.calls, r.long_distance_calls) for r in calls.hourly_call_volume(valid).collect()}
    assert hours == {10: (1, 1), 11: (1, 1), 12: (2, 1), 23: (1, 1)}


def test_threshold_applies_to_final_total(spark, scratch):
    # 40 + 40 minutes in two files, exactly 60, and 59.
    src = write_files(os.path.join(scratch, "in"), {
        "a.log": "7|1|2026-02-01 10:00:00|2026-02-01 10:40:00|1\n8|1|2026-02-01 10:00:00|2026-02-01 11:00:00|1\n",
        "b.log": "7|1|2026-02-02 10:00:00|2026-02-02 10:40:30|1\n9|1|2026-02-01 10:00:00|2026-02-01 10:59:59|1\n"
                 "bad line\n",
    })
    out, quarantine = os.path.join(scratch, "out"), os.path.join(scratch, "quarantine")
    heavy_callers_report(spark, src, out, quarantine)
    assert read_text_output(out) == ["7\t80", "8\t60"]
    assert any("bad line" in line for line in read_text_output(quarantine))


def test_top_callers_ties_by_caller_text(spark):
    valid = calls.valid_calls(parsed(spark))
    rows = [tuple(r) for r in calls.top_callers(valid, k=2).collect()]
    assert rows == [(1, "102", 60), (2, "100", 0)]


def timed(spark, *spans):
    """Made-up calls of one number, from and to the given minutes after midnight of a first day."""
    day = dt.datetime(2026, 2, 1)
    rows = [("100", f"{200 + i}", day + dt.timedelta(minutes=a), day + dt.timedelta(minutes=b), 0) for i, (a, b) in enumerate(spans)]
    return spark.createDataFrame(rows, "caller string, callee string, start_ts timestamp_ntz, end_ts timestamp_ntz, long_distance int")


def test_calls_at_the_same_time(spark):
    touching = timed(spark, (10, 20), (20, 30), (40, 40), (60, 50))
    assert calls.cloned_number_suspects(touching.union(touching)).collect() == []
    nested = timed(spark, (10, 60), (20, 30), (30, 40), (60, 70), (80, 90))
    assert [tuple(r) for r in calls.cloned_number_suspects(nested).collect()] == [("100", 5, 3, 2)]


def test_peak_counts_calls_left_open_by_earlier_days(spark):
    day = 24 * 60
    peaks = calls.peak_concurrent_calls(timed(spark, (10, 20), (day - 5, 3 * day + 5), (day - 4, day + 1), (3 * day + 5, 3 * day + 6)))
    first = dt.datetime(2026, 2, 1)
    assert [tuple(r)[1:] for r in peaks.orderBy("day").collect()] == [
        (2, first + dt.timedelta(minutes=day - 4)), (1, first + dt.timedelta(days=3))]
