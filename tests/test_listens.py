"""Listening metrics, from the pipe-separated log and from tables."""

from __future__ import annotations

import datetime as dt
import os

from tallyloom.operators import listens
from tallyloom.operators.merge import merge_track_metrics, read_track_metrics
from tallyloom.plans.reports import track_metric_report
from tests.helpers import read_text_output, write_files

SCHEMA = ("user_id long, track_id long, shared int, radio int, skipped int, "
          "listened_at timestamp_ntz, received_at timestamp_ntz")
T0 = dt.datetime(2026, 3, 1, 10, 0, 0)


def log(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_radio_skips_filter_before_grouping(spark):
    df = log(spark, [(1, 7, 0, 0, 1, T0, T0), (1, 8, 0, 1, 0, T0, T0), (2, 8, 1, 1, 1, T0, T0)])
    assert dict(listens.track_radio_skips(df).collect()) == {8: 1}
    assert dict(listens.track_radio_plays(df).collect()) == {7: 0, 8: 2}
    assert dict(listens.track_shares(df).collect()) == {7: 0, 8: 1}


def test_repeat_listener_counts_once(spark):
    df = log(spark, [(1, 9, 0, 0, 0, T0, T0)] * 3 + [(None, 9, None, None, None, None, T0)])
    assert dict(listens.track_plays(df).collect()) == {9: 4}
    assert dict(listens.track_unique_listeners(df).collect()) == {9: 1}


def test_summary_equals_single_metrics(spark):
    rows = [(u % 3, 100 + u % 4, u % 2, (u // 2) % 2, (u // 3) % 2, T0, T0) for u in range(40)]
    rows.append((None, 200, None, None, 1, None, T0))
    df = log(spark, rows)
    summary = {r.track_id: r for r in listens.track_listening_summary(df).collect()}
    for fn, col in [(listens.track_plays, "plays"), (listens.track_shares, "shares"),
                    (listens.track_radio_plays, "radio_plays"), (listens.track_unique_listeners, "listeners")]:
        assert {k: getattr(v, col) for k, v in summary.items()} == dict(fn(df).collect())
    skips = dict(listens.track_radio_skips(df).collect())
    assert {k: v.radio_skips for k, v in summary.items() if v.radio_skips is not None} == skips
    assert summary[200].radio_skips is None


def test_track_metric_report_from_pipe_log(spark, scratch):
    src = write_files(os.path.join(scratch, "in"), {"log.txt": "1|10|0|1|0\n2|2|1|1|1\n\n1|10|1|0|0"})
    out = os.path.join(scratch, "out")
    track_metric_report(spark, src, out, "plays")
    assert read_text_output(out) == ["2\t1", "10\t2"]


def test_merge_is_idempotent_and_order_free(spark, scratch):
    day1, day2 = dt.datetime(2026, 3, 1, 12), dt.datetime(2026, 3, 2, 12)
    df = log(spark, [(1, 5, 1, 1, 1, day1, day1), (2, 5, 0, 1, 0, day1, day2), (3, 6, 0, 0, 1, day2, day2)])
    table = os.path.join(scratch, "metrics")
    merge_track_metrics(df, table, [day2.date()])
    merge_track_metrics(df, table, [day1.date()])
    merge_track_metrics(df, table, [day2.date()])
    got = sorted(tuple(r) for r in read_track_metrics(spark, table).collect())
    assert got == [(5, 2, 1, 2, 1), (6, 1, 0, 0, 0)]
    merge_track_metrics(df.where("track_id < 0"), table, [day2.date()])  # the day turns out to be empty
    assert [tuple(r) for r in read_track_metrics(spark, table).collect()] == [(5, 1, 1, 1, 1)]


def test_daily_and_user_summaries(spark):
    later = T0 + dt.timedelta(days=1)
    df = log(spark, [(1, 5, 1, 0, 0, T0, T0), (1, 6, None, 0, 0, later, later), (None, 5, 0, 0, 0, T0, T0),
                     (2, 5, 0, 0, 0, None, T0)])
    users = {r.user_id: tuple(r)[1:] for r in listens.user_listening_summary(df).collect()}
    assert users[1] == (2, 2, 1, T0, later)
    assert users[2] == (1, 1, 0, None, None)
    days = sorted(tuple(r) for r in listens.daily_listening(df).collect())
    assert days == [(T0.date(), 2, 1, 1), (later.date(), 1, 1, 1)]


def test_estimate_is_zero_without_known_users(spark):
    df = log(spark, [(None, 4, 0, 0, 0, T0, T0), (None, 4, 0, 0, 0, T0, T0), (1, 5, 0, 0, 0, T0, T0)])
    assert dict(listens.approx_track_listeners(df).collect()) == {4: 0.0, 5: 1.0}


def test_sessions_end_after_a_pause_longer_than_the_gap(spark):
    def at(minutes, seconds=0):
        return T0 + dt.timedelta(minutes=minutes, seconds=seconds)

    late = at(13 * 60 + 50)  # ten minutes before midnight
    times = [at(0), at(30), at(60), at(90, 1), late, late + dt.timedelta(minutes=20), None]
    rows = [(1, 7 + i % 2, 0, 0, 1, t, T0) for i, t in enumerate(times)]
    found = listens.listening_sessions(log(spark, rows + rows[:2] + [(None, 7, 0, 0, 1, T0, T0)])).orderBy("session_start")
    assert [tuple(r) for r in found.collect()] == [
        (1, at(0), at(60), 3, 2, 3), (1, at(90, 1), at(90, 1), 1, 1, 1), (1, late, late + dt.timedelta(minutes=20), 2, 2, 2)]


def test_charts_follow_tracks_over_the_weeks(spark):
    monday = dt.datetime(2026, 3, 2)
    plays = {0: [5, 5, 6], 1: [6], 3: [5, 6, 6]}  # weeks after the first, and the tracks played in each
    rows = [(i, t, 0, 0, 0, monday + dt.timedelta(weeks=w, minutes=i), T0) for w, ts in plays.items() for i, t in enumerate(ts)]
    chart = listens.weekly_track_charts(log(spark, rows + rows[:1]), k=1).orderBy("week_start").collect()
    assert [tuple(r)[1:] for r in chart] == [(1, 5, 2, 2, None, 1, 1), (1, 6, 1, 1, None, 1, 1), (1, 6, 2, 2, None, 1, 2)]
    back = {(r.weeks_later): (r.listeners, r.retention) for r in listens.listener_retention(log(spark, rows)).collect()}
    assert back == {0: (3, 1.0), 1: (1, 1 / 3), 3: (3, 1.0)}


def test_affinity_counts_a_pair_that_just_reaches_the_share(spark):
    heard = [(u, t) for u in range(3) for t in (1, 2)] + [(u, 3) for u in range(2)] + [(9, 4), (9, 4), (None, 4)]
    pairs = listens.track_affinity(log(spark, [(u, t, 0, 0, 0, T0, T0) for u, t in heard]), min_support=0.75).collect()
    assert sorted(tuple(r) for r in pairs) == [(1, 2, 3, 1.0, 4 / 3), (2, 1, 3, 1.0, 4 / 3)]
