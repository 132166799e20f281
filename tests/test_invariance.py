"""Results do not depend on how the input is partitioned."""

from __future__ import annotations

import pytest

from tallyloom.operators import calls, listens, matrix, salary, text, weather
from tallyloom.tables import read_table
from tests.compare import normalised

CASES = [
    ("corpus_lines", lambda df: text.word_count(df, "line")),
    ("salary_records", salary.average_salary),
    ("listens", listens.track_listening_summary),
    ("call_log", lambda df: calls.heavy_long_distance_callers(calls.valid_calls(calls.parse_call_lines(df)))),
    ("matrix_rows", matrix.matrix_sum),
    ("weather_daily", weather.longest_hot_streak),
]


@pytest.mark.parametrize("table,op", CASES, ids=[c[0] for c in CASES])
def test_same_answer_for_any_partitioning(spark, data_dir, table, op):
    df = read_table(spark, f"{data_dir}/odd", table)
    base = normalised(map(tuple, op(df).collect()))
    for parts in (1, 7):
        assert normalised(map(tuple, op(df.repartition(parts)).collect())) == base


@pytest.mark.parametrize("name", ["long_distance_call_minutes", "hourly_call_volume", "daily_listening",
                                  "hourly_track_plays_stream", "longest_hot_streak", "weekly_track_charts",
                                  "listening_sessions", "listener_retention", "peak_concurrent_calls", "station_daily_series"])
def test_time_queries_ignore_session_zone_and_ansi(spark, data_dir, name):
    # The listening month crosses a daylight-saving change in this zone.
    from tallyloom.catalog import QUERIES
    from tests.compare import assert_same_rows
    old = {k: spark.conf.get(k) for k in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled")}
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        fn, sql = QUERIES[name]
        folder = f"{data_dir}/sf0.01"
        assert_same_rows(fn(spark, folder), folder, sql)
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
