"""Physical plans: built-in expressions only, no needless shuffles, pushdown to the scan."""

from __future__ import annotations

import pytest

from tallyloom.catalog import QUERIES

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
RUNS_JOBS = {"track_metrics_merge", "skip_prediction", "heavy_hitter_words", "component_count",
             "component_members", "component_sizes", "call_graph_components", "call_graph_clustering", "call_graph_pagerank",
             "patient_identity_groups", "track_affinity", "listening_sessions", "file_keywords", "word_collocations", "misspelled_words",
             "weekly_track_charts", "inverted_index", "station_daily_series"} | {n for n in QUERIES if n.endswith("_stream")}
NO_SHUFFLE = ["corpus_tokens", "extreme_day_labels", "parse_call_log", "long_distance_call_minutes",
              "negative_duration_calls", "patient_records_clean", "shift_mask_patients", "shift_unmask_patients",
              "aes_encrypt_patients", "aes_decrypt_patients", "patient_field_validation", "salary_quarantine"]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(set(QUERIES) - RUNS_JOBS))
def test_no_python_evaluation(spark, data_dir, name):
    text = plan(QUERIES[name][0](spark, f"{data_dir}/sf0.001"))
    assert not any(node in text for node in PYTHON_NODES)


@pytest.mark.parametrize("name", NO_SHUFFLE)
def test_projections_do_not_shuffle_by_key(spark, data_dir, name):
    # A round-robin spread of a few-split input over all cores is allowed; no keyed shuffle is.
    text = plan(QUERIES[name][0](spark, f"{data_dir}/sf0.001"))
    assert "hashpartitioning" not in text and "rangepartitioning" not in text


def test_radio_filter_and_columns_reach_the_scan(spark, data_dir):
    text = plan(QUERIES["track_radio_skips"][0](spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(radio), EqualTo(radio,1)]" in text
    assert "ReadSchema: struct<track_id:bigint,radio:int,skipped:int>" in text


def test_aggregates_combine_before_the_shuffle(spark, data_dir):
    text = plan(QUERIES["word_count"][0](spark, f"{data_dir}/sf0.001"))
    assert text.count("HashAggregate") == 2 and text.count("Exchange hashpartitioning") == 1


def test_station_jobs_collapse_days_before_grouping_by_station(spark, data_dir):
    for name in ("extreme_day_counts", "longest_hot_streak"):
        text = plan(QUERIES[name][0](spark, f"{data_dir}/sf0.001"))
        assert text.count("Exchange hashpartitioning") == 2, name
        assert "Exchange hashpartitioning(station_id#" in text and "obs_date" in text.split("Exchange")[-1], name


def test_row_operators_have_no_exchange(spark):
    from pyspark.sql import functions as F

    from tallyloom.operators import calls, patients, text, weather
    lines = spark.range(100).select(F.concat_ws(" ", F.lit("a b"), F.col("id").cast("string")).alias("line"))
    daily = spark.range(100).select(F.lit("s").alias("station_id"), F.col("id").cast("string").alias("obs_date"),
                                    (F.col("id") / 2).alias("tmax"), (F.col("id") / 3).alias("tmin"))
    call_lines = spark.range(100).select(F.lit("f").alias("file_name"),
                                         F.lit("1|2|2026-02-01 10:00:00|2026-02-01 10:05:00|1").alias("line"))
    people = spark.range(100).select(F.col("id").cast("string").alias("name"))
    plans = [
        text.tokenize(lines, "line"),
        weather.label_extreme_days(daily),
        calls.long_distance_call_minutes(calls.valid_calls(calls.parse_call_lines(call_lines))),
        patients.shift_mask_columns(people, cols=["name"]),
        patients.aes_encrypt_columns(people, "0123456789abcdef", cols=["name"]),
    ]
    for df in plans:
        assert "Exchange" not in plan(df)
