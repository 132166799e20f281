"""Laws that relate queries to each other, checked on the table set with odd rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tallyloom.catalog import QUERIES
from tallyloom.plans.reports import average_salary_report
from tests.helpers import read_text_output, write_files


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/odd"


def run(spark, folder, name):
    return QUERIES[name][0](spark, folder)


def test_listening_laws(spark, folder):
    rows = spark.read.parquet(f"{folder}/listens.parquet").count()
    plays = dict(run(spark, folder, "track_plays").collect())
    listeners = dict(run(spark, folder, "track_unique_listeners").collect())
    assert sum(plays.values()) == rows
    assert all(listeners[t] <= plays[t] for t in plays)
    skips = {r.track_id: r for r in run(spark, folder, "track_skip_rate").collect()}
    radio = dict(run(spark, folder, "track_radio_plays").collect())
    assert all(r.radio_listens == radio[t] and 0 <= r.skip_rate <= 1 for t, r in skips.items())


def test_patent_laws(spark, folder):
    counts = dict(run(spark, folder, "subpatent_count").collect())
    distinct = dict(run(spark, folder, "distinct_subpatents").collect())
    keyed = (spark.read.parquet(f"{folder}/patent_records.parquet")
             .where(F.regexp_replace("patent_id", r"^\s+|\s+\z", "") != "").count())
    assert sum(counts.values()) == keyed
    assert all(distinct[p] <= counts[p] for p in counts)
    histogram = run(spark, folder, "subpatent_count_histogram").agg(F.sum("patents")).first()[0]
    assert histogram == len(counts)


def test_graph_laws(spark, folder):
    members = run(spark, folder, "component_members")
    sizes = run(spark, folder, "component_sizes")
    n = run(spark, folder, "component_count").first().n_components
    assert sizes.count() == n == members.select("component").distinct().count()
    assert sizes.agg(F.sum("size")).first()[0] == members.count()
    degrees = dict(run(spark, folder, "vertex_degrees").collect())
    assert set(degrees) == {r.vertex for r in members.collect()}
    isolated = {r.vertex for r in run(spark, folder, "isolated_vertices").collect()}
    assert isolated == {v for v, d in degrees.items() if d == 0}


def test_text_laws(spark, folder):
    vocab = run(spark, folder, "vocabulary_size").first()
    counts = run(spark, folder, "word_count")
    assert counts.count() == vocab.n_words
    assert counts.agg(F.sum("n")).first()[0] == vocab.n_tokens
    assert run(spark, folder, "word_length_histogram").agg(F.sum("n")).first()[0] == vocab.n_tokens
    assert run(spark, folder, "corpus_tokens").count() == vocab.n_tokens


def test_call_laws(spark, folder):
    summary = {r.caller: r for r in run(spark, folder, "caller_call_summary").collect()}
    parsed = run(spark, folder, "parse_call_log").count()
    quarantined = run(spark, folder, "call_log_quarantine").count()
    blank = spark.read.parquet(f"{folder}/call_log.parquet").where(F.col("line").rlike(r"^\s*\z")).count()
    assert parsed + quarantined + blank == spark.read.parquet(f"{folder}/call_log.parquet").count()
    assert sum(r.calls for r in summary.values()) == parsed
    heavy = dict(run(spark, folder, "heavy_long_distance_callers").collect())
    assert heavy == {c: r.long_distance_minutes for c, r in summary.items()
                     if r.long_distance_calls and r.long_distance_minutes >= 60}


def test_text_report_is_split_invariant(spark, scratch):
    lines = [f"{i} e{i % 13} {'contract' if i % 3 else 'permanent'} {i * 7 % 1000}\n" for i in range(2000)]
    src = write_files(os.path.join(scratch, "in"), {"a.txt": "".join(lines), "b.txt": "".join(lines[:600])})
    average_salary_report(spark, src, os.path.join(scratch, "whole"))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        average_salary_report(spark, src, os.path.join(scratch, "split"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert read_text_output(os.path.join(scratch, "whole")) == read_text_output(os.path.join(scratch, "split"))
