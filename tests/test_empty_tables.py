"""Queries whose steps depend on totals, windows or written tables give no rows for empty tables."""

from __future__ import annotations

import pytest

from tallyloom.catalog import QUERIES
from tallyloom.tables import read_table

READS = {
    "listens": ["weekly_track_charts", "listening_sessions", "listener_retention", "track_affinity"],
    "call_log": ["peak_concurrent_calls", "cloned_number_suspects", "call_graph_pagerank", "call_graph_clustering"],
    "corpus_lines": ["file_keywords", "inverted_index", "word_collocations", "misspelled_words", "heavy_hitter_words"],
    "salary_records": ["salary_outliers"],
    "temp_readings": ["yearly_temperature_anomaly"],
    "weather_daily": ["station_daily_series"],
    "matrix_rows": ["matrix_times_transpose"],
    "patient_records": ["patient_release", "patient_identity_groups"],
}


@pytest.mark.parametrize("table", READS)
def test_empty_table_gives_no_rows(spark, data_dir, scratch, table):
    read_table(spark, f"{data_dir}/sf0.001", table).limit(0).write.parquet(f"{scratch}/{table}.parquet")
    for name in READS[table]:
        assert QUERIES[name][0](spark, scratch).collect() == [], name
