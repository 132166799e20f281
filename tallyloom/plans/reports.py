"""Text-to-text report jobs: read raw text files, compute, write a sorted text report.

Each job takes an input path (a file or a folder of files) and an output folder that must
not exist yet.  Invalid input lines fail the job unless the job quarantines them.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tallyloom.operators import calls, graph, listens, matrix, patents, patients, salary, temperature, text, weather
from tallyloom.sources import sinks
from tallyloom.sources import text as src

# Field layouts of the text formats: column -> (0-based position, Spark type).
SALARY_FIELDS = {"employee_id": (0, "long"), "name": (1, "string"), "category": (2, "string"),
                 "salary": (3, "double")}
TEMPERATURE_FIELDS = {"year": (0, "string"), "temp": (1, "int")}
PATENT_FIELDS = {"patent_id": (0, "string"), "subpatent_id": (1, "string")}
WEATHER_FIELDS = {"station_id": (0, "string"), "obs_date": (1, "string"), "tmax": (5, "double"),
                  "tmin": (6, "double")}
LISTEN_FIELDS = {"user_id": (0, "long?"), "track_id": (1, "long"), "shared": (2, "int?"), "radio": (3, "int?"),
                 "skipped": (4, "int?")}
# The log with times, as it is collected.
TIMED_LISTEN_FIELDS = LISTEN_FIELDS | {"listened_at": (5, "timestamp_ntz?"), "received_at": (6, "timestamp_ntz")}
PATIENT_FIELDS = patients.PATIENT_COLUMNS

LISTEN_METRICS = {
    "plays": listens.track_plays,
    "shares": listens.track_shares,
    "radio_plays": listens.track_radio_plays,
    "radio_skips": listens.track_radio_skips,
    "listeners": listens.track_unique_listeners,
}


def word_count_report(spark: SparkSession, source: str, output: str) -> None:
    """``word TAB n`` for every token of the text files."""
    counts = text.word_count(src.read_text_lines(spark, source), "line")
    sinks.write_key_value_text(counts, output, "word", "n")


def word_length_report(spark: SparkSession, source: str, output: str, utf16: bool = False) -> None:
    """``length TAB n``: token occurrences by length."""
    hist = text.word_length_histogram(src.read_text_lines(spark, source), "line", utf16=utf16)
    sinks.write_key_value_text(hist, output, "word_length", "n")


def average_salary_report(spark: SparkSession, source: str, output: str) -> None:
    """``category TAB avg_salary`` from ``id name category salary`` lines."""
    rows = src.read_whitespace_records(spark, source, SALARY_FIELDS)
    sinks.write_key_value_text(salary.average_salary(rows), output, "category", "avg_salary")


def max_temperature_report(spark: SparkSession, source: str, output: str) -> None:
    """``year TAB max_temp`` from ``year temp`` lines."""
    rows = src.read_whitespace_records(spark, source, TEMPERATURE_FIELDS)
    sinks.write_key_value_text(temperature.max_temperature(rows), output, "year", "max_temp")


def subpatent_report(spark: SparkSession, source: str, output: str) -> None:
    """``patent_id TAB n`` from ``patent subpatent`` lines."""
    rows = src.read_whitespace_records(spark, source, {"patent_id": PATENT_FIELDS["patent_id"]})
    sinks.write_key_value_text(patents.subpatent_count(rows), output, "patent_id", "n_subpatents")


def track_metric_report(spark: SparkSession, source: str, output: str, metric: str) -> None:
    """``track_id TAB value`` of one listening metric from ``user|track|shared|radio|skipped`` lines."""
    if metric not in LISTEN_METRICS:
        raise ValueError(f"metric must be one of {sorted(LISTEN_METRICS)}")
    rows = src.read_delimited_records(spark, source, LISTEN_FIELDS, sep="|")
    sinks.write_key_value_text(LISTEN_METRICS[metric](rows), output, "track_id", metric)


def weekly_charts_report(spark: SparkSession, source: str, output: str) -> None:
    """A Parquet table of weekly charts from ``user|track|shared|radio|skipped|listened_at|received_at`` lines."""
    rows = src.read_delimited_records(spark, source, TIMED_LISTEN_FIELDS, sep="|")
    listens.weekly_track_charts(rows).write.mode("errorifexists").parquet(output)


def heavy_callers_report(spark: SparkSession, source: str, output: str, quarantine: str,
                         min_minutes: int = 60) -> None:
    """``caller TAB total_minutes`` for callers reaching ``min_minutes``; bad lines to ``quarantine``."""
    sinks.require_new_folders(spark, output, quarantine)
    parsed = calls.parse_call_lines(src.read_text_lines(spark, source, with_file=True)).persist()
    try:
        sinks.write_delimited_records(calls.quarantined_lines(parsed), quarantine)
        heavy = calls.heavy_long_distance_callers(calls.valid_calls(parsed), min_minutes)
        sinks.write_key_value_text(heavy, output, "caller", "total_minutes")
    finally:
        parsed.unpersist()


def extreme_day_report(spark: SparkSession, source: str, output: str) -> None:
    """``date TAB label`` lines for hot and cold days from daily station lines."""
    rows = src.read_whitespace_records(spark, source, WEATHER_FIELDS)
    sinks.write_value_text(weather.label_extreme_days(rows), output, ["date", "label"])


def matrix_sum_report(spark: SparkSession, source: str, output: str) -> None:
    """``row_idx TAB cells`` of the sum of the matrices, one matrix per input file."""
    sinks.write_key_value_text(matrix.matrix_sum(src.read_matrices(spark, source)), output, "row_idx", "cells")


def component_count_report(spark: SparkSession, source: str, output: str) -> None:
    """The number of connected components of an adjacency-list file, as one line of text."""
    count = graph.component_count(src.read_adjacency_list(spark, source))
    sinks.write_value_text(count, output)


def shift_mask_report(spark: SparkSession, source: str, output: str) -> None:
    """Patient CSV files with the identifying columns shift-masked, as headerless CSV."""
    rows = patients.patient_records_clean(src.read_header_csv(spark, source, PATIENT_FIELDS))
    sinks.write_delimited_records(patients.shift_mask_columns(rows), output)


def aes_encrypt_report(spark: SparkSession, source: str, output: str, key: bytes | str) -> None:
    """Patient CSV files with the identifying columns AES-ECB encrypted, as headerless CSV."""
    rows = patients.patient_records_clean(src.read_header_csv(spark, source, PATIENT_FIELDS))
    sinks.write_delimited_records(patients.aes_encrypt_columns(rows, key), output)


def patient_release_csv(spark: SparkSession, source: str, output: str, counts: str) -> None:
    """Patient CSV files made fit to share, as CSV with a header; how many rows went out and were withheld to ``counts``."""
    sinks.require_new_folders(spark, output, counts)
    rows = patients.patient_records_clean(src.read_header_csv(spark, source, PATIENT_FIELDS))
    sinks.write_delimited_records(patients.patient_release(rows), output, header=True)
    sinks.write_value_text(patients.patient_release_report(rows), counts)


def call_log_split(spark: SparkSession, source: str, output: str) -> None:
    """Typed valid calls and quarantined lines of call-log files, written in one pass."""
    parsed = calls.parse_call_lines(src.read_text_lines(spark, source, with_file=True))
    sinks.write_partitioned_by_status(parsed, output, F.col("reason").isNull())


def patient_validation_split(spark: SparkSession, source: str, output: str) -> None:
    """Clean patient rows to ``status=valid`` and rows with failing fields, listed in
    ``failed``, to ``status=quarantine``, from one pass over the CSV files."""
    rows = patients.field_failures(patients.patient_records_clean(src.read_header_csv(spark, source, PATIENT_FIELDS)))
    sinks.write_partitioned_by_status(rows, output, F.size("failed") == 0)


def weather_clean_split(spark: SparkSession, source: str, clean_output: str, quarantine_output: str) -> None:
    """The clean daily table and the rows of ambiguous station-days, from a Parquet table of daily records."""
    sinks.require_new_folders(spark, clean_output, quarantine_output)
    daily = spark.read.parquet(source)
    weather.weather_daily_clean(daily).write.mode("errorifexists").parquet(clean_output)
    weather.ambiguous_station_days(daily).write.mode("errorifexists").parquet(quarantine_output)
