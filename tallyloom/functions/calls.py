"""Parsing of raw call-detail lines: ``caller|callee|start|end|long_distance``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions.time import parse_wall_clock

RAW_FIELDS = ("caller", "callee", "start_txt", "end_txt", "flag_txt")
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def strip_one_cr(line: Column) -> Column:
    """Drop a single trailing carriage return left by files written with CRLF endings."""
    return F.regexp_replace(line, r"\r\z", "")


def is_blank(line: Column) -> Column:
    """True for an empty line or one made only of white space."""
    return line.rlike(r"^\s*\z")


def call_fields(line: Column) -> Column:
    """The ``|``-separated fields of a line, one trailing CR removed; empty fields kept."""
    return F.split(strip_one_cr(line), r"\|", -1)


def parse_flag(text: Column) -> Column:
    """The flag as an integer, or null unless the text is an integer."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def parse_time(text: Column) -> Column:
    """A call time written exactly as ``yyyy-MM-dd HH:mm:ss``, or null."""
    return parse_wall_clock(text)


def call_reason(n_fields: Column, caller: Column, callee: Column, start_ts: Column, end_ts: Column,
                flag: Column) -> Column:
    """Why a line is invalid, or null for a valid one; the first reason that applies.

    Reasons in order: ``field_count`` (not five fields), ``empty_caller``,
    ``empty_callee``, ``bad_start``, ``bad_end``, ``bad_flag``.
    """
    return (F.when(n_fields != 5, "field_count")
            .when(caller == "", "empty_caller")
            .when(callee == "", "empty_callee")
            .when(start_ts.isNull(), "bad_start")
            .when(end_ts.isNull(), "bad_end")
            .when(flag.isNull(), "bad_flag"))
