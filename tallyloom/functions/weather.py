"""Predicates on daily temperature readings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker written by the stations for a reading they did not take.
MISSING_MARKER = -9999.0
HOT_DAY = 40.0
COLD_DAY = 10.0


def is_reading(value: Column) -> Column:
    """True for a usable number: not null and not NaN (NaN compares above every number)."""
    return value.isNotNull() & ~F.isnan(value)


def is_present(value: Column) -> Column:
    """True when the reading is usable and is not the missing-value marker."""
    return is_reading(value) & (value != F.lit(MISSING_MARKER))


def present_or_null(value: Column) -> Column:
    """The reading, or null when it is missing (null, NaN or the marker)."""
    return F.when(is_present(value), value)
