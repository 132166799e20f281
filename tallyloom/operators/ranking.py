"""Top-k reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows of ``df`` by ``order`` with a 1-based ``rank`` column first.

    ``order`` must be a total order (end it with the key) so that ranks are unique.
    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a merge of at most
    ``k`` rows per partition, so the input is never fully sorted or gathered in one task;
    the rank is then numbered over those ``k`` rows only.
    """
    if k < 0:
        raise ValueError("k must be non-negative")
    limited = df.orderBy(*order).limit(k)
    ranked = limited.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *[c for c in df.columns])
