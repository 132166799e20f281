"""Sub-patent counts per patent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.text import strip_whitespace
from tallyloom.operators.ranking import top_k


def _keyed(df: DataFrame, patent: str) -> DataFrame:
    return df.withColumn("patent_id", strip_whitespace(patent)).where(F.col("patent_id") != "")


def subpatent_count(df: DataFrame, patent: str = "patent_id") -> DataFrame:
    """``(patent_id, n_subpatents)``: lines per trimmed, non-empty patent id; repeats count."""
    return _keyed(df, patent).groupBy("patent_id").agg(F.count(F.lit(1)).alias("n_subpatents"))


def distinct_subpatents(df: DataFrame, patent: str = "patent_id",
                        subpatent: str = "subpatent_id") -> DataFrame:
    """``(patent_id, n_distinct)``: distinct non-null sub-patent texts per patent."""
    return _keyed(df, patent).groupBy("patent_id").agg(F.count_distinct(subpatent).alias("n_distinct"))


def top_patents(df: DataFrame, k: int = 10, patent: str = "patent_id") -> DataFrame:
    """``(rank, patent_id, n_subpatents)`` for the ``k`` patents with the most lines."""
    return top_k(subpatent_count(df, patent), k,
                 [F.col("n_subpatents").desc(), F.col("patent_id").asc()])


def subpatent_count_histogram(df: DataFrame, patent: str = "patent_id") -> DataFrame:
    """``(n_subpatents, patents)``: how many patents have each line count."""
    return (subpatent_count(df, patent).groupBy("n_subpatents")
            .agg(F.count(F.lit(1)).alias("patents")))
