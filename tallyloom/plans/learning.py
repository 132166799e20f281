"""Learning queries over the listening log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators.skips import skip_prediction as score_skips
from tallyloom.tables import read_table


def skip_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Every listen scored with its predicted probability of being skipped."""
    return score_skips(read_table(spark, folder, "listens"))
