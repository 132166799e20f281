"""Writers for the plain-text report formats.

Every writer refuses an existing output folder, so a report is never mixed with, or
silently replaces, an earlier one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType


def _text(df: DataFrame, col: str) -> Column:
    """Column as report text: arrays space-joined, null as the empty string."""
    if isinstance(df.schema[col].dataType, ArrayType):
        value = F.array_join(F.transform(col, lambda v: v.cast("string")), " ")
    else:
        value = F.col(col).cast("string")
    return F.coalesce(value, F.lit(""))


def write_key_value_text(df: DataFrame, path: str, key: str, value: str, single_file: bool = False) -> None:
    """Write ``key<TAB>value`` lines in key order (by the key's own type, so 2 before 10).

    The global sort is a range-partitioned shuffle, so the part files are in key order and
    each is sorted; ``single_file`` gathers them into one file, for small reports only.
    """
    lines = df.orderBy(F.col(key).asc_nulls_first()).select(
        F.concat_ws("\t", _text(df, key), _text(df, value)).alias("value"))
    if single_file:
        lines = lines.coalesce(1)
    lines.write.mode("errorifexists").text(path)


def write_delimited_records(df: DataFrame, path: str, sep: str = ",", header: bool = False) -> None:
    """Write whole records as ``sep``-joined lines, with no key and no tag.

    Values are written as they are: no trimming; fields containing the separator or a
    quote are quoted, quotes in them are doubled, and null is written as an empty field.
    """
    (df.write.mode("errorifexists").option("sep", sep).option("header", header).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def write_value_text(df: DataFrame, path: str, columns: Sequence[str] | None = None) -> None:
    """Write each row's ``columns`` (all by default), tab-joined, as one line of text."""
    cols = list(columns or df.columns)
    df.select(F.concat_ws("\t", *[_text(df, c) for c in cols]).alias("value")).write.mode("errorifexists").text(path)


def require_new_folders(spark: SparkSession, *paths: str) -> None:
    """Fail if any of the output folders exists, before a job with several outputs writes the first."""
    for path in paths:
        place = spark._jvm.org.apache.hadoop.fs.Path(path)
        if place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place):
            raise FileExistsError(f"output folder exists: {path}")


def write_partitioned_by_status(df: DataFrame, path: str, is_valid: Column) -> None:
    """Write valid and invalid rows of one pass to ``status=valid`` / ``status=quarantine``."""
    (df.withColumn("status", F.when(is_valid, "valid").otherwise("quarantine"))
     .write.mode("errorifexists").partitionBy("status").parquet(path))
