"""Loading the input tables, one Parquet file (or folder) per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread_if_set(df: DataFrame) -> DataFrame:
    """Deal the rows round-robin over as many tasks as ``spark.tallyloom.spreadInput`` says.

    Off unless that setting is a number. It shuffles the whole raw input, which only pays for
    CPU-heavy row work on small inputs stored in fewer splits than there are cores.
    """
    tasks = df.sparkSession.conf.get("spark.tallyloom.spreadInput", None)
    return df.repartition(int(tasks)) if tasks else df


def write_table(df: DataFrame, path: str, *keys: str) -> DataFrame:
    """Write ``df`` to the new folder ``path`` as Parquet sorted by ``keys``, and read it back.

    Every file holds one range of the keys, so a filter on them skips all other files.
    """
    df.repartitionByRange(*keys).sortWithinPartitions(*keys).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
