"""Building blocks shared by the streaming jobs.

Counting jobs use ``foreachBatch``: each micro-batch is reduced to partial aggregates and
written to its own ``batch_id=N`` partition with overwrite.  Spark replays an unfinished
batch with the same id and the same input after a restart, so the rewrite replaces rather
than adds, and the committed offsets in the checkpoint make sure every input row lands in
exactly one batch.  Readers sum the partials, so the result does not depend on where the
batch boundaries fell.  No state store is needed, and each batch's output is as small as
its number of distinct keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery


def table_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Stream the Parquet table at ``path`` (a single file or a folder of part files).

    A batch takes at most ``max_files_per_trigger`` files, so a long backlog is worked off in steps.
    """
    batch = spark.read.parquet(path)
    reader = spark.readStream.schema(batch.schema).option("maxFilesPerTrigger", max_files_per_trigger)
    name = path.rstrip("/").rsplit("/", 1)[-1]
    files = batch.inputFiles()
    if len(files) == 1 and files[0].rstrip("/").rsplit("/", 1)[-1] == name:
        # A single file: the file source takes folders only, so read its folder filtered to it.
        parent = path.rstrip("/").rsplit("/", 1)[0] or "/"
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def write_batch_partition(df: DataFrame, table: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows as partition ``batch_id`` of ``table``, replacing a replay."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{table.rstrip('/')}/batch_id={batch_id}")


def run_available(stream: DataFrame, checkpoint: str,
                  handle: Callable[[DataFrame, int], None] | None = None,
                  sink_path: str | None = None, output_mode: str = "append") -> StreamingQuery:
    """Process everything available now, then stop.

    Either ``handle`` (a ``foreachBatch`` function) or ``sink_path`` (an exactly-once
    Parquet file sink) receives the rows.  Progress is recorded in ``checkpoint``; running
    again with the same checkpoint resumes after the last committed batch.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if handle is not None:
        writer = writer.foreachBatch(handle)
    else:
        writer = writer.format("parquet").option("path", sink_path)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def _sums(values: Sequence[str]) -> list[Column]:
    return [F.sum(v).cast("long").alias(v) for v in values]


def latest_snapshot(spark: SparkSession, snapshots: str | None) -> tuple[DataFrame | None, int]:
    """The newest snapshot below ``snapshots`` and the last batch it covers (-1 when none)."""
    if not snapshots:
        return None, -1
    try:
        stored = spark.read.parquet(snapshots)
    except AnalysisException:
        return None, -1
    upto = stored.agg(F.max("upto")).first()[0]
    if upto is None:
        return None, -1
    return stored.where(F.col("upto") == upto).drop("upto"), int(upto)


def sum_partials(spark: SparkSession, table: str, keys: Sequence[str | Column], values: Sequence[str],
                 snapshots: str | None = None) -> DataFrame:
    """Sum the per-batch partial ``values`` of ``table`` by ``keys``.

    With ``snapshots`` (a folder written by :func:`compact_partials`), the newest snapshot
    is combined with the partials of later batches only; partition pruning on ``batch_id``
    keeps the older partials unread.
    """
    snapshot, upto = latest_snapshot(spark, snapshots)
    partials = spark.read.parquet(table)
    if snapshot is None:
        return partials.groupBy(*keys).agg(*_sums(values))
    newer = partials.where(F.col("batch_id") > upto).drop("batch_id")
    return snapshot.unionByName(newer).groupBy(*keys).agg(*_sums(values))


def compact_partials(spark: SparkSession, table: str, snapshots: str, keys: Sequence[str],
                     values: Sequence[str]) -> int:
    """Fold the partials into a new snapshot ``upto=N`` (N, the newest batch now present); return N.

    The snapshot is the previous snapshot plus exactly the batches after it up to N, so
    batches that commit while this runs are left for the next snapshot.  Nothing is
    deleted: older snapshots and partials stay until their owner removes them, and
    writing snapshot N again after a failure replaces it.
    """
    partials = spark.read.parquet(table)
    upto = partials.agg(F.max("batch_id")).first()[0]
    previous, previous_upto = latest_snapshot(spark, snapshots)
    if upto is None or upto <= previous_upto:
        return previous_upto
    added = partials.where((F.col("batch_id") > previous_upto) & (F.col("batch_id") <= upto)).drop("batch_id")
    combined = added if previous is None else previous.unionByName(added)
    (combined.groupBy(*keys).agg(*_sums(values))
     .write.mode("overwrite").parquet(f"{snapshots.rstrip('/')}/upto={int(upto)}"))
    return int(upto)
