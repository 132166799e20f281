"""Mix sources to target weights: decide how often each document is repeated.

Each source gets a share of the budget by its weight, up to ``max_epochs`` times its own
size. What capped sources can't use is shared among the others by weight, again and again
until no target is above its cap. This is water filling: one level times the weight, or the
cap where that is lower.

A source that needs 2.4 epochs has every document twice and a seeded 0.4 of its size a third
time. The extra documents are drawn so that the source's total comes near its target even
where few long documents hold most of its words: documents fall into cells by size and by a
seeded hash of their id, and cells are taken from long to short documents while the words
taken so far are compared with the words due. Only counts per cell are compared, at most
4,096 cells for a source, whatever its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.common import stored

BINS = 64
BROADCAST_CELLS = 200_000  # with up to 200,000 cells, their table is a few megabytes


def cyclic_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """``sources`` (one row each, column ``source``) with ``weight`` 1, 2, ... ``cycle``, repeating in code-point order.

    Null comes last. The ranking holds one short row for each source, never documents.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", ((rank - 1) % cycle + 1).cast("double"))


def water_fill(sources: DataFrame, max_epochs: float, budget: float | None = None) -> DataFrame:
    """``sources`` (``source``, ``source_size``, ``weight``) with ``target``; the budget defaults to the sum of all sizes."""
    cap = F.col("source_size") * F.lit(float(max_epochs))
    if budget is None:
        budget = float(sources.agg(F.sum("source_size")).first()[0] or 0)
    level, capped = 0.0, -1
    while True:
        full = cap <= F.col("weight") * F.lit(level)
        n, used, weight = sources.agg(
            F.count_if(full), F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))).first()
        if n == capped or not weight:
            break
        level, capped = max(level, (budget - (used or 0.0)) / weight), n
    target = cap if not weight else F.least(cap, F.col("weight") * F.lit(level))
    return sources.withColumn("target", target)


def _cell(size: Column, key: Column, seed: int) -> list[Column]:
    return [F.length(F.bin(size)).alias("magnitude"), F.pmod(F.xxhash64(F.lit(seed), key), F.lit(BINS)).alias("bin")]


def _take_cells(fraction: Column, seed: int) -> Column:
    """The cells taken once more, from a source's array of cells, by carrying over the words due."""
    def step(state: Column, cell: Column) -> Column:
        due = state["due"] + cell["size"] * fraction
        draw = F.pmod(F.xxhash64(F.lit(seed + 1), cell["magnitude"], cell["bin"]), F.lit(1 << 20)) / F.lit(float(1 << 20))
        take = due > draw * cell["size"]
        return F.struct((due - F.when(take, cell["size"]).otherwise(0)).alias("due"),
                        F.concat(state["taken"], F.array(take)).alias("taken"))

    start = F.struct(F.lit(0.0).alias("due"), F.array().cast("array<boolean>").alias("taken"))
    return F.aggregate("cells", start, step, lambda state: state["taken"])


def mix_sources(docs: DataFrame, sizes: DataFrame, targets: DataFrame, size: Column, seed: int = 0,
                id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """``docs`` with ``copies``, ``source_size`` and ``target``; existing columns of these names are replaced.

    ``sizes`` has ``id``, ``source`` and ``size`` of all documents, ``size`` is the same
    number as an expression over ``docs``, and ``targets`` comes from :func:`water_fill`.
    Documents of size 0 are kept once if their source takes part at all: they add nothing.
    A null source is a source of its own. Rows that share an id are repeated alike.
    """
    sized = sizes.select("source", F.col("size"), *_cell(F.col("size"), F.col("id"), seed))
    cells = sized.groupBy("source", "magnitude", "bin").agg(F.sum("size").alias("size"))
    per_source = cells.groupBy("source").agg(F.sort_array(F.collect_list(F.struct(
        (-F.col("magnitude")).alias("order"), "bin", "magnitude", "size"))).alias("cells"))
    epochs = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    wanted = per_source.withColumnRenamed("source", "s").join(targets, F.col("s").eqNullSafe(F.col("source"))).withColumn("epochs", epochs)
    drawn = wanted.select("source", "source_size", "target", "epochs", "cells",
                          _take_cells(F.col("epochs") - F.floor("epochs"), seed).alias("taken"))
    copies = drawn.select("source", "source_size", "target", "epochs", F.explode(F.arrays_zip("cells", "taken")).alias("c")).select(
        F.col("source").alias("mix_source"), F.col("c.cells.magnitude").alias("mix_magnitude"), F.col("c.cells.bin").alias("mix_bin"),
        "source_size", "target", (F.floor("epochs") + F.col("c.taken").cast("int")).cast("int").alias("copies"))
    copies = stored(copies, "mix-cells")
    if copies.count() <= BROADCAST_CELLS:
        copies = F.broadcast(copies)
    kept = docs.drop("copies", "source_size", "target")
    magnitude, bin_ = _cell(size, F.col(id_col), seed)
    joined = kept.join(copies, F.col(source_col).eqNullSafe(F.col("mix_source")) & (magnitude == F.col("mix_magnitude")) & (bin_ == F.col("mix_bin")))
    return joined.drop("mix_source", "mix_magnitude", "mix_bin")
