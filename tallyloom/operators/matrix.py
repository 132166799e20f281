"""Dense integer matrices stored one row per record: ``(matrix_id, row_idx, cells)``.

Sums are built from cell rows: ``posexplode`` then a grouped sum per ``(row, column)``.
However many matrices there are, a partition sends at most one partial sum per cell
position to the shuffle, and the final arrays are assembled from those few rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.session import shared_dir


def _cell_sums(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    cells = rows.select(*keys, "row_idx", F.posexplode_outer("cells").alias("col_idx", "cell"))
    sums = cells.groupBy(*keys, "row_idx", "col_idx").agg(F.sum(F.col("cell").cast("long")).alias("total"))
    # Positions of a row are 0..width-1 of its longest member, so the sorted list has no gaps.
    packed = sums.groupBy(*keys, "row_idx").agg(
        F.sort_array(F.collect_list(F.struct("col_idx", "total"))).alias("pairs"))
    # A row without cells has one pair without a position, which keeps the row in the sum.
    full = F.filter("pairs", lambda p: p["col_idx"].isNotNull())
    return packed.select(*keys, "row_idx", F.transform(full, lambda p: p["total"]).alias("cells"))


def matrix_sum(rows: DataFrame) -> DataFrame:
    """``(row_idx, cells)``: all matrices added element by element.

    Matrices are aligned at the top-left corner and missing cells count as 0, so rows
    ``[1, 2]`` and ``[1, 2, 3]`` at one index give ``[2, 4, 3]``.  Sums are 64-bit.
    """
    return _cell_sums(rows, [])


def matrix_shapes(rows: DataFrame) -> DataFrame:
    """Per matrix: row count, shortest and longest row, and whether the rows are ragged."""
    width = F.size("cells")
    return (rows.groupBy("matrix_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(width).cast("int").alias("min_width"),
        F.max(width).cast("int").alias("max_width"))
        .withColumn("ragged", F.col("min_width") != F.col("max_width")))


def matrix_sum_by_shape(rows: DataFrame) -> DataFrame:
    """``(shape, row_idx, cells)``: matrices added separately for each ``'ROWSxCOLS'`` shape.

    Shapes come from a partial aggregate per matrix (one small row each) joined back to
    the matrix rows.  They are checkpointed first: adaptive execution only splits skewed
    partitions of a join whose sides come straight from a shuffle, so this spreads even one
    very large matrix over many tasks.
    """
    shared_dir(rows.sparkSession)
    shapes = matrix_shapes(rows).select(
        "matrix_id", F.concat_ws("x", F.col("n_rows").cast("string"), F.col("max_width").cast("string")).alias("shape")).checkpoint()
    return _cell_sums(rows.join(shapes, "matrix_id"), ["shape"])


def _dot(left: str, right: str, kind: str) -> Column:
    """Sum of the products of two array columns as ``kind``, the longer one's surplus left out."""
    products = F.zip_with(left, right, lambda a, b: F.coalesce(a.cast(kind) * b.cast(kind), F.lit(0)).cast(kind))
    return F.aggregate(products, F.lit(0).cast(kind), lambda total, x: (total + x).cast(kind))


def matrix_times_transpose(rows: DataFrame) -> DataFrame:
    """``(matrix_id, row_idx, cells)``: each matrix times its transpose, the dot products of its rows.

    Missing and null cells count as 0. Sums are exact integers of up to 38 digits; a larger one is
    an error. They are 64-bit sums where the largest cells prove that these suffice, and decimal sums
    elsewhere. Rows meet by matrix, which is as many pairs as the result has cells. Both sides
    come straight from a shuffle, so adaptive execution can split a very large matrix.
    """
    size = F.array_max(F.transform("cells", lambda x: F.abs(x.cast("double"))))
    exact = rows.select("matrix_id", "row_idx", F.col("cells").alias("row"), F.coalesce(size, F.lit(0.0)).alias("size"))
    other = exact.select("matrix_id", F.col("row_idx").alias("other_idx"), F.col("row").alias("other"), F.col("size").alias("other_size"))
    is_short = F.col("size") * F.col("other_size") * F.size("row") < 2.0**62
    too_large = F.raise_error(F.lit("a dot product has more than 38 digits")).cast("decimal(38,0)")
    exactly = F.coalesce(_dot("row", "other", "decimal(38,0)"), too_large)
    cell = F.when(is_short, _dot("row", "other", "long").cast("decimal(38,0)")).otherwise(exactly)
    pairs = exact.join(other, "matrix_id").select("matrix_id", "row_idx", "other_idx", cell.alias("cell"))
    packed = pairs.groupBy("matrix_id", "row_idx").agg(F.sort_array(F.collect_list(F.struct("other_idx", "cell"))).alias("pairs"))
    return packed.select("matrix_id", "row_idx", F.col("pairs.cell").alias("cells"))
