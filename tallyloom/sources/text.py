"""Readers for the plain-text formats the data arrives in.

All readers take an explicit layout and never infer types.  Record readers skip blank
lines and ignore leading white space.  A type that ends in ``?``, such as ``"long?"``, allows
a missing or empty field, which becomes null.  ``on_error='fail'`` makes any other missing
field or a bad value fail the job, whichever columns the job then uses; ``on_error='drop'``
drops such lines instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyloom.functions.text import is_header_row
from tallyloom.functions.time import parse_wall_clock
from tallyloom.session import shared_dir

FieldSpec = Mapping[str, tuple[int, str]]
# Largest per-split offset table that line numbering broadcasts (about 100 bytes a row).
MAX_BROADCAST_SPLITS = 200_000
NON_SPACE = r"\S+"


def read_text_lines(spark: SparkSession, path: str | Sequence[str], with_file: bool = False) -> DataFrame:
    """Lines of a file, or of every file in a folder, as ``(line)``; ``file_name`` on request."""
    df = spark.read.text(path)
    if with_file:
        return df.select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))
    return df.select(F.col("value").alias("line"))


def _check_mode(on_error: str) -> None:
    if on_error not in ("fail", "drop"):
        raise ValueError("on_error must be 'fail' or 'drop'")


def _convert(raw: Column, typ: str) -> Column:
    """``raw`` as ``typ``, or null when it does not convert; times must be exact wall-clock text."""
    if typ in ("timestamp_ntz", "timestamp"):
        return parse_wall_clock(raw)
    if typ == "string":
        return raw
    return raw.try_cast(typ)


def _records(lines: DataFrame, parts: Column, fields: FieldSpec, on_error: str, keep: Sequence[str]) -> DataFrame:
    """Typed ``fields`` picked from the array ``parts``.

    ``fail`` raises on a missing field or a value that does not convert, whatever the
    session's ANSI setting; ``drop`` removes such lines.  Either check is a filter over all
    declared fields, so it also covers those that a query does not select.
    """
    _check_mode(on_error)
    columns, ok = [], F.lit(True)
    for name, (position, typ) in fields.items():
        raw, kind = F.get(parts, position), typ.removesuffix("?")
        if typ != kind:
            raw = F.nullif(raw, F.lit(""))
        value = _convert(raw, kind)
        good = value.isNotNull() | raw.isNull() if typ != kind else value.isNotNull()
        if on_error == "fail":
            found = F.coalesce(F.concat(F.lit(": "), raw), F.lit(" is missing"))
            good = F.when(good, True).otherwise(F.raise_error(F.concat(F.lit(f"bad {kind} in field {position} ({name})"), found)).cast("boolean"))
        ok = ok & good
        columns.append(value.alias(name))
    return lines.where(ok).select(*keep, *columns)


def read_whitespace_records(spark: SparkSession, path: str | Sequence[str], fields: FieldSpec,
                            on_error: str = "fail", with_file: bool = False) -> DataFrame:
    """Records of whitespace-separated fields, picked by 0-based position and cast.

    ``fields`` maps a column name to ``(position, spark_type)``; other fields are ignored.
    """
    lines = read_text_lines(spark, path, with_file)
    parts = F.regexp_extract_all(F.col("line"), F.lit(NON_SPACE), 0)
    keep = ["file_name"] if with_file else []
    return _records(lines.where(F.size(parts) > 0), parts, fields, on_error, keep)


def read_delimited_records(spark: SparkSession, path: str | Sequence[str], fields: FieldSpec, sep: str = "|",
                           on_error: str = "fail", with_file: bool = False) -> DataFrame:
    """Headerless, unquoted records split on ``sep``; fields trimmed of spaces and cast.

    Timestamps are wall-clock ``yyyy-MM-dd HH:mm:ss`` values without zone.
    """
    lines = read_text_lines(spark, path, with_file).where(~F.col("line").rlike(r"^\s*\z"))
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
    parts = F.transform(F.split(F.regexp_replace(F.col("line"), r"\r\z", ""), pattern, -1), lambda s: F.trim(s))
    keep = ["file_name"] if with_file else []
    return _records(lines, parts, fields, on_error, keep)


def read_header_csv(spark: SparkSession, path: str | Sequence[str], columns: Sequence[str], line_breaks: bool = True) -> DataFrame:
    """Comma-separated text columns; the header line of each file stays out of the data.

    Quoted commas, doubled quotes and line breaks within quotes are honoured. With line breaks, one task reads
    a whole file; ``line_breaks=False`` lets large files without them be split. Values are kept exactly (no trimming, no type inference)
    and empty fields become null.  Header lines repeated inside a file (files joined
    together) are dropped too.
    """
    schema = StructType([StructField(c, StringType()) for c in columns])
    df = (spark.read.option("header", True).option("multiLine", line_breaks).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
          .option("ignoreTrailingWhiteSpace", False).schema(schema).csv(path))
    return df.where(~is_header_row(list(columns)))


def read_adjacency_rows(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """``vertex neighbour ...`` lines as ``(vertex_id, neighbours)``; one id is an isolated vertex."""
    lines = read_text_lines(spark, path)
    ids = F.transform(F.regexp_extract_all(F.col("line"), F.lit(NON_SPACE), 0), lambda t: t.cast("long"))
    return (lines.select(ids.alias("ids")).where(F.size("ids") > 0)
            .select(F.col("ids")[0].alias("vertex_id"),
                    F.slice("ids", 2, F.greatest(F.size("ids") - 1, F.lit(0))).alias("neighbours")))


def read_adjacency_list(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """``vertex neighbour ...`` lines as the distinct edges ``(src, dst)``.

    Each line gives ``(vertex, vertex)``, which keeps a vertex without neighbours, and
    ``(vertex, n)`` per listed neighbour; direction is kept as listed.
    """
    rows = read_adjacency_rows(spark, path)
    listed = F.array_union(F.array(F.col("vertex_id")), F.col("neighbours"))
    return rows.select(F.col("vertex_id").alias("src"), F.explode(listed).alias("dst")).distinct()


def numbered_lines(spark: SparkSession, path: str | Sequence[str], skip_blank: bool = False) -> DataFrame:
    """``(file_name, line_no, line)`` with lines numbered from 0 in file order.

    A text scan keeps no line numbers, so each line gets an id on the scan itself: within
    one input split the ids are consecutive in read order.  Per split, an aggregate gives
    the first id and the line count; a running total of the counts over each file's
    splits gives every split's first line number.  Only that small per-split table is
    sorted, never a whole file, so files of any size are numbered in parallel.  With
    ``skip_blank`` blank lines are removed before numbering.
    """
    raw = spark.read.text(path)
    if skip_blank:
        raw = raw.where(~F.col("value").rlike(r"^\s*\z"))
    scanned = raw.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("rid"),
        F.col("value").alias("line"))
    splits = scanned.groupBy("file_name", "block").agg(F.min("rid").alias("first_rid"),
                                                         F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    # One row per input split: checkpoint it, count it, and broadcast it only below a fixed
    # bound, so the lines themselves are never shuffled to meet it.
    shared_dir(spark)
    offsets = offsets.checkpoint(eager=True)
    if offsets.count() <= MAX_BROADCAST_SPLITS:
        offsets = F.broadcast(offsets)
    return (scanned.join(offsets, ["file_name", "block"])
            .select("file_name", (F.col("offset") + F.col("rid") - F.col("first_rid")).alias("line_no"), "line"))


def read_matrices(spark: SparkSession, path: str | Sequence[str], rows: int | None = None, named: bool = False) -> DataFrame:
    """Integer matrices as ``(matrix_id, row_idx, cells)``: one matrix per file by default.

    Rows are numbered from 0 in line order, blank lines skipped.  With ``rows=n`` a file
    holds stacked matrices of ``n`` rows each, named ``<file>#<k>``.  With ``named=True`` a
    file holds matrices of any height, one after another, and each line is the matrix's name,
    a tab and the cells.  Many small matrices are best kept this way: a file for each of them
    costs far more to open than to read.
    """
    if rows and named:
        raise ValueError("matrices are stacked either by a number of rows or by name")
    lines = numbered_lines(spark, path, skip_blank=True)
    matrix_id, row_idx = F.col("file_name"), F.col("line_no")
    if rows:
        matrix_id, row_idx = F.concat_ws("#", "file_name", F.floor(row_idx / rows).cast("string")), row_idx % rows
    elif named:
        parts = F.split("line", "\t", 2)
        lines = lines.select("file_name", "line_no", parts[0].alias("name"), parts[1].alias("line"))
        first = lines.groupBy("file_name", "name").agg(F.min("line_no").alias("first_line"))
        lines = lines.join(first, ["file_name", "name"])
        matrix_id, row_idx = F.col("name"), row_idx - F.col("first_line")
    cells = F.transform(F.regexp_extract_all(F.col("line"), F.lit(NON_SPACE), 0), lambda t: t.cast("long"))
    return lines.select(matrix_id.alias("matrix_id"), row_idx.alias("row_idx"), cells.alias("cells"))
