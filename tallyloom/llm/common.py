"""What several corpus operators share: the word rule, stored intermediate tables, bounded caches."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.session import fresh_dir

# Words are the longest runs of characters other than space and the controls 9 to 13.
BLANKS = "[ \\t-\\r]+"
SLOT_BITS = 27


def words_of(text: str | Column) -> Column:
    """The words of a text as an array; a null text has none."""
    body = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.array_remove(F.split(body, BLANKS), "")


def stored(df: DataFrame, name: str, compression: str = "snappy", **options: str | int) -> DataFrame:
    """Write ``df`` to a new folder below the shared checkpoint folder and read it from there.

    This cuts the lineage: later stages, and retries after a lost executor, start from the
    files. Spark then also knows the table's true size when it chooses a join.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.options(compression=compression, **options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_keys(*columns: Column) -> list[Column]:
    """Two 64-bit hashes, ``k1`` and ``k2``, which together tell rows apart, those with an equal or a null id included."""
    return [F.xxhash64(*columns).alias("k1"), F.xxhash64(F.lit(1), *columns).alias("k2")]


def split_by_keys(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose 64-bit hash ``key`` may be among ``keys``, and those whose hash surely isn't.

    The hashes of ``keys`` set bits in a table of fixed size, at most ``2 ** (SLOT_BITS - 6)`` short rows, which
    is broadcast. So wide rows need no shuffle to find out that they have no match. A false hit
    only sends a row to the join that follows.
    """
    def place(column: str) -> tuple[Column, Column]:
        slot = F.shiftrightunsigned(column, 64 - SLOT_BITS)
        return F.shiftright(slot, 6).alias("slot_word"), F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(63).cast("int"))

    word, bit = place(key)
    bits = stored(keys.select(word, bit.alias("bit")).groupBy("slot_word").agg(F.bit_or("bit").alias("slot_bits")), "key-bits")
    met = rows.join(F.broadcast(bits), word == F.col("slot_word"), "left")
    hit = F.coalesce(F.col("slot_bits").bitwiseAND(bit) != 0, F.lit(False))
    return met.where(hit).select(rows.columns), met.where(~hit).select(rows.columns)


class Parts(dict):
    """Numbers the parts of texts in the order in which they first appear."""

    def __missing__(self, part: str | bytes) -> int:
        number = self[part] = len(self)
        return number


class Memo(dict):
    """Results of ``compute`` by word. It starts afresh at ``limit`` entries, which bounds its memory."""

    def __init__(self, compute: Callable[[str], Any], limit: int = 400_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key: str) -> Any:
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.compute(key)
        return value
