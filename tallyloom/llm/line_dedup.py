"""Remove passages that have appeared before, anywhere in the corpus: three or more lines, or over 50 words.

Every run of three consecutive lines is a window, and so is every run of one or two lines that
holds over 50 words. Windows overlap. Two 64-bit hashes identify a window. Of equal windows,
the first by document id and line stays; the lines that the others cover go, overlaps merged.
Lines without a word are skipped when windows are formed, so blank lines don't hide a copy;
those inside a removed window go with it.

Only whole lines are compared: a passage that begins or ends inside a line stays, but for the
windows of whole lines in it. Rows with a null id or text stay too. Rows that are equal in id and
text count as one document; rows that share only an id don't.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.common import row_keys, split_by_keys, stored, words_of

WINDOW = 3
LONG_WORDS = 50  # shorter runs of lines are windows if they hold more words than this


def _windows(text: Column) -> Column:
    """Array of ``(h1, h2, first, last)``: each window's hashes, first and last line number."""
    lines = F.transform(F.split(text, "\n", -1), lambda line, i: F.struct(i.alias("at"), line.alias("line"), F.size(words_of(line)).alias("words")))
    full = F.filter(lines, lambda x: x["words"] > 0)

    def runs(rows: Column, n: int) -> Column:
        def hashed(i: Column) -> Column:
            parts = [rows[i + k]["line"] for k in range(n)]
            return F.struct(F.xxhash64(*parts).alias("h1"), F.xxhash64(F.lit(1), *parts).alias("h2"),
                            rows[i]["at"].alias("first"), rows[i + (n - 1)]["at"].alias("last"))

        def counts(i: Column) -> Column:
            fits = i + n <= F.size(rows)
            return fits if n == WINDOW else fits & (sum((F.get(rows, i + k)["words"] for k in range(n)), F.lit(0)) > LONG_WORDS)

        return F.transform(F.filter(F.transform(rows, lambda _, i: i), counts), hashed)

    def window(rows: Column) -> Column:
        return F.concat(*[runs(rows, n) for n in range(1, WINDOW + 1)])

    return F.flatten(F.transform(F.array(full), window))  # the one-element array keeps the lines from being split again


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut from ``text_col``, plus ``removed_lines`` (int).

    An existing column of that name is replaced. Only texts that may have lines to lose are shuffled.
    """
    keys = row_keys(F.col(id_col), F.col(text_col))
    found = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), *keys, F.explode(_windows(F.col(text_col))).alias("w"))
    windows = stored(found.select("id", "k1", "k2", "w.*"), "line-windows")
    place = F.struct("id", "k1", "k2", "first")
    repeated = stored(windows.groupBy("h1", "h2").agg(F.min(place).alias("kept"), F.max(place).alias("other"))
                      .where(F.col("kept") != F.col("other")).select("h1", "h2", "kept"), "repeated-windows")
    later = windows.join(repeated, ["h1", "h2"]).where(place != F.col("kept"))
    covered = stored(later.groupBy("k1", "k2").agg(
        F.array_distinct(F.flatten(F.collect_set(F.sequence("first", "last")))).alias("gone")), "covered-lines")

    whole = docs.select(F.struct(*[docs[f"`{c}`"].alias(c) for c in docs.columns]).alias("doc"), *keys)
    some, others = split_by_keys(whole, covered, "k1")
    joined = some.join(covered, ["k1", "k2"], "left")
    lines = F.split(F.col(f"doc.`{text_col}`"), "\n", -1)
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("gone"))
    text = F.when(F.col("gone").isNull(), F.col(f"doc.`{text_col}`")).otherwise(
        F.array_join(F.transform(stay, lambda i: F.col("lines")[i]), "\n"))
    kept = [c for c in docs.columns if c != "removed_lines"]
    cut = joined.withColumn("lines", F.when(F.col("gone").isNotNull(), lines)).select(
        *[text.alias(c) if c == text_col else F.col(f"doc.`{c}`").alias(c) for c in kept], F.coalesce(F.size("gone"), F.lit(0)).alias("removed_lines"))
    return cut.unionByName(others.select(*[F.col(f"doc.`{c}`").alias(c) for c in kept], F.lit(0).alias("removed_lines")))
