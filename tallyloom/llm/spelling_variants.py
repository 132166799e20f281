"""Group spelling variants: words one typing error apart, each led to the much more frequent word it stands for.

Comparing all words with one another is out of the question, so words are cut into grams of
variable length. A dictionary holds the frequent grams. A gram grows until the dictionary no
longer has it, so most grams are rare, and common stems get longer ones. Whether a gram ends
is decided by its own characters alone. So an error outside a gram leaves it as it is.

Grams that are laid end to end don't overlap, and one error affects at most one of them.
So of any two, a variant still has one: in the same place if the error lies behind it, or
moved by the difference in length if the error lies before it. Each word looks up its two
rarest grams in the lists of words by gram, place and length, and the edit distance settles
which of the words found are variants.

The dictionary has at most ``DICTIONARY`` grams for any number of words: the count that makes
a gram frequent grows with the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.common import stored

SHORTEST, LONGEST = 2, 8  # grams in the dictionary
DICTIONARY = 200_000
RARE = 20  # a gram with at most this many occurrences never grows
END = "\0"


def frequent_grams(words: DataFrame) -> dict[str, int]:
    """Grams of ``word`` that occur too often to tell words apart, with their counts."""
    sizes = F.explode(F.sequence(F.lit(SHORTEST), F.lit(LONGEST))).alias("size")
    cut = words.select("word", sizes).where(F.length("word") >= F.col("size")).select(
        "word", "size", F.explode(F.sequence(F.lit(1), F.length("word") - F.col("size") + 1)).alias("at"))
    grams = cut.groupBy(F.substring(F.col("word"), F.col("at"), F.col("size")).alias("gram")).count().where(F.col("count") > RARE)
    grams = stored(grams, "frequent-grams")
    # More than DICTIONARY grams can't occur more often than this, by the number of all occurrences.
    total = grams.agg(F.sum("count")).first()[0] or 0
    found = grams.where(F.col("count") > total // DICTIONARY).toArrow()
    return dict(zip(found["gram"].to_pylist(), found["count"].to_pylist(), strict=True))


def _gram(padded: str, at: int, longest: int, frequent: dict[str, int]) -> str:
    """The shortest rare gram at ``at``; a frequent one if it reaches the end or ``longest`` characters."""
    size = SHORTEST
    while size < longest and at + size < len(padded) and padded[at:at + size] in frequent:
        size += 1
    return padded[at:at + size]


def _two_rarest(padded: str, longest: int, frequent: dict[str, int]) -> list[tuple[int, str]]:
    """The two rarest of the grams laid end to end, in order of place."""
    grams, at = [], 0
    while len(padded) - at >= SHORTEST:
        gram = _gram(padded, at, longest, frequent)
        grams.append((at, gram))
        at += len(gram)
    return sorted(sorted(grams, key=lambda x: (frequent.get(x[1].rstrip(END), 0), -len(x[1])))[:2])


def gram_lists(words: DataFrame, frequent: dict[str, int]) -> DataFrame:
    """``(word, n, asks, gram, place, length)``: all grams of each word, and those by which it looks for variants.

    ``length`` is the length of the words meant. Variants are as long as the word or longer;
    shorter ones find the word from their side.
    """
    def decompose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, n, asks, grams, place, length = [], [], [], [], [], []
            for text, count in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                padded, size = text + END, len(text)
                half = (size + 1) // 2  # so long at most, two grams fit into any word
                rows = [(False, _gram(padded, at, half, frequent), at, size) for at in range(size + 2 - SHORTEST)]
                rows += [(True, gram, at, size) for at, gram in _two_rarest(padded, half, frequent)]
                rows += [(True, gram, at + moved, size + 1)
                         for moved, (at, gram) in enumerate(_two_rarest(padded, (size + 2) // 2, frequent))]
                word += [text] * len(rows)
                n += [count] * len(rows)
                for column, values in zip((asks, grams, place, length), zip(*rows, strict=True), strict=True):
                    column += values
            yield pa.record_batch([pa.array(word, pa.string()), pa.array(n, pa.int64()), pa.array(asks, pa.bool_()),
                                   pa.array(grams, pa.string()), pa.array(place, pa.int32()), pa.array(length, pa.int32())],
                                  ["word", "n", "asks", "gram", "place", "length"])

    return words.select("word", "n").mapInArrow(decompose, "word string, n long, asks boolean, gram string, place int, length int")


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)``: all pairs of the distinct words that differ by one inserted, deleted or replaced code point.

    ``words`` has ``word`` (three code points or more) and ``n``.
    """
    lists = gram_lists(words, frequent_grams(words)).select("word", "n", "asks", F.xxhash64("gram", "place", "length").alias("key"))
    lists = stored(lists, "gram-lists")
    asking = lists.where("asks").select("key", F.col("word").alias("a"), F.col("n").alias("a_n"))
    listed = lists.where("NOT asks").select("key", F.col("word").alias("b"), F.col("n").alias("b_n"))
    met = stored(asking.join(listed, "key").where(F.levenshtein("a", "b", 1) == 1).drop("key"), "near-words")
    ways = [met.select(F.col(x).alias("word"), F.col(y).alias("near"), F.col(f"{y}_n").alias("near_n")) for x, y in ("ab", "ba")]
    return ways[0].union(ways[1]).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` from ``(word, form)``: the end of each chain. The distance covered doubles each time."""
    chains, left = stored(forms.select("word", F.col("form").alias("root")), "word-roots"), 1
    while left:
        onward = chains.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = chains.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved"))
        longer = stored(longer, "word-roots")
        left, chains = longer.where("moved").count(), longer.select("word", "root")
    return chains


def group_variants(counts: DataFrame, min_length: int = 6, min_count: int = 5, factor: int = 5) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for each word with enough code points and occurrences.

    ``counts`` has ``word`` and ``n``; counts of repeated words add up, null words are left
    out. ``n_near`` is the number of words one error away. ``form`` is the most frequent of
    them, the first by code point on ties, if it occurs at least ``factor`` times as often as
    the word, else null. ``root`` follows forms to the last one and is the word itself without a form.
    """
    if min_length < 3 or factor < 2:
        raise ValueError("words need at least three code points, and a form must be more frequent than its variants")
    words = counts.where(F.length("word") >= min_length).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    words = stored(words, "frequent-words")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    right = -F.col("best.n") >= factor * F.col("n")
    found = stored(words.join(best, "word", "left").select(
        "word", F.when(right, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(right, -F.col("best.n")).alias("form_n")), "word-forms")
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
