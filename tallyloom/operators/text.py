"""Word statistics over lines of text: token rows, counts, length histograms, vocabulary.

Every count is a built-in aggregate, so Spark combines partial counts on each partition
before the shuffle; a very frequent word costs one row per partition, not one per use.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.text import code_point_length, terms, tokens, utf16_length
from tallyloom.operators.ranking import top_k
from tallyloom.session import shared_dir


def tokenize(df: DataFrame, text: str, keep: Sequence[str] = ()) -> DataFrame:
    """One row per token occurrence: the ``keep`` columns of its row and ``word``."""
    return df.select(*keep, F.explode(tokens(text)).alias("word"))


def word_count(df: DataFrame, text: str) -> DataFrame:
    """``(word, n)``: occurrences of every token over all rows."""
    return tokenize(df, text).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_per_file(df: DataFrame, text: str, file: str = "file_name") -> DataFrame:
    """``(file_name, word, n)``: occurrences of every token within each file."""
    return (tokenize(df, text, keep=[file]).groupBy(file, "word")
            .agg(F.count(F.lit(1)).alias("n")))


def word_count_case_folded(df: DataFrame, text: str) -> DataFrame:
    """``(word, n)`` with tokens lower-cased first, so ``The`` and ``the`` count together."""
    return (tokenize(df, text).select(F.lower("word").alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def word_length_histogram(df: DataFrame, text: str, utf16: bool = False) -> DataFrame:
    """``(word_length, n)``: token occurrences by length, punctuation included.

    Lengths are code points; ``utf16=True`` counts UTF-16 code units instead, so a
    character outside the Basic Multilingual Plane counts 2.
    """
    length = utf16_length if utf16 else code_point_length
    lengths = df.select(F.explode(F.transform(tokens(text), lambda w: length(w))).alias("word_length"))
    return lengths.groupBy("word_length").agg(F.count(F.lit(1)).alias("n"))


def top_words(df: DataFrame, text: str, k: int = 100) -> DataFrame:
    """``(rank, word, n)`` for the ``k`` most frequent tokens; ties by word, code-point order."""
    return top_k(word_count(df, text), k, [F.col("n").desc(), F.col("word").asc()])


def vocabulary_size(df: DataFrame, text: str) -> DataFrame:
    """One row ``(n_tokens, n_words)``: token occurrences and exact distinct tokens."""
    return word_count(df, text).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_tokens"),
        F.count(F.lit(1)).alias("n_words"),
    )


def approx_vocabulary_size(df: DataFrame, text: str, lg_k: int = 16) -> DataFrame:
    """One row ``est_words``: HLL sketch estimate of the distinct tokens.

    With ``2**16`` buckets the relative standard error is about 0.4%, so a 3% error is
    seven standard errors away.  Words are never shuffled: each task sends one sketch of
    bounded size, whatever the corpus holds.
    """
    return tokenize(df, text).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("word", lg_k)), F.lit(0)).cast("double").alias("est_words"))


def heavy_hitter_words(df: DataFrame, text: str, phi: float = 0.001) -> DataFrame:
    """``(word, est_n)`` for every token making up at least ``phi`` of all tokens.

    The counts are exact (partial aggregation keeps the shuffle to one row per word and
    partition), which meets any error bound.  They are checkpointed, so the total behind the
    threshold comes from them and the texts are read once.
    """
    if not 0 < phi <= 1:
        raise ValueError("phi must be in (0, 1]")
    shared_dir(df.sparkSession)
    counts = word_count(df, text).checkpoint()
    # Exact decimal arithmetic, so a count equal to phi * N is never lost to rounding.
    threshold = math.ceil(Decimal(str(phi)) * (counts.agg(F.sum("n")).first()[0] or 0))
    return counts.where(F.col("n") >= threshold).select("word", F.col("n").alias("est_n"))


def file_keywords(df: DataFrame, text: str, k: int = 10, file: str = "file_name") -> DataFrame:
    """``(file_name, rank, term, n, score)``: the ``k`` terms that set each file apart from the others.

    The score is the term's count in the file times ``ln(files / files with the term)``, rounded to
    6 decimals; ties go by term. Both tables are checkpointed before they are joined, so that
    adaptive execution can split the join on a term that nearly every file has.
    """
    shared_dir(df.sparkSession)
    counts = (df.select(file, F.explode(terms(text)).alias("term")).groupBy(file, "term")
              .agg(F.count(F.lit(1)).alias("n"))).checkpoint()
    files = counts.select(file).distinct().count()
    spread = counts.groupBy("term").agg(F.count(F.lit(1)).alias("files")).checkpoint()
    score = F.round(F.col("n") * F.log(F.lit(float(files)) / F.col("files")), 6)
    best = Window.partitionBy(file).orderBy(F.desc("score"), "term")
    return (counts.join(spread, "term").withColumn("score", score).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k).select(file, "rank", "term", "n", "score"))


def inverted_index(df: DataFrame, text: str, file: str = "file_name", line_no: str = "line_no") -> DataFrame:
    """``(term, file_name, line_nos)``: the lines of each file that contain each term, ascending."""
    found = df.select(file, line_no, F.explode(F.array_distinct(terms(text))).alias("term"))
    return found.groupBy("term", file).agg(F.sort_array(F.collect_set(line_no)).alias("line_nos"))


def word_collocations(df: DataFrame, text: str, min_count: int = 5) -> DataFrame:
    """``(first, second, n, pmi)``: neighbouring terms of a line found ``min_count`` times or more.

    ``pmi`` is the logarithm of how much more often they meet than if terms met by chance. Pairs
    are counted before anything is joined, so a frequent term has at most one row a neighbour.
    """
    shared_dir(df.sparkSession)
    line = df.select(terms(text).alias("terms")).where(F.size("terms") > 1)
    after = F.slice("terms", F.lit(2), F.size("terms"))
    pair = F.inline(F.arrays_zip(F.slice("terms", F.lit(1), F.size("terms") - 1).alias("first"), after.alias("second")))
    counts = line.select(pair).groupBy("first", "second").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    total = counts.agg(F.sum("n")).first()[0] or 0
    firsts = counts.groupBy("first").agg(F.sum("n").alias("as_first")).checkpoint()
    seconds = counts.groupBy("second").agg(F.sum("n").alias("as_second")).checkpoint()
    expected = F.col("as_first").cast("double") * F.col("as_second")
    return (counts.where(F.col("n") >= min_count).join(firsts, "first").join(seconds, "second")
            .select("first", "second", "n", F.log(F.col("n") * F.lit(float(total)) / expected).alias("pmi")))


def _shortened(word: str) -> Column:
    """The word itself and every form with one character left out: ``(form, place, gone)``, the last two null for the word."""
    cut = F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.struct(
        F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))).alias("form"),
        i.alias("place"), F.substring(word, i, F.lit(1)).alias("gone")))
    whole = F.struct(F.col(word).alias("form"), F.lit(None).cast("int").alias("place"), F.lit(None).cast("string").alias("gone"))
    return F.concat(F.array(whole), cut)


def misspelled_words(df: DataFrame, text: str, factor: int = 100, min_length: int = 4) -> DataFrame:
    """``(word, n, suggestion, suggestion_n)``: terms one typing error away from one at least ``factor`` times as frequent.

    An error inserts, deletes or replaces a character, or swaps two neighbours. Words that close
    become equal when at most one character is left out of each, so they meet in a join on these
    forms, and the places and characters left out tell which error it was. Only terms with
    ``factor`` or more uses can be suggestions, which keeps one side of the join short. Forms are
    made only of terms about as long as a possible suggestion, so one huge token costs nothing.
    """
    if factor < 1:
        raise ValueError("factor must be at least 1")
    shared_dir(df.sparkSession)
    counts = (df.select(F.explode(terms(text)).alias("word")).where(F.length("word") >= min_length)
              .groupBy("word").agg(F.count(F.lit(1)).alias("n"))).checkpoint()
    often = counts.where(F.col("n") >= factor)
    lengths = often.select(F.explode(F.sequence(F.length("word") - 1, F.length("word") + 1)).alias("length")).distinct()
    rare = counts.join(lengths, F.length("word") == F.col("length"), "left_semi").select("word", "n", F.inline(_shortened("word")))
    right = often.select(F.col("word").alias("suggestion"), F.col("n").alias("suggestion_n"), F.inline(_shortened("word")))
    right = right.withColumnsRenamed({"place": "right_place", "gone": "right_gone"})
    apart = F.col("place") - F.col("right_place")
    one_error = apart.isNull() & (F.col("word") != F.col("suggestion")) | (apart == 0) & (F.col("gone") != F.col("right_gone")) \
        | (F.abs(apart) == 1) & (F.col("gone") == F.col("right_gone")) & (F.col("word") != F.col("suggestion"))
    found = rare.join(right, "form").where((F.col("suggestion_n") >= F.col("n") * factor) & one_error)
    best = F.min(F.struct((-F.col("suggestion_n")).alias("order"), "suggestion", "suggestion_n")).alias("best")
    return found.groupBy("word", "n").agg(best).select("word", "n", "best.suggestion", "best.suggestion_n")
