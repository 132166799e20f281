"""Prepare a training corpus: filter, remove repeats, mix sources and tokenize.

``STAGES`` lists the steps. Each takes ``(spark, docs, folder)``, where ``docs`` is what the step
before it kept and ``folder`` holds the input tables, and returns a DataFrame. All but the last
return the columns of ``documents``: ``doc_id, text, lang, source, n_chars``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm import queries
from tallyloom.llm.common import stored
from tallyloom.llm.decision_list import keep_good
from tallyloom.llm.line_dedup import remove_repeated_lines
from tallyloom.llm.mixing import mix_sources
from tallyloom.llm.pieces import encode_and_decode
from tallyloom.llm.simhash import drop_near_duplicates
from tallyloom.tables import read_table


def filter_by_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the fixed and the learned quality rules reject."""
    return keep_good(docs, queries.good_labels(spark, folder))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of three or more lines or over 50 words that an earlier document has; documents left without a word go."""
    cleaned = remove_repeated_lines(docs)
    some_left = (F.col("removed_lines") == 0) | F.col("text").rlike("[^ \\t-\\r]")
    return cleaned.where(some_left).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BITS)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources come near their target weights."""
    sizes, targets = queries.mixed_sizes(spark, docs)
    mixed = mix_sources(docs, sizes, targets, queries.word_count())
    return mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document with an end id, and the text that they decode to."""
    found = docs.select("doc_id", "lang", "source", encode_and_decode(F.col("text"), queries.piece_model()).alias("found"))
    return found.select("doc_id", "lang", "source", F.col("found.ids").alias("ids"), F.size("found.ids").alias("n_tokens"), F.col("found.text").alias("text"))


STAGES = [
    ("quality rules", filter_by_rules),
    ("line dedup", cut_repeated_lines),
    ("near dedup", near_dedup),
    ("source mix", mix),
    ("sentence pieces", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table in ``folder``, each stage's result written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
