"""The corpus operators as queries over a folder of Parquet tables: ``(spark, folder) -> DataFrame``.

Tokenizer files are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm import domain_score, quality_model
from tallyloom.llm.common import stored, words_of
from tallyloom.llm.decision_list import judge
from tallyloom.llm.line_dedup import remove_repeated_lines
from tallyloom.llm.mixing import cyclic_weights, mix_sources, water_fill
from tallyloom.llm.passage_index import contamination
from tallyloom.llm.pieces import encode_and_decode
from tallyloom.llm.quality_model import text_features
from tallyloom.llm.simhash import near_duplicate_groups
from tallyloom.llm.token_alignment import align_tokenizers
from tallyloom.llm.token_counts import count_tokens, piece_vocabulary
from tallyloom.llm.token_files import read_token_files, write_token_files
from tallyloom.llm.vector_search import top_k
from tallyloom.session import fresh_dir
from tallyloom.tables import read_table

SHINGLE_WORDS, MAX_BITS = 4, 4
MAX_EPOCHS = 3
GOOD_SCORE = 0.3


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_model() -> bytes:
    """The SentencePiece model file, about half a megabyte; it travels to the executors with the job."""
    with open(tokenizer_path("piece_bpe_32k.model"), "rb") as file:
        return file.read()


def sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every text with an end id and decode it again; returns the counts and digests of both."""
    docs = read_table(spark, folder, "documents").select("doc_id", encode_and_decode(F.col("text"), piece_model()).alias("found"))
    digest = F.sha2(F.array_join(F.col("found.ids").cast("array<string>"), " "), 256)
    return docs.select("doc_id", F.size("found.ids").cast("long").alias("n_tokens"), digest.alias("ids_sha256"),
                       F.sha2("found.text", 256).alias("decoded_sha256"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Cut passages of three or more lines or over 50 words that an earlier document has, and say how many lines went."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs).select("doc_id", "removed_lines", "text")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of word-piece tokens of every document."""
    vocabulary = piece_vocabulary(tokenizer_path("piece_bpe_32k.model"))
    docs = read_table(spark, folder, "documents")
    return docs.select("doc_id", count_tokens(F.col("text"), vocabulary).alias("n_tokens"))


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), SHINGLE_WORDS, MAX_BITS)


def word_count() -> Column:
    return F.size(words_of("text")).cast("long")


def mixed_sizes(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Size of every document in words, and each source's target: shares 1, 2, 3, repeating, up to three epochs."""
    sizes = stored(docs.select(F.col("doc_id").alias("id"), "source", word_count().alias("size")), "document-sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    return sizes, water_fill(stored(cyclic_weights(sources), "source-weights"), MAX_EPOCHS)


def mix_sources_to_weights(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, repeats counted."""
    sizes, targets = mixed_sizes(spark, read_table(spark, folder, "documents"))
    mixed = mix_sources(sizes, sizes, targets, F.col("size"), id_col="id")
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def good_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").select("doc_id", (F.col("quality") == 1).alias("good"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether fixed and learned quality rules keep it."""
    verdict, _ = judge(read_table(spark, folder, "documents"), good_labels(spark, folder))
    return verdict.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, by a model that never saw the labels of one fifth of them."""
    held_out = F.crc32(F.col("id").cast("string").cast("binary")) % 5 == 0
    docs = read_table(spark, folder, "documents")
    rows = stored(docs.select(F.col("doc_id").alias("id"), text_features(F.col("text")).alias("features")), "text-features")
    labels = read_table(spark, folder, "labels").select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    model = quality_model.train(rows, labels.where(~held_out))
    scored = rows.select(F.col("id").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                         quality_model.score(F.col("features"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def domain_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much better a model of good documents predicts each document than a model of all documents."""
    good = read_table(spark, folder, "labels").where("quality = 1")
    scored = domain_score.domain_losses(read_table(spark, folder, "documents"), good)
    return scored.withColumn("loss_difference", F.col("target_loss") - F.col("background_loss"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors, by integer inner product, of every fiftieth vector."""
    found = top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, 5)
    return found.withColumnRenamed("match_id", "vec_id")


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to a token folder and return what it says about each of them."""
    with open(tokenizer_path("word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    path = fresh_dir(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path, definition, end_id=1)
    return read_token_files(spark, path).select(
        F.col("id").alias("doc_id"), "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in passages of ten or more words that a benchmark item has, and in which items."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), window=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Where the tokens of a byte-level and a SentencePiece tokenizer end together, and how common each such pair of ids is."""
    with open(tokenizer_path("byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    return align_tokenizers(read_table(spark, folder, "documents"), definition, piece_model())
