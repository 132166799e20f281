"""Word-statistics queries over the corpus (``corpus_lines``) and the ``documents`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators import text as ops
from tallyloom.session import fresh_dir
from tallyloom.tables import read_table, spread_if_set, write_table


def _corpus(spark: SparkSession, folder: str) -> DataFrame:
    return spread_if_set(read_table(spark, folder, "corpus_lines"))


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spread_if_set(read_table(spark, folder, "documents").select("text"))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every token over all corpus lines: ``(word, n)``."""
    return ops.word_count(_corpus(spark, folder), "line")


def word_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Token occurrences by length in code points over the corpus: ``(word_length, n)``."""
    return ops.word_length_histogram(_corpus(spark, folder), "line")


def word_length_histogram_utf16(spark: SparkSession, folder: str) -> DataFrame:
    """Token occurrences by length in UTF-16 code units over the corpus."""
    return ops.word_length_histogram(_corpus(spark, folder), "line", utf16=True)


def corpus_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token occurrence with the file and line it came from."""
    return ops.tokenize(_corpus(spark, folder), "line", keep=["file_name", "line_no"])


def word_count_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every token within each corpus file: ``(file_name, word, n)``."""
    return ops.word_count_per_file(_corpus(spark, folder), "line")


def word_count_case_folded(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every lower-cased token over the corpus: ``(word, n)``."""
    return ops.word_count_case_folded(_corpus(spark, folder), "line")


def top_words(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent corpus tokens: ``(rank, word, n)``."""
    return ops.top_words(_corpus(spark, folder), "line", k)


def vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus size in tokens and exact distinct tokens: ``(n_tokens, n_words)``."""
    return ops.vocabulary_size(_corpus(spark, folder), "line")


def approx_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct corpus tokens: ``(est_words)``."""
    return ops.approx_vocabulary_size(_corpus(spark, folder), "line")


def heavy_hitter_words(spark: SparkSession, folder: str, phi: float = 0.001) -> DataFrame:
    """Tokens that make up at least ``phi`` of the corpus: ``(word, est_n)``."""
    return ops.heavy_hitter_words(_corpus(spark, folder), "line", phi)


def documents_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word count over the multilingual ``documents.text``: ``(word, n)``."""
    return ops.word_count(_documents(spark, folder), "text")


def documents_word_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Token length histogram over ``documents.text``: ``(word_length, n)``."""
    return ops.word_length_histogram(_documents(spark, folder), "text")


def file_keywords(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` terms that set each corpus file apart from the others."""
    return ops.file_keywords(_corpus(spark, folder), "line", k)


def inverted_index(spark: SparkSession, folder: str) -> DataFrame:
    """The files and lines of every corpus term, written as a table in term order and read back."""
    index = ops.inverted_index(_corpus(spark, folder), "line")
    return write_table(index, fresh_dir(spark, "inverted-index"), "term", "file_name")


def word_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Terms that follow one another in the corpus, and how much more often than by chance."""
    return ops.word_collocations(_corpus(spark, folder), "line")


def misspelled_words(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus terms that look like a typing error of a term at least a hundred times as frequent."""
    return ops.misspelled_words(_corpus(spark, folder), "line")


# Expected-result SQL (DuckDB dialect, tables as views under their names) stating what the
# queries above return; the test suite compares each query with its statement.
_CORPUS_TOKENS = r"""(SELECT file_name, line_no, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
                      FROM corpus_lines)"""

WORD_COUNT_SQL = f"SELECT word, count(*) AS n FROM {_CORPUS_TOKENS} GROUP BY word"

WORD_LENGTH_HISTOGRAM_SQL = (
    f"SELECT length(word)::INT AS word_length, count(*) AS n FROM {_CORPUS_TOKENS} GROUP BY 1")

WORD_LENGTH_HISTOGRAM_UTF16_SQL = (
    "SELECT (length(word) + length(regexp_replace(word, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')))::INT"
    f" AS word_length, count(*) AS n FROM {_CORPUS_TOKENS} GROUP BY 1")

CORPUS_TOKENS_SQL = f"SELECT file_name, line_no, word FROM {_CORPUS_TOKENS}"

WORD_COUNT_PER_FILE_SQL = f"SELECT file_name, word, count(*) AS n FROM {_CORPUS_TOKENS} GROUP BY 1, 2"

WORD_COUNT_CASE_FOLDED_SQL = f"SELECT lower(word) AS word, count(*) AS n FROM {_CORPUS_TOKENS} GROUP BY 1"

TOP_WORDS_SQL = f"""
SELECT rank::INT AS rank, word, n FROM (
  SELECT word, n, row_number() OVER (ORDER BY n DESC, word) AS rank
  FROM (SELECT word, count(*) AS n FROM {_CORPUS_TOKENS} GROUP BY word))
WHERE rank <= 100"""

VOCABULARY_SIZE_SQL = f"""
SELECT coalesce(sum(n), 0)::BIGINT AS n_tokens, count(*) AS n_words
FROM (SELECT word, count(*) AS n FROM {_CORPUS_TOKENS} GROUP BY word)"""

HEAVY_HITTER_WORDS_SQL = f"""
WITH c AS (SELECT word, count(*) AS n FROM {_CORPUS_TOKENS} GROUP BY word)
SELECT word, n AS est_n FROM c WHERE n >= 0.001 * (SELECT sum(n) FROM c)"""

_DOCUMENT_TOKENS = r"(SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM documents)"

DOCUMENTS_WORD_COUNT_SQL = f"SELECT word, count(*) AS n FROM {_DOCUMENT_TOKENS} GROUP BY word"

DOCUMENTS_WORD_LENGTH_HISTOGRAM_SQL = (
    f"SELECT length(word)::INT AS word_length, count(*) AS n FROM {_DOCUMENT_TOKENS} GROUP BY 1")

_TERMS = r"""(SELECT file_name, line_no, list_filter(list_transform(regexp_extract_all(line, '[^ \t\n\r\f]+'),
                      lambda w: trim(lower(w), '.,?!;:"''()')), lambda t: t <> '') AS terms FROM corpus_lines)"""

FILE_KEYWORDS_SQL = f"""
WITH c AS (SELECT file_name, term, count(*) AS n FROM (SELECT file_name, unnest(terms) AS term FROM {_TERMS}) GROUP BY 1, 2),
s AS (SELECT file_name, term, n, round(n * ln((SELECT count(DISTINCT file_name) FROM c)
                                            / count(*) OVER (PARTITION BY term)), 6) AS score FROM c)
SELECT * FROM (SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY score DESC, term)::INT AS rank,
                      term, n, score FROM s) WHERE rank <= 10"""

INVERTED_INDEX_SQL = f"""
SELECT term, file_name, list(DISTINCT line_no ORDER BY line_no) AS line_nos
FROM (SELECT file_name, line_no, unnest(terms) AS term FROM {_TERMS}) GROUP BY 1, 2"""

WORD_COLLOCATIONS_SQL = f"""
WITH b AS (SELECT unnest(terms[:-2]) AS first, unnest(terms[2:]) AS second FROM {_TERMS} WHERE len(terms) > 1),
n AS (SELECT first, second, count(*) AS n FROM b GROUP BY 1, 2),
p AS (SELECT first, second, n, sum(n) OVER () AS total, sum(n) OVER (PARTITION BY first) AS a,
             sum(n) OVER (PARTITION BY second) AS b FROM n)
SELECT first, second, n, ln(n * total::DOUBLE / (a * b)) AS pmi FROM p WHERE n >= 5"""
