"""Tokenising, word counts and length histograms, including the text report job."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from tallyloom.operators import text
from tallyloom.plans.reports import word_count_report, word_length_report
from tests.helpers import read_text_output, write_files


def lines_df(spark, lines):
    return spark.createDataFrame([(line,) for line in lines], "line string")


def test_case_and_punctuation_are_kept(spark):
    counts = dict(text.word_count(lines_df(spark, ["Cat cat cat."]), "line").collect())
    assert counts == {"Cat": 1, "cat": 1, "cat.": 1}


def test_only_five_separators_split_tokens(spark):
    # Vertical tab is not a separator, so it joins two words into one token.
    df = lines_df(spark, ["a\x0bb\tc\r\nd\fe  f ", "", "   ", None])
    words = sorted(r.word for r in text.tokenize(df, "line").collect())
    assert words == ["a\x0bb", "c", "d", "e", "f"]


def test_length_counts_code_points_or_utf16_units(spark):
    df = lines_df(spark, ["a😀 abc"])
    assert dict(text.word_length_histogram(df, "line").collect()) == {2: 1, 3: 1}
    assert dict(text.word_length_histogram(df, "line", utf16=True).collect()) == {3: 2}


def test_histogram_total_equals_token_total(spark):
    df = lines_df(spark, ["the quick brown fox", "jumps over the lazy dog!", "été 😀😀"])
    total_counts = text.word_count(df, "line").agg(F.sum("n")).first()[0]
    total_hist = text.word_length_histogram(df, "line").agg(F.sum("n")).first()[0]
    assert total_counts == total_hist == 11


def test_vocabulary_of_empty_corpus_is_zero(spark):
    row = text.vocabulary_size(lines_df(spark, ["", "  "]), "line").first()
    assert (row.n_tokens, row.n_words) == (0, 0)


def test_top_words_ranks_ties_by_word(spark):
    df = lines_df(spark, ["b a c b a d"])
    rows = [tuple(r) for r in text.top_words(df, "line", k=3).collect()]
    assert rows == [(1, "a", 2), (2, "b", 2), (3, "c", 1)]


def test_heavy_hitters_report_every_frequent_word(spark):
    df = lines_df(spark, ["x " * 50 + "y " * 30 + " ".join(f"w{i}" for i in range(20))])
    rows = dict(text.heavy_hitter_words(df, "line", phi=0.2).collect())
    assert rows == {"x": 50, "y": 30}


def test_word_count_report_sorts_and_refuses_existing_output(spark, scratch):
    src = write_files(os.path.join(scratch, "in"), {"a.txt": "b a\nc b \n", "b.txt": "a\n\nB"})
    out = os.path.join(scratch, "out")
    word_count_report(spark, src, out)
    assert read_text_output(out) == ["B\t1", "a\t2", "b\t2", "c\t1"]
    with pytest.raises(Exception):
        word_count_report(spark, src, out)


def test_length_report_orders_lengths_numerically(spark, scratch):
    src = write_files(os.path.join(scratch, "in"), {"a.txt": "a bb " + "x" * 10 + " yy\n"})
    out = os.path.join(scratch, "out")
    word_length_report(spark, src, out)
    assert read_text_output(out) == ["1\t1", "2\t2", "10\t1"]


def test_heavy_hitters_leave_out_counts_below_a_fractional_share(spark):
    df = spark.createDataFrame([("a a a b b c d e f g h",)], "line string")  # 11 tokens: a share of 0.2 is 2.2
    assert dict(text.heavy_hitter_words(df, "line", phi=0.2).collect()) == {"a": 3}


def test_terms_keywords_and_index(spark):
    rows = [("x", 1, 'The cat, the "Cat"!'), ("x", 2, "... (cat)"), ("y", 1, "the dog's"), ("z", 1, None), ("z", 2, " ")]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    words = [tuple(r)[:4] for r in text.file_keywords(df, "line").orderBy("file_name", "rank").collect()]
    assert words == [("x", 1, "cat", 3), ("x", 2, "the", 2), ("y", 1, "dog's", 1), ("y", 2, "the", 1)]
    index = {(r.term, r.file_name): r.line_nos for r in text.inverted_index(df, "line").collect()}
    assert index == {("cat", "x"): [1, 2], ("the", "x"): [1], ("the", "y"): [1], ("dog's", "y"): [1]}
    pairs = {(r.first, r.second): r.n for r in text.word_collocations(df, "line", min_count=1).collect()}
    assert pairs == {("the", "cat"): 2, ("cat", "the"): 1, ("the", "dog's"): 1}
    assert text.word_collocations(df.limit(0), "line").collect() == text.file_keywords(df.limit(0), "line").collect() == []


def one_error_apart(a, b):
    """Whether one insertion, deletion, replacement or swap of neighbours turns ``a`` into ``b``."""
    letters = set(b)
    cuts = [(a[:i], a[i:]) for i in range(len(a) + 1)]
    forms = {x + y[1:] for x, y in cuts if y} | {x + c + y for x, y in cuts for c in letters}
    forms |= {x + c + y[1:] for x, y in cuts if y for c in letters} | {x + y[1] + y[0] + y[2:] for x, y in cuts if len(y) > 1}
    return a != b and b in forms


def test_misspelled_words_equal_a_comparison_of_all_pairs(spark):
    # Made-up words of few letters, so that many are close to one another, and one huge token.
    draw = random.Random(5)
    counts = {"".join(draw.choices("abé😀", k=draw.randint(3, 6))): draw.choice([1, 1, 2, 3, 4, 9, 12]) for _ in range(300)}
    lines = [" ".join([word] * n) for word, n in counts.items()] + ["x" * 200_000, "", None]
    expected = {}
    for word, n in counts.items():
        close = [(-m, other) for other, m in counts.items() if min(len(word), len(other)) >= 4 and m >= 3 * n and one_error_apart(word, other)]
        if close:
            expected[word] = (n, min(close)[1], -min(close)[0])
    found = text.misspelled_words(lines_df(spark, lines), "line", factor=3).collect()
    assert len(expected) > 50 and len(found) == len(expected)
    assert {r.word: (r.n, r.suggestion, r.suggestion_n) for r in found} == expected
