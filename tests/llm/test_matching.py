"""Benchmark passages, spelling variants and tokenizer alignment against plain versions of their rules."""

from __future__ import annotations

import hashlib
import os
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyloom.llm import token_alignment
from tallyloom.llm.common import row_keys, split_by_keys
from tallyloom.llm.passage_index import contamination
from tallyloom.llm.spelling_variants import group_variants, near_words
from tallyloom.llm.token_alignment import align_tokenizers, byte_level_tokens, common_ends

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
WORDS = re.compile("[^\x00-/:-`{-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORDS.findall((text or "").translate(LOWER))


def plain_hits(text, items, window):
    """Positions of the words of ``text`` in windows of ``items``, and the items found."""
    own, hit, found = words(text), set(), set()
    for name, item in items:
        wanted = words(item)
        size = min(window, len(wanted))
        for i in range(len(wanted) - size + 1 if wanted else 0):
            for j in range(len(own) - size + 1):
                if own[j:j + size] == wanted[i:i + size]:
                    hit.update(range(j, j + size))
                    found.add(str(name))
    return len(own), len(hit), sorted(found)


def test_benchmark_passages_equal_a_plain_search(spark):
    rng = np.random.default_rng(7)
    base = [" ".join(f"w{x}" for x in rng.integers(0, 12, 30)) for _ in range(4)]  # few words, so that parts meet by chance
    items = [(i, t) for i, t in enumerate([*base, "One short item", "É é", None, "", "...", "One short item"])] + [(None, base[0])]
    texts = [None, "", "?!", base[0], base[1].upper(), base[2][30:] + " x " + base[3], "a one, SHORT\nitem! one short", "É é É", "é é",
             " ".join(base) * 20, base[0], *(" ".join(f"w{x}" for x in rng.integers(0, 12, 60)) for _ in range(10))]
    docs = spark.createDataFrame([(i % 19, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, items string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in contamination(docs, bench, window=5).collect())
    named = [(i, t) for i, t in items if i is not None]
    assert found == sorted((i % 19, *plain_hits(t, named, 5)) for i, t in enumerate(texts))
    assert contamination(docs.limit(0), bench).collect() == []
    assert {r.n_hit for r in contamination(docs, bench.limit(0)).collect()} == {0}


def test_slack_finds_passages_with_a_word_put_in(spark):
    item = "alpha beta gamma delta epsilon zeta"
    docs = spark.createDataFrame([(0, item), (1, item.replace("delta", "new delta")), (2, "zeta alpha")], "doc_id long, text string")
    bench = spark.createDataFrame([(0, item)], "item_id long, text string")
    hits = {slack: {r.doc_id: r.n_hit for r in contamination(docs, bench, window=6, slack=slack).collect()} for slack in (0, 1)}
    assert hits == {0: {0: 6, 1: 0, 2: 0}, 1: {0: 6, 1: 6, 2: 0}}


def test_rows_are_split_by_keys_without_losing_a_match(spark):
    rows = spark.range(2000).select("id", *row_keys(F.col("id")))
    near, far = split_by_keys(rows, rows.where("id % 50 = 0"), "k1")
    near, far = ({r.id for r in x.collect()} for x in (near, far))
    assert {*range(0, 2000, 50)} <= near and len(near) < 60 and near | far == {*range(2000)} and not near & far


def one_error(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_near_words_equal_all_pairs(spark):
    rng = np.random.default_rng(8)
    texts = {"".join(rng.choice([*"abé"], rng.integers(3, 9))) for _ in range(700)} | {"aaa", "aaaa", "aaaaaaaa"}
    table = spark.createDataFrame([(w, 1) for w in sorted(texts)], "word string, n long")
    found = sorted((r.word, r.near) for r in near_words(table).collect())
    assert found == sorted((a, b) for a in texts for b in texts if one_error(a, b))


def test_forms_and_roots(spark):
    counts = {"stable": 3000, "stabel": 90, "stale": 50, "stables": 500, "stablest": 80, "tables": 40, "winter": 5, "wintr": 2, None: 9, "": 4}
    table = spark.createDataFrame([*counts.items(), ("winter", 1)], "word string, n long")
    found = {r.word: tuple(r)[1:] for r in group_variants(table, 5, 3, 5).collect()}
    assert found == {"stable": (None, "stable", 3000, 2, None), "stabel": (None, "stabel", 90, 0, None), "stale": ("stable", "stable", 50, 1, 3000),
                     "stables": ("stable", "stable", 500, 3, 3000), "stablest": ("stables", "stable", 80, 1, 500),
                     "tables": ("stables", "stable", 40, 1, 500), "winter": (None, "winter", 6, 0, None)}
    assert group_variants(table.limit(0)).collect() == []


def test_common_ends():
    rng = np.random.default_rng(9)
    for n, m in ((0, 5), (5, 0), (1, 1), (300, 20), (20, 300), (500, 500)):
        a, b = (np.unique(np.r_[rng.integers(1, 1000, k), [1000] * (k > 0)]) for k in (n, m))
        in_a, in_b = common_ends(a, b)
        assert (a[in_a] == b[in_b]).all() and {*a[in_a]} == {*a} & {*b}


def test_pairs_are_counted_for_some_texts_at_a_time():
    links = np.random.default_rng(1).integers(0, 1000, (10_000, 400))
    rows = pa.record_batch({"links": [x.tobytes() for x in links]})
    tracemalloc.start()
    try:
        found = np.zeros(1000, np.int64)
        for counts in token_alignment._count_pairs(iter([rows])):
            found[counts["pair"].to_numpy()] += counts["n"].to_numpy()
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (found == np.bincount(links.ravel())).all()
    assert most < links.nbytes


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
@pytest.mark.parametrize("known", [0, 40, 1 << 22])
def test_alignment_equals_the_libraries(spark, monkeypatch, known):
    monkeypatch.setattr(token_alignment, "KNOWN_PAIRS", known)
    with open(os.path.join(TOKENIZERS, "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    with open(os.path.join(TOKENIZERS, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    first, second = Tokenizer.from_str(definition), sentencepiece.SentencePieceProcessor(model_proto=model)
    first.encode_special_tokens = True
    names = {i: token for token, i in byte_level_tokens(definition).items()}

    def piece(i):
        name = second.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if second.is_byte(i) else name.replace("▁", " ").encode()

    # Made-up texts.
    texts = [None, "", " ", "a▁b", "Don't  stop\n\n  now \n", "tab\t  x\t\n \ty　 z\xa0\xa0 q  ", "<|endoftext|> <s></s> 漢字🙂 é", "x" * 3000,
             "#\x1c \x1d# \x85 ", "Don't  stop\n\n  now \n", "end  ", "many words " * 500]
    expected, links, counts = [], [], Counter()
    for text in texts:
        a, b = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        raw = (" " + (text or "")).encode()
        if not text or b"".join(map(names.get, a)) != raw or b"".join(map(piece, b)) != raw:
            a = b = []
        ends = dict(zip(np.cumsum([len(names[i]) for i in a]).tolist(), range(1, len(a) + 1), strict=True))
        own, groups, i, j = [], [], 0, 0
        for k, end in enumerate(np.cumsum([len(piece(x)) for x in b]).tolist(), 1):
            if end in ends:
                own.append((a[ends[end] - 1], b[k - 1]))
                groups.append(f"{','.join(map(str, a[i:ends[end]]))}|{','.join(map(str, b[j:k]))}")
                i, j = ends[end], k
        links.append(own)
        counts.update(own)
        expected.append((len(a), len(b), len(own), len(own), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, links string")
    found = {r.doc_id: r for r in align_tokenizers(docs, definition, model).collect()}
    for i, own in enumerate(links):
        best = sum(counts[p] == max(n for q, n in counts.items() if q[1] == p[1]) for p in own)
        r = found[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256) == expected[i], texts[i]
        assert (r.n_best, r.count_sum) == (best, sum(counts[p] for p in own))
    assert align_tokenizers(docs.limit(0), definition, model).collect() == []
