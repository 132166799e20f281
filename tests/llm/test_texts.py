"""Text operators against plain versions of their rules, with nulls, empty and long texts, and repeats."""

from __future__ import annotations

import os
import tracemalloc
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import WordPiece

from tallyloom.llm import domain_score, quality_model, simhash
from tallyloom.llm.decision_list import judge, keep, keep_good, learn_rules, with_text_statistics
from tallyloom.llm.line_dedup import remove_repeated_lines
from tallyloom.llm.pieces import decode_pieces, encode_and_decode, encode_pieces, vocabulary
from tallyloom.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tallyloom.llm.token_counts import LongestMatch, count_tokens, piece_vocabulary
from tallyloom.llm.token_files import Code, code_lengths, read_token_files, write_token_files

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
# Made-up texts.
TEXTS = [None, "", " ", "\n\n", "One line", " two  spaces \n and\ttabs ", "naïve café ﬁ ½ 漢字 🙂 é", "a▁b ▁▁ c", "<s></s><0x41>",
         "Don't!! stop... it's 1234 $$$ ≠", "long " * 3000, "x" * 5000, "One line", "İstanbul ΣΑΣ end\x1f.", "\x00\x0b\x0c"]


def table(spark, texts=TEXTS):
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, size string")


@needs_tokenizers
def test_pieces_equal_the_library(spark):
    with open(os.path.join(TOKENIZERS, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    docs = table(spark).withColumn("ids", encode_pieces(F.col("text"), model))
    for row in docs.withColumn("back", decode_pieces(F.col("ids"), model)).collect():
        assert row.ids == library.encode(row.text or "", add_eos=True)
        assert row.back == library.decode(row.ids)
    once = table(spark).select(encode_and_decode(F.col("text"), model).alias("found")).select("found.ids", "found.text")
    assert sorted(once.collect()) == sorted((row.ids, row.back) for row in docs.withColumn("back", decode_pieces(F.col("ids"), model)).collect())
    assert once._jdf.queryExecution().optimizedPlan().toString().count("both(") == 1  # one encoding for both columns
    broken = [library.piece_to_id(f"<0x{b:02X}>") for b in (0xE6, 0xBC, 0x41, 0xFF)]
    assert vocabulary(model).decode(broken) == library.decode(broken)
    assert table(spark, []).select(encode_pieces(F.col("text"), model)).collect() == []


@needs_tokenizers
def test_token_counts_equal_word_pieces(spark):
    text = piece_vocabulary(os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    pieces = {p: i for i, p in enumerate(dict.fromkeys([*text.split("\n"), "[UNK]"]))}
    library = Tokenizer(WordPiece(pieces, unk_token="[UNK]", max_input_chars_per_word=10**6))
    for row in table(spark).withColumn("n", count_tokens(F.col("text"), text)).collect():
        words = (row.text or "").encode().split()
        assert row.n == sum(len(library.encode(w.decode()).ids) for w in words)


def test_longest_match_falls_back_over_links():
    counter = LongestMatch("abcd\nab\na\n##c\n##bcx\n##b\n##dd")
    assert [counter.count(w) for w in ("abcd", "abc", "abcx", "abcdd", "ac", "zz", "a")] == [1, 2, 1, 1, 2, 1, 1]


@needs_tokenizers
def test_token_files_give_back_the_ids(spark, scratch):
    with open(os.path.join(TOKENIZERS, "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    library = Tokenizer.from_str(definition)
    special = ["<|endoftext|>", "one<|endoftext|>Two <|startoftext|><|endoftext|> x <|ENDOFTEXT|>", "a <|endoftext|"]
    for name, texts in {"full": [*special, *TEXTS], "empty": []}.items():
        write_token_files(table(spark, texts).orderBy(F.desc("doc_id")), f"{scratch}/{name}", definition, end_id=1)
        found, start = {r.id: r for r in read_token_files(spark, f"{scratch}/{name}").collect()}, 0
        assert len(found) == len(texts)
        for i, text in enumerate(texts):
            ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
            assert (found[i].start, zlib.crc32(found[i].ids)) == (start, zlib.crc32(ids.tobytes())), text
            start += len(ids)


def test_code_is_short_and_reversible():
    rng = np.random.default_rng(1)
    counts = (1e6 / np.arange(1, 400) ** 2).astype(np.int64) + 1
    lengths = code_lengths(counts, 11)
    assert lengths.max() <= 11 and sum(2.0**-lengths) == 1
    assert (counts * lengths).sum() <= (counts * code_lengths(counts, 10)).sum()
    code, ids = Code(np.arange(399), lengths), rng.integers(0, 399, 1000)
    bits, marks = code.encode(ids)
    assert (code.decode(bits, marks.copy(), np.array([256, 256, 256, 232])) == ids).all()


def fingerprint(text):
    words = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = [" ".join(f"w{x}" for x in rng.integers(0, 500, 400)) for _ in range(12)]
    texts = TEXTS + base + [t.replace(t.split()[9], "other", 1) for t in base] + base[:3]
    prints = [fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    found = {r.doc_id: r for r in near_duplicate_groups(table(spark, texts), 4, 4).collect()}
    assert [found[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [found[i].component_id for i in range(len(texts))] == group
    kept = drop_near_duplicates(table(spark, texts), 4, 4)
    assert kept.columns == ["doc_id", "text", "size"] and sorted(r.doc_id for r in kept.collect()) == sorted(set(group))
    assert near_duplicate_groups(table(spark, []), 4, 4).collect() == []


def groups(members, links):
    """The smallest member that each one is linked to."""
    least, before = {m: m for m in members}, None
    while least != before:
        before = dict(least)
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_crowded_cells_are_split_and_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL_VARIANTS", 1 << 12)
    rng = np.random.default_rng(4)
    near = {0xFEDCBA9876543210 ^ sum(1 << int(b) for b in rng.choice(24, 3, replace=False)) for _ in range(300)}
    prints = sorted(near | {int(x) for x in rng.integers(0, 1 << 63, 50)})
    rows = spark.createDataFrame([(p - (p >> 63 << 64),) for p in prints], "print long")
    for bits, cells in simhash._cells(rows, 2):
        sizes = Counter()
        for cell, p in cells.collect():
            spent = ((p % (1 << 64) >> (64 - bits)) ^ (cell % (1 << 64))).bit_count()
            sizes[cell] += len(simhash._masks(64 - bits, 2 - spent))
        assert max(sizes.values(), default=0) <= 4 << 12
    links = [(r.a % (1 << 64), r.b % (1 << 64)) for r in simhash.near_links(rows, 4).collect()]
    assert groups(prints, links) == groups(prints, [(p, q) for p in prints for q in prints if p < q and (p ^ q).bit_count() <= 4])


def test_later_passages_go_and_first_ones_stay(spark):
    texts = ["x\na\nb\nc\ny", "p\na\n\nb\nc\nq", "a\nb\nc\nd", "a\nb", None, "", "a\nb\nc\nd"]
    found = {r.doc_id: r for r in remove_repeated_lines(table(spark, texts)).collect()}
    assert [found[i].text for i in range(7)] == [texts[0], "p\nq", "d", "a\nb", None, "", ""]
    assert found[1].removed_lines == 4 and found[0].size == "clash"


def test_texts_that_share_an_id_are_told_apart(spark):
    texts = ["a\nb\nc", "x\ny\nz", "a\nb\nc\nd", "e\nf\ng\nh", "e\nf\ng\nh"]
    rows = spark.createDataFrame([*zip((0, 1, 2, 2, 2), texts, strict=True)], "doc_id long, text string")
    assert sorted(r.text for r in remove_repeated_lines(rows).collect()) == ["a\nb\nc", "d", "e\nf\ng\nh", "e\nf\ng\nh", "x\ny\nz"]
    rows = spark.createDataFrame([(1, "one text here"), (2, "one text here"), (2, "another text there"), (None, "one text here")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.text) for r in drop_near_duplicates(rows, 2, 2).collect()) == [
        (0, "one text here"), (1, "one text here"), (2, "another text there")]


def test_long_passages_on_few_lines_go(spark):
    long, half, other = (" ".join(f"{c}{i}" for i in range(n)) for c, n in (("a", 51), ("b", 30), ("c", 21)))
    texts = [long, f"x\n{long}\ny", f"{half}\n{other}", f"x\n{half}\n\n{other}", half, f"{half}\nz", long[4:], long[4:]]
    found = {r.doc_id: r.text for r in remove_repeated_lines(table(spark, texts)).collect()}
    assert [found[i] for i in range(8)] == [long, "x\ny", texts[2], "x", half, texts[5], long[4:], long[4:]]


def test_text_statistics(spark):
    texts = ["a b c a b c d", "x # $\nx # $\n \n", None, "one two", "r " * 2000]
    rows = with_text_statistics(table(spark, texts), "text").orderBy("doc_id").collect()
    assert [tuple(r)[3:] for r in rows] == [(7, 7, 0, 0, 6), (6, 6, 4, 1, 6), (0, 0, 0, 0, 0), (2, 6, 0, 0, 0), (2000, 2000, 0, 0, 2000)]


def graded(spark, n=400):
    """Made-up documents: every fourth is full of signs and labelled poor."""
    rng = np.random.default_rng(5)
    words = [[f"w{x}" for x in rng.integers(0, 3000, 60 + i % 50)] for i in range(n)]
    texts = [" ".join(w + "#$" if i % 4 == 0 else w for w in ws) for i, ws in enumerate(words)]
    labels = spark.createDataFrame([(i, i % 4 != 0) for i in range(0, n, 2)] + [(None, True), (1, None)], "doc_id long, good boolean")
    return table(spark, texts + [None, ""]), labels


def test_learned_rules_catch_unlabelled_poor_texts(spark):
    docs, labels = graded(spark)
    verdict, rules = judge(docs, labels)
    kept = {r.doc_id for r in verdict.collect() if r.kept}
    assert rules and len(kept ^ {i for i in range(400) if i % 4}) <= 4  # 1% of the documents
    assert {r.doc_id for r in keep_good(docs, labels).collect()} == kept
    assert judge(docs, labels.limit(0))[1] == []


def test_rare_kind_of_poor_text_is_learned(spark):
    poor = F.col("id") % 100 == 0  # a hundredth of the documents, which only their length gives away
    rows = spark.range(20_000).select("id", (~poor).alias("good"), F.when(poor, 90_000).otherwise(100 + F.col("id") % 997).alias("n_words"))
    rows = rows.withColumns({"word_chars": F.col("n_words") * 5, "n_symbols": F.lit(0), "n_dup_lines": F.lit(0), "n_repeat_words": F.lit(0)})
    kept = rows.where(keep(learn_rules(rows)))
    assert kept.where("good").count() == 19_800 and kept.count() == 19_800


def test_quality_model_on_unseen_texts(spark):
    docs, labels = graded(spark)
    rows = docs.select(F.col("doc_id").alias("id"), quality_model.text_features(F.col("text")).alias("features"))
    seen = labels.select(F.col("doc_id").alias("id"), F.col("good").cast("int").alias("label"))
    model = quality_model.train(rows, seen)
    scores = {r[0]: r[1] for r in rows.select("id", quality_model.score(F.col("features"), model)).collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == 402
    assert min(scores[i] for i in range(1, 400, 2)) > 0.5 > max(scores[i] for i in range(0, 400, 4))
    empty = quality_model.train(rows, seen.limit(0))
    assert empty.score(np.zeros((1, len(quality_model.FEATURES)))) == 0.5


def plain_losses(texts, target, i):
    """Both losses of text ``i`` by models of the other texts."""
    split = [(t or "").encode().split() for t in texts]
    vocabulary = len({w for ws in split for w in ws})
    totals = [sum(len(ws) for j, ws in enumerate(split) if j in among) for among in (target, range(len(texts)))]
    result = []
    for among, scale in ((target, 1.0), (range(len(texts)), totals[0] / totals[1])):
        pairs = Counter(p for j in among if j != i for p in zip([b"", *split[j]], split[j], strict=False))
        previous, word = Counter(), Counter()
        for (a, b), n in pairs.items():
            previous[a] += n
            word[b] += n
        losses = [-np.log((pairs[a, b] * scale + 20 * (word[b] * scale + 0.5) / (word.total() * scale + 0.5 * vocabulary))
                          / (previous[a] * scale + 20)) for a, b in zip([b"", *split[i]], split[i], strict=False)]
        result.append(np.mean(losses) if losses else 0.0)
    return result


@pytest.mark.parametrize(("frequent", "bucket_words"), [(1, 8), (4, 8), (20, 40), (1 << 20, 8), (1 << 20, 1 << 21)])
def test_domain_losses_equal_plain_counts(spark, monkeypatch, frequent, bucket_words):
    monkeypatch.setattr(domain_score, "FREQUENT", frequent)
    monkeypatch.setattr(domain_score, "BUCKET_WORDS", bucket_words)
    texts = ["red blue red blue"] * 5 + ["green grey green grey"] * 20 + [None, "red blue", "green  grey\n", "unknown"]
    target = spark.createDataFrame([(i,) for i in [*range(5), 0, None]], "doc_id long")
    found = {r.doc_id: r for r in domain_score.domain_losses(table(spark, texts), target).collect()}
    for i, text in enumerate(texts):
        assert found[i].n_tokens == len((text or "").split())
        assert np.allclose([found[i].target_loss, found[i].background_loss], plain_losses(texts, range(5), i))
    assert found[26].target_loss < found[26].background_loss and found[27].target_loss > found[27].background_loss


def test_domain_losses_tell_rare_words_apart(spark):
    common = [f"w{i}" for i in range(3000)]  # each more frequent than the words that differ
    texts = [" ".join(common)] * 8 + ["enzyme assay"] * 4 + ["gearbox clutch"] * 4
    target = spark.createDataFrame([(i,) for i in (0, 1, 8, 9)], "doc_id long")
    found = {r.doc_id: r.target_loss - r.background_loss for r in domain_score.domain_losses(table(spark, texts), target).collect()}
    assert found[11] < 0 < found[15]


def test_domain_losses_of_empty_tables(spark):
    docs, target = table(spark, ["a b"]), spark.createDataFrame([(0,)], "doc_id long")
    assert domain_score.domain_losses(docs.limit(0), target).collect() == []
    assert [r.n_tokens for r in domain_score.domain_losses(docs, target.limit(0)).collect()] == [2]


def test_scoring_a_part_takes_little_memory(monkeypatch):
    monkeypatch.setattr(domain_score, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    words = np.random.default_rng(1).integers(0, 50_000, (3000, 200)).astype(str)
    rows = pa.record_batch({"id": range(3000), "own": [i % 2 for i in range(3000)], "text": [" ".join(x).encode() for x in words]})
    part = pa.Table.from_batches(domain_score._parts(iter([rows])))
    found = domain_score.Entries.of(part, 1)
    columns = zip(domain_score.COUNTS, found.counts(), strict=True)
    answers = pa.table({"bucket": [0], "entries": [len(found.key)], **{name: [domain_score._narrow(x[found.order])] for name, x in columns}})
    models = domain_score.Models(np.array([3e5, 6e5]), 50_000)
    whole = domain_score._losses(models, 1, part, answers)
    monkeypatch.setattr(domain_score, "SCORED_WORDS", 1 << 14)
    tracemalloc.start()
    try:
        sliced = domain_score._losses(models, 1, part, answers)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sliced.equals(whole)
    assert most < 150 * words.size


def test_domain_counts_travel_once_for_each_part(spark, monkeypatch):
    tables, store = {}, domain_score.stored
    monkeypatch.setattr(domain_score, "stored", lambda df, name, **options: tables.setdefault(name, store(df, name, **options)))
    monkeypatch.setattr(domain_score, "BUCKET_WORDS", 100)
    found = domain_score.domain_losses(table(spark, ["a b c d"] * 400).coalesce(1), spark.createDataFrame([(0,)], "doc_id long"))
    assert found.count() == 400
    # Four words, the start of a text and four pairs; not once more for each text.
    assert tables["entry-counts"].agg(F.sum("entries")).first()[0] == 9
