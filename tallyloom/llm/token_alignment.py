"""Align the tokens that two tokenizers make of the same texts, and count which token ids end together.

Tokens of both kinds are turned into lists of byte offsets at which they end. The shorter list
drives a galloping search into the longer one: from a first guess the steps double until an
end is passed, and a binary search finishes. Offsets in both lists are common ends. They cut
the tokens into groups of equal text, and the ranks of neighbouring common ends differ by the
number of tokens in a group.

One tokenizer is a byte-level BPE file, the other a merge-type SentencePiece model. Neither has tokens
that go on from a letter or sign into white space, so texts are cut there, and each distinct
part is encoded and aligned once for every cache filling, many parts at once.

Counts of id pairs cover the whole corpus. The most frequent pairs, a bounded number, are looked up
where the texts' links are read; links of rarer pairs are joined to their counts by shuffle.

Texts that are null or empty, or that a tokenizer doesn't keep byte by byte, have no tokens. Repeated
rows are separate rows. A very long text is one row of numbers, a few bytes for each token.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.common import Parts, stored

MARK = "▁"
KNOWN_PAIRS = 1 << 22  # so many id pairs at most are held by each worker, 17 bytes each
TEXTS_AT_ONCE = 1024
PARTS_AT_ONCE = 500
# The byte-level tokenizer's split pattern.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PARTS = re.compile("[ \n]*[^ \n]+|[ \n]+")
OTHER_WHITE = re.compile("[^\\S \n]")
BORDERS = re.compile(f"(?<=[^{WHITE}])(?=[ \n])")  # the same parts where other white space occurs


def rank_of_ends(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """For each offset in ``short``, the rank of the first offset in ``long`` that is not smaller. Both increase."""
    low = np.arange(len(short)) * len(long) // max(1, len(short))
    high = low.copy()
    for side, beyond, step in ((low, lambda i, x: (i > 0) & (long[i - 1] >= x), -1), (high, lambda i, x: (i < len(long)) & (long[np.minimum(i, len(long) - 1)] < x), 1)):
        left = np.flatnonzero(beyond(side, short))
        while len(left):
            side[left] = np.clip(side[left] + step, 0, len(long))
            left = left[beyond(side[left], short[left])]
            step *= 2
    left = np.flatnonzero(low < high)
    while len(left):
        middle = (low[left] + high[left]) // 2
        before = long[middle] < short[left]
        low[left[before]] = middle[before] + 1
        high[left[~before]] = middle[~before]
        left = left[low[left] < high[left]]
    return low


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranks, in ``a`` and in ``b``, of the offsets that both lists have."""
    if len(a) > len(b):
        return common_ends(b, a)[::-1]
    rank = rank_of_ends(a, b)
    met = np.flatnonzero((rank < len(b)) & (b[np.minimum(rank, len(b) - 1)] == a)) if len(b) else np.zeros(0, np.int64)
    return met, rank[met]


def byte_level_tokens(definition: str) -> dict[bytes, int]:
    """Bytes of each ordinary token of a byte-level BPE file. Printable bytes stand for themselves, the others for code points from 256 on."""
    loaded = json.loads(definition)
    if loaded["model"]["type"] != "BPE" or loaded["pre_tokenizer"]["type"] != "ByteLevel" or loaded["normalizer"]:
        raise ValueError("a byte-level BPE tokenizer without a normalizer is needed")
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = dict(zip(map(chr, printable), printable, strict=True)) | {chr(256 + i): b for i, b in enumerate(others)}
    special = {token["content"] for token in loaded["added_tokens"]}
    return {bytes(map(byte.__getitem__, token)): i for token, i in loaded["model"]["vocab"].items() if token not in special}


def _pick(values: np.ndarray, starts: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches ``which`` of ``values``, put together, and the size of each; stretch i begins at ``starts[i]``."""
    sizes = starts[which + 1] - starts[which]
    ends = np.cumsum(sizes)
    return values[np.repeat(starts[which] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)], sizes


class Aligner:
    """Aligned tokens of texts, put together from those of their parts.

    For each part it keeps the ids of both tokenizers, group after group, as ``3 * id + sign``, where the
    sign says what follows: a further token, the second tokenizer's tokens, or a new group. It also keeps the
    ids that end together, as ``a << 32 | b``.
    """

    def __init__(self, definition: str, model: bytes, cached: int = 400_000):
        tokens = byte_level_tokens(definition)
        self.first = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=tokens, special_tokens={})
        self.second = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes_b = [bytes([int(p[3:5], 16)]) if library.is_byte(i) else p.replace(MARK, " ").encode()
                        for i, p in enumerate(map(library.id_to_piece, range(library.vocab_size())))]
        self.size_a = np.zeros(max(tokens.values()) + 1, np.int64)
        self.size_a[[*tokens.values()]] = [*map(len, tokens)]
        self.size_b = np.array([*map(len, self.bytes_b)])
        self.names = np.array([f"{i}{sign}" for i in range(max(len(self.size_a), len(self.size_b))) for sign in ",|;"], "S")
        self.cached = cached
        self._forget()

    def _forget(self) -> None:
        self.parts = Parts()
        self.ids, self.links = np.zeros(0, np.int32), np.zeros(0, np.int64)
        self.id_starts = self.link_starts = np.zeros(1, np.int64)
        self.sizes, self.kept = np.zeros((2, 0), np.int64), np.zeros(0, bool)

    def _learn(self, parts: list[str]) -> list[tuple[np.ndarray, ...]]:
        """Encode and align new parts as one text: ids, where they start, links, where they start, numbers of tokens, kept or not."""
        text = " ." + "".join(parts)  # the second tokenizer puts the space there by itself
        a = self.first.encode_to_numpy(text, disallowed_special=()).astype(np.int64)
        b = self.second.encode(text[1:], num_threads=1)
        if b"".join(map(self.bytes_b.__getitem__, b)) != text.encode():
            if len(parts) > 1:
                return [x for part in parts for x in self._learn([part])]
            nothing = np.zeros(0, np.int64)
            return [(nothing, np.zeros(1, np.int64), nothing, np.zeros(1, np.int64), np.zeros((2, 1), np.int64), np.zeros(1, bool))]
        b = np.array(b, np.int64)
        ends_a, ends_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        in_a, in_b = common_ends(ends_a, ends_b)
        borders = np.cumsum([2, *(len(part.encode()) for part in parts)])
        at = np.searchsorted(ends_a[in_a], borders)
        if not (ends_a[np.r_[in_a, 0][at]] == borders).all():
            raise ValueError("a token crosses the border between two parts of a text")
        # Of each group, first the tokens of a, then those of b.
        ids = np.empty(len(a) + len(b), np.int64)
        for own, met, others, sign in ((a, in_a, np.r_[0, in_b + 1], 1), (b, in_b, np.r_[in_a + 1, len(a)], 2)):
            codes = 3 * own
            codes[met] += sign
            ids[np.arange(len(own)) + others[np.searchsorted(met, np.arange(len(own)))]] = codes
        cut_a, cut_b = in_a[at] + 1, in_b[at] + 1
        return [(ids[cut_a[0] + cut_b[0]:], (cut_a + cut_b - cut_a[0] - cut_b[0])[:-1], (a[in_a] << 32 | b[in_b])[at[0] + 1:], (at - at[0])[:-1],
                 np.array([np.diff(cut_a), np.diff(cut_b)]), np.ones(len(parts), bool))]

    def _learn_new(self, parts: list[str]) -> None:
        found, run = [], []
        for part in parts:
            run.append(part)
            if len(run) == PARTS_AT_ONCE or part[-1].isspace():  # the white space at a text's end must not meet that of another part
                found += self._learn(run)
                run = []
        found += self._learn(run) if run else []
        for values, starts, new, new_starts in (("ids", "id_starts", 0, 1), ("links", "link_starts", 2, 3)):
            before = np.cumsum([len(getattr(self, values)), *(len(x[new]) for x in found)])
            setattr(self, starts, np.concatenate([getattr(self, starts)[:-1], *(x[new_starts] + n for x, n in zip(found, before, strict=False)), before[-1:]]))
            setattr(self, values, np.concatenate([getattr(self, values), *(x[new] for x in found)], dtype=getattr(self, values).dtype, casting="same_kind"))
        self.sizes = np.concatenate([self.sizes, *(x[4] for x in found)], axis=1)
        self.kept = np.concatenate([self.kept, *(x[5] for x in found)])

    def align(self, texts: list[str]) -> list[tuple[bytes, bytes, int, int]]:
        """``(groups, links, n_a, n_b)`` of each text: groups such as ``1,2|3;4|5,6``, and the packed links."""
        if len(self.parts) > self.cached:
            self._forget()
        cut = [(BORDERS.split if OTHER_WHITE.search(text) else PARTS.findall)(" " + text) if text else [] for text in texts]
        counts = np.array([*map(len, cut)], np.int64)
        known = len(self.parts)
        which = np.fromiter(map(self.parts.__getitem__, chain.from_iterable(cut)), np.int64, counts.sum())
        if len(self.parts) > known:
            self._learn_new([*islice(self.parts, known, None)])
        kept = np.logical_and.reduceat(np.r_[self.kept[which], True], np.cumsum(counts) - counts) & (counts > 0)
        which, counts = which[np.repeat(kept, counts)], np.where(kept, counts, 0)
        ends = np.cumsum(counts)
        ids, id_sizes = _pick(self.ids, self.id_starts, which)
        links, link_sizes = _pick(self.links, self.link_starts, which)
        id_ends, link_ends, n_a, n_b = (np.r_[0, np.cumsum(x)][np.r_[0, ends]].tolist() for x in (id_sizes, link_sizes, *self.sizes[:, which]))
        # Names are padded with zero bytes, which go.
        return [(self.names[ids[id_ends[i]:id_ends[i + 1]]].tobytes().translate(None, b"\0")[:-1], links[link_ends[i]:link_ends[i + 1]].tobytes(),
                 n_a[i + 1] - n_a[i], n_b[i + 1] - n_b[i]) for i in range(len(texts))]


@functools.lru_cache(maxsize=1)
def _aligner(definition: str, model: bytes) -> Aligner:
    return Aligner(definition, model)


def aligned_tokens(docs: DataFrame, definition: str, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_a, n_b, groups_sha256, links)`` of each row of ``docs``; ``links`` as in :class:`Aligner`."""
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(definition, model)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                found = aligner.align([x or "" for x in part.column(1).to_pylist()])
                groups, links, n_a, n_b = zip(*found, strict=True)
                digests = [hashlib.sha256(x).hexdigest() if x else "" for x in groups]
                yield pa.record_batch([part.column(0), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(digests, pa.string()),
                                       pa.array(links, pa.binary())], ["id", "n_a", "n_b", "groups_sha256", "links"])

    body = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return body.mapInArrow(align, f"id {docs.schema[id_col].dataType.simpleString()}, n_a long, n_b long, groups_sha256 string, links binary")


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(pair, n)`` of some texts at a time, whose links are in the first column."""
    _aligner.cache_clear()  # this worker may still hold one from aligning
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            links = np.frombuffer(b"".join(batch.column(0).slice(at, TEXTS_AT_ONCE).to_pylist()), np.int64)
            pair, n = np.unique(links, return_counts=True)
            yield pa.record_batch({"pair": pair, "n": n.astype(np.int64)})


def pair_counts(tokens: DataFrame) -> DataFrame:
    """``(pair, n, best)``: how many links have each pair of ids, and whether no other pair of its second id has more."""
    pairs = stored(tokens.select("links").mapInArrow(_count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")), "id-pairs")
    second = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))
    most = stored(pairs.groupBy(second.alias("second")).agg(F.max("n").alias("most")), "best-pairs")
    return stored(pairs.join(most, second == F.col("second")).select("pair", "n", (F.col("n") == F.col("most")).alias("best")), "pair-counts")


def link_scores(tokens: DataFrame, pairs: DataFrame) -> DataFrame:
    """``(row, n_best, count_sum)`` of each row of ``tokens``, which has ``row`` and ``links``."""
    level = F.floor(F.log2("n")).cast("int")
    levels = sorted(pairs.groupBy(level.alias("level")).count().collect(), reverse=True)  # 64 rows at most
    total, least = 0, 64
    for row in levels:
        total += row["count"]
        if total > KNOWN_PAIRS:
            break
        least = row["level"]
    known = pairs.where(level >= least).toArrow().sort_by("pair")
    pair, n, best = (known[c].to_numpy() for c in ("pair", "n", "best"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _aligner.cache_clear()
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                packed = part.column(1).to_pylist()
                links = np.frombuffer(b"".join(packed), np.int64)
                distinct, which = np.unique(links, return_inverse=True)
                place = np.minimum(np.searchsorted(pair, distinct), max(0, len(pair) - 1))
                found = pair[place] == distinct if len(pair) else np.zeros(len(distinct), bool)
                values = np.zeros((2, len(distinct)), np.int64)
                values[:, found] = best[place[found]], n[place[found]]
                ends = np.cumsum([0, *(len(x) // 8 for x in packed)])
                sums = [np.diff(np.r_[0, np.cumsum(v[which])][ends]) for v in values]
                rare = np.flatnonzero(~found[which])
                rests = pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, ends), pa.int32()), pa.array(links[rare]))
                yield pa.record_batch([part.column(0), pa.array(sums[0]), pa.array(sums[1]), rests], ["row", "n_best", "count_sum", "rare"])

    scored = tokens.select("row", "links").mapInArrow(score, "row long, n_best long, count_sum long, rare array<long>")
    scored = stored(scored, "link-scores")
    rare = scored.select("row", F.explode("rare").alias("pair")).join(pairs.where(level < least), "pair")
    parts = scored.select("row", "n_best", "count_sum").union(rare.select("row", F.col("best").cast("long"), "n"))
    return parts.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def align_tokenizers(docs: DataFrame, definition: str, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of two tokenizers meet in each row of ``docs``.

    Returns the id; ``n_a``, ``n_b`` (tokens); ``n_groups`` (stretches between neighbouring common ends); ``n_links``
    (pairs of tokens that end together); ``n_best`` (links whose id pair is the most frequent one of its second id);
    ``count_sum`` (sum of the links' pair counts) and ``groups_sha256`` (of the groups' ids, empty without tokens).
    """
    tokens = stored(aligned_tokens(docs, definition, model, id_col, text_col).withColumn("row", F.monotonically_increasing_id()), "aligned-tokens", "zstd")
    scores = stored(link_scores(tokens, pair_counts(tokens)), "row-scores")
    links = (F.length("links") / 8).cast("long")
    return tokens.select("row", F.col("id").alias(id_col), "n_a", "n_b", links.alias("n_groups"), links.alias("n_links"), "groups_sha256").join(
        scores, "row").select(id_col, "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
