"""Write the token ids of a corpus as compact binary files, and read them back.

Ids are written with a canonical Huffman code of limited length, made from the id counts of
the whole corpus: frequent ids take few bits. A token folder holds

* ``codes``: ``(token, length)``, the code length of every id that occurs. Codes follow from
  the lengths: shorter codes first, then smaller ids;
* ``blocks``: Parquet files in ascending document order. A row is a block of documents:
  ``start`` (ids of all documents before it), ``docs`` and ``sizes`` (id and number of tokens
  of each document), ``bits`` (the codes, each document from a full byte on) and ``marks``
  (the bit at which every ``MARK_EVERY``-th id of a document begins, as 64-bit integers).

Each block can be read by itself. A reader looks codes up in a table, and starts at all marks of
a block at once.

A special token's name in a text becomes that token, as the tokenizer does it by itself.
A null text counts as empty and has only the end id. Documents with a null id come first.
Documents that share an id are ordered by their contents.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator
from itertools import accumulate, chain, filterfalse, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyloom.llm.common import Parts, stored

MARK_EVERY = 256
BLOCK_IDS = 1 << 18
FILE_IDS = 1 << 26
TEXTS_AT_ONCE = 256
FIRST = np.iinfo(np.int64).min

_LETTERS, _SIGNS = "a-zß-öø-ÿ", "!-&(-/:-@\\[-`{-~"
# Letters next to signs, signs next to letters, or else the rest of the word.
CHUNKS = re.compile(f"[{_LETTERS}]+(?=[{_SIGNS}]|$)|[{_SIGNS}]+(?=[{_LETTERS}]|$)|.+", re.DOTALL)
PLAIN = re.compile(f"[{_LETTERS}]+|[{_SIGNS}]+")


class ChunkTokenizer:
    """Ids of texts from a tokenizer that ignores case, drops blanks and parts letters from signs.

    Such a tokenizer encodes the words of a text, and their chunks, one by one. So each distinct
    chunk is encoded once for every cache filling, many of them in one call, and each distinct
    word is put together once. One whole text of each batch is encoded as well; if its ids
    differ, the tokenizer is of another kind, which is an error.
    """

    def __init__(self, definition: str, kind: str, cached_words: int = 600_000, cached_chunks: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.library = Tokenizer.from_str(definition)
        vocabulary = self.library.get_vocab()
        added = self.library.get_added_tokens_decoder()
        if any(token.normalized or token.lstrip or token.rstrip or token.single_word for token in added.values()):
            raise ValueError("a special token of this tokenizer takes in text around its name")
        # A special token's name in a text stands for that token and parts the words around it.
        self.special = {token.content: np.array([i], kind).tobytes() for i, token in added.items()}
        self.names = re.compile("|".join(map(re.escape, self.special)) or "(?!)")
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.kind = np.dtype(kind)
        self.words, self.word_ids = Parts(), []  # a word's number, and the ids of each number
        self.chunks: dict[str, bytes] = {}
        self.cached_words, self.cached_chunks = cached_words, cached_chunks

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.library.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.kind)

    def _learn(self, chunks: list[str]) -> None:
        """Encode new chunks as one text; the ids that end a word show where each chunk ends."""
        ids = self._ids(" ".join(chunks))
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) != len(chunks):  # some chunk consists of several words of the tokenizer
            self.chunks.update((chunk, self._ids(chunk).tobytes()) for chunk in chunks)
            return
        packed, at = ids.tobytes(), 0
        for chunk, end in zip(chunks, (ends * self.kind.itemsize).tolist(), strict=True):
            self.chunks[chunk] = packed[at:end]
            at = end

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text."""
        if len(self.words) > self.cached_words:
            self.words, self.word_ids = Parts(), []
        if len(self.chunks) > self.cached_chunks:
            self.chunks.clear()
        ends = [0, *accumulate(1 + len(self.names.findall(text)) for text in texts)]
        parts = [part for text in texts for part in self.names.split(text)] if ends[-1] > len(texts) else texts
        cut = [part.encode().lower().split() for part in parts]  # of bytes: A to Z, and the six blanks
        known = len(self.words)
        cut = [[*map(self.words.__getitem__, words)] for words in cut]
        new = [CHUNKS.findall(word.decode()) for word in islice(self.words, known, None)]
        unknown = set(filterfalse(self.chunks.__contains__, chain.from_iterable(new)))
        plain = [*filter(PLAIN.fullmatch, unknown)]
        if plain:
            self._learn(plain)
        for chunk in unknown.difference(plain):
            self.chunks[chunk] = self._ids(chunk).tobytes()
        self.word_ids += [self.chunks[chunks[0]] if len(chunks) == 1 else b"".join(map(self.chunks.__getitem__, chunks)) for chunks in new]
        packed = [b"".join(map(self.word_ids.__getitem__, words)) for words in cut]
        if len(packed) > len(texts):
            names = [[*map(self.special.__getitem__, self.names.findall(text)), b""] for text in texts]
            packed = [b"".join(chain.from_iterable(zip(packed[i:j], own, strict=True))) for i, j, own in zip(ends, ends[1:], names)]
        if texts and self._ids(texts[0]).tobytes() != packed[0]:
            raise ValueError("this tokenizer does not encode the parts of a text independently")
        return packed


@functools.lru_cache(maxsize=1)
def _tokenizer(definition: str, kind: str) -> ChunkTokenizer:
    return ChunkTokenizer(definition, kind)


def packed_ids(text: Column, definition: str, end_id: int, kind: str) -> Column:
    """Ids of each text with ``end_id`` appended, as little-endian integers of type ``kind``."""
    end = np.array([end_id], kind).tobytes()

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        tokenizer, out = _tokenizer(definition, kind), []
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            some = [x or "" for x in texts.slice(at, TEXTS_AT_ONCE).to_pylist()]
            out += [ids + end for ids in tokenizer.encode(some)]
        return pa.array(out, pa.binary())

    return encode(text)


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Lengths of the best prefix code with no code over ``limit`` bits, by merging packages."""
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    order = np.argsort(counts, kind="stable")
    weights = counts[order].astype(float)
    current, levels = weights, [np.ones(n, bool)]
    for _ in range(limit - 1):
        packages = current[:len(current) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.r_[weights, packages]
        sort = np.argsort(both, kind="stable")
        current = both[sort]
        levels.append(sort < n)
    lengths, taken = np.zeros(n, np.int64), 2 * n - 2
    for single in reversed(levels):
        symbols = int(single[:taken].sum())
        lengths[:symbols] += 1
        taken = 2 * (taken - symbols)
    out = np.empty(n, np.int64)
    out[order] = lengths
    return out


class Code:
    """The canonical code for tokens with given code lengths."""

    def __init__(self, tokens: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((tokens, lengths))
        tokens, lengths = tokens[order], lengths[order]
        self.width = int(lengths.max(initial=1))
        spans = 1 << (self.width - lengths)
        codes = (np.cumsum(spans) - spans) >> (self.width - lengths)
        self.codes, self.lengths = np.zeros((2, int(tokens.max(initial=0)) + 1), np.int64)
        self.codes[tokens], self.lengths[tokens] = codes, lengths
        self.token_at, self.length_at = np.zeros((2, 1 << self.width), np.int64)
        self.token_at[:spans.sum()], self.length_at[:spans.sum()] = np.repeat(tokens, spans), np.repeat(lengths, spans)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The codes of one document, filled up to a full byte, and the bits of its marks."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        begins = ends - lengths
        word, values = begins >> 5, self.codes[ids] << (64 - lengths - (begins & 31))
        n = int(ends[-1] >> 5) + 2
        # A code lies in at most two 32-bit words, and codes share no bit, so sums put them together.
        words = np.bincount(word, (values >> 32) & 0xFFFFFFFF, n) + np.bincount(word + 1, values & 0xFFFFFFFF, n)
        return words.astype(">u4").tobytes()[:int(ends[-1] + 7) // 8], begins[::MARK_EVERY]

    def decode(self, bits: bytes, marks: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """All ids of a block; from each mark, the number in ``sizes`` is read."""
        raw = np.frombuffer(bits + bytes(8), np.uint8).astype(np.uint32)
        windows = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
        order = np.argsort(-sizes, kind="stable")
        at, to, left = marks[order], (np.cumsum(sizes) - sizes)[order], -sizes[order]
        out, shift = np.empty(int(sizes.sum()), "<u4"), np.uint32(32 - self.width)
        for step in range(int(sizes.max(initial=0))):
            n = int(np.searchsorted(left, -step))
            now = at[:n]
            code = (windows[now >> 3] << (now & 7).astype(np.uint32)) >> shift
            out[to[:n] + step] = self.token_at[code]
            now += self.length_at[code]
        return out


def _part_sizes(sizes: np.ndarray) -> np.ndarray:
    """How many ids follow each mark, for documents of the given sizes."""
    parts = -(-sizes // MARK_EVERY)
    out = np.full(int(parts.sum()), MARK_EVERY)
    out[np.cumsum(parts) - 1] = sizes - (parts - 1) * MARK_EVERY
    return out


def _counts(tokens: DataFrame, cuts: np.ndarray, kind: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids that occur, how often each does, and the number of ids in each file."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, files = np.zeros(1, np.int64), np.zeros(len(cuts) + 1, np.int64)
        for batch in batches:
            file = np.searchsorted(cuts, np.array(batch.column(0).fill_null(FIRST)))
            for f, packed in zip(file, batch.column(1), strict=True):
                ids = np.frombuffer(packed.as_buffer(), kind)
                own = np.bincount(ids, minlength=len(seen))
                own[:len(seen)] += seen
                seen = own
                files[f] += len(ids)
        token, file = np.flatnonzero(seen), np.flatnonzero(files)
        yield pa.record_batch({"key": np.r_[token, -1 - file], "n": np.r_[seen[token], files[file]]})

    found = tokens.select("id", "ids").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    key, n = np.array(found["key"], np.int64), np.array(found["n"], np.int64)
    files = np.zeros(len(cuts) + 1, np.int64)
    files[-1 - key[key < 0]] = n[key < 0]
    return key[key >= 0], n[key >= 0], files


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenize ``docs`` and write a new token folder at ``path``. ``definition`` is the text of a tokenizer file.

    The driver only gets one number for each id of the vocabulary and for each file.
    """
    spark = docs.sparkSession
    kind = "<u2" if max(end_id, Tokenizer.from_str(definition).get_vocab_size() - 1) < 1 << 16 else "<u4"
    tokens = stored(docs.select(F.col(id_col).cast("long").alias("id"), packed_ids(F.col(text_col), definition, end_id, kind).alias("ids")),
                    "token-ids", "zstd")
    total = (tokens.agg(F.sum(F.length("ids"))).first()[0] or 0) // np.dtype(kind).itemsize
    files = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // FILE_IDS + 1)
    cuts = tokens.agg(F.percentile_approx("id", [i / files for i in range(1, files)] or [0.5], 10_000)).first()[0]
    cuts = np.unique(np.array(cuts or [], np.int64))
    seen, counts, sizes = _counts(tokens, cuts, kind)
    lengths = code_lengths(counts, max(12, int(len(seen)).bit_length() + 2))
    starts = np.cumsum(sizes) - sizes

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(seen, lengths)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                ids = [np.frombuffer(x.as_buffer(), kind) for x in part.column(1)]
                coded = [code.encode(x) for x in ids]
                yield pa.record_batch([
                    pa.array(np.searchsorted(cuts, np.array(part.column(0).fill_null(FIRST))), pa.int32()), part.column(0),
                    pa.array([*map(len, ids)], pa.int64()), pa.array([c[0] for c in coded], pa.binary()),
                    pa.array([c[1].tobytes() for c in coded], pa.binary())], ["file", "id", "size", "bits", "marks"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, start, waiting = -1, 0, []

        def block() -> pa.RecordBatch:
            places = np.cumsum([0, *(len(r["bits"]) for r in waiting)])
            marks = np.concatenate([np.frombuffer(r["marks"], np.int64) + 8 * p for r, p in zip(waiting, places, strict=False)])
            return pa.record_batch([
                pa.array([start - sum(r["size"] for r in waiting)], pa.int64()), pa.array([[r["id"] for r in waiting]], pa.list_(pa.int64())),
                pa.array([[r["size"] for r in waiting]], pa.list_(pa.int64())),
                pa.array([b"".join(r["bits"] for r in waiting)], pa.binary()), pa.array([marks.tobytes()], pa.binary())],
                ["start", "docs", "sizes", "bits", "marks"])

        held = 0
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                for row in batch.slice(at, TEXTS_AT_ONCE).to_pylist():
                    if waiting and (row["file"] != file or held >= BLOCK_IDS):
                        yield block()
                        waiting, held = [], 0
                    if row["file"] != file:
                        file, start = row["file"], int(starts[row["file"]])
                    waiting.append(row)
                    held += row["size"]
                    start += row["size"]
        if waiting:
            yield block()

    coded = tokens.select("id", "ids").mapInArrow(encode, "file int, id long, size long, bits binary, marks binary")
    ordered = coded.repartitionById(len(cuts) + 1, F.col("file")).sortWithinPartitions("file", "id", "size", "bits")
    blocks = ordered.mapInArrow(pack, "start long, docs array<long>, sizes array<long>, bits binary, marks binary")
    blocks.write.option("compression", "none").parquet(f"{path}/blocks")
    spark.createDataFrame(pa.table({"token": seen, "length": lengths})).coalesce(1).write.parquet(f"{path}/codes")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(id, start, ids)`` of each document in a token folder: ``ids`` are little-endian unsigned 32-bit integers."""
    codes = spark.read.parquet(f"{path}/codes").toArrow()
    tokens, lengths = np.array(codes["token"], np.int64), np.array(codes["length"], np.int64)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(tokens, lengths)
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                sizes = np.array(row["sizes"])
                ids = code.decode(row["bits"], np.frombuffer(row["marks"], np.int64).copy(), _part_sizes(sizes))
                ends = np.cumsum(sizes)
                yield pa.record_batch([
                    pa.array(row["docs"], pa.int64()), pa.array(row["start"] + ends - sizes),
                    pa.array([ids[e - n:e].tobytes() for e, n in zip(ends, sizes, strict=True)], pa.binary())], ["id", "start", "ids"])

    return spark.read.parquet(f"{path}/blocks").mapInArrow(decode, "id long, start long, ids binary")
