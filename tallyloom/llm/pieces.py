"""Encode texts to the ids of a merge-type (BPE) SentencePiece vocabulary, and decode ids to text.

An agenda holds the adjacent symbol pairs of a chunk that form a piece. The pair with the
best score is merged first, the leftmost one on ties, and its new neighbours join the
agenda. It is a plain list for words of ordinary length, and a heap for longer chunks. Characters outside the vocabulary become byte pieces.

No piece contains a word start after its first other character, so texts are cut into
chunks at word starts, and each distinct chunk is encoded once for every cache filling.
Every chunk that enters the cache is also encoded by the sentencepiece library, one call
for each Arrow batch. A difference fails the job, so ids never silently depart from the
library's.

Nulls count as empty texts; an empty text has only the end id, if one is asked for.
Repeated rows are encoded alike, and other columns pass through untouched.
"""

from __future__ import annotations

import codecs
import functools
import heapq
import re
from array import array
from collections.abc import Callable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

MARK = "▁"  # stands for a space within pieces
CHUNKS = re.compile(f"{MARK}+[^{MARK}\\n]*|[^{MARK}\\n]+|\\n")


def _single_bytes(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("replace-single-bytes", _single_bytes)


SHORT = 40  # in so few symbols, the best pair is found faster by looking at all of them
NO_PIECE = float("inf")


class ChunkIds(dict):
    """Ids of the chunks met so far; a new one is encoded and noted for the check."""

    def __init__(self, encode: Callable[[str], tuple[int, ...]], unchecked: list[str]):
        super().__init__()
        self.encode, self.unchecked = encode, unchecked

    def __missing__(self, chunk: str) -> tuple[int, ...]:
        ids = self[chunk] = self.encode(chunk)
        self.unchecked.append(chunk)
        return ids


class PieceVocabulary:
    """The pieces of a model file, with the agenda encoder and the decoder over them."""

    def __init__(self, model: bytes, cached_chunks: int = 700_000):
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(library.vocab_size())
        pieces = [library.id_to_piece(i) for i in ids]
        plain = [i for i in ids if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
        if any(library.is_unused(i) for i in ids) or library.piece_to_id("<0x00>") == library.unk_id():
            raise ValueError("the vocabulary needs byte pieces and may have no unused ones")
        if any(MARK in pieces[i].lstrip(MARK) or "\n" in pieces[i] for i in plain):
            raise ValueError("a piece of the vocabulary crosses a word start or a line end")
        self.ids = {pieces[i]: i for i in plain}
        self.cost = {pieces[i]: -library.get_score(i) for i in plain if len(pieces[i]) > 1}
        self.bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.end = library.eos_id()
        self.text = [pieces[i].replace(MARK, " ").encode() for i in ids]
        for i in ids:
            if library.is_control(i):
                self.text[i] = b""
            elif library.is_unknown(i):
                self.text[i] = " ⁇ ".encode()
        for byte, i in enumerate(self.bytes):
            self.text[i] = bytes([byte])
        self.cached_chunks = cached_chunks
        self.unchecked: list[str] = []
        self.cache = ChunkIds(self.encode_chunk, self.unchecked)

    def encode_chunk(self, chunk: str) -> tuple[int, ...]:
        """Ids of one chunk by merging the best-scored adjacent pair until none is left."""
        symbols = self._merge_short(chunk) if len(chunk) <= SHORT else self._merge_long(chunk)
        out: list[int] = []
        for symbol in symbols:
            known = self.ids.get(symbol)
            if known is None:
                out += [self.bytes[b] for b in symbol.encode()]
            else:
                out.append(known)
        return tuple(out)

    def _merge_short(self, chunk: str) -> list[str]:
        cost, symbols = self.cost.get, list(chunk)
        agenda = [cost(a + b, NO_PIECE) for a, b in pairwise(chunk)]
        while agenda and (best := min(agenda)) != NO_PIECE:
            at = agenda.index(best)
            merged = symbols[at] = symbols[at] + symbols.pop(at + 1)
            del agenda[at]
            if at < len(agenda):
                agenda[at] = cost(merged + symbols[at + 1], NO_PIECE)
            if at:
                agenda[at - 1] = cost(symbols[at - 1] + merged, NO_PIECE)
        return symbols

    def _merge_long(self, chunk: str) -> list[str]:
        cost, symbols, n = self.cost, list(chunk), len(chunk)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = []
        for i in range(n - 1):
            pair = chunk[i:i + 2]
            if pair in cost:
                agenda.append((cost[pair], i, i + 1, pair))
        heapq.heapify(agenda)
        while agenda:
            _, left, right, merged = heapq.heappop(agenda)
            if not symbols[left] or not symbols[right] or len(symbols[left]) + len(symbols[right]) != len(merged):
                continue  # one of the two has been merged with another symbol since
            symbols[left], symbols[right] = merged, ""
            following, previous = after[right], before[left]
            after[left] = following
            if following < n:
                before[following] = left
                pair = merged + symbols[following]
                if pair in cost:
                    heapq.heappush(agenda, (cost[pair], left, following, pair))
            if previous >= 0:
                pair = symbols[previous] + merged
                if pair in cost:
                    heapq.heappush(agenda, (cost[pair], previous, left, pair))
        return [symbol for symbol in symbols if symbol]

    def encode(self, text: str | None) -> Iterator[int]:
        """Ids of a whole text, without an end id."""
        chunks = CHUNKS.findall(MARK + text.replace(" ", MARK)) if text else []
        return chain.from_iterable(map(self.cache.__getitem__, chunks))

    def check(self) -> None:
        """Compare the chunks encoded since the last check with the library's ids; trim the cache."""
        # A leading line end keeps the library from adding a word start to the chunk.
        expected = self.library.encode(["\n" + chunk for chunk in self.unchecked], num_threads=1)
        for chunk, ids in zip(self.unchecked, expected, strict=True):
            if tuple(ids[2:]) != self.cache[chunk]:
                raise RuntimeError(f"the sentencepiece library encodes {chunk[:80]!r} differently")
        self.unchecked.clear()
        if len(self.cache) > self.cached_chunks:
            self.cache.clear()

    def decode(self, ids) -> str:
        """The text of a list of ids, as the library's ``decode`` returns it."""
        raw = b"".join(map(self.text.__getitem__, ids))
        return raw.decode("utf-8", "replace-single-bytes").removeprefix(" ")


@functools.lru_cache(maxsize=2)
def vocabulary(model: bytes) -> PieceVocabulary:
    """The vocabulary of a model file's bytes, kept for all batches of a Python worker."""
    return PieceVocabulary(model)


def _id_lists(texts: pa.Array, pieces: PieceVocabulary, end_id: bool) -> pa.ListArray:
    flat, ends = array("i"), [0]
    for value in texts.to_pylist():
        flat.extend(pieces.encode(value))
        if end_id:
            flat.append(pieces.end)
        ends.append(len(flat))
        if len(pieces.unchecked) > 100_000:
            pieces.check()
    pieces.check()
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(flat, np.int32)))


def _texts(lists: pa.ListArray, pieces: PieceVocabulary) -> pa.Array:
    return pa.array([pieces.decode(x.values.to_numpy(zero_copy_only=False).tolist()) if x.is_valid else "" for x in lists], pa.string())


def encode_pieces(text: Column, model: bytes, end_id: bool = True) -> Column:
    """Array of the ids of each text, with the vocabulary's end id appended if asked for."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _id_lists(texts, vocabulary(model), end_id)

    return encode(text)


def decode_pieces(ids: Column, model: bytes) -> Column:
    """Text of each array of ids; a null array gives an empty text."""

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        return _texts(lists, vocabulary(model))

    return decode(ids)


def encode_and_decode(text: Column, model: bytes, end_id: bool = True) -> Column:
    """``(ids, text)`` of each text: its ids, and what they decode to. It encodes once, which two columns would not."""

    @F.arrow_udf("ids array<int>, text string")
    def both(texts: pa.Array) -> pa.Array:
        pieces = vocabulary(model)
        ids = _id_lists(texts, pieces, end_id)
        return pa.StructArray.from_arrays([ids, _texts(ids, pieces)], ["ids", "text"])

    return both(text)
