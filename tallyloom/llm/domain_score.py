"""Score how much more a text resembles a target corpus than the corpus at large.

Two word-pair (bigram) models over all words of the corpus, one of the target texts and one of
the background, predict each text. A text's score is the difference of the two models' losses
for each token. Below 0, the target model predicts the text better.

The models are matched: background counts are scaled to the size of the target corpus, and
both are smoothed alike, so a difference comes from the texts and not from the amount of data.
A text's own words are left out of the counts that predict it. Otherwise each target text
would resemble the target merely because its rare words are in there.

Texts are split once and stored in parts of about a million words. Each part asks for the counts
of its distinct words and pairs, whichever of its texts they are in. Buckets of equal words and
pairs add the counts of all parts up and answer in the order of the question. Then each part has
all it needs to score its texts. So a frequent word is at most one entry for each part, and no bucket
returns anything for single texts. 64-bit hashes stand for words and pairs.

Null and empty texts have no tokens and losses of 0. Long texts are one piece of work for a task,
so the longest text must fit in its memory some thirty times over.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.common import stored

START = np.uint64(0)  # what the first word of a text follows
PRIOR = 20.0
FREQUENT = 1 << 20  # a list of target texts is sent to every task if it has no more ids than this
PART_WORDS = 1 << 20
BUCKET_WORDS = 1 << 21  # words of the corpus for each bucket
SPLIT_BYTES = 2 << 20
SCORED_WORDS = 1 << 17  # words that are scored at once; a longer text is scored alone
COUNTS = ["own", "all", "last_own", "last_all"]  # in the target and in all texts; "last" counts texts that end with the word
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
# Parts are rows of megabytes, so row groups are closed by size and not after a number of rows.
BY_SIZE = {"parquet.block.size": 32 << 20, "parquet.block.size.row.check.min": 1, "parquet.page.size.row.check.min": 1}


class Models(NamedTuple):
    """What both models share: words in the target and in all texts, and vocabulary size."""

    size: np.ndarray
    n_words: int

    @property
    def scale(self) -> np.ndarray:
        return np.array([1.0, self.size[0] / self.size[1]])

    def follows(self, previous: np.ndarray) -> np.ndarray:
        """Log of the smoothed count of what a word follows."""
        return np.log(previous * self.scale + PRIOR)

    def meets(self, pair: np.ndarray, word: np.ndarray, left_out: np.ndarray) -> np.ndarray:
        """Log of the smoothed count of a pair; unseen pairs fall back on the word's own frequency."""
        single = (word * self.scale + 0.5) / ((self.size - left_out) * self.scale + 0.5 * self.n_words)
        return np.log(pair * self.scale + PRIOR * single)


def _both(n: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Counts as they add to the target and to all texts."""
    return np.stack([n * own, n], 1).astype(np.float64)


def _narrow(values: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as the largest needs: first the lowest byte of all, then the next."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _widen(rows: list[bytes], counts: list[int]) -> np.ndarray:
    """The numbers in ``rows`` one after another; ``counts`` says how many each row holds."""
    wide = np.zeros((sum(counts), 8), np.uint8)
    at = 0
    for row, count in zip(rows, counts, strict=True):
        if count:
            wide[at:at + count, :len(row) // count] = np.frombuffer(row, np.uint8).reshape(-1, count).T
        at += count
    return wide.view("<i8").ravel()


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split texts from rows ``(id, own, text)`` and put them together to parts, one row each."""
    number, held, waiting = TaskContext.get().partitionId() << 32, 0, []

    def part() -> pa.RecordBatch:
        ids, own, size, word = zip(*waiting, strict=True)
        waiting.clear()
        own, size, word = np.concatenate(own), np.concatenate(size), np.concatenate(word)
        words, tokens = np.unique(word, return_inverse=True)
        row = {"part": number, "texts": len(size), "n": len(tokens), "n_own": int(size @ own), "sizes": _narrow(size * 2 + own),
               "words": words.tobytes(), "tokens": _narrow(tokens)}
        columns = {name: pa.array([value]) for name, value in row.items()}
        return pa.record_batch({**columns, "ids": pa.ListArray.from_arrays([0, len(size)], pa.concat_arrays(ids))})

    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(2)), 0).to_numpy(), dtype=np.int64)
        edges = [0, *(np.flatnonzero(np.diff(ends // SPLIT_BYTES)) + 1).tolist(), len(ends)]
        for low, high in zip(edges, edges[1:], strict=False):
            ids, own, text = batch.slice(low, high - low).columns
            split = [(x or b"").split() for x in text.to_pylist()]
            size = np.array([len(x) for x in split], np.int64)
            word = np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(split)), np.uint64, size.sum())
            waiting.append((ids, own.to_numpy().astype(np.int64), size, word))
            held += len(size) + len(word)
            if held >= PART_WORDS:
                yield part()
                number, held, waiting = number + 1, 0, []
    if held:
        yield part()


class Entries(NamedTuple):
    """One list of a part's distinct words, ``START`` first, and pairs; ``word``, ``previous`` and ``pair`` are each token's places in it."""

    own: np.ndarray
    size: np.ndarray
    text: np.ndarray
    word: np.ndarray
    previous: np.ndarray
    pair: np.ndarray
    key: np.ndarray  # tells the entries of one bucket apart; odd for pairs
    bucket: np.ndarray
    order: np.ndarray  # by bucket

    @classmethod
    def of(cls, part: pa.RecordBatch | pa.Table, buckets: int) -> Entries:
        """From a table with one part. Equal parts give equal lists, so an answer needs no keys."""
        texts, n, sizes, words, tokens = (part[name][0].as_py() for name in ("texts", "n", "sizes", "words", "tokens"))
        sizes = _widen([sizes], [texts])
        size, own = sizes >> 1, sizes & 1
        names = np.r_[START, np.frombuffer(words, np.uint64)]
        token = _widen([tokens], [n]) + 1
        previous = np.r_[0, token][:n]
        previous[(np.cumsum(size) - size)[size > 0]] = 0
        pairs, pair = np.unique(previous * len(names) + token, return_inverse=True)
        hashes = np.r_[names, names[pairs // len(names)] * MIX[1] + names[pairs % len(names)]]
        key = hashes >> np.uint64(17) << np.uint64(1)
        key[len(names):] |= np.uint64(1)
        bucket = ((hashes * MIX[0] >> np.uint64(20)) % np.uint64(buckets)).astype(np.int64)
        text, token, previous, pair = (x.astype(np.int32) for x in (np.repeat(np.arange(texts), size), token, previous, pair + len(names)))
        return cls(own, size, text, token, previous, pair, key, bucket, np.argsort(bucket, kind="stable"))

    def counts(self) -> list[np.ndarray]:
        """``COUNTS`` of each entry within the part; ``START`` occurs once in each text with words."""
        ends, result = (np.cumsum(self.size) - 1)[self.size > 0], []
        for weight in (self.own[self.text], np.ones(len(self.text))):
            n = np.bincount(self.word, weight, len(self.key)) + np.bincount(self.pair, weight, len(self.key))
            n[0] = weight[ends].sum()
            result += [n, np.bincount(self.word[ends], weight[ends], len(self.key))]
        return [result[i].astype(np.int64) for i in (0, 2, 1, 3)]


def _questions(parts: DataFrame, buckets: int) -> DataFrame:
    """Each part's distinct entries by bucket, with their counts in the part's target texts and in all its texts."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            found = Entries.of(part, buckets)
            columns = {name: x[found.order] for name, x in zip(["keys", *COUNTS], [found.key, *found.counts()], strict=True)}
            bucket = found.bucket[found.order]
            edges = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1)).tolist()
            spans = [*zip(edges, edges[1:], strict=False)]
            yield pa.record_batch({
                "part": pa.array([part["part"][0].as_py()] * len(spans)), "bucket": pa.array(bucket[edges[:-1]]),
                "entries": pa.array([high - low for low, high in spans]),
                **{name: pa.array([_narrow(x[low:high]) for low, high in spans]) for name, x in columns.items()}})

    names = ["part", "texts", "n", "sizes", "words", "tokens"]
    return parts.select(names).mapInArrow(ask, "part long, bucket long, entries long, keys binary, " + ", ".join(f"{c} binary" for c in COUNTS))


def _answers(group: pa.Table) -> pa.Table:
    """The counts of one bucket's entries in the whole corpus, for each part that asked; the first row says how many words there are."""
    entries = group["entries"].to_pylist()
    names, at = np.unique(_widen(group["keys"].to_pylist(), entries), return_inverse=True)
    n_words = np.zeros(len(entries), np.int64)
    n_words[0] = np.count_nonzero((names & 1 == 0) & (names != START))
    ends = np.cumsum(entries).tolist()
    columns = {"part": group["part"], "bucket": group["bucket"], "entries": group["entries"], "n_words": n_words}
    for name in COUNTS:
        totals = np.bincount(at, _widen(group[name].to_pylist(), entries)).astype(np.int64)
        columns[name] = [_narrow(totals[at[end - n:end]]) for end, n in zip(ends, entries, strict=True)]
    return pa.table(columns)


def _losses(models: Models, buckets: int, part: pa.Table, answers: pa.Table) -> pa.Table:
    """``(id, n_tokens, target_loss, background_loss)`` of the texts of one part."""
    found, answers = Entries.of(part, buckets), answers.sort_by("bucket")
    entries, order, n_entries = answers["entries"].to_pylist(), found.order, len(found.key)
    found = found._replace(key=None, bucket=None, order=None)  # answers are in the order of the question, so these can go
    totals = np.empty((n_entries, len(COUNTS)))
    for column, name in enumerate(COUNTS):
        totals[order, column] = _widen(answers[name].to_pylist(), entries)
    occurs, followed = totals[:, :2], totals[:, :2] - totals[:, 2:]

    def means(texts: slice, tokens: slice) -> np.ndarray:
        """Both mean losses of some neighbouring texts, which have these tokens."""
        text, size = found.text[tokens].astype(np.int64), found.size[texts]
        own = found.own[text]

        def others(count: np.ndarray, at: np.ndarray) -> np.ndarray:
            """The count of each token's entry in other texts."""
            _, where, times = np.unique(text * n_entries + at, return_inverse=True, return_counts=True)
            return count[at] - _both(times[where], own)

        word, previous, pair = others(occurs, found.word[tokens]), others(followed, found.previous[tokens]), others(occurs, found.pair[tokens])
        losses = models.follows(previous) - models.meets(pair, word, _both(found.size[text], own))
        return np.stack([np.bincount(text - texts.start, x, len(size)) / np.maximum(size, 1) for x in losses.T])

    ends = np.r_[0, np.cumsum(found.size)]
    edges = [0, *(np.flatnonzero(np.diff(ends[1:] // SCORED_WORDS)) + 1).tolist(), len(found.size)]
    target, background = np.concatenate([means(slice(i, j), slice(ends[i], ends[j])) for i, j in zip(edges, edges[1:], strict=False)], axis=1)
    return pa.table({"id": part["ids"].combine_chunks().flatten(), "n_tokens": found.size, "target_loss": target, "background_loss": background})


def domain_losses(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_tokens, target_loss, background_loss)`` of each row of ``docs``, losses for each token; 0 without words.

    ``target`` has the ids of the target texts. The background is all of ``docs``.
    """
    ids = stored(target.select(F.col(id_col).alias("id")).where("id IS NOT NULL").distinct().withColumn("own", F.lit(1)), "target-ids")
    ids = F.broadcast(ids) if ids.count() <= FREQUENT else ids  # else the texts would be shuffled to meet a short list
    body = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = body.schema["id"].dataType.simpleString()
    texts = body.join(ids, "id", "left").select("id", F.coalesce("own", F.lit(0)).alias("own"), "text")
    parts = stored(texts.mapInArrow(_parts, "part long, texts long, n long, n_own long, sizes binary, words binary, tokens binary, "
                                            f"ids array<{kind}>"), "text-parts", **BY_SIZE)

    size = np.array(parts.agg(*[F.coalesce(F.sum(n), F.lit(0)) for n in ("n_own", "n")]).first(), np.float64)
    buckets = 1 + int(size[1]) // BUCKET_WORDS
    answers = stored(_questions(parts, buckets).groupBy("bucket").applyInArrow(
        _answers, "part long, bucket long, entries long, n_words long, " + ", ".join(f"{c} binary" for c in COUNTS)), "entry-counts")
    models = Models(np.maximum(size, [0, 1]), answers.agg(F.coalesce(F.sum("n_words"), F.lit(0))).first()[0])
    scored = parts.drop("n_own").groupBy("part").cogroup(answers.drop("n_words").groupBy("part")).applyInArrow(
        lambda part, counts: _losses(models, buckets, part, counts), f"id {kind}, n_tokens long, target_loss double, background_loss double")
    return scored.withColumnRenamed("id", id_col)
