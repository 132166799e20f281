"""Exact top-k search by inner product over integer vectors, with whole blocks of rows ruled out.

Vectors are packed into blocks of neighbouring ids. A block keeps the largest and smallest
value of each component, and the sum of the best products bounds the score that any of its
rows can reach for a query. Each query takes the blocks from the highest bound down and stops
when the bounds fall below its k-th best score, so no result is missed.

Queries go round in blocks of bounded size, and each round reads the packed vectors once.
Every task returns its k best rows for each query, and a window merges them.

Rows without an id, and vectors that are null or hold a null or non-finite component, take no
part. Only vectors of equal length are compared. Rows that repeat an id count as rows of
their own, but of queries that share an id only the smallest vector counts. Scores have to
fit into 64 bits; a larger one is an error.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.common import stored

BLOCK_ROWS = 1024
QUERY_BLOCKS = 16  # in one round, so a round sends at most 16,384 queries to the executors
BLOCKS_AT_ONCE = 32
EXACT = 2.0**53  # floating-point sums below this are exact integers
BLOCK = "dims int, ids binary, vectors binary"


def scaled_vectors(table: DataFrame, id_col: str, vector_col: str, scale: int = 256) -> DataFrame:
    """``(id, vector)`` with each component as ``floor(scale * x)``, without the rows that take no part."""
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    values = F.transform(vector_col, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    return table.where(F.col(id_col).isNotNull() & finite).select(F.col(id_col).cast("long").alias("id"), values.alias("vector"))


def packed_blocks(vectors: DataFrame) -> DataFrame:
    """Blocks of up to ``BLOCK_ROWS`` vectors of one length with neighbouring ids."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = np.array(batch.column(0)), batch.column(1)
            sizes = np.array(vectors.value_lengths())
            begins, values, rows = np.cumsum(sizes) - sizes, np.array(vectors.flatten()), []
            for dims in np.unique(sizes):
                own = np.flatnonzero(sizes == dims)
                for at in range(0, len(own), BLOCK_ROWS):
                    some = own[at:at + BLOCK_ROWS]
                    rows.append((int(dims), ids[some].tobytes(), values[begins[some, None] + np.arange(dims)].tobytes()))
            yield pa.record_batch([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary()),
                                   pa.array([r[2] for r in rows], pa.binary())], ["dims", "ids", "vectors"])

    return vectors.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(pack, BLOCK)


def _matrix(row: dict) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(row["ids"], np.int64)
    return ids, np.frombuffer(row["vectors"], np.int64).reshape(len(ids), row["dims"])


class _Best:
    """The k best ``(score, id)`` so far of each of a set of queries; ties go to the smaller id."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.size = float(np.abs(queries.astype(float)).max(initial=0))
        self.kth = np.full(len(ids), -np.inf)
        self.found = [np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)]  # query, score, id

    def offer(self, blocks: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Score the blocks that may hold better rows, each query from its highest bound down."""
        largest = max(float(np.abs(v.astype(float)).max(initial=0)) for _, v in blocks)
        kind = float if largest * self.size * max(1, self.queries.shape[1]) < EXACT else object
        queries = self.queries.astype(kind)
        top, low = (np.stack([f(v, axis=0) for _, v in blocks]).astype(kind).T for f in (np.max, np.min))
        bounds = np.maximum(queries, 0) @ top + np.minimum(queries, 0) @ low
        order = np.argsort(-bounds, axis=1, kind="stable")
        for turn in range(len(blocks)):
            block = order[:, turn]
            open_ = np.flatnonzero(bounds[np.arange(len(block)), block] >= self.kth)
            if not len(open_):
                break
            for b in np.unique(block[open_]):
                self._score(open_[block[open_] == b], queries, *blocks[b])

    def _score(self, chosen: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        scores = queries[chosen] @ vectors.astype(queries.dtype).T
        scores[self.ids[chosen, None] == ids] = -np.inf
        least = self.kth[chosen]
        if len(ids) > self.k:
            least = np.maximum(least, np.partition(scores, len(ids) - self.k, axis=1)[:, len(ids) - self.k])
        q, row = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
        old = np.isin(self.found[0], chosen)
        query, score, id_ = (np.r_[a[old], b] for a, b in zip(self.found, (chosen[q], scores[q, row], ids[row]), strict=True))
        sort = np.lexsort((id_, -score, query))
        query, score, id_ = query[sort], score[sort], id_[sort]
        begins = np.flatnonzero(np.r_[True, query[1:] != query[:-1]]) if len(query) else np.empty(0, int)
        place = np.arange(len(query)) - np.repeat(begins, np.diff(np.r_[begins, len(query)]))
        self.kth[query[place == self.k - 1]] = score[place == self.k - 1]
        best = place < self.k
        self.found = [np.r_[a[~old], b[best]] for a, b in zip(self.found, (query, score, id_), strict=True)]


def _search(blocks: DataFrame, queries: list[dict], k: int) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(*_matrix(q), k) for q in queries]
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCKS_AT_ONCE):
                rows = batch.slice(at, BLOCKS_AT_ONCE).to_pylist()
                for own in best:
                    same = [_matrix(r) for r in rows if r["dims"] == own.queries.shape[1]]
                    if same:
                        own.offer(same)
        for own in best:
            query, score, id_ = own.found
            yield pa.record_batch([pa.array(own.ids[query]), pa.array(id_), pa.array([int(s) for s in score], pa.int64())],
                                  ["query_id", "match_id", "score"])

    return blocks.mapInArrow(search, "query_id long, match_id long, score long")


def top_k(table: DataFrame, is_query: Column, k: int, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """``(query_id, rank, match_id, score)``: the ``k`` best other rows of each row where ``is_query`` holds.

    A query with fewer than ``k`` other rows gets them all. ``is_query`` is a condition over ``table``.
    """
    blocks = stored(packed_blocks(scaled_vectors(table, id_col, vector_col, scale)), "vector-blocks")
    asked = scaled_vectors(table.where(is_query), id_col, vector_col, scale).groupBy("id").agg(F.min("vector").alias("vector"))
    waiting, rounds = [], []
    for row in stored(packed_blocks(asked), "query-blocks").toLocalIterator():
        waiting.append(row.asDict())
        if len(waiting) == QUERY_BLOCKS:
            rounds.append(stored(_search(blocks, waiting, k), "matches"))
            waiting = []
    rounds.append(_search(blocks, waiting, k))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "match_id"))
    return reduce(DataFrame.unionByName, rounds).withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "match_id", "score")
