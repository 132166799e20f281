"""Score text quality with an additive model of binned features and a few of their pairs.

Each feature has a lookup table over its bins, and so has each of the strongest pairs of
features. Boosting goes through the features in turn, over and over: a shallow tree over the
bins of one feature fits what is still unexplained, and its leaves are added to that
feature's table. A score is the sum of one entry from each table, so it can be read off.

Features come from the text alone. Null and empty texts have all features 0 and are scored
like any other.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ["words", "word_length", "symbols", "other_marks", "capitals", "digits", "lines", "distinct_words",
            "repeated_neighbours", "distinct_runs", "distinct_lines", "longest_word"]
_ASCII = np.arange(256)
_SYMBOLS = np.isin(_ASCII, list(b"#*$%&|<>"))
_MARKS = (_ASCII > 32) & (_ASCII < 127) & ~np.isin(_ASCII, list(b"#*$%&|<>.,")) & np.array([not chr(i).isalnum() for i in range(256)])
_CLASSES = np.stack([_SYMBOLS, _MARKS, (_ASCII >= 65) & (_ASCII <= 90), (_ASCII >= 48) & (_ASCII <= 57)]).astype(float)


def _features(text: bytes | None) -> list[float]:
    words = text.split() if text else []
    if not words:
        return [0.0] * len(FEATURES)
    n, lengths = len(words), [*map(len, words)]
    size = sum(lengths)
    classes = _CLASSES @ np.bincount(np.frombuffer(text, np.uint8), minlength=256) / size
    lines = [line for line in text.split(b"\n") if line.strip()]
    neighbours = sum(map(operator.eq, words, islice(words, 1, None)))
    runs = set(zip(words, islice(words, 1, None), strict=False))
    return [float(np.log1p(n)), size / n, *classes, len(lines) / n, len(set(words)) / n, neighbours / n,
            len(runs) / max(1, n - 1), len(set(lines)) / len(lines), float(np.log1p(max(lengths)))]


def text_features(text: Column) -> Column:
    """The values of ``FEATURES`` for each text, as an array."""

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        flat = np.array([_features(x.as_py()) for x in texts], float).ravel()
        return pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * len(FEATURES)), pa.array(flat))

    return features(text.cast("binary"))


@dataclass
class AdditiveModel:
    """Bin edges, one table for each feature and one for each pair; ``base`` is the log odds without features."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    coarse: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of feature values."""
        total = np.full(len(x), self.base)
        for i, edges in enumerate(self.edges):
            total += self.tables[i][np.searchsorted(edges, x[:, i])]
        rough = [np.searchsorted(edges, x[:, i]) for i, edges in enumerate(self.coarse)]
        for (i, j), table in self.pairs.items():
            total += table[rough[i], rough[j]]
        return 1 / (1 + np.exp(-total))


def _gain(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return slope**2 / (weight + 1.0)


def _tree(slope: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Values for each bin from a tree of cuts along one feature."""
    if depth and len(slope) > 1:
        s, w = np.cumsum(slope), np.cumsum(weight)
        gains = _gain(s[:-1], w[:-1]) + _gain(s[-1] - s[:-1], w[-1] - w[:-1])
        at = int(gains.argmax()) + 1
        if gains[at - 1] > _gain(s[-1], w[-1]) + 1e-9:
            return np.r_[_tree(slope[:at], weight[:at], depth - 1), _tree(slope[at:], weight[at:], depth - 1)]
    return np.full(len(slope), slope.sum() / (weight.sum() + 1.0))


def _pair_tree(slope: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Values for each cell of a pair from the best cut along each of its features, and what the cuts gain."""
    s, w = slope.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)

    def quarters(t: np.ndarray) -> list[np.ndarray]:
        top = t[:-1, :-1]
        return [top, t[:-1, -1:] - top, t[-1:, :-1] - top, t[-1, -1] - t[:-1, -1:] - t[-1:, :-1] + top]

    sums, weights = quarters(s), quarters(w)
    gains = sum(map(_gain, sums, weights))
    if not gains.size:
        return np.zeros_like(slope), 0.0
    i, j = np.unravel_index(gains.argmax(), gains.shape)
    a, b, c, d = (float(x[i, j] / (y[i, j] + 1.0)) for x, y in zip(sums, weights, strict=True))
    values = np.full(slope.shape, d)
    values[:i + 1, :j + 1], values[:i + 1, j + 1:], values[i + 1:, :j + 1] = a, b, c
    return values, float(gains[i, j])


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 120, bins: int = 32, pair_bins: int = 8, pairs: int = 5,
        rate: float = 0.15, depth: int = 2) -> AdditiveModel:
    """Boost the tables on rows ``x`` with labels ``y`` between 0 and 1. Without rows every score is one half."""
    def edges_of(n: int) -> list[np.ndarray]:
        return [np.unique(np.quantile(x[:, i], np.arange(1, n) / n)) if len(x) else np.array([]) for i in range(len(FEATURES))]

    mean = (y.sum() + 1) / (len(y) + 2)
    model = AdditiveModel(float(np.log(mean / (1 - mean))), edges_of(bins), [], edges_of(pair_bins), {})
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    fine = [np.searchsorted(e, x[:, i]) for i, e in enumerate(model.edges)]
    total = np.full(len(x), model.base)

    def unexplained() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for i, table in enumerate(model.tables):
            slope, weight = (np.bincount(fine[i], v, len(table)) for v in unexplained())
            step = rate * _tree(slope, weight, depth)
            table += step
            total += step[fine[i]]
    rough = [np.searchsorted(e, x[:, i]) for i, e in enumerate(model.coarse)]
    sizes = [len(e) + 1 for e in model.coarse]

    def pair_step(i: int, j: int) -> tuple[np.ndarray, float]:
        cell = rough[i] * sizes[j] + rough[j]
        return _pair_tree(*(np.bincount(cell, v, sizes[i] * sizes[j]).reshape(sizes[i], sizes[j]) for v in unexplained()))

    gains = {(i, j): pair_step(i, j)[1] for i, j in combinations(range(len(FEATURES)), 2)}
    model.pairs = {p: np.zeros((sizes[p[0]], sizes[p[1]])) for p in sorted(gains, key=gains.get, reverse=True)[:pairs]}
    for _ in range(rounds // 2):
        for (i, j), table in model.pairs.items():
            step = rate * pair_step(i, j)[0]
            table += step
            total += step[rough[i], rough[j]]
    return model


def train(features: DataFrame, labels: DataFrame, max_rows: int = 200_000) -> AdditiveModel:
    """Fit the model to labelled documents.

    ``features`` has ``id`` and ``features``; ``labels`` has ``id`` and ``label`` (0 or 1, nulls
    ignored; several labels of a document are averaged). At most about ``max_rows`` labelled
    documents, chosen by a hash of their ids, are used. That bounds what is broadcast to the
    executors and what reaches the driver.
    """
    known = labels.where(F.col("id").isNotNull() & F.col("label").isNotNull()).groupBy("id").agg(F.avg("label").alias("label"))
    share = min(1.0, max_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64(F.lit(7), "id"), F.lit(1 << 20)) < share * (1 << 20))
    rows = features.join(F.broadcast(chosen), "id").select("features", "label").toArrow()
    x = np.array(rows["features"].combine_chunks().flatten()).reshape(-1, len(FEATURES))
    return fit(x, np.array(rows["label"], float))


def score(features: Column, model: AdditiveModel) -> Column:
    """Probability between 0 and 1 that a text is of good quality."""

    @F.arrow_udf("double")
    def scored(rows: pa.Array) -> pa.Array:
        return pa.array(model.score(np.array(rows.flatten()).reshape(-1, len(FEATURES))))

    return scored(features)
