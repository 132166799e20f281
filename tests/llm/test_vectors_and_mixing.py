"""Exact vector search against all products, and source mixing against its targets."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from tallyloom.llm.mixing import cyclic_weights, mix_sources, water_fill
from tallyloom.llm.vector_search import top_k


def brute(rows, k, scale=256):
    whole = {i: [math.floor(scale * x) for x in v] for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for i, v in whole.items():
        if i % 5 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), j) for j, w in whole.items() if j != i and len(w) == len(v))
            out |= {(i, rank, j, -s) for rank, (s, j) in enumerate(scores[:k], 1)}
    return out


def test_search_equals_all_products(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=6).round(3).tolist()) for i in range(2500)]
    rows[40:60] = [(i, [0.5] * 6) for i in range(40, 60)]  # ties
    rows += [(9000, None), (9005, [1.0, None]), (9010, [float("nan")] * 6), (9015, [math.inf] * 6), (9020, [1.0, 2.0]), (9021, [3.0, 4.0]),
             (9025, [1e12, 1.0, 1.0]), (9026, [100.0, 0.001, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert set(map(tuple, top_k(table, F.col("vec_id") % 5 == 0, 5).collect())) == brute(rows, 5)
    assert top_k(table.limit(0), F.col("vec_id") % 5 == 0, 5).collect() == []


def test_water_filling_shares_what_capped_sources_leave(spark):
    sources = spark.createDataFrame([("a", 10, 1.0), ("b", 1000, 1.0), ("c", 100, 8.0), (None, 0, 1.0)], "source string, source_size long, weight double")
    targets = {r.source: r.target for r in water_fill(sources, 3).collect()}
    assert targets == {"a": 30, "b": 780, "c": 300, None: 0}


def test_mix_comes_near_its_targets_and_repeats_alike(spark):
    rng = np.random.default_rng(4)
    rows = [(i, None if i % 7 == 6 else f"s{i % 7}", int(n)) for i, n in enumerate(rng.lognormal(5, 1.2, 3000))] + [(5000, "s1", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long").withColumn("copies", F.lit("clash"))
    sources = cyclic_weights(docs.groupBy("source").agg(F.sum("size").alias("source_size")))
    weights = {r.source: r.weight for r in sources.collect()}
    assert [weights[s] for s in ("s0", "s1", "s2", "s3", None)] == [1, 2, 3, 1, 1]
    sizes = docs.select(F.col("doc_id").alias("id"), "source", "size")

    def mixed():
        return mix_sources(docs, sizes, water_fill(sources, 3), F.col("size")).orderBy("doc_id").collect()

    found = mixed()
    assert len(found) == len(rows) and found == mixed() and max(r.copies for r in found) <= 3
    for source in weights:
        own = [r for r in found if r.source == source]
        assert abs(sum(r.copies * r["size"] for r in own) - own[0].target) < 0.02 * own[0].target
