"""Find near-duplicate texts: SimHash fingerprints that differ in few bits, grouped into components.

Two 64-bit fingerprints within ``max_bits`` of each other share a variant that is at most
half that many bits from either. So every distinct fingerprint stands for all variants
within half the radius, and equal variants reveal the pairs. A variant's leading bits name
its cell. Fingerprints are shuffled to the cells that their variants fall into, and each
cell expands and sorts only its own variants, which keeps the shuffle far smaller than the
list of variants. Near copies share leading bits and crowd into few cells, so variants are
counted first, and a crowded cell is split by further bits until its parts are small.

All fingerprints that share a variant lie within the radius of one another, so linking
each to the first of them loses no group and never lists all pairs of a large group.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from math import ceil, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.common import row_keys, split_by_keys, stored
from tallyloom.operators.graph import connected_components

BITS = 64
CELL_VARIANTS = 1 << 20  # a cell's mean number of variants; more fingerprints make more cells
CROWDED = 4  # a cell with more than this many times CELL_VARIANTS is split
SPLIT_BITS = 8
HASHES_AT_ONCE = 1 << 16


def _fingerprint(text: bytes | None, shingle_words: int) -> int:
    words = text.lower().split() if text else []  # of bytes, lower() changes A to Z only
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, n, HASHES_AT_ONCE):
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), 42)
                           for i in range(start, min(n, start + HASHES_AT_ONCE))], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def simhash(text: Column, shingle_words: int) -> Column:
    """64-bit SimHash of each text as a signed long; a bit is set if over half the shingles' hashes set it.

    Shingles are runs of ``shingle_words`` words with A to Z in lower case, repeats
    included. A shorter text is one shingle; a text without words has fingerprint 0.
    """

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(x.as_py(), shingle_words) for x in texts], pa.int64())

    return fingerprints(text.cast("binary"))


def _masks(bits: int, flips: int) -> np.ndarray:
    """Numbers of ``bits`` bits with at most ``flips`` ones."""
    return np.array([sum(1 << b for b in chosen) for k in range(flips + 1) for chosen in combinations(range(bits), k)], np.uint64)


def _links(prints: np.ndarray, cell: int, cell_bits: int, half: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between a cell's fingerprints that share a variant there, as a spanning forest."""
    low_bits = BITS - cell_bits
    leading = prints >> np.uint64(low_bits) if cell_bits else np.zeros_like(prints)
    left = half - np.bitwise_count(leading ^ np.uint64(cell % (1 << BITS))).astype(np.int64)
    low = prints & np.uint64((1 << low_bits) - 1)
    variants, owners = [], []
    for flips in range(half + 1):
        own = np.flatnonzero(left == flips)
        masks = _masks(low_bits, flips)
        variants.append((low[own, None] ^ masks).ravel())
        owners.append(np.repeat(own, len(masks)))
    variant, owner = np.concatenate(variants), np.concatenate(owners)
    order = np.argsort(variant, kind="stable")
    variant, owner = variant[order], owner[order]
    begins = np.flatnonzero(np.r_[True, variant[1:] != variant[:-1]])
    first = np.repeat(owner[begins], np.diff(np.r_[begins, len(variant)]))
    pairs = np.unique((owner * len(prints) + first)[owner != first])
    a, b = pairs // len(prints), pairs % len(prints)
    near = np.bitwise_count(prints[a] ^ prints[b]) <= 2 * half
    a, b = a[near], b[near]
    root = np.arange(len(prints))
    while len(a):  # the smallest index spreads along the links until both ends agree
        before = root.copy()
        least = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], least)
        np.minimum.at(root, root[b], least)
        root = root[root]
        if (root == before).all():
            break
    linked = np.flatnonzero(root != np.arange(len(prints)))
    return prints[linked], prints[root[linked]]


def _cells(prints: DataFrame, half: int) -> list[tuple[int, DataFrame]]:
    """Tables ``(cell, print)`` that bring each fingerprint to the cells of its variants, each with its cells' number of bits.

    Every variant lies in one cell of one table. A cell of all 64 bits is a single variant, so splitting always ends.
    """
    expected = prints.count() * len(_masks(BITS, half))
    bits = min(32, max(1, ceil(log2(max(1, expected / CELL_VARIANTS)))))
    flips = F.explode(F.array(*[F.lit(int(m)) for m in _masks(bits, half)]))
    rows = prints.select("print", flips.alias("flips")).select(
        F.shiftrightunsigned("print", BITS - bits).bitwiseXOR(F.col("flips")).alias("cell"), "print")
    tables = []
    while bits < BITS:
        spent = F.bit_count(F.shiftrightunsigned("print", BITS - bits).bitwiseXOR(F.col("cell")))
        variants = F.element_at(F.array(*[F.lit(len(_masks(BITS - bits, half - k))) for k in range(half + 1)]), spent + 1)
        crowded = stored(rows.groupBy("cell").agg(F.sum(variants).alias("n"))
                         .where(F.col("n") > CROWDED * CELL_VARIANTS).select("cell"), "crowded-cells")
        if crowded.isEmpty():
            break
        tables.append((bits, rows.join(crowded, "cell", "left_anti")))
        more = min(SPLIT_BITS, BITS - bits)
        flips = F.explode(F.array(*[F.lit(int(m)) for m in _masks(more, half)]))
        parts = rows.join(crowded, "cell", "left_semi").select("cell", "print", spent.alias("spent"), flips.alias("flips"))
        bits += more
        following = F.shiftrightunsigned("print", BITS - bits).bitwiseAND(F.lit((1 << more) - 1)).bitwiseXOR(F.col("flips"))
        rows = stored(parts.where(F.bit_count("flips") + F.col("spent") <= half).select(
            F.shiftleft("cell", more).bitwiseOR(following).alias("cell"), "print"), "split-cells")
    return [*tables, (bits, rows)]


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that join all of the distinct fingerprints ``print`` within ``max_bits`` bits, through others."""
    if max_bits % 2 or max_bits < 2:
        raise ValueError("max_bits must be even and at least 2, so that half of it is a number of bits")
    half = max_bits // 2

    def links(bits: int, rows: DataFrame) -> DataFrame:
        def collide(group: pa.Table) -> pa.Table:
            a, b = _links(group["print"].to_numpy().view(np.uint64), group["cell"][0].as_py(), bits, half)
            return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

        return rows.groupBy("cell").applyInArrow(collide, "a long, b long")

    return reduce(DataFrame.unionByName, [links(*x) for x in _cells(prints, half)]).distinct()


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int, id_col: str, text_col: str) -> DataFrame:
    """``(id, k1, k2, print, first)`` for each row of ``docs``; ``first`` is the group's first row, rows with an id coming first."""
    rows = stored(docs.select(F.col(id_col).alias("id"), *row_keys(F.col(id_col), F.col(text_col)), simhash(F.col(text_col), shingle_words).alias("print")), "fingerprints")
    order = F.struct(F.col("id").isNull().alias("without_id"), "id", "k1", "k2")
    firsts = stored(rows.groupBy("print").agg(F.min(order).alias("first")), "distinct-fingerprints")
    links = stored(near_links(firsts.select("print"), max_bits), "near-links")
    members = connected_components(links, "a", "b")
    # Tables are stored before they are joined, so that Spark can split a large group, or the rows of a fingerprint that very many texts share.
    labelled = stored(firsts.join(members.withColumnRenamed("vertex", "print"), "print", "left").select(
        "print", "first", F.coalesce("component", "print").alias("component")), "labelled-fingerprints")
    least = stored(labelled.groupBy("component").agg(F.min("first").alias("first")), "group-firsts")
    groups = stored(labelled.drop("first").join(least, "component").select("print", "first"), "fingerprint-groups")
    return rows.join(groups, "print")


def near_duplicate_groups(docs: DataFrame, shingle_words: int, max_bits: int,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, fingerprint, component_id)`` for each row of ``docs``.

    ``component_id`` is the smallest id that can be reached over links of at most
    ``max_bits`` differing bits, the row's own included. Null texts count as empty, and all
    texts without words form one group with what lies near fingerprint 0. Repeated rows get
    equal results. A null id is never a component id unless its group has no other.
    """
    return _grouped(docs, shingle_words, max_bits, id_col, text_col).select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), F.col("first.id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with only the first document of each group, by id. Rows equal in id and text are one document; null ids stay.

    Only texts that may have to go are shuffled.
    """
    copy = F.col("id").isNotNull() & ((F.col("k1") != F.col("first.k1")) | (F.col("k2") != F.col("first.k2")))
    copies = stored(_grouped(docs, shingle_words, max_bits, id_col, text_col).where(copy).select("k1", "k2").distinct(), "near-duplicates")
    whole = docs.select(F.struct(*[docs[f"`{c}`"].alias(c) for c in docs.columns]).alias("doc"), *row_keys(F.col(id_col), F.col(text_col)))
    some, others = split_by_keys(whole, copies, "k1")
    return some.join(copies, ["k1", "k2"], "left_anti").select("doc").union(others.select("doc")).select("doc.*")
