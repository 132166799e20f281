"""Matrix reading, shapes and element-wise sums."""

from __future__ import annotations

import os

import numpy as np

from tallyloom.operators import matrix
from tallyloom.plans.reports import matrix_sum_report
from tallyloom.sources.text import numbered_lines, read_matrices
from tests.helpers import read_text_output, write_files


def rows_df(spark, rows):
    return spark.createDataFrame(rows, "matrix_id string, row_idx long, cells array<long>")


def test_ragged_rows_align_at_left(spark):
    df = rows_df(spark, [("a", 0, [1, 2]), ("b", 0, [1, 2, 3])])
    assert [tuple(r) for r in matrix.matrix_sum(df).collect()] == [(0, [2, 4, 3])]


def test_sums_match_numpy(spark):
    rng = np.random.default_rng(7)
    mats = [rng.integers(-10 ** 12, 10 ** 12, size=(rng.integers(1, 6), rng.integers(1, 6))) for _ in range(12)]
    rows = [(f"m{k}", i, [int(x) for x in m[i]]) for k, m in enumerate(mats) for i in range(m.shape[0])]
    expected = np.zeros((max(m.shape[0] for m in mats), max(m.shape[1] for m in mats)), dtype=object)
    for m in mats:
        expected[:m.shape[0], :m.shape[1]] += m.astype(object)
    got = {r.row_idx: r.cells for r in matrix.matrix_sum(rows_df(spark, rows)).collect()}
    for i, cells in got.items():
        width = max(m.shape[1] for m in mats if m.shape[0] > i)
        assert cells == [int(x) for x in expected[i, :width]]


def test_shapes_and_sum_by_shape(spark):
    df = rows_df(spark, [("a", 0, [1, 1]), ("a", 1, [1]), ("b", 0, [2, 2]), ("b", 1, [2, 2]), ("c", 0, [5])])
    shapes = {r.matrix_id: tuple(r)[1:] for r in matrix.matrix_shapes(df).collect()}
    assert shapes == {"a": (2, 1, 2, True), "b": (2, 2, 2, False), "c": (1, 1, 1, False)}
    by_shape = sorted(tuple(r) for r in matrix.matrix_sum_by_shape(df).collect())
    assert by_shape == [("1x1", 0, [5]), ("2x2", 0, [3, 3]), ("2x2", 1, [3, 2])]


def test_line_numbers_survive_small_splits(spark, scratch):
    body = "".join(f"{i} {'x' * 40}\n" for i in range(300))
    src = write_files(os.path.join(scratch, "in"), {"a.txt": body, "b.txt": body[: len(body) // 2]})
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = numbered_lines(spark, src).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert rows and all(int(r.line.split()[0]) == r.line_no for r in rows)


def test_matrix_files_and_stacked_matrices(spark, scratch):
    src = write_files(os.path.join(scratch, "in"), {
        "m1.txt": "1 0 0\n0 1 0\n0 0 1\n", "m2.txt": "\n2 2 2\n2 2 2\n2 2 2\n", "m3.txt": "1 1 1\n1 1 1\n1 1 1\n"})
    out = os.path.join(scratch, "out")
    matrix_sum_report(spark, src, out)
    assert read_text_output(out) == ["0\t4 3 3", "1\t3 4 3", "2\t3 3 4"]
    stacked = write_files(os.path.join(scratch, "stacked"), {"s.txt": "1 2\n3 4\n5 6\n7 8\n"})
    got = sorted((r.matrix_id.rsplit("#", 1)[1], r.row_idx, tuple(r.cells)) for r in read_matrices(spark, stacked, rows=2).collect())
    assert got == [("0", 0, (1, 2)), ("0", 1, (3, 4)), ("1", 0, (5, 6)), ("1", 1, (7, 8))]


def test_named_matrices_share_files(spark, scratch):
    body = "".join(f"m{k}\t{k} {row}\n" for k in range(40) for row in range(k % 7 + 1))
    source = write_files(os.path.join(scratch, "in"), {"a.txt": body, "b.txt": "\nlast one\t5\n\nlast one\t\nlast one\t-6 7\n"})
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100")
    try:
        got = sorted((r.matrix_id, r.row_idx, r.cells) for r in read_matrices(spark, source, named=True).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    many = [(f"m{k}", row, [k, row]) for k in range(40) for row in range(k % 7 + 1)]
    assert got == sorted([*many, ("last one", 0, [5]), ("last one", 1, []), ("last one", 2, [-6, 7])])


def test_row_without_cells_stays(spark):
    df = rows_df(spark, [("a", 0, [1]), ("a", 1, []), ("b", 1, [])])
    assert sorted(map(tuple, matrix.matrix_sum(df).collect())) == [(0, [1]), (1, [])]


def test_products_of_rows_are_exact(spark):
    big = 2**62
    rows = [("m", 5, [big, 1]), ("m", 2, [big]), ("m", 9, [None, -3, 7]), ("e", 0, [])]
    found = {(r.matrix_id, r.row_idx): [int(c) for c in r.cells] for r in matrix.matrix_times_transpose(
        spark.createDataFrame(rows, "matrix_id string, row_idx long, cells array<long>")).collect()}
    assert found == {("m", 2): [big**2, big**2, 0], ("m", 5): [big**2, big**2 + 1, -3], ("m", 9): [0, -3, 58], ("e", 0): [0]}
