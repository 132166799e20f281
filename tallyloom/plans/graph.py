"""Queries over the adjacency-list graph (``vertex_links``) and the matrices (``matrix_rows``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators import graph, matrix
from tallyloom.tables import read_table


def _pairs(spark: SparkSession, folder: str) -> DataFrame:
    return graph.neighbour_pairs(read_table(spark, folder, "vertex_links"))


def graph_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct listed ``(src, dst)`` pairs, with ``(v, v)`` for every listed vertex."""
    return graph.adjacency_edges(read_table(spark, folder, "vertex_links"))


def component_members(spark: SparkSession, folder: str) -> DataFrame:
    """Each vertex with the smallest vertex of its connected component."""
    return graph.connected_components(_pairs(spark, folder))


def component_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of connected components, isolated vertices included."""
    return graph.component_count(_pairs(spark, folder))


def component_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Vertices per connected component."""
    return graph.component_sizes(component_members(spark, folder))


def vertex_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct neighbours of each vertex, either direction."""
    return graph.vertex_degrees(_pairs(spark, folder))


def isolated_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Vertices that touch no other vertex."""
    return graph.isolated_vertices(_pairs(spark, folder))


def matrix_sum(spark: SparkSession, folder: str) -> DataFrame:
    """All matrices added element by element: ``(row_idx, cells)``."""
    return matrix.matrix_sum(read_table(spark, folder, "matrix_rows"))


def matrix_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Each matrix's row count, shortest and longest row, and raggedness."""
    return matrix.matrix_shapes(read_table(spark, folder, "matrix_rows"))


def matrix_sum_by_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Matrices added separately per shape: ``(shape, row_idx, cells)``."""
    return matrix.matrix_sum_by_shape(read_table(spark, folder, "matrix_rows"))


def matrix_times_transpose(spark: SparkSession, folder: str) -> DataFrame:
    """Each matrix times its transpose: the dot products of its rows."""
    return matrix.matrix_times_transpose(read_table(spark, folder, "matrix_rows"))


# Expected-result SQL (DuckDB dialect) stating what the queries above return.
_PAIRS = "(SELECT vertex_id AS a, unnest(list_concat([vertex_id], neighbours)) AS b FROM vertex_links)"

GRAPH_EDGES_SQL = f"SELECT DISTINCT a AS src, b AS dst FROM {_PAIRS}"

COMPONENT_MEMBERS_SQL = f"""
WITH RECURSIVE e AS (SELECT a, b FROM {_PAIRS} UNION SELECT b, a FROM {_PAIRS}),
r(vertex, seed) AS (SELECT a, a FROM e UNION SELECT e.b, r.seed FROM r JOIN e ON e.a = r.vertex)
SELECT vertex, min(seed) AS component FROM r GROUP BY 1"""

COMPONENT_COUNT_SQL = f"SELECT count(DISTINCT component) AS n_components FROM ({COMPONENT_MEMBERS_SQL})"

COMPONENT_SIZES_SQL = f"SELECT component, count(*) AS size FROM ({COMPONENT_MEMBERS_SQL}) GROUP BY 1"

VERTEX_DEGREES_SQL = f"""
WITH e AS (SELECT a, b FROM {_PAIRS} UNION ALL SELECT b, a FROM {_PAIRS})
SELECT a AS vertex, count(DISTINCT b) FILTER (WHERE a <> b) AS degree FROM e GROUP BY 1"""

ISOLATED_VERTICES_SQL = f"SELECT vertex FROM ({VERTEX_DEGREES_SQL}) WHERE degree = 0"

_CELLS = """(SELECT matrix_id, row_idx, unnest(generate_series(0, len(cells) - 1)) AS col_idx,
                    unnest(cells) AS cell FROM matrix_rows)"""

MATRIX_SUM_SQL = f"""
SELECT row_idx, list(total ORDER BY col_idx) AS cells
FROM (SELECT row_idx, col_idx, sum(cell)::BIGINT AS total FROM {_CELLS} GROUP BY 1, 2) GROUP BY 1"""

MATRIX_SHAPES_SQL = """
SELECT matrix_id, count(*) AS n_rows, min(len(cells))::INT AS min_width, max(len(cells))::INT AS max_width,
       min(len(cells)) <> max(len(cells)) AS ragged
FROM matrix_rows GROUP BY 1"""

MATRIX_SUM_BY_SHAPE_SQL = f"""
WITH s AS (SELECT matrix_id, count(*) || 'x' || max(len(cells)) AS shape FROM matrix_rows GROUP BY 1)
SELECT shape, row_idx, list(total ORDER BY col_idx) AS cells
FROM (SELECT shape, row_idx, col_idx, sum(cell)::BIGINT AS total FROM {_CELLS} JOIN s USING (matrix_id)
      GROUP BY 1, 2, 3)
GROUP BY 1, 2"""

MATRIX_TIMES_TRANSPOSE_SQL = """
WITH p AS (SELECT a.matrix_id, a.row_idx, b.row_idx AS other,
                  coalesce(list_sum(list_transform(list_zip(a.cells, b.cells), lambda x: coalesce(x[1]::HUGEINT * x[2], 0))), 0) AS cell
           FROM matrix_rows a JOIN matrix_rows b USING (matrix_id))
SELECT matrix_id, row_idx, list(cell::DECIMAL(38, 0) ORDER BY other) AS cells FROM p GROUP BY 1, 2"""
