"""Every catalogued query with an expected-result statement returns the statement's rows."""

from __future__ import annotations

import pytest

from tallyloom.catalog import QUERIES
from tests.compare import assert_same_rows

WITH_SQL = sorted(name for name, (_, sql) in QUERIES.items() if sql)


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_expected_sql(spark, data_dir, name, scale):
    fn, sql = QUERIES[name]
    folder = f"{data_dir}/{scale}"
    assert_same_rows(fn(spark, folder), folder, sql)
