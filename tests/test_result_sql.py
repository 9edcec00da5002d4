"""Each query with result SQL returns the same rows as that SQL run in
DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tablewatch.plans import jobs
from tablewatch.plans.sql import result_sql

from compare import assert_same_rows

SQL = result_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_its_sql(spark, data_dir, name, scale):
    folder = f"{data_dir}/{scale}"
    assert_same_rows(getattr(jobs, name)(spark, folder), folder, SQL[name])
