"""Every job with reference SQL matches DuckDB on the small tables and the odd tables."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same, duck
from tracklake import jobs
from tracklake.reference_sql import all_sql

CASES = sorted(all_sql().items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, data_root, folder, name, sql):
    tables = os.path.join(data_root, folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    cols, rows = duck(tables, sql)
    assert_same(getattr(jobs, name)(spark, tables), cols, rows)
