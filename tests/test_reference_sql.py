"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import duckdb
import pytest

from cyclepulse import jobs
from cyclepulse.plans.reference_sql import REFERENCE_SQL
from tests.helpers import assert_same_rows


def _duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW trips AS SELECT * FROM read_parquet('{folder}/trips.parquet')")
    return con.sql(sql).df()


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_query_matches_reference_sql(spark, data_root, name, folder_name):
    folder = str(data_root / folder_name)
    got = getattr(jobs, name)(spark, folder)
    expected = _duck(folder, REFERENCE_SQL[name])
    assert_same_rows(got, expected)
