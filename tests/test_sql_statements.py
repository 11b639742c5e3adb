"""Each query with an SQL statement of its result gives the same rows as that
statement run by DuckDB over the same tables, on regular data and on the copy
with odd rows."""

from __future__ import annotations

import pytest

from tickwright.plans import batch, streams
from tickwright.plans.oracles import ORACLE_SQL

from .compare import duckdb_rows, normalize, spark_rows


def _job(name: str):
    return getattr(batch, name, None) or getattr(streams, name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_its_sql_statement(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    cols, expected = duckdb_rows(data_dir, ORACLE_SQL[name])
    got = spark_rows(_job(name)(spark, data_dir), cols)
    exp, act = normalize(expected), normalize(got)
    if exp != act:
        missing = [r for r in exp if r not in set(act)][:5]
        extra = [r for r in act if r not in set(exp)][:5]
        pytest.fail(f"{name}: expected {len(exp)} rows, got {len(act)}; missing {missing}; extra {extra}")
