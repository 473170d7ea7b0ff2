"""Jobs compared with independent DuckDB statements over the same tables."""

import os
from decimal import Decimal

import duckdb
import pytest

from ledgerflow import jobs
from ledgerflow.plans.reference_sql import QUERIES
from ledgerflow.sources.tables import INPUT_TABLES


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    return v


def _duck(folder, sql):
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_matches_sql(spark, data_root, name, folder_name):
    folder = os.path.normpath(os.path.join(data_root, folder_name))
    if not os.path.isdir(folder):
        pytest.skip(f"no folder {folder_name}")
    got = sorted((tuple(_norm(x) for x in r) for r in getattr(jobs, name)(spark, folder).collect()), key=repr)
    assert got == _duck(folder, QUERIES[name])
