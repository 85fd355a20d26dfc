"""Every query with reference SQL returns the same rows in Spark and in DuckDB (sf0.01 tables)."""

from __future__ import annotations

import duckdb
import pytest

from readlens.catalog import JOBS
from readlens.operators import oracle
from tests.compare import duck_rows, spark_rows

TABLES = ("read_events", "export_files", "upload_files", "report_runs", "portal_reads")


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", oracle.names())
def test_query_matches_reference_sql(spark, sf001, duck, name):
    df = JOBS[name](spark, sf001)
    rel = duck.sql(oracle.reference_sql(name))
    assert sorted(rel.columns) == sorted(df.columns)
    assert spark_rows(df, df.columns) == duck_rows(rel, df.columns)
