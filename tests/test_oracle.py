"""Every query with reference SQL equals that SQL run in DuckDB over the same tables."""

from __future__ import annotations

import duckdb
import pytest

from snapboard.plans import jobs, queries
from snapboard.plans.oracle import ORACLE_SQL
from tests.frames import assert_same_rows

TABLES = ["poll_history", "registrations", "feed_records", "form_responses"]


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_reference_sql(spark, data_root, scale, name):
    folder = f"{data_root}/{scale}"
    job = getattr(queries, name, None) or getattr(jobs, name)
    got = job(spark, folder).toPandas()
    want = duck(folder).execute(ORACLE_SQL[name]).df()
    assert_same_rows(got, want, name)
