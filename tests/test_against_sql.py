"""Jobs compared with their DuckDB reference SQL over the stored tables."""

import duckdb
import pytest

from tickfold.plans import jobs
from tickfold.reference_sql import SQL_FILES, sql_for

TABLES = ("ticks", "taq_lines", "tick_messages", "accounts", "directory", "registrations", "graph_points")


def duck(root: str):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("name", sorted(SQL_FILES))
def test_job_matches_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)
    rel = duck(sf001).sql(sql_for(name))
    assert [c.lower() for c in rel.columns] == df.columns
    want = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=repr)
    assert len(got) == len(want)
    assert got == want
