"""Each job against its plain SQL statement, run by DuckDB over the same raw tables."""

import duckdb
import pytest

from ordermart import queries
from ordermart.job_sql import JOB_SQL
from ordermart.schemas import RAW_TABLES

FOLDERS = ["odd", "sf0.001"]


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "isoformat"):
        return v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
    return str(v)


@pytest.fixture(scope="module", params=FOLDERS)
def tables(request, data_dir):
    folder = data_dir / request.param
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return str(folder), con


@pytest.mark.parametrize("name", sorted(n for n in JOB_SQL if hasattr(queries, n)))
def test_job_matches_its_sql(spark, tables, name):
    folder, con = tables
    df = getattr(queries, name)(spark, folder)
    got = [tuple(_norm(x) for x in r) for r in df.collect()]
    cur = con.execute(JOB_SQL[name])
    want = [tuple(_norm(x) for x in r) for r in cur.fetchall()]
    assert df.columns == [d[0] for d in cur.description]
    assert sorted(got, key=repr) == sorted(want, key=repr)
