"""Every job with reference SQL returns exactly the rows DuckDB computes from it."""

import os

import duckdb
import pytest

from cyclebook.plans import queries as q
from cyclebook.plans.reference_sql import REFERENCE_SQL
from tests.conftest import bag

TABLES = ("statement_accounts", "statement_transactions", "statement_customers",
          "statement_barcodes", "account_master", "control_log", "supplement_transactions",
          "account_history", "erasure_requests", "summary_log")


def duck(base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t)}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, scale):
    base = os.path.join(data_root, scale)
    if not os.path.isdir(base):
        pytest.skip(f"no {scale} tables")
    got = bag(getattr(q, name)(spark, base).collect())
    want = bag(duck(base).sql(REFERENCE_SQL[name]).fetchall())
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])
