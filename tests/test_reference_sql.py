"""Every query with reference SQL returns the same rows as DuckDB does on sf0.01."""

import os

import duckdb
import pytest

from shoplens import jobs
from shoplens.operators.sql import reference_queries
from tests.compare import assert_same_rows

TABLES = ("listing_records", "clean_store", "raw_store", "card_fields", "shop_catalog", "shop_pages")
QUERIES = reference_queries()


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t + '.parquet')}')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(name, spark, sf001, duck):
    df = getattr(jobs, name)(spark, sf001)
    expected_cur = duck.execute(QUERIES[name])
    expected_cols = [d[0] for d in expected_cur.description]
    expected = expected_cur.fetchall()
    assert df.columns == expected_cols, f"{name}: columns {df.columns} vs {expected_cols}"
    assert_same_rows(df.collect(), expected, name)
