"""Extraction within SQL gives the rows of the DataFrame job."""

import os

import pytest

from shoplens import jobs
from shoplens.operators import pages, table_function
from tests.compare import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sql_extracts_the_same_listings(spark, sf001, folder):
    table_function.register(spark)
    for name in ("shop_pages", "layout_pages"):
        stored = spark.read.parquet(os.path.join(os.path.dirname(sf001), folder, f"{name}.parquet"))
        stored.createOrReplaceTempView("stored")
        found = spark.sql("SELECT * FROM extract_listings(TABLE(stored))")
        wanted = pages.extract_registered(stored)
        assert found.dtypes == wanted.dtypes
        assert_same_rows(found.collect(), wanted.collect(), name)


def test_crawl_yield_adds_up(spark, sf001):
    found = jobs.sql_crawl_yield(spark, sf001).collect()
    stored = [spark.read.parquet(os.path.join(sf001, f"{name}.parquet")) for name in ("shop_pages", "layout_pages")]
    rows = [pages.extract_registered(table) for table in stored]
    assert sum(r.pages for r in found) == sum(table.count() for table in stored)
    assert sum(r.listings for r in found) == sum(r.count() for r in rows)
    assert sum(r.empty_pages for r in found) == sum(t.count() - r.select("page_id").distinct().count() for t, r in zip(stored, rows))
    assert all((r.median_price is None) == (r.priced_listings == 0) for r in found)
