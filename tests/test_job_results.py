"""Results of whole jobs on the smallest tables, against plain Python or another way to the same figures."""

import json
import math
import statistics
import uuid
from collections import Counter, defaultdict

import pytest

from shoplens import jobs

SHOPS = ("marketa", "bidlane", "circuitdepot", "nestegg")


@pytest.fixture(scope="module")
def clean(spark, sf0001):
    return [row.asDict() for row in spark.read.parquet(f"{sf0001}/clean_store.parquet").collect()]


def test_json_of_each_row_gives_its_values_back(spark, sf0001, clean):
    found = {row.id: json.loads(row.json) for row in jobs.rows_to_json(spark, sf0001).collect()}
    assert len(found) == len(clean)
    for row in clean:
        got = found[row["id"]]
        assert list(got) == list(row)
        for name, value in row.items():
            if name == "scraped_at":
                assert (value is None and got[name] is None) or value.isoformat()[:19] == got[name][:19]
            elif isinstance(value, float) and not math.isfinite(value):
                assert got[name] is None
            else:
                assert got[name] == value


def test_union_has_every_card_of_every_shop(spark, sf001):
    union = jobs.union_sources(spark, sf001)
    wanted = {shop: {(r.page_id, r.card_pos) for r in getattr(jobs, f"extract_{shop}")(spark, sf001).collect()} for shop in SHOPS}
    found = defaultdict(list)
    for row in union.collect():
        found[row.source].append((row.page_id, row.card_pos))
    assert found and {shop: set(found[shop]) for shop in SHOPS} == wanted
    assert all(len(cards) == len(set(cards)) for cards in found.values())


def test_harvest_counts_with_all_subtotals(spark, sf0001):
    page_nums = {r.page_id: r.page_num for r in spark.read.parquet(f"{sf0001}/shop_pages.parquet").select("page_id", "page_num").collect()}
    listings, pages = Counter(), defaultdict(set)
    for row in jobs.pages_to_records(spark, sf0001).select("source", "category", "page_id").collect():
        whole = (row.source, row.category, page_nums[row.page_id])
        for kept in range(4):
            group = whole[:kept] + (None,) * (3 - kept)
            listings[group] += 1
            pages[group].add(row.page_id)
    found = {(r.source, r.category, r.page_num): (r.listings, r.pages) for r in jobs.harvest_counts(spark, sf0001).collect()}
    assert found == {group: (n, len(pages[group])) for group, n in listings.items()}


def test_stored_group_statistics_belong_to_stored_summaries(spark, sf0001, clean):
    rows = jobs.store_group_stats(spark, sf0001).collect()
    summaries = {(r.run_id, r.source) for r in jobs.store_summary(spark, sf0001).collect()}
    assert {(r.run_id, r.source) for r in rows} <= summaries
    prices = defaultdict(list)
    for row in clean:
        for scope in {"all", row["source"]} - {None}:
            if row["category"] is not None:
                prices[scope, row["category"]].append(row["price"])
    stats = {"count": len, "mean": statistics.fmean, "min": min, "max": max, "median": statistics.median}
    found = {(r.source, r.group_value, r.stat): r.value for r in rows if r.group_type == "category" and r.field == "price"}
    for (scope, category), values in prices.items():
        for stat, compute in stats.items():
            assert math.isclose(found[scope, category, stat], compute(values), rel_tol=1e-9), (scope, category, stat)


def test_report_sections_describe_the_stored_rows(spark, sf0001, clean):
    report = {r.section: json.loads(r.content) for r in jobs.overall_report(spark, sf0001).collect()}
    assert set(report) == {"summary", "nulls", "uniques", "by_source", "by_category", "trends"}
    price = next(r for r in report["summary"] if r["field"] == "price")
    assert price["count"] == len(clean) and math.isclose(price["sum"], sum(r["price"] for r in clean), rel_tol=1e-9)
    rated = defaultdict(list)
    for row in clean:
        if row["source"] is not None and row["category"] is not None:
            rated[row["category"], row["source"]].append(row["price"])
    trend = {(r["category"], r["source"]): r["price"] for r in report["trends"]["price_trend"]}
    assert set(trend) <= set(rated) and trend
    assert all(math.isclose(value, statistics.fmean(rated[group]), rel_tol=1e-9) for group, value in trend.items())
    document = json.loads(jobs.export_report(spark, sf0001).first().report)
    assert document == report


def test_stamped_rows_share_one_new_id(spark, sf0001, clean):
    first, second = (jobs.stamp_run(spark, sf0001).collect() for _ in range(2))
    assert sorted(r.id for r in first) == sorted(r["id"] for r in clean)
    ids = [{r.run_id for r in rows} for rows in (first, second)]
    assert len(ids[0]) == len(ids[1]) == 1 and ids[0] != ids[1] and uuid.UUID(ids[0].pop())
    assert {r.output_name for r in first} == {"products_clean_2026-09-01_00-00-00"}
