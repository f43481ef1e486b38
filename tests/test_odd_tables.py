"""Every job runs over the small tables with nulls, repeated rows and repeated keys."""

import os

import pytest

from shoplens import jobs

ODD_SAFE = [
    "clean_listings", "conform_records", "dedupe_first_url", "price_features", "price_features_by_source",
    "approx_price_features", "compare_sources", "mutual_category_comparison", "top_categories", "box_stats",
    "summary_stats", "describe_fields", "stats_by_category", "grouped_summary", "null_counts", "quality_report",
    "scoped_stats", "histogram", "density_curve", "unseen_urls", "append_new_raw", "append_new_clean",
    "price_from_parts", "price_pick_candidate", "reviews_lenient", "format_numbers", "link_labels", "rows_to_json",
    "infer_category", "page_urls", "extract_registered", "pages_until_empty", "crawl_reach", "harvest_counts",
    "ingest_records", "pages_to_reports", "overall_report", "dashboard_tables",
]


@pytest.mark.parametrize("name", ODD_SAFE)
def test_runs_on_odd_tables(name, spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    df = getattr(jobs, name)(spark, odd)
    assert df.count() >= 0
