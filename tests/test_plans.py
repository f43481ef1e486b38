"""Plan checks: listing jobs stay in the JVM and never funnel rows into one partition."""

import pytest

from shoplens import jobs

NATIVE_JOBS = ["clean_listings", "conform_records", "compare_sources", "mutual_category_comparison",
               "price_features", "price_features_by_source", "summary_stats", "stats_by_category", "scoped_stats",
               "quality_report", "box_stats", "histogram", "density_curve", "unseen_urls", "append_new_raw",
               "filter_contains", "price_from_parts", "price_pick_candidate", "format_numbers", "infer_category"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NATIVE_JOBS)
def test_no_python_in_listing_jobs(name, spark, sf001):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan, f"{name} runs Python: {marker}"


@pytest.mark.parametrize("name", ["clean_listings", "dedupe_first_url", "compare_sources", "price_features",
                                  "scoped_stats", "box_stats", "unseen_urls", "append_new_raw"])
def test_no_single_partition_exchange_over_rows(name, spark, sf001):
    """A single-partition exchange may only carry partial aggregates (one row per task)."""
    lines = _plan(getattr(jobs, name)(spark, sf001)).splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1] if i + 1 < len(lines) else ""
            assert "Aggregate" in child and "partial_" in child, f"{name}: {child.strip()}"


def test_extraction_is_the_only_python(spark, sf001):
    assert "MapInArrow" in _plan(jobs.extract_registered(spark, sf001))
