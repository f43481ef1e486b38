"""Queries without reference SQL, checked against direct computations."""

import math
import os
from datetime import datetime

import numpy as np

from shoplens import jobs
from shoplens.operators import distributions, pages, stats


def test_density_curve_matches_numpy(spark, sf0001):
    clean = spark.read.parquet(os.path.join(sf0001, "clean_store.parquet"))
    got = distributions.density_curve(clean).collect()
    x = np.array([r.price for r in clean.select("price").collect() if r.price is not None], dtype=float)
    a, b, n, s = x.min(), x.max(), len(x), x.std(ddof=1)
    h, w = s * n ** (-0.2), (b - a) / 40
    assert len(got) == 200
    for r in got:
        xi = a + r.point * (b - a) / 199
        dens = w * np.exp(-((xi - x) ** 2) / (2 * h * h)).sum() / (h * math.sqrt(2 * math.pi))
        assert math.isclose(r.x, xi, rel_tol=1e-9)
        assert math.isclose(r.density, dens, rel_tol=1e-7, abs_tol=1e-9)


def test_sketched_quartiles_within_rank_bound(spark, sf001):
    got = jobs.approx_category_quantiles(spark, sf001).collect()
    clean = spark.read.parquet(os.path.join(sf001, "clean_store.parquet"))
    exact = {}
    for r in clean.collect():
        if r.category is None:
            continue
        for f in ("price", "rating", "review_count"):
            v = getattr(r, f)
            if v is not None and not (f != "price" and v < 0):
                exact.setdefault((r.category, f), []).append(float(v))
    assert {(r.category, r.field) for r in got} == set(exact)
    for r in got:
        vals = sorted(exact[(r.category, r.field)])
        n = len(vals)
        assert r.n == n and r.p25 <= r.p50 <= r.p75
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            lo, hi = np.searchsorted(vals, v, "left"), np.searchsorted(vals, v, "right") - 1
            target = (n - 1) * q
            allowed = max(1.0, 0.001 * n)
            assert lo - allowed <= target <= hi + allowed


def test_sketched_distinct_counts_within_five_percent(spark, sf001):
    got = {r.source: r for r in jobs.approx_unique_counts(spark, sf001).collect()}
    records = spark.read.parquet(os.path.join(sf001, "listing_records.parquet"))
    exact = {r.source: r for r in stats.unique_counts(records, keys=["source"]).collect()}
    for src, r in got.items():
        urls = records.filter(records.source == src).select("url").distinct().dropna().count()
        assert abs(r.distinct_urls - urls) <= 0.05 * urls + 1e-9
    assert set(got) == {s for s in exact if s is not None}


PAGE_DDL = ("page_id long, crawl_id long, source string, category string, url string, page_num int, status int, "
            "fetched_at timestamp_ntz, html string")


def _card(i):
    # Made-up bidlane card markup for the test.
    return (f'<li class="s-item"><a class="s-item__link" href="https://b/itm/{i}">'
            f'<div class="s-item__title">Item {i}</div></a><span class="s-item__price">$1.00</span></li>')


def test_crawl_reach_follows_links_within_limit(spark):
    ts = datetime(2026, 3, 1)
    base = "https://b.example/s?kw=x"
    p2, p3, p4 = base + "&page=2", base + "&page=3", base + "&page=4"
    rows = [
        (1, 7, "bidlane", "x", base, 1, None, ts, _card(1) + '<a class="pagination__next" href="?kw=x&page=2">n</a>'),
        (2, 7, "bidlane", "x", p2, 2, None, ts, _card(2) + f'<a class="pagination__next" href="{p3}">n</a>'),
        (3, 7, "bidlane", "x", p2, 2, None, ts, _card(2)),
        (4, 7, "bidlane", "x", p3, 3, None, ts, _card(3) + f'<a class="pagination__next" href="{p4}">n</a>'),
        (5, 7, "bidlane", "x", p4, 4, None, ts, _card(4)),
        (6, 8, "bidlane", "x", p3, 3, None, ts, _card(5)),
    ]
    catalog = spark.createDataFrame([("bidlane", "https://b.example", "x", "/s?kw=x", 1, 3)],
                                    "source string, base_url string, category string, path string, position int, "
                                    "max_pages int")
    got = {r.page_id: r.depth for r in pages.crawl_reach(spark.createDataFrame(rows, PAGE_DDL), catalog).collect()}
    # Page 3 is a copy of page 2; page 5 lies beyond the limit; page 6 is another crawl.
    assert got == {1: 1, 2: 2, 3: 2, 4: 3}
