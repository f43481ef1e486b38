import os
import time
from datetime import datetime

from pyspark.sql import functions as F

from shoplens.operators import cleaning, stats
from shoplens.schema import RECORD_SCHEMA

# Records written for this test: a shop in mixed case with a repeated URL, rows that lack a title, a price or a
# URL, a refund with a negative price, and one price beyond the outlier bound.
DIRTY = [
    (11, "Nestegg", "MICE", "Quiet mouse", "18.40", "3", "7", "n/quiet", None, None),
    (12, "bidlane", "Lamps", "Desk lamp", "-6.25", "-1", "", "b/lamp", None, None),
    (13, "marketa", "Lamps", "Floor lamp", "call us", "4.1", "12", "m/floor", None, None),
    (14, "NESTEGG", "mice", "Quiet mouse, used", "12.00", "3", "9", "n/quiet", None, None),
    (15, "marketa", None, "Crystal lamp", "2500000", "nan", "31.0", "m/crystal", None, None),
    (16, "circuitdepot", "Lamps", None, "9.99", "-1", "-1", "c/bulb", None, None),
    (17, "bidlane", "Mice", "Trackball", "44", "-1", "-1", None, None, None),
]


def _records(spark, rows=DIRTY):
    cols = [f.name for f in RECORD_SCHEMA.fields]
    data = [dict(zip(["id", "source", "category", "title", "price", "rating", "review_count", "url", "img_url",
                      "scraped_at"], r)) for r in rows]
    return spark.createDataFrame([tuple(d[c] for c in cols) for d in data], RECORD_SCHEMA)


def test_cleaning_keeps_complete_first_rows(spark):
    out = {r.id: r for r in cleaning.clean_listing_table(_records(spark)).collect()}
    assert {11, 12, 15} <= set(out) and not {14, 16, 17} & set(out)
    assert (out[11].source, out[11].category, out[11].price) == ("nestegg", "mice", 18.4)
    assert out[12].review_count == 0 and out[12].price == -6.25
    assert out[15].rating is None and out[15].review_count == 31


def test_quality_report_after_cleaning(spark):
    cleaned = cleaning.clean_listing_table(_records(spark)).where("id <> 13")
    r = stats.quality_report(cleaned).first()
    assert (r.total_rows, r.missing_ratings, r.negative_prices, r.outlier_prices) == (3, 1, 1, 1)
    assert (r.missing_titles, r.missing_urls, r.duplicate_urls) == (0, 0, 0)


def test_run_time_does_not_depend_on_the_drivers_zone(spark):
    before = os.environ.get("TZ")
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    try:
        text = cleaning.conform_records(_records(spark), datetime(2026, 9, 1)).selectExpr("string(scraped_at) AS t")
        assert {r.t for r in text.collect()} == {"2026-09-01 00:00:00"}
    finally:
        os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
        time.tzset()


def test_numeric_text_cases(spark):
    texts = [" 12.50 ", "12", "-3.00", "1e3", "bad", "", "$12.99", "12,99", "NaN", "inf", "1.", ".5", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, price string")
    got = [r.price for r in cleaning.coerce_numeric(df, ["price"]).orderBy("id").collect()]
    assert got == [12.5, 12.0, -3.0, 1000.0, None, None, None, None, None, None, 1.0, 0.5, None]


def test_review_count_cases(spark):
    texts = ["693.0", "12.7", "1.2K", "", "NaN", "-1", "-3", None, "-12.7"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, review_count string")
    got = [r.review_count for r in cleaning.fill_review_count(df).orderBy("id").collect()]
    assert got == [693, 12, 0, 0, 0, -1, -3, 0, -12]


def test_dedupe_keeps_smallest_id_and_one_null_url(spark):
    rows = [(5, "u"), (2, "u"), (9, None), (3, None), (4, "U")]
    df = spark.createDataFrame(rows, "id long, url string")
    kept = sorted(r.id for r in cleaning.dedupe_first_url(df).collect())
    assert kept == [2, 3, 4]


def test_dedupe_plan_limits_before_shuffle(spark):
    df = spark.range(100).select(F.col("id"), (F.col("id") % 3).cast("string").alias("url"))
    plan = cleaning.dedupe_first_url(df)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_mask_negative_and_sentinel(spark):
    df = spark.createDataFrame([(1, -1.0, -1), (2, -2.0, -5), (3, 0.0, 0)], "id long, rating double, review_count long")
    neg = {r.id: (r.rating, r.review_count) for r in cleaning.mask_negative(df).collect()}
    sen = {r.id: (r.rating, r.review_count) for r in cleaning.mask_sentinel(df).collect()}
    assert neg == {1: (None, None), 2: (None, None), 3: (0.0, 0)}
    assert sen == {1: (None, None), 2: (-2.0, -5), 3: (0.0, 0)}


def test_clean_does_not_depend_on_partitioning(spark):
    base = _records(spark)
    a = cleaning.clean_listing_table(base.repartition(1))
    b = cleaning.clean_listing_table(base.repartition(5, "id"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
