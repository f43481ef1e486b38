"""Alternatives, learnt categories and price drops on small listings made up here."""

import random
from shoplens.operators.categories import predict_category
from shoplens.schema import LISTING_SCHEMA, RECORD_SCHEMA, conform_to
from shoplens.session import new_run_dir
from shoplens.streaming.price_drops import watch_price_drops

LISTING = "id long, source string, category string, title string, price double, url string"


def test_categories_are_learnt_from_other_urls(spark):
    rows = [(i, "north", "pots" if i % 2 else "lamps", f"steel {'pot lid' if i % 2 else 'lamp bulb'} {i}", 1.0, f"u{i}") for i in range(60)]
    odd = [(60, None, None, None, 1.0, None), (61, "north", None, "lamp bulb", 1.0, "u61"), (62, "north", "single", "one of a kind", 1.0, "u62"),
           (63, "north", "single", "one of a kind", 1.0, "u62")]
    got = {row.id: row for row in predict_category(spark.createDataFrame(rows + odd, LISTING)).collect()}
    assert len(got) == 64 and all(row.predicted_category for row in got.values())
    assert all(got[i].predicted_category == got[i].category for i in range(60))
    assert got[61].predicted_category == "lamps"
    # Only rows of the same URL have this category, so nothing may predict it for them.
    assert got[62].predicted_category != "single" and got[63].predicted_category != "single"
    unknown = spark.createDataFrame(odd[:2], LISTING)
    assert [row.predicted_category for row in predict_category(unknown).collect()] == [None, None]
    assert predict_category(unknown.limit(0)).count() == 0


def test_price_drops_across_batches_and_restarts(spark):
    stored = conform_to(spark.createDataFrame([(1, 20.0, "a"), (2, 10.0, "a"), (3, 0.0, "b"), (4, 50.0, None)], "id long, price double, url string"), LISTING_SCHEMA)
    arrivals = [
        [(10, "9.5", "a"), (11, "8.5", "a"), (12, "40", "b"), (13, "bad", "b")],
        [(20, "36", "b"), (21, None, "a"), (22, "1", None), (23, "5", "c")],
        [(30, "8", "a"), (31, "7", "a"), (32, "4.5", "c"), (33, "-1", "b"), (34, "36", "b")],
    ]
    work = new_run_dir(spark, "price-drops-test")
    for number, rows in enumerate(arrivals):
        records = conform_to(spark.createDataFrame(rows, "id long, price string, url string"), RECORD_SCHEMA)
        records.coalesce(1).write.parquet(f"{work}/inbox/{number}")
        drops = watch_price_drops(spark, f"{work}/inbox/*", RECORD_SCHEMA, stored, f"{work}/watch")
    wanted = [(11, "a", 9.5, 8.5), (20, "b", 40.0, 36.0), (31, "a", 8.0, 7.0), (32, "c", 5.0, 4.5)]
    assert sorted(map(tuple, drops.collect())) == wanted
