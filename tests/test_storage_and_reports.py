import json
import os
import tempfile
from datetime import datetime

from shoplens.operators import distributions, history
from shoplens.plans import reset
from shoplens.schema import LISTING_SCHEMA, RECORD_SCHEMA

TS = datetime(2026, 9, 1)


def _records(spark, rows):
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def _rec(i, url, price="10", title="t", source="s", category="c"):
    return (i, source, category, title, price, "4.0", "3", url, None, None)


COMPARE_DDL = "title string, category string, source string, price double, rating double, review_count long"
# Written for this test: two shops share mugs and bowls, three share trays, and only one has forks.
COMPARE_ROWS = [("Red mug", "mug", "bidlane", 7.5, 3.9, 12), ("Blue mug", "mug", "marketa", 8.25, 4.8, 40),
                ("Tin mug", "mug", "marketa", 3.75, 2.2, 8), ("Bowl", "bowl", "marketa", 15.0, 4.0, 9),
                ("Salad bowl", "bowl", "nestegg", 21.0, 5.0, 2), ("Fork", "fork", "nestegg", 1.1, 3.0, 70),
                ("Tray", "tray", "bidlane", 11.0, 3.0, 1), ("Oak tray", "tray", "marketa", 33.0, 4.4, 5),
                ("Tea tray", "tray", "nestegg", 18.0, 4.1, 6)]


def test_refreshing_takes_newer_values_once(spark):
    stored = spark.createDataFrame([(1, "s", "c", "Pan", 5.0, 4.0, 2, "p", None, datetime(2026, 3, 2)),
                                    (2, "s", "c", "Pot", 9.0, 4.0, 2, "q", None, datetime(2026, 3, 9))], LISTING_SCHEMA)
    records = _records(spark, [
        (7, "S", "C", "Pan again", "4", "3", "8", "p", None, datetime(2026, 3, 5)),
        (8, "S", "C", "Pan late", "6", "3", "8", "p", None, datetime(2026, 3, 1)),
        (9, "S", "C", "Pot late", "1", "3", "8", "q", None, datetime(2026, 3, 3)),
        (10, "S", "C", "Lid", "2", "3", "8", "r", None, None)])
    once = history.refresh_listings(stored, records, TS)
    assert sorted((r.id, r.title, r.price) for r in once.collect()) == [(1, "Pan", 4.0), (2, "Pot", 9.0), (10, "Lid", 2.0)]
    twice = history.refresh_listings(once, records, TS)
    assert twice.exceptAll(once).count() == 0 and once.exceptAll(twice).count() == 0


def _arrive(spark, folder, name, rows):
    _records(spark, rows).coalesce(1).write.parquet(f"{folder}/{name}")


def test_histogram_counts_add_up_and_constant_column(spark):
    df = spark.createDataFrame([(None if v is None else float(v),) for v in [1, 2, 2, 3, 10, None]], "price double")
    h = distributions.histogram(df).collect()
    assert len(h) == 40 and sum(r["count"] for r in h) == 5 and h[-1]["count"] == 1
    const = distributions.histogram(spark.createDataFrame([(5.0,), (5.0,)], "price double")).collect()
    assert sum(r["count"] for r in const) == 2 and const[0].lower == 4.5 and const[-1].upper == 5.5
    assert distributions.density_curve(spark.createDataFrame([(5.0,), (5.0,)], "price double")).count() == 0


def test_reset_empties_all_tables_and_creates_missing_ones(spark, tmp_path):
    folder = str(tmp_path)
    tables = reset.stored_tables(spark, folder)
    rows = spark.createDataFrame([(i, "s", "c", "Pan", 5.0, 4.0, 2, f"u{i}", None, TS) for i in range(3)], LISTING_SCHEMA)
    tables["products_raw"].append(rows, "one")
    tables["products_raw"].append(rows, "two")
    tables["products"].append(rows)
    first = {r.table_name: (r.removed_rows, r.row_count) for r in reset.reset_tables(spark, folder).collect()}
    assert first == {"products_raw": (6, 0), "products": (3, 0), "analysis_summary": (0, 0), "analysis_group_stats": (0, 0), "analysis_trends": (0, 0)}
    assert all(table.read().schema == reset.STORED_TABLES[name] for name, table in tables.items())
    assert all(r.removed_rows == r.row_count == 0 for r in reset.reset_tables(spark, folder).collect())
    # The tables are used again afterwards, and batches of the same name don't bring old rows back.
    tables["products_raw"].append(rows.limit(1), "one")
    assert tables["products_raw"].read().count() == 1
