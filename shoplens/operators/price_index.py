"""A weekly price index per category that compares each listing only with itself.

A listing's latest prices in two weeks form a pair.  The index levels are those
that explain the price changes of all pairs best, by least squares over their
logarithms, so listings that come or go don't move the index.
"""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.cleaning import conform_records, wall_time
from shoplens.schema import LISTING_SCHEMA, conform_to
from shoplens.session import ship_package

INDEX = "category string, week int, base_week int, pairs long, price_index double"


def weekly_changes(records: DataFrame, stored: DataFrame, run_ts: datetime) -> DataFrame:
    """Per category and two weeks: how many listings have successive prices there, and the sum of their log changes.

    Weeks are numbered by the day on which they start.  A listing's rows are
    reduced to one a week before they are put in order.
    """
    rows = conform_to(stored, LISTING_SCHEMA).unionByName(conform_records(records, run_ts))
    rows = rows.where("url IS NOT NULL AND category IS NOT NULL AND price > 0 AND price < double('infinity')")
    at = F.coalesce("scraped_at", wall_time(run_ts))
    weekly = rows.groupBy(
        F.lower("category").alias("category"), "url", F.unix_date(F.to_date(F.date_trunc("week", at))).alias("week")
    ).agg(F.max(F.struct(at.alias("at"), "id", "price")).alias("latest"))
    order = Window.partitionBy("category", "url").orderBy("week")
    pairs = weekly.select(
        "category", "week", F.lead("week").over(order).alias("later"),
        (F.log(F.lead("latest.price").over(order)) - F.log("latest.price")).alias("change"))
    return pairs.where("later IS NOT NULL").groupBy("category", "week", "later").agg(
        F.count(F.lit(1)).alias("pairs"), F.sum("change").alias("change"))


def index_levels(changes: pd.DataFrame) -> pd.DataFrame:
    """The index of one category; each set of weeks that pairs connect starts at 100."""
    weeks, places = np.unique(np.concatenate([changes["week"], changes["later"]]), return_inverse=True)
    a, b = places[: len(changes)], places[len(changes) :]
    pairs, change, n = changes["pairs"].to_numpy(), changes["change"].to_numpy(), len(weeks)
    base, before = np.arange(n), None
    while not np.array_equal(base, before):
        before, lowest = base.copy(), np.minimum(base[a], base[b])
        np.minimum.at(base, a, lowest)
        np.minimum.at(base, b, lowest)
    balance, moved = np.zeros((n, n)), np.zeros(n)
    for x, y in ((a, b), (b, a)):
        np.add.at(balance, (x, x), pairs)
        np.add.at(balance, (x, y), -pairs)
    np.add.at(moved, b, change)
    np.add.at(moved, a, -change)
    free, level = np.flatnonzero(base != np.arange(n)), np.zeros(n)
    level[free] = np.linalg.solve(balance[np.ix_(free, free)], moved[free])
    return pd.DataFrame({
        "category": changes["category"].iloc[0], "week": weeks, "base_week": weeks[base],
        "pairs": np.bincount(b, pairs, n).astype(np.int64), "price_index": 100 * np.exp(level),
    })


def price_index(records: DataFrame, stored: DataFrame, run_ts: datetime) -> DataFrame:
    """Per category and week the index, the week where it is 100, and how many pairs end in the week.

    Rows without URL, category or a finite price above 0 don't count.  A
    category is solved by one task, from one row per two weeks.
    """
    ship_package(records.sparkSession)
    levels = weekly_changes(records, stored, run_ts).groupBy("category").applyInPandas(index_levels, INDEX)
    return levels.withColumns({c: F.date_from_unix_date(c) for c in ("week", "base_week")})
