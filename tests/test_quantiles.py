"""Distributed exact quantiles and the report sections derived from one scan."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from shoplens.operators import quantiles
from shoplens.schema import LISTING_SCHEMA


@pytest.fixture
def small_ranges(spark):
    """Many small partitions, so that one group spreads over several."""
    changed = {"spark.sql.shuffle.partitions": "13", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_ranks_and_quantiles_equal_percentile(spark, small_ranges):
    r = random.Random(4)
    rows = [(k, r.choice([None, 0.0, -3.5, round(r.gauss(9, 5), 2)])) for k in ["big"] * 3000 + [None] * 40 + ["one"] for _ in range(1)]
    df = spark.createDataFrame([*rows, ("none", None), ("none", None)], "k string, v double")
    counts = quantiles.count_values(df, ["k"], ["v"])
    spread = quantiles.with_ranks(counts, ["k", "field"])
    assert spread.select(F.spark_partition_id()).distinct().count() > 1
    levels = [0.0, 0.05, 0.25, 1 / 3, 0.5, 0.95, 1.0]
    found = spread.groupBy("k").agg(F.array(*map(quantiles.quantile, levels)).alias("q"), quantiles.deviation().alias("std"))
    wanted = df.groupBy("k").agg(F.percentile("v", levels).alias("q"), F.stddev_samp("v").alias("std"))
    expected = {row.k: row for row in wanted.collect()}
    for row in found.collect():
        if expected[row.k].q is None:
            assert row.q == [None] * len(levels) and row.std is None
        else:
            assert row.q == pytest.approx(expected[row.k].q, rel=1e-12)
            assert row.std == pytest.approx(expected[row.k].std, rel=1e-9) if expected[row.k].std is not None else row.std is None


def listing(i, source, category, price, rating, reviews, title="Pan"):
    return (i, source, category, title, price, rating, reviews, f"u{i}", None, None)


@pytest.fixture(scope="module")
def listings(spark):
    rows = [
        listing(1, "a", "pots", 4.0, -1.0, 5), listing(2, "a", "pots", 8.0, 3.0, -1), listing(3, "a", None, 9.0, None, 2, None),
        listing(4, "b", "pots", -2.0, 4.0, 7), listing(5, None, "pans", 6.0, 5.0, None), listing(6, "b", "pans", None, 1.0, 0),
    ]
    return spark.createDataFrame(rows, LISTING_SCHEMA)
