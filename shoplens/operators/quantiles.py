"""Exact quantiles and moments of groups of any size.

Rows are first reduced to how often each value occurs in its group.  These
counts are dealt out in ranges of (group, value), so a large group spreads over
many tasks.  The sums per range and group, a small table, then tell how many
values lie before each range, and with that every count knows its rank.  A
quantile is read off the one or two counts that hold its position; no task sees
all the values of a large group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import cut_lineage


def count_values(rows: DataFrame, keys: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """``keys``, ``field``, ``value`` and ``n``, the number of rows with that value (NULL too), from one scan."""
    values = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("double").alias("value")) for f in fields])
    return rows.select(*keys, F.inline(values)).groupBy(*keys, "field", "value").agg(F.count("*").alias("n"))


def with_ranks(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Value counts with ``rank``, the number of smaller values in the group, and the group's ``total`` and ``mean``.

    ``counts`` has ``keys``, ``value`` and ``n``, one row for each value of a
    group; NULL keys form a group of their own.  NULL values stay, so that a
    group without values is not lost, but have ``n`` 0.  The result is stored
    up to the ranks' last step and may be read several times.
    """
    if not keys:  # All values are one group.
        keys, counts = ["_group"], counts.withColumn("_group", F.lit(0))
    counts = counts.withColumn("n", F.when(F.col("value").isNull(), 0).otherwise(F.col("n")))
    dealt = cut_lineage(counts.repartitionByRange(*keys, "value").withColumn("_part", F.spark_partition_id()))
    chunk = F.struct(*keys, "_part")
    sums = dealt.groupBy(*keys, "_part").agg(F.sum("n").alias("_rows"), F.sum(F.col("value") * F.col("n")).alias("_sum"))
    group = Window.partitionBy(*keys)
    before = F.sum("_rows").over(group.orderBy("_part")) - F.col("_rows")
    total = F.sum("_rows").over(group)
    mean = F.when(total > 0, F.sum("_sum").over(group) / F.greatest(total, F.lit(1)))
    offsets = sums.select(chunk.alias("_chunk"), before.alias("_before"), total.alias("total"), mean.alias("mean"))
    inside = F.sum("n").over(Window.partitionBy(*keys, "_part").orderBy("value")) - F.col("n")
    ranked = dealt.select("*", chunk.alias("_chunk"), inside.alias("_inside")).join(offsets, "_chunk")
    return ranked.withColumn("rank", F.col("_before") + F.col("_inside")).drop("_chunk", "_part", "_before", "_inside", "_group")


def quantile(q: float) -> Column:
    """Aggregate over ranked counts: the value at position (total - 1) * ``q``, between two values by linear interpolation."""
    position = (F.col("total") - 1) * F.lit(float(q))

    def value_at(index: Column) -> Column:
        return F.max(F.when((F.col("rank") <= index) & (index < F.col("rank") + F.col("n")), F.col("value")))

    low, high, share = value_at(F.floor(position)), value_at(F.ceil(position)), F.max(position - F.floor(position))
    return F.when(low == high, low).otherwise((1 - share) * low + share * high)


def deviation() -> Column:
    """Aggregate over ranked counts: the sample standard deviation, NULL for fewer than two values."""
    squares = F.sum(F.col("n") * F.pow(F.col("value") - F.col("mean"), F.lit(2)))
    return F.when(F.max("total") > 1, F.sqrt(squares / F.greatest(F.max("total") - 1, F.lit(1))))


def describe(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``count``, ``mean``, ``std``, ``min``, ``p25``, ``p50``, ``p75``, ``max`` and ``sum`` per group of value counts."""
    return with_ranks(counts, keys).groupBy(*keys).agg(
        F.sum("n").alias("count"), F.max("mean").alias("mean"), deviation().alias("std"), F.min("value").alias("min"),
        quantile(0.25).alias("p25"), quantile(0.5).alias("p50"), quantile(0.75).alias("p75"), F.max("value").alias("max"),
        F.coalesce(F.sum(F.col("value") * F.col("n")), F.lit(0.0)).alias("sum"),
    )
