"""Descriptive statistics, missing values, distinct counts, trends and quality.

Grouped statistics come out tidy: one row per group and field.  All of them are
read off value counts, which one scan gives (see ``quantiles``).  Quantiles are
exact, with linear interpolation at position (n-1)q; sketch-based variants are
offered where an estimate is enough.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators import quantiles
from shoplens.operators.cleaning import mask_negative, mask_sentinel
from shoplens.schema import LISTING_COLUMNS, NUMERIC_FIELDS

QUARTILES = (0.25, 0.5, 0.75)


def _describe(df: DataFrame, keys: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Statistics per non-NULL ``keys`` and field, also of fields without values; without keys even of no rows."""
    rows = df.dropna(subset=list(keys)) if keys else df
    counts = quantiles.count_values(rows, keys, [f for f in fields if f in df.columns])
    if not keys:
        none = [(f, None, 0) for f in fields if f in df.columns]
        empty = df.sparkSession.createDataFrame(none, "field string, value double, n bigint")
        counts = counts.union(empty).groupBy("field", "value").agg(F.sum("n").alias("n"))
    return quantiles.describe(counts, [*keys, "field"])


def summary_stats(df: DataFrame, fields: Sequence[str] = NUMERIC_FIELDS, keys: Sequence[str] = ()) -> DataFrame:
    """Describe, median and sum of each field after masking negative ratings and counts.

    ``count`` keeps the convention of the original report: for review_count it
    holds the field's sum; ``non_null`` always holds the number of values.
    """
    present = [f for f in fields if f in df.columns]
    if not present:
        return df.sparkSession.createDataFrame(
            [], "field string, count bigint, non_null bigint, mean double, std double, min double, "
                "p25 double, p50 double, p75 double, max double, median double, sum double")
    d = _describe(mask_negative(df), list(keys), present)
    count = F.when(F.col("field") == "review_count", F.col("sum").cast("bigint")).otherwise(F.col("count"))
    return d.select(*keys, "field", count.alias("count"), F.col("count").alias("non_null"), "mean", "std", "min",
                    "p25", "p50", "p75", "max", F.col("p50").alias("median"), "sum")


def describe_fields(df: DataFrame, fields: Sequence[str] = NUMERIC_FIELDS) -> DataFrame:
    """Describe of each field with sentinels and negative values left in."""
    return _describe(df, [], fields).drop("sum")


def stats_by(df: DataFrame, key: str, fields: Sequence[str] = NUMERIC_FIELDS, keys: Sequence[str] = ()) -> DataFrame:
    """Describe and median per non-NULL ``key`` value and field, negatives masked.

    ``keys`` are extra grouping columns placed first (e.g. a report scope).
    """
    return _describe(mask_negative(df), [*keys, key], fields).withColumn("median", F.col("p50")).drop("sum")


def stats_by_category(df: DataFrame, fields: Sequence[str] = NUMERIC_FIELDS) -> DataFrame:
    return stats_by(df, "category", fields)


def stats_by_source(df: DataFrame, fields: Sequence[str] = NUMERIC_FIELDS) -> DataFrame:
    return stats_by(df, "source", fields)


# Names of the chosen statistics, and the columns that hold them.
_SUMMARY_FUNCS = {"count": "count", "mean": "mean", "min": "min", "max": "max", "median": "p50", "sum": "sum", "std": "std"}


def wide_stats(described: DataFrame, df: DataFrame, keys: Sequence[str], columns: dict[str, tuple[str, str]]) -> DataFrame:
    """One row per ``keys``; ``columns`` maps each new name to a field and a statistic of it.

    Smallest, largest and summed values take the field's own type in ``df``.
    """
    def one(field: str, stat: str) -> Column:
        value = F.max(F.when(F.col("field") == field, F.col(stat)))
        if stat == "sum" and df.schema[field].dataType.typeName() in ("long", "integer"):
            return value.cast("bigint")
        return value.cast(df.schema[field].dataType) if stat in ("min", "max") else value

    return described.groupBy(*keys).agg(*[one(*source).alias(name) for name, source in columns.items()])


def grouped_summary(df: DataFrame, key: str = "category", fields: Sequence[str] = NUMERIC_FIELDS,
                    funcs: Sequence[str] = ("count", "mean", "min", "max", "median")) -> DataFrame:
    """Chosen statistics per non-NULL key, columns named ``<field>_<func>``.

    Exactly -1 in rating and review count is treated as missing first.
    """
    unknown = [f for f in funcs if f not in _SUMMARY_FUNCS]
    if unknown:
        raise ValueError(f"unknown aggregate functions: {unknown}")
    missing = [f for f in [key, *fields] if f not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    columns = {f"{f}_{fn}": (f, _SUMMARY_FUNCS[fn]) for f in fields for fn in funcs}
    return wide_stats(_describe(mask_sentinel(df), [key], fields), df, [key], columns)


def null_counts(df: DataFrame, columns: Sequence[str] = LISTING_COLUMNS, keys: Sequence[str] = ()) -> DataFrame:
    """Number of NULLs per listing column present, negative ratings and counts masked."""
    present = [c for c in columns if c in df.columns and c not in keys]
    masked = mask_negative(df)
    counts = masked.groupBy(*keys).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in present])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in present])
    return counts.select(*keys, F.explode(pairs).alias("_r")).select(*keys, "_r.*")


def unique_counts(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Distinct non-NULL categories and sources (exact text)."""
    return df.groupBy(*keys).agg(
        F.count_distinct("category").alias("unique_categories"),
        F.count_distinct("source").alias("unique_sources"),
    )


def approx_unique_counts(df: DataFrame, key: str = "source", rsd: float = 0.01) -> DataFrame:
    """Records and sketched distinct URLs and titles per non-NULL ``key``.

    HyperLogLog sketches merge map-side, so the cost does not depend on how
    many rows one shop holds.
    """
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("url", rsd).alias("distinct_urls"),
        F.approx_count_distinct("title", rsd).alias("distinct_titles"),
    )


def approx_category_quantiles(df: DataFrame, key: str = "category", fields: Sequence[str] = NUMERIC_FIELDS,
                              accuracy: int = 10000) -> DataFrame:
    """Sketched quartiles per key and field (rank error at most n / ``accuracy``)."""
    rows = mask_negative(df).filter(F.col(key).isNotNull())
    structs = []
    for f in fields:
        c = F.col(f).cast("double")
        q = F.percentile_approx(c, list(QUARTILES), accuracy)
        structs.append(F.struct(F.lit(f).alias("field"), F.count(c).alias("n"),
                                q[0].alias("p25"), q[1].alias("p50"), q[2].alias("p75")))
    agg = rows.groupBy(key).agg(F.array(*structs).alias("_s"))
    return agg.select(key, F.explode("_s").alias("_r")).select(key, "_r.*").filter(F.col("n") > 0)


def _trend(df: DataFrame, field: str, keys: Sequence[str] = ()) -> DataFrame:
    if not all(c in df.columns for c in ("category", "source", field)):
        key_ddl = "".join(f"{k} string, " for k in keys)
        return df.sparkSession.createDataFrame([], f"{key_ddl}category string, source string, {field} double")
    return (df.filter(F.col("category").isNotNull() & F.col("source").isNotNull())
            .groupBy(*keys, "category", "source").agg(F.avg(F.col(field)).alias(field)))


def price_trend(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Mean price per (category, source); empty when a column is missing."""
    return _trend(df, "price", keys)


def review_trend(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Mean review count per (category, source), sentinels left in."""
    return _trend(df, "review_count", keys)


def business_summary(df: DataFrame) -> DataFrame:
    """Products, total non-negative reviews, and products with at least one review."""
    rc = F.col("review_count")
    return df.agg(
        F.count(F.lit(1)).alias("total_products"),
        F.coalesce(F.sum(F.when(rc >= 0, rc)), F.lit(0)).cast("bigint").alias("total_reviews"),
        F.count_if(rc > 0).alias("products_with_reviews"),
    )


def quality_report(df: DataFrame, outlier_quantile: float = 0.99) -> DataFrame:
    """Data-quality counts; works on raw or clean listing tables.

    ``duplicate_urls`` is rows minus distinct non-NULL URLs, so NULL URLs count
    as duplicates.  The price quantile is read from ``(price, count)`` pairs,
    and the outliers are counted on the same pairs, so rows are scanned once.
    """
    def nulls(c: str) -> Column:
        return F.count_if(F.col(c).isNull()) if c in df.columns else F.lit(0).cast("bigint")

    base = df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        nulls("title").alias("missing_titles"),
        nulls("price").alias("missing_prices"),
        nulls("url").alias("missing_urls"),
        nulls("rating").alias("missing_ratings"),
        F.count_distinct("url").alias("_distinct_urls"),
        F.count_if(F.col("price") < 0).alias("negative_prices"),
    )
    prices = quantiles.with_ranks(quantiles.count_values(df, [], ["price"]).drop("field"), [])
    cut = prices.agg(quantiles.quantile(outlier_quantile).alias("_cut"))
    above = F.sum(F.when(F.col("value") > F.col("_cut"), F.col("n")))
    outliers = prices.crossJoin(F.broadcast(cut)).agg(F.coalesce(above, F.lit(0)).cast("bigint").alias("outlier_prices"))
    out = base.crossJoin(outliers)
    return out.select("total_rows", "missing_titles", "missing_prices", "missing_urls", "missing_ratings",
                      (F.col("total_rows") - F.col("_distinct_urls")).alias("duplicate_urls"),
                      "negative_prices", "outlier_prices")


