"""Price features: flags and bands that depend on the price distribution.

Prices are first reduced to how often each occurs, a shuffle of distinct prices
rather than of rows.  The exact quantiles are read off these counts (see
``quantiles``).  The result is one row, or one row per source, joined back to
every listing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.joins import broadcast_if_small
from shoplens.operators.quantiles import quantile, with_ranks
from shoplens.session import cut_lineage

FLAG_QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)
BAND_LABELS = ("Low", "Mid-Low", "Mid-High", "High")
# Every quantile the features need: the five flag quantiles (which include the
# median and both quartiles) plus the band edges for 1 to 4 bands.
_ALL_QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95, 0.0, 1.0, 1.0 / 3.0, 2.0 / 3.0)
FEATURE_COLUMNS = ["expensive", "price_q_5", "price_q_25", "price_q_50", "price_q_75", "price_q_95",
                   "price_group", "price_flag", "outlier"]

VERY_LOW_BELOW = 50.0
VERY_HIGH_ABOVE = 5000.0


def price_flag(price: Column | str = "price", low: float = VERY_LOW_BELOW, high: float = VERY_HIGH_ABOVE) -> Column:
    """'very_low' under ``low``, 'very_high' over ``high``, else 'normal' (NULL too)."""
    p = F.col(price) if isinstance(price, str) else price
    return F.when(p < low, "very_low").when(p > high, "very_high").otherwise("normal")


def _threshold_columns(q: Column, k: Column) -> list[Column]:
    """Named thresholds from the quantile array ``q`` (ordered as _ALL_QUANTILES)."""
    at = {v: q[i] for i, v in enumerate(_ALL_QUANTILES)}
    edge1 = F.when(k == 1, at[1.0]).when(k == 2, at[0.5]).when(k == 3, at[1.0 / 3.0]).otherwise(at[0.25])
    edge2 = F.when(k == 2, at[1.0]).when(k == 3, at[2.0 / 3.0]).when(k == 4, at[0.5])
    edge3 = F.when(k == 3, at[1.0]).when(k == 4, at[0.75])
    edge4 = F.when(k == 4, at[1.0])
    return [
        at[0.5].alias("_median"),
        *[at[v].alias(f"_q{round(v * 100)}") for v in FLAG_QUANTILES],
        edge1.alias("_edge1"), edge2.alias("_edge2"), edge3.alias("_edge3"), edge4.alias("_edge4"),
    ]


def price_thresholds(df: DataFrame, by: str | None = None, price: str = "price") -> DataFrame:
    """Exact thresholds: one row, or one row per non-NULL ``by`` value."""
    keys = [by] if by else []
    valued = df.dropna(subset=[*keys, price])
    counts = valued.groupBy(*keys, F.col(price).cast("double").alias("value")).agg(F.count("*").alias("n"))
    agg = with_ranks(counts, keys).groupBy(*keys).agg(
        F.array(*map(quantile, _ALL_QUANTILES)).alias("_q"), F.least(F.count("*"), F.lit(4)).alias("_k"))
    return agg.select(*keys, *_threshold_columns(F.col("_q"), F.col("_k")))


def approx_price_thresholds(df: DataFrame, price: str = "price", accuracy: int = 10000) -> DataFrame:
    """Thresholds from a quantile sketch: rank error at most n / ``accuracy``.

    The band count still needs ``min(4, distinct prices)``; a HyperLogLog
    estimate is exact in practice at the small cardinalities where it matters.
    """
    valued = df.filter(F.col(price).isNotNull())
    qs = [v for v in _ALL_QUANTILES if v not in (0.0, 1.0)]
    agg = valued.agg(
        F.percentile_approx(F.col(price), qs, accuracy).alias("_qa"),
        F.min(price).alias("_min"),
        F.max(price).alias("_max"),
        F.least(F.round(F.approx_count_distinct(price, 0.01)), F.lit(4)).cast("int").alias("_k"),
    )
    pos = {v: i for i, v in enumerate(qs)}
    q = F.array(*[
        F.col("_min") if v == 0.0 else F.col("_max") if v == 1.0 else F.col("_qa")[pos[v]]
        for v in _ALL_QUANTILES
    ])
    return agg.select(*_threshold_columns(q, F.col("_k")))


def _apply_thresholds(joined: DataFrame, original_columns: list[str], price: str = "price") -> DataFrame:
    p = F.col(price)
    band = F.when(p.isNull(), F.lit(None).cast("string"))
    for i, label in enumerate(BAND_LABELS, start=1):
        band = band.when(p <= F.col(f"_edge{i}"), label)
    iqr = F.col("_q75") - F.col("_q25")
    outlier = (p < F.col("_q25") - 1.5 * iqr) | (p > F.col("_q75") + 1.5 * iqr)
    features = {
        "expensive": F.coalesce(p > F.col("_median"), F.lit(False)),
        **{f"price_q_{round(v * 100)}": F.coalesce(p > F.col(f"_q{round(v * 100)}"), F.lit(False))
           for v in FLAG_QUANTILES},
        "price_group": band,
        "price_flag": price_flag(p),
        "outlier": F.coalesce(outlier, F.lit(False)),
    }
    return joined.select(*[F.col(c) for c in original_columns],
                         *[features[name].alias(name) for name in FEATURE_COLUMNS])


def price_features(df: DataFrame, price: str = "price") -> DataFrame:
    """All nine price features, thresholds over every non-NULL price of ``df``.

    The threshold frame is a global aggregate, so it has exactly one row and
    broadcasting it is always safe.
    """
    thresholds = price_thresholds(df, price=price)
    return _apply_thresholds(df.crossJoin(F.broadcast(thresholds)), df.columns, price)


def price_features_by_source(df: DataFrame, by: str = "source", price: str = "price") -> DataFrame:
    """Price features with thresholds computed within each ``by`` group.

    Rows whose group is NULL get no thresholds: false flags and a NULL band.
    The thresholds, one row per group, are computed first and broadcast if they
    are few, so the listings stay where they are.
    """
    thresholds = broadcast_if_small(cut_lineage(price_thresholds(df, by=by, price=price)))
    joined = df.join(thresholds, on=by, how="left")
    return _apply_thresholds(joined, df.columns, price)


def approx_price_features(df: DataFrame, price: str = "price", accuracy: int = 10000) -> DataFrame:
    """Price features from sketched quantiles, for tables too large for exact ones."""
    thresholds = approx_price_thresholds(df, price=price, accuracy=accuracy)
    return _apply_thresholds(df.crossJoin(F.broadcast(thresholds)), df.columns, price)


def flag_expensive(df: DataFrame, key: str = "id") -> DataFrame:
    return price_features(df).select(key, "price", "expensive")


def flag_quantiles(df: DataFrame, key: str = "id") -> DataFrame:
    return price_features(df).select(key, "price", *[f"price_q_{round(v * 100)}" for v in FLAG_QUANTILES])


def price_group(df: DataFrame, key: str = "id") -> DataFrame:
    return price_features(df).select(key, "price", "price_group")


def flag_iqr_outlier(df: DataFrame, key: str = "id") -> DataFrame:
    return price_features(df).select(key, "price", "outlier")
