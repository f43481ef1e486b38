"""Cleaning a batch of listing records.

``clean_listings`` chains the steps in a fixed order: drop incomplete rows,
type the numbers, fill review counts, lower-case names, keep the first row per
URL.  The order matters: incomplete rows are dropped *before* typing, so a
price such as 'bad' survives as NULL (the clean store then sets it aside).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.numeric import finite_or_null, numeric_text, whole_number_text
from shoplens.schema import LISTING_SCHEMA, conform_to

REQUIRED_FIELDS = ("title", "price", "url")


def _as_text(c: str, df: DataFrame) -> Column:
    return F.col(c).cast("string") if c in df.columns else F.lit(None).cast("string")


def drop_incomplete(df: DataFrame, required: Sequence[str] = REQUIRED_FIELDS) -> DataFrame:
    """Rows whose required fields are all non-NULL; empty text counts as present.

    Plain IS NOT NULL predicates reach the Parquet scan as pushed filters.
    """
    cond = F.lit(True)
    for name in required:
        if name in df.columns:
            cond = cond & F.col(name).isNotNull()
    return df.filter(cond)


def coerce_numeric(df: DataFrame, fields: Sequence[str] = ("price", "rating")) -> DataFrame:
    """Price and rating text to double; text that is not a plain number is NULL."""
    present = [f for f in fields if f in df.columns]
    return df.withColumns({f: numeric_text(F.col(f).cast("string")) for f in present})


def fill_review_count(df: DataFrame, column: str = "review_count") -> DataFrame:
    """Review counts to bigint truncated toward zero; NULL or unreadable become 0."""
    if column not in df.columns:
        return df
    value = whole_number_text(F.col(column).cast("string"))
    return df.withColumn(column, F.coalesce(value, F.lit(0).cast("bigint")))


def lowercase_dimensions(df: DataFrame, columns: Sequence[str] = ("source", "category")) -> DataFrame:
    """Lower-case the name columns without trimming them."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: F.lower(F.col(c)) for c in present})


def dedupe_first_url(df: DataFrame, order_by: Sequence[str] = ("id",), key: str = "url") -> DataFrame:
    """Keep, for each exact URL, the row that comes first in ``order_by``.

    NULL URLs form one group.  ``row_number() ... = 1`` lets Spark insert a
    partial WindowGroupLimit before the shuffle, so even a URL that holds a
    large share of all rows sends only one row per input partition across the
    network.
    """
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc() for c in order_by])
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def clean_listings(df: DataFrame, order_by: Sequence[str] = ("id",)) -> DataFrame:
    """Drop incomplete rows, type numbers, fill review counts, lower-case names,
    keep the first row per URL (in ``order_by`` order)."""
    return (
        df.transform(drop_incomplete)
        .transform(coerce_numeric)
        .transform(fill_review_count)
        .transform(lowercase_dimensions)
        .transform(lambda d: dedupe_first_url(d, order_by))
    )


def clean_listing_table(df: DataFrame) -> DataFrame:
    """``clean_listings`` with the result fitted to the typed listing schema."""
    return conform_to(clean_listings(df), LISTING_SCHEMA)


def wall_time(time: datetime) -> Column:
    """A time without zone exactly as given, whatever zone the driver is in."""
    return F.lit(time.replace(tzinfo=None).isoformat(sep=" ")).cast(T.TimestampNTZType())


def conform_records(df: DataFrame, run_ts: datetime | Column) -> DataFrame:
    """Fit incoming records to the typed listing schema.

    Numbers become typed when they are plain numeric text, else NULL; a NULL
    ``scraped_at`` takes ``run_ts``; text columns are left untouched; absent
    columns come out as typed NULLs.
    """
    ts = run_ts if isinstance(run_ts, Column) else wall_time(run_ts)
    cols = {
        "price": numeric_text(_as_text("price", df)),
        "rating": numeric_text(_as_text("rating", df)),
        "review_count": whole_number_text(_as_text("review_count", df)),
    }
    base = conform_to(df.withColumns(cols), LISTING_SCHEMA)
    return base.withColumn("scraped_at", F.coalesce(F.col("scraped_at"), ts))


def mask_negative(df: DataFrame, columns: Sequence[str] = ("rating", "review_count")) -> DataFrame:
    """Any negative rating or review count becomes NULL (sentinels included)."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: F.when(F.col(c) >= 0, F.col(c)) for c in present})


def mask_sentinel(df: DataFrame, columns: Sequence[str] = ("rating", "review_count"),
                  sentinel: int = -1) -> DataFrame:
    """Exactly the sentinel value becomes NULL; other negatives stay."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: F.when(F.col(c) != sentinel, F.col(c)) for c in present})


def null_non_finite(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """NaN and infinite values become NULL in the floating columns."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    return df.withColumns({c: finite_or_null(F.col(c)) for c in columns})
