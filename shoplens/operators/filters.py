"""Row filters and previews driven by (column, operator, value) triples.

A triple becomes one Column predicate, so simple comparisons reach the Parquet
scan as pushed filters.  Bad columns, operators, numbers or patterns raise
``ValueError`` up front instead of silently returning nothing.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TOLERANCE = 1e-4
NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _field(df: DataFrame, column: str) -> T.StructField:
    for f in df.schema.fields:
        if f.name == column:
            return f
    raise ValueError(f"unknown column: {column!r}")


def _is_numeric(df: DataFrame, column: str) -> bool:
    return isinstance(_field(df, column).dataType, NUMERIC_TYPES)


def _number(value: Any) -> float:
    try:
        return float(value)
    except (TypeError, ValueError):
        raise ValueError(f"not a number: {value!r}") from None


def numeric_equal_predicate(df: DataFrame, column: str, op: str, value: Any,
                            tolerance: float = NUMERIC_TOLERANCE) -> Column:
    if not _is_numeric(df, column):
        raise ValueError(f"column {column!r} is not numeric")
    v = _number(value)
    diff = F.abs(F.col(column) - F.lit(v))
    if op == "==":
        return diff < tolerance
    if op == "!=":
        # NaN differs from no number: Spark would order it above the tolerance.
        return (diff > tolerance) & ~F.isnan(F.col(column))
    raise ValueError(f"unknown operator: {op!r}")


def compare_predicate(df: DataFrame, column: str, op: str, value: Any) -> Column:
    if not _is_numeric(df, column):
        raise ValueError(f"column {column!r} is not numeric")
    v = F.lit(_number(value))
    c = F.col(column)
    ops = {">": c > v, "<": c < v, ">=": c >= v, "<=": c <= v}
    if op not in ops:
        raise ValueError(f"unknown operator: {op!r}")
    return ops[op]


def text_equal_predicate(df: DataFrame, column: str, op: str, value: str) -> Column:
    _field(df, column)
    c = F.col(column)
    if op == "==":
        return c == F.lit(value)
    if op == "!=":
        return ~c.eqNullSafe(F.lit(value))
    raise ValueError(f"unknown operator: {op!r}")


def _check_pattern(df: DataFrame, pattern: str) -> None:
    # Constant folding evaluates the match on the driver during planning, so a
    # pattern Java cannot compile fails here rather than mid-job.
    try:
        df.sparkSession.range(1).select(F.lit("").rlike(pattern)).collect()
    except Exception as exc:
        raise ValueError(f"invalid pattern {pattern!r}") from exc


def contains_predicate(df: DataFrame, column: str, op: str, pattern: str) -> Column:
    _field(df, column)
    if op not in ("contains", "not contains"):
        raise ValueError(f"unknown operator: {op!r}")
    full = "(?iu)" + pattern
    _check_pattern(df, full)
    text = F.col(column).cast("string")
    matched = F.coalesce(text.rlike(full), F.lit(False))
    return matched if op == "contains" else ~matched


def condition(df: DataFrame, column: str, op: str, value: Any) -> Column:
    """The predicate of a (column, operator, value) triple."""
    if op in ("contains", "not contains"):
        return contains_predicate(df, column, op, str(value))
    if op in (">", "<", ">=", "<="):
        return compare_predicate(df, column, op, value)
    if op in ("==", "!="):
        if _is_numeric(df, column):
            return numeric_equal_predicate(df, column, op, value)
        return text_equal_predicate(df, column, op, value)
    raise ValueError(f"unknown operator: {op!r}")


def filter_rows(df: DataFrame, column: str, op: str, value: Any) -> DataFrame:
    return df.filter(condition(df, column, op, value))


def filter_price_range(df: DataFrame, min_price: float | None = None, max_price: float | None = None,
                       column: str = "price") -> DataFrame:
    """Inclusive, optional bounds; a NULL price passes only when both are absent."""
    cond = F.lit(True)
    if min_price is not None:
        cond = cond & (F.col(column) >= F.lit(float(min_price)))
    if max_price is not None:
        cond = cond & (F.col(column) <= F.lit(float(max_price)))
    return df.filter(cond)


def equality_filters(df: DataFrame, filters: Mapping[str, Any]) -> DataFrame:
    """AND of column == value; unknown columns and falsy values are ignored."""
    cond = F.lit(True)
    for column, value in filters.items():
        if column not in df.columns or not value:
            continue
        if _is_numeric(df, column):
            cond = cond & (F.col(column) == F.lit(_number(value)))
        else:
            cond = cond & (F.col(column) == F.lit(str(value)))
    return df.filter(cond)


def head_rows(df: DataFrame, n: int = 10, order_by: str = "id") -> DataFrame:
    """The n first rows in table order (a top-n, not a full sort)."""
    return df.orderBy(F.col(order_by).asc()).limit(n)


def tail_rows(df: DataFrame, n: int = 10, order_by: str = "id") -> DataFrame:
    """The n last rows, listed in table order."""
    return df.orderBy(F.col(order_by).desc()).limit(n).orderBy(F.col(order_by).asc())
