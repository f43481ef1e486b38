"""Traces incoming records to the stored rows that stand for them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.cleaning import coerce_numeric


def trace_records(records: DataFrame, raw: DataFrame, clean: DataFrame, clean_before: DataFrame) -> DataFrame:
    """Per record the raw and the clean row with its URL, and what became of the record itself.

    ``raw`` and ``clean`` are the stored tables after the batch and
    ``clean_before`` the clean one before it.  Of several rows with the URL the
    smallest id counts.  A NULL URL has a raw row but no clean one.  What the
    tables know of a URL is reduced to one row first, so that records meet it
    in one join, however many share a URL.
    """
    complete = records.where("title IS NOT NULL AND price IS NOT NULL AND url IS NOT NULL")
    parts = {"raw_id": raw, "clean_id": clean.where("url IS NOT NULL"), "first_id": complete, "known_id": clean_before}
    known = None
    for name, rows in parts.items():
        part = rows.select("url", *[F.when(F.lit(n == name), F.col("id")).alias(n) for n in parts])
        known = part if known is None else known.union(part)
    known = known.groupBy(F.col("url").alias("known_url")).agg(*[F.min(n).alias(n) for n in parts])
    typed = coerce_numeric(records.withColumn("incomplete", F.expr("title IS NULL OR price IS NULL OR url IS NULL")))
    outcome = (
        F.when(F.col("incomplete"), "incomplete").when(F.col("id") > F.col("first_id"), "repeated")
        .when(F.col("known_id").isNotNull(), "known").when(F.col("price").isNull(), "unreadable price").otherwise("stored")
    )
    both = typed.join(known, F.col("url").eqNullSafe(F.col("known_url")), "left")
    return both.select("id", "raw_id", "clean_id", outcome.alias("outcome"))
