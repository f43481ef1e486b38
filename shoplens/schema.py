"""Listing schemas and helpers to fit frames to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LISTING_COLUMNS = [
    "id",
    "source",
    "category",
    "title",
    "price",
    "rating",
    "review_count",
    "url",
    "img_url",
    "scraped_at",
]

NUMERIC_FIELDS = ["price", "rating", "review_count"]

# Typed listing table (raw and clean stores share it).
LISTING_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("review_count", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("img_url", T.StringType()),
        T.StructField("scraped_at", T.TimestampNTZType()),
    ]
)

# Incoming records: numbers still arrive as text, as a JSON file delivers them.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField(f.name, T.StringType()) if f.name in NUMERIC_FIELDS else f
        for f in LISTING_SCHEMA.fields
    ]
)

# Results of analysis runs, by table.
_SCOPE = [T.StructField("run_id", T.StringType()), T.StructField("source", T.StringType())]
RESULT_SCHEMAS = {
    "analysis_summary": T.StructType(
        [*_SCOPE, T.StructField("analysis_time", T.TimestampNTZType()), T.StructField("summary_json", T.StringType())]
    ),
    "analysis_group_stats": T.StructType(
        [*_SCOPE, *(T.StructField(c, T.StringType()) for c in ("group_type", "group_value", "field", "stat")), T.StructField("value", T.DoubleType())]
    ),
    "analysis_trends": T.StructType([*_SCOPE, *(T.StructField(c, T.StringType()) for c in ("trend_type", "trend_json"))]),
}

def conform_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns in order; absent columns become typed NULLs.

    Present columns are cast to the target type, so a frame whose numbers are
    already typed and one read with looser types both come out identical.
    """
    present = set(df.columns)
    cols: list[Column] = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)
