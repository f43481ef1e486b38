"""Reading listing tables and record files with explicit schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shoplens.schema import LISTING_SCHEMA, RECORD_SCHEMA, conform_to

TABLES = ("shop_catalog", "shop_pages", "card_fields", "listing_records", "raw_store", "clean_store")


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def scan_listings(spark: SparkSession, path: str) -> DataFrame:
    """Full scan of a stored listing table with the typed listing schema.

    Nothing is filtered or rounded; single-precision artefacts stay as stored.
    """
    return conform_to(spark.read.parquet(path), LISTING_SCHEMA)


def read_json_records(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Listing records from JSON files with a fixed schema.

    Numbers stay text, ``scraped_at`` is a timestamp without zone, and a field
    absent from an object reads as NULL.  JSON Lines (the default) splits
    across tasks; a file holding one JSON array needs ``multi_line=True`` and
    is read whole by one task, so prefer JSON Lines at scale.
    """
    return (spark.read.schema(RECORD_SCHEMA)
            .option("multiLine", "true" if multi_line else "false")
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
            .option("mode", "PERMISSIVE")
            .json(path))
