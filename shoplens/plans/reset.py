"""A fresh start: all stored tables exist and are empty."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators.storage import StoredTable
from shoplens.schema import LISTING_SCHEMA, RESULT_SCHEMAS

STORED_TABLES = {"products_raw": LISTING_SCHEMA, "products": LISTING_SCHEMA, **RESULT_SCHEMAS}


def stored_tables(spark: SparkSession, folder: str) -> dict[str, StoredTable]:
    """The raw and clean listings and the results of runs, as kept in one folder."""
    return {name: StoredTable(spark, f"{folder}/{name}", schema) for name, schema in STORED_TABLES.items()}


def reset_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Empty every stored table of ``folder`` and create those that are missing.

    Returns, per table, how many rows it lost and how many it holds now.  Each
    table is emptied in one step; if the job stops in between, running it again
    empties the rest.
    """
    report = []
    for name, table in stored_tables(spark, folder).items():
        removed = table.read().count()
        table.reset()
        report.append((name, removed, table.read().count()))
    return spark.createDataFrame(report, "table_name string, removed_rows bigint, row_count bigint")
