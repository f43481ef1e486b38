"""Shared helpers: add columns from Python tasks, read bounded files, null-safe row keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from shoplens.batches import prepare_python, small_steps
from shoplens.session import new_run_dir


def add_columns(
    df: DataFrame, make: Callable[[pa.RecordBatch], Sequence], outputs: str, keep: Sequence[str] | None = None
) -> DataFrame:
    """``df`` with the columns that ``make`` computes for each Arrow batch.

    ``outputs`` declares the new columns as DDL; an input column of the same
    name (in any letter case) is replaced.  ``keep`` names the input columns
    to return, all by default.
    """
    made = T.StructType.fromDDL(outputs)
    taken = {name.lower() for name in made.names}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in taken]
    schema = T.StructType([df.schema[c] for c in kept] + made.fields)
    types = to_arrow_schema(made).types

    def run(batches):
        for batch in small_steps(batches):
            values = make(batch)
            arrays = [batch.column(c) for c in kept]
            arrays += [v if isinstance(v, pa.Array) else pa.array(v, type=t) for v, t in zip(values, types, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    prepare_python(df.sparkSession)
    return df.mapInArrow(run, schema)


def texts(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The column's values as Python strings, NULL as the empty string."""
    return [t or "" for t in batch.column(column).to_pylist()]


def broadcast_file(spark: SparkSession, path: str, most_mb: int = 64) -> Broadcast:
    """The bytes of one file on the driver, for all tasks; a file over ``most_mb`` is refused."""
    with open(path, "rb") as file:
        data = file.read(most_mb * 2**20 + 1)
    if len(data) > most_mb * 2**20:
        raise ValueError(f"{path} is larger than {most_mb} MB")
    return spark.sparkContext.broadcast(data)


def row_key(*columns: str) -> Column:
    """A 64-bit key of the columns' values; equal rows share it, and NULL differs from any value."""
    parts = [p for c in columns for p in (F.col(c).isNull(), F.col(c))]
    return F.xxhash64(*parts)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class TableFolder:
    """A fresh folder in the shared folder, where a job stores tables that it reads again."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.path, self.count = spark, new_run_dir(spark, label), 0

    def stored(self, df: DataFrame) -> DataFrame:
        self.count += 1
        df.write.parquet(f"{self.path}/{self.count}")
        return self.spark.read.parquet(f"{self.path}/{self.count}")
