"""How many rows Python tasks hold at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

from shoplens.session import ship_package

# Rows that a task works on at once, and bytes that Spark hands to Python at once.
STEP_ROWS, BATCH_BYTES = 500, 4 * 2**20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_python(spark: SparkSession) -> None:
    """Ship the package to Python tasks, and have the session pass them texts in batches of a few megabytes.

    Spark's own bound is 64 MB, of which each task holds several copies.
    """
    ship_package(spark)
    spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))


def small_steps(batches: Iterable[pa.RecordBatch], rows: int = STEP_ROWS) -> Iterator[pa.RecordBatch]:
    """The batches cut to at most ``rows`` rows; afterwards unused memory goes back, as the process waits for further tasks."""
    for whole in batches:
        for first in range(0, len(whole), rows):
            yield whole.slice(first, rows)
        del whole
    pa.default_memory_pool().release_unused()
