"""Looks up folders on whatever file system Spark uses."""

from __future__ import annotations

from pyspark.sql import SparkSession


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Sorted paths that match a glob pattern; none if nothing does.  Other failures are raised."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(status.getPath().toString() for status in found or [])


def finished(spark: SparkSession, pattern: str) -> list[str]:
    """Matching folders whose write ended well, by the marker that Spark leaves."""
    marker = "/_SUCCESS"
    return [path[: -len(marker)] for path in matching(spark, pattern.rstrip("/") + marker)]
