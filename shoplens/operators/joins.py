"""Join helpers that keep broadcasting behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables (shop catalogues and the like) up to this many rows are
# shipped to every task; above it the join falls back to a shuffle join,
# where adaptive execution splits skewed partitions.
BROADCAST_ROW_LIMIT = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    Counting only reads the small side (``limit`` stops the scan early), so
    the check costs little; a table that grows beyond the limit silently
    takes the shuffle path instead of exhausting executor memory.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
