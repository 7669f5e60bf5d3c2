"""Size-checked broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables (lexicon, rule words, community list) are broadcast only
# while they stay under this many rows; beyond it the planner's own choice
# (a shuffled join, with adaptive skew splitting) is used.
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows.

    The check counts the rows (one number reaches the driver), so the
    broadcast side has a proven size bound rather than an estimate.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def broadcast_if_bounded(df: DataFrame, sources: list[DataFrame], max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when the sources it is built from have at
    most ``max_rows`` rows together.

    For a table derived from ``sources`` with no more rows than they hold
    (a merge or union keyed by token, say), this bounds its size without
    computing it: counting a stored Parquet table reads only file footers.
    """
    total = 0
    for src in sources:
        total += src.limit(max_rows + 1).count()
        if total > max_rows:
            return df
    return F.broadcast(df)
