"""Dimension lookups with a checked broadcast.

A lookup side is broadcast only after its row count is measured below a
bound; beyond it the join is left to the planner (sort-merge, or AQE's
runtime switch to broadcast when the measured size turns out small).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(lookup: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Return ``lookup`` with a broadcast hint if it holds at most ``max_rows`` rows."""
    n = lookup.limit(max_rows + 1).count()
    return F.broadcast(lookup) if n <= max_rows else lookup


def lookup_join(df: DataFrame, lookup: DataFrame, on, how: str = "left",
                max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    return df.join(bounded_broadcast(lookup, max_rows), on, how)
