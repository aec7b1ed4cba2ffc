"""Join helpers that keep broadcasts bounded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension broadcast to every task; beyond it the join shuffles both sides
# (and adaptive execution splits skewed partitions).
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark a side for broadcast only after counting it; use on stored (cheap to count) tables."""
    return F.broadcast(df) if df.count() <= max_rows else df
