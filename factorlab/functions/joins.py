"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables with more rows than this are joined by shuffle instead of broadcast. The
# tables broadcast here (open days, fund list, industry labels, universes) have a few narrow
# columns, so this many rows stays well under a hundred megabytes per executor.
BROADCAST_MAX_ROWS = 1_000_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows; reads no more than ``max_rows + 1`` of them."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark a dimension table for broadcast only when it has at most ``max_rows`` rows.

    The bound is counted, not assumed: a table over it is left unmarked and Spark plans a
    shuffle join (or broadcasts at run time if adaptive execution measures it small enough).
    Meant for small reference tables; the count is one short job over them.
    """
    return F.broadcast(df) if has_at_most(df, max_rows) else df
