"""Joins against small tables whose size is checked, not assumed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.sources.stored import store_table

# Row limit for broadcasting a checked table: a century of trading days
# is about 26,000 rows, so calendar-sized tables stay far below it.
MAX_BROADCAST_ROWS = 2_000_000


def checked_broadcast(small: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``small`` stored once, and marked for broadcast only if it has at most ``max_rows`` rows.

    The table is written once to the shared folder and its rows are counted
    as they are written; beyond the limit it is returned unmarked and the
    join falls back to a shuffle join.
    """
    stored, rows = store_table(small, "broadcast_side")
    return F.broadcast(stored) if rows <= max_rows else stored
