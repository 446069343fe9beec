"""Joins of large row sets to small lookup tables.

Lookups such as season ratings hold one row per team and season, so they stay
small however many box scores there are.  The planner cannot always see that
(the size of a join of two lookups is estimated from the product of their
sizes), and then shuffles the large side just to meet a few hundred rows.
Here the lookup is counted first, with the count itself bounded, and only a
lookup within ``max_rows`` rows is broadcast.  A larger one is joined the
ordinary way, where adaptive execution picks the strategy and splits skewed
partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a lookup may have to be broadcast.  Ratings rows are about a dozen
# numbers, so this bound keeps a broadcast table to a few tens of megabytes.
BROADCAST_MAX_ROWS = 200_000


def fits_broadcast(lookup: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``lookup`` has at most ``max_rows`` rows.

    The count stops after ``max_rows + 1`` rows, so checking a table that
    turns out to be large costs no more than reading that many rows.
    """
    return lookup.limit(max_rows + 1).count() <= max_rows


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join ``rows`` to ``lookup``, broadcasting the lookup when its size allows."""
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        return rows.join(lookup, list(on), how)
    side = F.broadcast(lookup) if fits_broadcast(lookup, max_rows) else lookup
    return rows.join(side, list(on), how)
