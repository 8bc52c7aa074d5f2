"""Broadcast only what is proven small.

``bounded_broadcast`` counts at most ``max_rows + 1`` rows of a relation
(the ``limit`` stops the scan early, so the check costs little even when
the relation turns out to be large) and marks it for broadcast only when
it fits.  Otherwise the relation is returned unchanged and the join falls
back to a shuffle join, which adaptive execution may still convert once
it has measured the real size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 200_000


def fits(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` if it has at most ``max_rows`` rows, else ``df``."""
    return F.broadcast(df) if fits(df, max_rows) else df
