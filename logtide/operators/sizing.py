"""Broadcast a join side only behind a check of its actual size.

The planner's estimates are poor exactly where this library joins a small
side onto the data: an exploded frame is estimated without the explode, an
aggregate at the size of its input, a checkpointed frame not at all. So the
small side is measured (an action over that side only) and broadcast when its
rows and bytes are within bounds; beyond it both sides are shuffled on the join key and
adaptive execution splits a skewed key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The most that is broadcast; the bytes are those of the rows written as JSON.
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 256 << 20


def for_join(small: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``small`` hinted for a broadcast when it is within ``max_rows`` and the byte limit, else for a merge join."""
    limit = MAX_BROADCAST_ROWS if max_rows is None else max_rows
    width = F.octet_length(F.to_json(F.struct("*"))).cast("long")
    rows, size = small.agg(F.count(F.lit(1)), F.coalesce(F.sum(width), F.lit(0))).first()
    if rows <= limit and size <= MAX_BROADCAST_BYTES:
        return F.broadcast(small)
    return small.hint("merge")
