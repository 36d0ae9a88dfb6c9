"""Broadcast hints that are given only behind a size check.

A side is marked for broadcast only when the caller passes a proven upper
bound on its rows (a parameter such as top-n, or a count the job has already
taken) and that bound is within the limit.  Beyond it the join stays a shuffle
join, which adaptive execution may still turn into a broadcast from the sizes
it measures at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most rows a hinted broadcast side may hold; small key tables stay far below it.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_bounded(df: DataFrame, max_rows: int, limit: int | None = None) -> DataFrame:
    """``df`` hinted for broadcast when ``max_rows`` (an upper bound on its rows) is within ``limit``.

    ``limit`` defaults to ``BROADCAST_ROW_LIMIT`` as it is when the job is planned.
    """
    limit = BROADCAST_ROW_LIMIT if limit is None else limit
    return F.broadcast(df) if 0 <= max_rows <= limit else df
