"""Joins against a side whose size is checked before it is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count of a side that is broadcast to every task.
BROADCAST_ROW_LIMIT = 200_000
# The same for a side that holds one number a row: some 50 MB.
BROADCAST_KEY_LIMIT = 2_000_000


def broadcast_if_small(side: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Return `side` marked for broadcast when it has at most `limit` rows, else unchanged
    so that the planner shuffles both sides (with adaptive skew handling).

    The count reads only as many rows as the limit plus one.
    """
    small = side.limit(limit + 1).count() <= limit
    return F.broadcast(side) if small else side


def broadcast_if_few(keys: DataFrame, limit: int | None = None) -> DataFrame:
    """Like `broadcast_if_small`, for stored or cached hashes of keys, which are quick to count.

    The other side then stays where it is, also in a session that broadcasts only tiny tables
    of its own accord."""
    return F.broadcast(keys) if keys.count() <= (BROADCAST_KEY_LIMIT if limit is None else limit) else keys
