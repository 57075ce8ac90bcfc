"""Finding rows that occur more than once without moving the others.

Most keys belong to one row.  Only hashes of the keys are shuffled to find the few that several
rows share; whole rows are compared only where that is the case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.functions.joins import broadcast_if_few
from paymart.sources.ingest import shared_keys, with_key_hash
from paymart.sources.storage import written_once

SHARED = "__shared"


def mark_shared(rows: DataFrame, key: str) -> DataFrame:
    """The rows with `__shared`: false where a row surely stands alone under its key, true
    where others may have the same key or it has none."""
    keys = rows.filter(F.col(key).isNotNull()).select(key)
    # Written before use: its true size then decides how it is joined.
    shared = written_once(shared_keys(keys, keys.limit(0), key), "shared_keys").withColumn(SHARED, F.lit(True))
    marked = with_key_hash(rows, key).join(broadcast_if_few(shared), "__key", "left")
    return marked.select(*rows.columns, (F.col(key).isNull() | F.col(SHARED).isNotNull()).alias(SHARED))


def distinct_rows(rows: DataFrame, key: str) -> DataFrame:
    """The same rows as `rows.distinct()`, for rows that seldom share their `key`."""
    marked = mark_shared(rows, key)
    return marked.filter(~F.col(SHARED)).drop(SHARED).unionByName(marked.filter(SHARED).drop(SHARED).distinct())
