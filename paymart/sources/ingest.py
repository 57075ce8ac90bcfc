"""Loading batches of raw payment events into a stored events table.

A batch row is accepted when its event_id and event_ts are set, every row of its event_id
in the batch is identical, and the stored table does not hold that event_id with other
content.  Identical repeats (within the batch or of a stored row) are kept once, so a
batch loaded twice changes nothing.  Rejected rows go to a quarantine table with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from paymart.functions.joins import broadcast_if_few
from paymart.sources.schemas import EVENT_COLUMNS, RAW_SCHEMAS

EVENT_SCHEMA = RAW_SCHEMAS["raw_payment_events"]
QUARANTINE_COLUMNS = EVENT_COLUMNS + ("reason", "content_hash")


def _content_hash() -> Column:
    """A digest of every column; equal rows have equal digests."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in EVENT_COLUMNS]
    nulls = F.concat(*[F.when(F.col(c).isNull(), F.lit("1")).otherwise(F.lit("0")) for c in EVENT_COLUMNS])
    return F.sha2(F.concat_ws("\u0001", nulls, *parts), 256)


def read_or_empty(spark: SparkSession, location: str, schema) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(location)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def with_key_hash(rows: DataFrame, key: str) -> DataFrame:
    return rows.withColumn("__key", F.xxhash64(key))


def shared_keys(batch: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Hashes (`__key`) of the keys that several batch rows have, or a batch row and a stored one.

    Only hashes are shuffled.  Two keys with equal hashes both count as shared, so rows whose hash
    is not listed surely stand alone, and only the others need a closer look."""
    sides = [with_key_hash(rows, key).select("__key", F.lit(n).alias("__rows"), F.lit(held).alias("__held"))
             for rows, n, held in ((batch, 1, 0), (stored, 0, 1))]
    counts = sides[0].unionByName(sides[1]).groupBy("__key").agg(F.sum("__rows").alias("n"), F.max("__held").alias("held"))
    return counts.filter((F.col("n") > 1) | ((F.col("n") > 0) & (F.col("held") > 0))).select("__key")


def classify_batch(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Batch rows (one per distinct content) with `reason`: null when accepted,
    'already_stored' for an identical copy of a stored row (dropped silently), or a
    quarantine reason."""
    rows = batch.select(*EVENT_COLUMNS).withColumn("__hash", _content_hash())
    distinct = rows.dropDuplicates(["event_id", "__hash"])
    conflicts = (
        distinct.filter(F.col("event_id").isNotNull())
        .groupBy("event_id").agg(F.count(F.lit(1)).alias("__versions"))
        .filter(F.col("__versions") > 1)
        .select("event_id", F.lit(True).alias("__conflict"))
    )
    # Only stored rows whose event_id the batch names can matter: reduce the store to those
    # before hashing its rows.
    batch_ids = distinct.select("event_id").filter(F.col("event_id").isNotNull()).distinct()
    known = stored.join(batch_ids, "event_id", "left_semi").select(
        "event_id", _content_hash().alias("__stored_hash"))
    marked = distinct.join(conflicts, "event_id", "left").join(known, "event_id", "left")
    reason = (
        F.when(F.col("event_id").isNull(), F.lit("null_event_id"))
        .when(F.col("event_ts").isNull(), F.lit("null_event_ts"))
        .when(F.col("__conflict"), F.lit("conflicting_copies_in_batch"))
        .when(F.col("__stored_hash").isNull(), F.lit(None).cast("string"))
        .when(F.col("__stored_hash") == F.col("__hash"), F.lit("already_stored"))
        .otherwise(F.lit("conflicts_with_stored"))
    )
    return marked.select(*EVENT_COLUMNS, reason.alias("reason"), F.col("__hash").alias("content_hash"))


def split_batch(batch: DataFrame, stored: DataFrame, shared: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Complete batch rows that stand alone, the other batch rows, and the stored rows to compare
    those with.  Few shared keys are sent to the rows, so that neither the batch nor the store is
    shuffled."""
    marks = broadcast_if_few(shared.withColumn("__shared", F.lit(True)))
    rows = with_key_hash(batch.select(*EVENT_COLUMNS), "event_id")
    complete = F.col("event_id").isNotNull() & F.col("event_ts").isNotNull()
    alone = rows.filter(complete).join(marks, "__key", "left_anti").select(*EVENT_COLUMNS)
    doubtful = rows.join(marks, "__key", "left").filter(~complete | F.col("__shared").isNotNull())
    known = with_key_hash(stored, "event_id").join(marks, "__key", "left_semi").select(*EVENT_COLUMNS)
    return alone, doubtful, known


def ingest_raw_batch(spark: SparkSession, batch: DataFrame, store: str, quarantine: str) -> DataFrame:
    """Load `batch` into the events table at `store`, quarantining rejected rows at
    `quarantine` (with a reason and a digest of the row); returns the stored table after
    the load.  Quarantine is written first, so a rerun after a failure between the two
    writes classifies the batch the same way.

    Complete rows that stand alone under their event_id go straight to the store; only the
    others are compared, with each other and with the stored rows of their IDs."""
    stored = read_or_empty(spark, store, EVENT_SCHEMA)
    shared = shared_keys(batch.filter(F.col("event_id").isNotNull()), stored, "event_id").cache()
    alone, doubtful, known = split_batch(batch, stored, shared)
    classified = classify_batch(doubtful, known).cache()
    try:
        rejected = classified.filter(
            F.col("reason").isNotNull() & (F.col("reason") != "already_stored")
        )
        held = read_or_empty(spark, quarantine, rejected.schema)
        fresh = rejected.join(held.select("content_hash", "reason"), ["content_hash", "reason"], "left_anti")
        if not fresh.isEmpty():
            fresh.select(*QUARANTINE_COLUMNS).write.mode("append").parquet(quarantine)
        accepted = alone.unionByName(classified.filter(F.col("reason").isNull()).select(*EVENT_COLUMNS))
        if not accepted.isEmpty():
            accepted.write.mode("append").parquet(store)
    finally:
        classified.unpersist()
        shared.unpersist()
    return read_or_empty(spark, store, EVENT_SCHEMA)
