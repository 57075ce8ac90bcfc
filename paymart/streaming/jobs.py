"""Streaming jobs over the payment-event stream.

Each job is a Structured Streaming query with a checkpoint of its own, so it resumes where
it stopped; running it to the end of its input gives the same table as the batch job over
the whole input, whatever the batch boundaries or arrival order.  Repeated deliveries are
dropped by a streaming de-duplication on event_id before anything is counted or summed, or,
for overdue reconciliations, meet in the row of their capture.

That de-duplication remembers the ID of every event that is counted or summed.  Where `stream_ingest_payment_events` lands the
events, let the other jobs read its store with `unique=True`: the store holds each event
once, so they keep no IDs of their own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paymart.operators import facts
from paymart.operators.marts import AS_OF, SLA_HOURS
from paymart.operators.quality import START_TYPES, fee_pct, oversized_fee
from paymart.sources.ingest import EVENT_SCHEMA, ingest_raw_batch, read_or_empty
from paymart.sources.schemas import RAW_SCHEMAS
from paymart.streaming.source import latest_rows, run_update_stream, start_stream


def _once(stream: DataFrame, unique: bool) -> DataFrame:
    return stream if unique else stream.dropDuplicates(["event_id"])


def _staged(stream: DataFrame, unique: bool) -> DataFrame:
    return _once(stream, unique).withColumn("event_type", F.lower("event_type"))


def _once_where(stream: DataFrame, counted: Column, unique: bool) -> DataFrame:
    """The stream with repeated deliveries dropped where `counted` holds.  For jobs in which the
    other rows may come twice without any effect: their IDs need not be remembered."""
    if unique:
        return stream
    counted = F.coalesce(counted, F.lit(False))
    return stream.filter(counted).dropDuplicates(["event_id"]).unionByName(stream.filter(~counted))


# ---------------------------------------------------------------- landing events

def stream_ingest_payment_events(spark: SparkSession, stream: DataFrame, store: str,
                                 quarantine: str, checkpoint: str,
                                 available_now: bool = True) -> StreamingQuery:
    """Land each micro-batch with the batch loader: one row per event, rejects to
    quarantine.  The loader is idempotent, so a replayed micro-batch changes nothing."""

    def load(batch: DataFrame, batch_id: int) -> None:
        ingest_raw_batch(spark, batch, store, quarantine)

    writer = stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    return start_stream(spark, writer, available_now)


def read_ingested_events(spark: SparkSession, store: str) -> DataFrame:
    return read_or_empty(spark, store, EVENT_SCHEMA)


# ---------------------------------------------------------------- fee alerts

def stream_fee_anomalies(stream: DataFrame, sink: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Append one alert per distinct offending capture to a Parquet sink.  The file sink's
    commit log makes the output exactly-once across restarts; the de-duplication state
    holds only offending event IDs."""
    alerts = (
        stream.filter(oversized_fee())
        .dropDuplicates(["event_id"])
        .select("event_id", "invoice_id", "amount", "interchange_fee", fee_pct().alias("fee_pct"))
    )
    writer = (
        alerts.writeStream.format("parquet").outputMode("append")
        .option("path", sink).option("checkpointLocation", checkpoint)
    )
    return start_stream(stream.sparkSession, writer, available_now)


def read_fee_alerts(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink)


# ---------------------------------------------------------------- card fact

def stream_card_lifecycle(stream: DataFrame, table: str, checkpoint: str,
                          available_now: bool = True, unique: bool = False) -> StreamingQuery:
    """Keep per-card milestone aggregates in the state store and publish changed cards."""
    aggregated = _staged(stream, unique).groupBy("virtual_card_id").agg(*facts.card_aggregates())
    return run_update_stream(aggregated, table, checkpoint, available_now)


def read_card_lifecycle(spark: SparkSession, table: str) -> DataFrame:
    """The card fact over the newest milestones of every card; the invoice-level reissue
    flag is derived on read from the current cards."""
    empty = _staged_schema_aggregate(spark, ["virtual_card_id"], facts.card_aggregates())
    milestones = facts.finish_card_aggregates(latest_rows(spark, table, ["virtual_card_id"], empty))
    return facts.lifecycle_from_milestones(milestones)


# ---------------------------------------------------------------- invoice rollup

def stream_invoice_event_rollup(stream: DataFrame, table: str, checkpoint: str,
                                available_now: bool = True, unique: bool = False) -> StreamingQuery:
    """Keep per-(invoice, card) partials in the state store and publish changed pairs;
    an invoice's rollup combines its pairs, so distinct cards are counted exactly.  Only the fees
    of captures are summed, so only the IDs of captures are remembered."""
    events = _once_where(_staged(stream, unique=True), F.col("event_type") == "captured", unique)
    return run_update_stream(facts.invoice_partials(events), table, checkpoint, available_now)


def read_invoice_event_rollup(spark: SparkSession, table: str) -> DataFrame:
    keys = ["invoice_id", "virtual_card_id"]
    empty = facts.invoice_partials(spark.createDataFrame([], EVENT_SCHEMA)).schema
    return facts.combine_invoice_partials(latest_rows(spark, table, keys, empty))


# ---------------------------------------------------------------- orphan cards

def _orphan_aggregates():
    return [
        F.bool_or(F.coalesce(F.col("event_type").isin(*START_TYPES), F.lit(False))).alias("has_start"),
        F.count("event_type").alias("typed_rows"),
        F.count(F.lit(1)).alias("event_count"),
        F.min("event_ts").alias("first_event_ts"),
    ]


def stream_orphan_cards(stream: DataFrame, table: str, checkpoint: str,
                        available_now: bool = True, unique: bool = False) -> StreamingQuery:
    """Keep per-card start flags (raw, case-sensitive types) and publish changed cards; a
    card leaves the orphan set when its start event arrives.  A card with a start event is no
    orphan, however often that event came, so the IDs of start events are not remembered."""
    events = _once_where(stream, ~F.coalesce(F.col("event_type").isin(*START_TYPES), F.lit(False)), unique)
    aggregated = events.groupBy("virtual_card_id").agg(*_orphan_aggregates())
    return run_update_stream(aggregated, table, checkpoint, available_now)


def read_orphan_cards(spark: SparkSession, table: str) -> DataFrame:
    empty = _staged_schema_aggregate(spark, ["virtual_card_id"], _orphan_aggregates())
    cards = latest_rows(spark, table, ["virtual_card_id"], empty)
    return cards.filter((F.col("typed_rows") > 0) & ~F.col("has_start")).select(
        "virtual_card_id", "event_count", "first_event_ts"
    )


# ---------------------------------------------------------------- overdue reconciliations

SETTLEMENT_KEYS = ("invoice_id", "event_id")


def _settlements(events: DataFrame, reconciliations: DataFrame, unique: bool = False) -> DataFrame:
    """One row per capture, and one per invoice for its reconciliation records (without an event).

    Copies of a capture meet in its own row, where its amount counts once, so no event IDs are
    remembered beside it; a record that comes twice changes nothing.  Captures that come only once
    are summed with the invoice's records instead."""
    captures = events.filter((F.lower("event_type") == "captured") & F.col("invoice_id").isNotNull())
    event_id = F.lit(None).cast("string") if unique else F.col("event_id")
    rows = captures.select("invoice_id", event_id.alias("event_id"), F.col("event_ts").alias("captured_at"), "amount").unionByName(
        reconciliations.filter(F.col("invoice_id").isNotNull()).select("invoice_id", "reconciled_at", F.col("reconciled_at").isNull().alias("undated")),
        allowMissingColumns=True)
    amount = F.sum("amount") if unique else F.max("amount")
    return rows.groupBy(*SETTLEMENT_KEYS).agg(
        F.min("captured_at").alias("captured_at"), amount.cast("decimal(22,2)").alias("amount"),
        F.min("reconciled_at").alias("reconciled_at"), F.bool_or("undated").alias("undated"))


def stream_overdue_reconciliations(events: DataFrame, reconciliations: DataFrame, table: str, checkpoint: str,
                                   available_now: bool = True, unique: bool = False) -> StreamingQuery:
    """Keep each capture and each invoice's first reconciliation from both streams, and publish
    those that changed.  Either stream may run ahead of the other."""
    return run_update_stream(_settlements(events, reconciliations, unique), table, checkpoint, available_now)


def read_overdue_reconciliations(spark: SparkSession, table: str, sla_hours: int = SLA_HOURS,
                                 as_of: dt.date | str = AS_OF) -> DataFrame:
    """Captured invoices whose time to reconcile ran out before `as_of` without a record in time.
    A record without a date counts as in time."""
    empty = [spark.createDataFrame([], RAW_SCHEMAS[name]) for name in ("raw_payment_events", "raw_reconciliations")]
    invoices = latest_rows(spark, table, SETTLEMENT_KEYS, _settlements(*empty).schema).groupBy("invoice_id").agg(
        F.min("captured_at").alias("captured_at"), F.sum("amount").alias("amount"),
        F.min("reconciled_at").alias("reconciled_at"), F.bool_or("undated").alias("undated"))
    due = F.col("captured_at") + F.make_dt_interval(hours=F.lit(sla_hours))
    in_time = F.coalesce(F.col("undated"), F.lit(False)) | F.coalesce(F.col("reconciled_at") <= F.col("due_at"), F.lit(False))
    return invoices.withColumn("due_at", due).filter((F.col("due_at") < F.lit(str(as_of)).cast("timestamp_ntz")) & ~in_time).select(
        "invoice_id", "captured_at", F.coalesce("amount", F.lit(0)).cast("decimal(22,2)").alias("captured_amount"), "due_at", "reconciled_at")


def _staged_schema_aggregate(spark: SparkSession, keys, aggs):
    empty = spark.createDataFrame([], EVENT_SCHEMA)
    return empty.groupBy(*keys).agg(*aggs).schema
