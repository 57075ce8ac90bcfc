"""Incremental upkeep of the invoice fact.

A batch of new invoices, events and reconciliations is added to the stored raw history,
keeping one row per key, and only the invoices the batch touches are recomputed from their
full history.  The new fact is the stored one with those invoices swapped in, committed
atomically; applying the same batch again adds nothing and leaves the same fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.operators import facts
from paymart.operators.staging import stg_invoices, stg_payment_events, stg_reconciliations
from paymart.sources.ingest import read_or_empty, shared_keys, with_key_hash
from paymart.sources.schemas import RAW_SCHEMAS
from paymart.sources.sinks import materialize_model, read_model
from paymart.sources.storage import child

_KEYS = {
    "raw_invoices": "invoice_id",
    "raw_payment_events": "event_id",
    "raw_reconciliations": "reconciliation_id",
}


def _add_new_rows(spark: SparkSession, batch: DataFrame, history: str, table: str) -> None:
    """Append batch rows whose key the history does not hold yet (one row per key)."""
    key = _KEYS[table]
    schema = RAW_SCHEMAS[table]
    path = child(history, table)
    held = read_or_empty(spark, path, schema).select(key)
    batch = batch.select(*schema.fieldNames())
    # Counted before use: its true size then decides how it is joined.
    shared = shared_keys(batch, held, key).cache()
    shared.count()
    try:
        rows = with_key_hash(batch, key)
        alone = rows.join(shared, "__key", "left_anti").drop("__key")
        known = with_key_hash(held, key).join(shared, "__key", "left_semi").select(key)
        others = rows.join(shared, "__key", "left_semi").drop("__key").dropDuplicates([key]).join(known, key, "left_anti")
        fresh = alone.unionByName(others)
        if not fresh.isEmpty():
            fresh.write.mode("append").parquet(path)
    finally:
        shared.unpersist()


def history_tables(spark: SparkSession, history: str) -> dict[str, DataFrame]:
    return {t: read_or_empty(spark, child(history, t), RAW_SCHEMAS[t]) for t in _KEYS}


def touched_invoices(invoices: DataFrame, events: DataFrame, recs: DataFrame) -> DataFrame:
    """Invoice IDs named by any row of a batch."""
    return (
        invoices.select("invoice_id")
        .unionByName(events.select("invoice_id"))
        .unionByName(recs.select("invoice_id"))
        .filter(F.col("invoice_id").isNotNull())
        .distinct()
    )


def refresh_fct_invoices(spark: SparkSession, history: str, fact: str, invoices: DataFrame,
                         events: DataFrame, recs: DataFrame) -> DataFrame:
    """Upsert the invoice fact stored at `fact` with a batch of raw rows, keeping the raw
    history at `history`; returns the stored fact after the upsert."""
    touched = touched_invoices(invoices, events, recs).cache()
    try:
        _add_new_rows(spark, invoices, history, "raw_invoices")
        _add_new_rows(spark, events, history, "raw_payment_events")
        _add_new_rows(spark, recs, history, "raw_reconciliations")
        hist = history_tables(spark, history)
        # Only the touched invoices' history is re-aggregated.
        inv = hist["raw_invoices"].join(touched, "invoice_id", "left_semi")
        ev = hist["raw_payment_events"].join(touched, "invoice_id", "left_semi")
        rc = hist["raw_reconciliations"].join(touched, "invoice_id", "left_semi")
        recomputed = facts.assemble_fct_invoices(
            stg_invoices(inv),
            facts.invoice_event_rollup(stg_payment_events(ev)),
            facts.invoice_reconciliation_rollup(stg_reconciliations(rc)),
        )
        current = read_model(spark, fact)
        kept = current.join(touched, "invoice_id", "left_anti")
        materialize_model(kept.unionByName(recomputed.select(*current.columns)), fact)
    finally:
        touched.unpersist()
    return read_model(spark, fact)


def initial_fct_invoices(spark: SparkSession, history: str, fact: str, invoices: DataFrame,
                         events: DataFrame, recs: DataFrame) -> DataFrame:
    """Start a history and a stored fact from a first load of raw rows."""
    _add_new_rows(spark, invoices, history, "raw_invoices")
    _add_new_rows(spark, events, history, "raw_payment_events")
    _add_new_rows(spark, recs, history, "raw_reconciliations")
    hist = history_tables(spark, history)
    materialize_model(
        facts.fct_invoices(hist["raw_invoices"], hist["raw_payment_events"], hist["raw_reconciliations"]),
        fact,
    )
    return read_model(spark, fact)
