"""Staging: row-for-row cleanup of the raw tables.

Catalyst inlines staging into whatever reads it, so column pruning and filters still reach the
Parquet scan.  Only the event staging changes the row count: a repeated delivery of an event
is an identical row and is kept once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.functions.copies import distinct_rows
from paymart.functions.exprs import days_between
from paymart.sources.schemas import EVENT_COLUMNS


def stg_smbs(raw_smbs: DataFrame) -> DataFrame:
    """Accounts with a trimmed name, lower-case industry, upper-case state code and a
    status: never_activated without activation (even when churned), else churned when a
    churn time is set, else active.  The size tier keeps its case."""
    return raw_smbs.select(
        "smb_id",
        F.btrim(F.col("business_name"), F.lit(" ")).alias("business_name"),
        F.lower("industry").alias("industry"),
        F.upper("state").alias("state_code"),
        "enrolled_at",
        "activated_at",
        "churned_at",
        "size_tier",
        F.when(F.col("activated_at").isNull(), F.lit("never_activated"))
        .when(F.col("churned_at").isNotNull(), F.lit("churned"))
        .otherwise(F.lit("active"))
        .alias("smb_status"),
    )


def stg_acquisitions(raw_acquisitions: DataFrame) -> DataFrame:
    """Acquisition records with a lower-case channel and the cost named cac_usd."""
    return raw_acquisitions.select(
        "acquisition_id",
        "smb_id",
        F.lower("channel").alias("channel"),
        "campaign",
        F.col("cost_usd").alias("cac_usd"),
        "acquired_at",
    )


def stg_interchange_rates(raw_rates: DataFrame) -> DataFrame:
    """Rate card with lower-case network and industry and the rate as a fraction."""
    return raw_rates.select(
        "rate_id",
        F.lower("card_network").alias("card_network"),
        F.lower("industry").alias("industry"),
        "rate_bps",
        (F.col("rate_bps").cast("decimal(10,0)") / F.lit(10000).cast("decimal(5,0)"))
        .cast("decimal(16,6)")
        .alias("rate_decimal"),
        "effective_from",
    )


def stg_invoices(raw_invoices: DataFrame) -> DataFrame:
    """Invoices with payment terms: due date minus the sent date, in days."""
    return raw_invoices.select(
        "invoice_id",
        "smb_id",
        "payer_id",
        "invoice_amount",
        "invoice_sent_at",
        "due_date",
        days_between("invoice_sent_at", "due_date").alias("net_days"),
    )


def stg_payment_events(raw_events: DataFrame) -> DataFrame:
    """One row per event_id with a lower-case event type.

    Rows that share an event_id are repeated deliveries of one event, identical in every
    column, so dropping exact duplicates keeps one row per event.  The event IDs are read
    first, to find those that occur more than once; only their rows are compared."""
    return distinct_rows(raw_events.select(*EVENT_COLUMNS), "event_id").select(
        "event_id",
        "invoice_id",
        "smb_id",
        "virtual_card_id",
        F.lower("event_type").alias("event_type"),
        "event_ts",
        "amount",
        "interchange_fee",
        "decline_reason",
        "chargeback_reason",
    )


def stg_reconciliations(raw_reconciliations: DataFrame) -> DataFrame:
    """Reconciliation records: received amount renamed, lower-case status and source."""
    return raw_reconciliations.select(
        "reconciliation_id",
        "invoice_id",
        F.col("payment_amount_received").alias("amount_received"),
        "reconciled_at",
        F.lower("reconciliation_status").alias("reconciliation_status"),
        F.lower("source_system").alias("source_system"),
    )
