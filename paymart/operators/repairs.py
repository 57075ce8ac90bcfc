"""Repairs of the two known event defects and the churn backfill.

Parquet files are immutable, so each repair returns a new table; the jobs in
`paymart.plans` write it to a new location.  Like the checks, repairs compare raw event
types exactly.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.functions.exprs import rounded_ratio
from paymart.functions.joins import broadcast_if_few
from paymart.functions.ranking import with_global_position
from paymart.operators.quality import MAX_FEE_RATIO, START_TYPES, oversized_fee
from paymart.sources.ingest import with_key_hash
from paymart.sources.schemas import EVENT_COLUMNS
from paymart.sources.storage import written_once

FEE_FACTOR = 100
ORPHAN_LEAD_MINUTES = 1
REPAIR_PREFIX = "fixevt_"
IDLE_DAYS = 60


def repair_fee_scale(events: DataFrame, max_ratio: Decimal = MAX_FEE_RATIO,
                     factor: int = FEE_FACTOR) -> DataFrame:
    """Every event row unchanged except oversized capture fees, divided by `factor` and
    rounded half away from zero to 4 places.  A fee above 1,000% still offends afterwards;
    each run divides once."""
    bad = F.coalesce(oversized_fee(max_ratio), F.lit(False))
    repaired = rounded_ratio(F.col("interchange_fee"), F.lit(factor), 4, num_scale=4)
    return events.withColumn(
        "interchange_fee",
        F.when(bad, repaired).otherwise(F.col("interchange_fee")).cast("decimal(12,4)"),
    ).select(*EVENT_COLUMNS)


def orphan_first_events(events: DataFrame) -> DataFrame:
    """Per orphan card with a non-null ID: its earliest event (ties by event ID).

    The orphans are found first, from flags and counts alone; only their events are then
    compared in full.  Hashes of their IDs pick those events before any row is shuffled."""
    orphans = written_once(with_key_hash(
        events.filter(F.col("virtual_card_id").isNotNull())
        .groupBy("virtual_card_id")
        .agg(
            F.bool_or(F.coalesce(F.col("event_type").isin(*START_TYPES), F.lit(False))).alias("has_start"),
            F.count("event_type").alias("typed_rows"),
        )
        .filter((F.col("typed_rows") > 0) & ~F.col("has_start"))
        .select("virtual_card_id"), "virtual_card_id"), "orphan_cards")
    candidates = with_key_hash(events, "virtual_card_id").join(broadcast_if_few(orphans.select("__key")), "__key", "left_semi")
    first = F.min(F.struct("event_ts", "event_id", "invoice_id", "smb_id", "amount"))
    return (
        candidates.join(orphans, "virtual_card_id", "left_semi")
        .groupBy("virtual_card_id")
        .agg(first.alias("first"))
        .select("virtual_card_id", "first.*")
    )


def synthetic_issue_events(events: DataFrame, lead_minutes: int = ORPHAN_LEAD_MINUTES,
                           prefix: str = REPAIR_PREFIX, first_number: int = 1) -> DataFrame:
    """One vc_issued row per orphan card, `lead_minutes` before its earliest event, with
    invoice, account and amount copied from that event.  IDs are `prefix` and a number
    (from `first_number`, by card ID) padded to at least six digits; numbering is done
    without moving the orphans to one task."""
    orphans = orphan_first_events(events)
    numbered = with_global_position(orphans, ["virtual_card_id"], "n", start=first_number)
    return numbered.select(
        F.concat(F.lit(prefix), F.format_string("%06d", F.col("n"))).alias("event_id"),
        "invoice_id",
        "smb_id",
        "virtual_card_id",
        F.lit("vc_issued").alias("event_type"),
        F.timestamp_add("MINUTE", F.lit(-lead_minutes), F.col("event_ts")).alias("event_ts"),
        "amount",
        F.lit(None).cast("decimal(12,4)").alias("interchange_fee"),
        F.lit(None).cast("string").alias("decline_reason"),
        F.lit(None).cast("string").alias("chargeback_reason"),
    )


def repair_orphan_cards(events: DataFrame, lead_minutes: int = ORPHAN_LEAD_MINUTES,
                        prefix: str = REPAIR_PREFIX, first_number: int = 1) -> DataFrame:
    """All event rows unchanged plus a synthetic issue event for each orphan card.  Cards
    with a null ID are never repaired."""
    synthetic = synthetic_issue_events(events, lead_minutes, prefix, first_number)
    return events.select(*EVENT_COLUMNS).unionByName(synthetic)


def repair_planted_defects(events: DataFrame) -> DataFrame:
    """Fee rescale, then orphan-card issue events.  Synthetic rows carry no fee, so the
    order of the two does not matter."""
    return repair_orphan_cards(repair_fee_scale(events))


def churn_updates(smbs: DataFrame, events: DataFrame, idle_days: int = IDLE_DAYS) -> DataFrame:
    """Accounts with their backfilled churn time (`new_churned_at`, null when unchanged).
    "Now" is the latest capture in the data; an activated account whose last capture is
    strictly more than `idle_days` before it churns `idle_days` after that capture."""
    captures = events.filter(F.col("event_type") == F.lit("captured"))
    now = captures.agg(F.max("event_ts").alias("__now"))
    last = (
        captures.filter(F.col("smb_id").isNotNull())
        .groupBy("smb_id")
        .agg(F.max("event_ts").alias("__last"))
    )
    cutoff = F.timestamp_add("DAY", F.lit(-idle_days), F.col("__now"))
    churns = (
        F.col("activated_at").isNotNull()
        & F.col("__last").isNotNull()
        & (F.col("__last") < cutoff)
    )
    # `now` is one row, so broadcasting it is always safe.
    return (
        smbs.join(last, "smb_id", "left")
        .crossJoin(F.broadcast(now))
        .withColumn(
            "new_churned_at",
            F.when(F.coalesce(churns, F.lit(False)),
                   F.timestamp_add("DAY", F.lit(idle_days), F.col("__last"))),
        )
        .drop("__last", "__now")
    )


SMB_COLUMNS = ("smb_id", "business_name", "industry", "state", "enrolled_at", "activated_at",
               "churned_at", "size_tier")


def backfill_churn(smbs: DataFrame, events: DataFrame, idle_days: int = IDLE_DAYS) -> DataFrame:
    """Accounts with churned_at set for those idle over `idle_days`; other rows keep
    their value.  Applying it twice gives the same table as once."""
    return churn_updates(smbs, events, idle_days).withColumn(
        "churned_at", F.coalesce(F.col("new_churned_at"), F.col("churned_at"))
    ).select(*SMB_COLUMNS)


def event_defects(events: DataFrame) -> DataFrame:
    """Rows that the event repairs would touch: changed fees and inserted issue events."""
    fee = events.agg(F.count_if(F.coalesce(oversized_fee(), F.lit(False))).alias("rows_affected"))
    orphans = orphan_first_events(events).agg(F.count(F.lit(1)).alias("rows_affected"))
    return fee.select(F.lit("fee_scale").alias("repair"), "rows_affected").unionByName(
        orphans.select(F.lit("orphan_cards").alias("repair"), "rows_affected"))


def churned_accounts(smbs: DataFrame, events: DataFrame) -> DataFrame:
    """Accounts whose churn time the backfill would set."""
    churn = churn_updates(smbs, events).agg(F.count("new_churned_at").alias("rows_affected"))
    return churn.select(F.lit("churn_backfill").alias("repair"), "rows_affected")


def repair_audit(smbs: DataFrame, events: DataFrame) -> DataFrame:
    """Rows each repair would touch on unrepaired data."""
    return event_defects(events).unionByName(churned_accounts(smbs, events))
