"""The invoice fact and the card fact, and the rollups they are built from.

Both facts read events through `stg_payment_events` (one row per event_id, lower-case
types).  Aggregation happens before any join, so each join pairs one row per invoice or
per card; partial aggregation collapses hot keys (a very large account, null IDs) on the
map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.functions.exprs import days_between, hours_between, month_start
from paymart.operators.calendar import in_calendar
from paymart.operators.staging import stg_invoices, stg_payment_events, stg_reconciliations

EVENT_TYPES = (
    "vc_issued", "authorized", "captured", "declined", "expired", "reissued", "chargeback",
)
MILESTONE_COLUMNS = {
    "vc_issued": "issued_at",
    "authorized": "authorized_at",
    "captured": "captured_at",
    "declined": "declined_at",
    "expired": "expired_at",
    "reissued": "reissued_at",
    "chargeback": "chargeback_at",
}


def _is(event_type: str) -> Column:
    """True for rows of the type, false otherwise (also for a null type)."""
    return F.coalesce(F.col("event_type") == F.lit(event_type), F.lit(False))


def _on(event_type: str, value: str) -> Column:
    return F.when(F.col("event_type") == F.lit(event_type), F.col(value))


# ---------------------------------------------------------------- card-invoice pairs
#
# Both facts start from one aggregation of staged events by (card, invoice): it carries
# every per-card measure and the capture-fee sum.  The card fact merges pairs by card and
# the invoice rollup merges them by invoice, so the events are shuffled once for both.

def pair_aggregates() -> list[Column]:
    """Aggregate expressions over the staged events of one (card, invoice) pair."""
    aggs = [F.min("smb_id").alias("smb_id")]
    aggs += [F.min(_on(t, "event_ts")).alias(c) for t, c in MILESTONE_COLUMNS.items()]
    aggs += [
        F.max(_on("captured", "amount")).alias("__captured_amount"),
        F.max(_on("vc_issued", "amount")).alias("__issued_amount"),
        F.max(_on("reissued", "amount")).alias("__reissued_amount"),
        F.max(_on("captured", "interchange_fee")).alias("interchange_fee"),
        F.sum(_on("captured", "interchange_fee")).alias("__fee_sum"),
        F.max(_on("declined", "decline_reason")).alias("decline_reason"),
        F.max(_on("chargeback", "chargeback_reason")).alias("chargeback_reason"),
        F.count(F.lit(1)).alias("event_count"),
    ]
    return aggs


def card_invoice_pairs(events: DataFrame) -> DataFrame:
    """One row per (virtual_card_id, invoice_id) of staged events with the pair's
    aggregates; null IDs form groups like any other value."""
    return events.groupBy("virtual_card_id", "invoice_id").agg(*pair_aggregates())


# ---------------------------------------------------------------- invoice rollup

def invoice_partials(events: DataFrame) -> DataFrame:
    """One row per (virtual_card_id, invoice_id) of staged events with only what the invoice
    rollup combines.  Everything but the fees of captures comes out the same when an event is
    read twice."""
    times = [F.min(_on(t, "event_ts")).alias(MILESTONE_COLUMNS[t])
             for t in ("vc_issued", "captured", "expired", "reissued", "chargeback")]
    return events.groupBy("virtual_card_id", "invoice_id").agg(
        *times, F.sum(_on("captured", "interchange_fee")).alias("__fee_sum"))


def combine_invoice_partials(pairs: DataFrame) -> DataFrame:
    """Invoice rollup from (card, invoice) pairs: a non-null card counts once."""
    return pairs.groupBy("invoice_id").agg(
        F.bool_or(F.col("captured_at").isNotNull()).alias("was_captured"),
        F.bool_or(F.col("chargeback_at").isNotNull()).alias("was_chargebacked"),
        F.bool_or(F.col("expired_at").isNotNull()).alias("had_expiry"),
        F.bool_or(F.col("reissued_at").isNotNull()).alias("had_reissue"),
        F.count("virtual_card_id").alias("vc_count"),
        F.min("issued_at").alias("first_issued_at"),
        F.min("captured_at").alias("first_captured_at"),
        F.sum("__fee_sum").cast("decimal(22,4)").alias("total_interchange_fee"),
    )


def invoice_event_rollup(events: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Per invoice (null IDs form one group), from staged events: whether it was ever
    captured, charged back, expired or reissued; distinct non-null cards; first issue
    (reissues ignored) and first capture; and the sum of capture fees, charged-back cards
    included (null without a fee).

    Two-level aggregation: (card, invoice) first, then invoice, which counts distinct
    cards without a separate distinct-aggregation pass."""
    return combine_invoice_partials(card_invoice_pairs(events) if pairs is None else pairs)


def invoice_reconciliation_rollup(recs: DataFrame) -> DataFrame:
    """One row per invoice (null IDs form one group) from staged reconciliations; each
    column takes its own maximum, so status resolves unmatched over partial over matched."""
    return recs.groupBy("invoice_id").agg(
        F.max("amount_received").alias("amount_received"),
        F.max("reconciliation_status").alias("reconciliation_status"),
        F.max("reconciled_at").alias("reconciled_at"),
        F.max("source_system").alias("source_system"),
    )


FCT_INVOICES_COLUMNS = (
    "invoice_id", "smb_id", "payer_id", "invoice_date", "invoice_month", "invoice_amount",
    "invoice_sent_at", "due_date", "net_days", "was_captured", "was_chargebacked",
    "had_expiry", "had_reissue", "vc_count", "first_issued_at", "first_captured_at",
    "days_to_cash", "total_interchange_fee", "amount_received", "reconciliation_status",
    "reconciled_at", "source_system", "invoice_outcome",
)


def assemble_fct_invoices(invoices: DataFrame, rollup: DataFrame, recs: DataFrame) -> DataFrame:
    """Invoice fact from staged invoices, the event rollup and the reconciliation rollup.
    The calendar lookup is an expression: the calendar is an unbroken run of days."""
    inv = invoices
    rollup = rollup.filter(F.col("invoice_id").isNotNull())
    recs = recs.filter(F.col("invoice_id").isNotNull())
    joined = inv.join(rollup, "invoice_id", "left").join(recs, "invoice_id", "left")
    sent_day = F.to_date("invoice_sent_at")
    invoice_date = in_calendar(sent_day)
    was_captured = F.coalesce(F.col("was_captured"), F.lit(False))
    was_chargebacked = F.coalesce(F.col("was_chargebacked"), F.lit(False))
    out = joined.select(
        "invoice_id",
        "smb_id",
        "payer_id",
        invoice_date.alias("invoice_date"),
        month_start(invoice_date).alias("invoice_month"),
        "invoice_amount",
        "invoice_sent_at",
        "due_date",
        "net_days",
        was_captured.alias("was_captured"),
        was_chargebacked.alias("was_chargebacked"),
        F.coalesce(F.col("had_expiry"), F.lit(False)).alias("had_expiry"),
        F.coalesce(F.col("had_reissue"), F.lit(False)).alias("had_reissue"),
        F.coalesce(F.col("vc_count"), F.lit(0).cast("long")).alias("vc_count"),
        "first_issued_at",
        "first_captured_at",
        days_between("invoice_sent_at", "first_captured_at").alias("days_to_cash"),
        "total_interchange_fee",
        "amount_received",
        "reconciliation_status",
        "reconciled_at",
        "source_system",
        F.when(was_chargebacked, F.lit("chargebacked"))
        .when(was_captured, F.lit("captured"))
        .when(F.col("first_issued_at").isNotNull(), F.lit("in_flight"))
        .otherwise(F.lit("no_payment_attempt"))
        .alias("invoice_outcome"),
    )
    return out


def fct_invoices(raw_invoices: DataFrame, raw_events: DataFrame,
                 raw_reconciliations: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Invoice fact: one row per raw invoice with payment flags, card count, first issue
    and capture, summed capture fees, days to cash, the reconciliation rollup and the
    outcome (chargebacked, captured, in_flight, no_payment_attempt; first match wins).
    `pairs` may pass the (card, invoice) aggregation already computed for the card fact."""
    if pairs is None:
        pairs = card_invoice_pairs(stg_payment_events(raw_events))
    rollup = combine_invoice_partials(pairs)
    recs = invoice_reconciliation_rollup(stg_reconciliations(raw_reconciliations))
    return assemble_fct_invoices(stg_invoices(raw_invoices), rollup, recs)


# ---------------------------------------------------------------- card fact

def card_aggregates() -> list[Column]:
    """Aggregate expressions of `card_milestones`, over staged events of one card."""
    return [F.min("invoice_id").alias("invoice_id"), *pair_aggregates()]


def merge_pairs_by_card(pairs: DataFrame) -> DataFrame:
    """Card-level aggregates from (card, invoice) pairs: minima of minima, maxima of
    maxima, sums of counts."""
    merged = [F.min("invoice_id").alias("invoice_id"), F.min("smb_id").alias("smb_id")]
    merged += [F.min(c).alias(c) for c in MILESTONE_COLUMNS.values()]
    merged += [F.max(c).alias(c) for c in (
        "__captured_amount", "__issued_amount", "__reissued_amount", "interchange_fee",
        "decline_reason", "chargeback_reason")]
    merged += [F.sum("event_count").alias("event_count")]
    return pairs.groupBy("virtual_card_id").agg(*merged)


CARD_MILESTONE_COLUMNS = (
    "virtual_card_id", "invoice_id", "smb_id", "issued_at", "authorized_at", "captured_at",
    "declined_at", "expired_at", "reissued_at", "chargeback_at", "amount", "interchange_fee",
    "decline_reason", "chargeback_reason", "event_count",
)


def finish_card_aggregates(aggregated: DataFrame) -> DataFrame:
    """Turn the raw aggregate columns into the card-milestone columns."""
    return aggregated.select(
        "virtual_card_id", "invoice_id", "smb_id",
        *MILESTONE_COLUMNS.values(),
        F.coalesce("__captured_amount", "__issued_amount", "__reissued_amount").alias("amount"),
        "interchange_fee", "decline_reason", "chargeback_reason", "event_count",
    )


def card_milestones(events: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """One row per card (null IDs form one group) from staged events: minimum invoice and
    account, first time of each event type, amount (largest captured, else issued, else
    reissued), largest capture fee, largest decline and chargeback reasons, event count."""
    pairs = card_invoice_pairs(events) if pairs is None else pairs
    return finish_card_aggregates(merge_pairs_by_card(pairs))


FCT_PAYMENT_LIFECYCLE_COLUMNS = CARD_MILESTONE_COLUMNS + (
    "is_reissued_vc", "invoice_had_reissue", "hours_to_capture", "vc_lifetime_hours",
    "final_status", "was_first_time_success", "is_orphan_vc",
)


def lifecycle_from_milestones(milestones: DataFrame) -> DataFrame:
    """Card fact from card milestones: reissue flags, durations, status by precedence,
    first-time success and orphan flag."""
    flags = (
        milestones.filter(F.col("invoice_id").isNotNull())
        .groupBy("invoice_id")
        .agg(F.bool_or(F.col("reissued_at").isNotNull()).alias("__invoice_had_reissue"))
    )
    # Cards with a null invoice never match a flag.  A salt taken from the card ID spreads
    # them over the join's partitions (they would otherwise all hash to one task); the
    # flag side's salt is null and matches null-safely.
    salted = milestones.withColumn(
        "__salt", F.when(F.col("invoice_id").isNull(), F.xxhash64("virtual_card_id"))
    )
    flags = flags.withColumnRenamed("invoice_id", "__flag_invoice").withColumn(
        "__flag_salt", F.lit(None).cast("long")
    )
    cards = salted.join(
        flags,
        (salted["invoice_id"] == flags["__flag_invoice"]) & salted["__salt"].eqNullSafe(flags["__flag_salt"]),
        "left",
    )
    start = F.coalesce("issued_at", "reissued_at")
    is_reissued = F.col("reissued_at").isNotNull()
    captured = F.col("captured_at").isNotNull()
    status = (
        F.when(F.col("chargeback_at").isNotNull(), F.lit("chargebacked"))
        .when(captured, F.lit("captured"))
        .when(F.col("expired_at").isNotNull(), F.lit("expired"))
        .when(F.col("declined_at").isNotNull(), F.lit("declined"))
        .when(F.col("issued_at").isNotNull(), F.lit("in_flight"))
        .when(F.col("reissued_at").isNotNull(), F.lit("in_flight_post_reissue"))
        .otherwise(F.lit("unknown_orphan"))
    )
    return cards.select(
        *CARD_MILESTONE_COLUMNS,
        is_reissued.alias("is_reissued_vc"),
        F.coalesce(F.col("__invoice_had_reissue"), F.lit(False)).alias("invoice_had_reissue"),
        hours_between(start, F.col("captured_at")).alias("hours_to_capture"),
        hours_between(start, F.coalesce("captured_at", "expired_at", "declined_at"))
        .alias("vc_lifetime_hours"),
        status.alias("final_status"),
        (captured & ~is_reissued).alias("was_first_time_success"),
        start.isNull().alias("is_orphan_vc"),
    )


def fct_payment_lifecycle(raw_events: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Card fact: one row per virtual card with milestone times, amount, fee, reasons,
    durations in fractional hours, final status, first-time success and orphan flags."""
    if pairs is None:  # without an invoice fact to share them with, pairs would be one shuffle more
        cards = stg_payment_events(raw_events).groupBy("virtual_card_id").agg(*card_aggregates())
    else:
        cards = merge_pairs_by_card(pairs)
    return lifecycle_from_milestones(finish_card_aggregates(cards))
