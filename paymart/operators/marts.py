"""The four marts and the building blocks they share.

Marts read the account dimension and the two facts.  Every percentage and ratio that the
marts round is computed exactly from integer-scaled decimals (`rounded_ratio`), so rounding
half away from zero never sees a value that was already rounded.  Durations are kept in
microseconds until the last step.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.functions.exprs import (
    MICROS_PER_HOUR,
    card_network,
    micros_between,
    month_start,
    rounded_ratio,
)
from paymart.functions.ranking import group_middle_values
from paymart.sources.storage import shared_root

AS_OF = dt.date(2026, 3, 31)
MAX_OFFSET = 17


def _date(value: dt.date | str):
    return F.lit(str(value)).cast("date")


# ---------------------------------------------------------------- cohort retention

def cohort_sizes(dim: DataFrame) -> DataFrame:
    """Activated accounts per enrollment month; an account with two acquisition records
    counts twice, as it has two dimension rows."""
    return (
        dim.filter(F.col("activated_at").isNotNull())
        .groupBy(F.col("enrollment_cohort_month").alias("cohort_month"))
        .agg(F.count(F.lit(1)).alias("smbs_enrolled"))
    )


def account_activity_span(dim: DataFrame, fct_invoices: DataFrame) -> DataFrame:
    """For each activated account with a captured invoice: the first and last month in
    which it sent one (send month, not capture month).  Invoices are reduced to one row per
    account before the join, so a very large account costs one row."""
    spans = (
        fct_invoices.filter(F.col("was_captured") & F.col("smb_id").isNotNull())
        .groupBy("smb_id")
        .agg(
            F.min(month_start("invoice_sent_at")).alias("first_capture_month"),
            F.max(month_start("invoice_sent_at")).alias("last_capture_month"),
        )
    )
    accounts = (
        dim.filter(F.col("activated_at").isNotNull())
        .select("smb_id", F.col("enrollment_cohort_month").alias("cohort_month"))
        .distinct()
    )
    return accounts.join(spans, "smb_id").select(
        "smb_id", "cohort_month", "first_capture_month", "last_capture_month"
    )


def cohort_month_spine(sizes: DataFrame, max_offset: int = MAX_OFFSET) -> DataFrame:
    """Each cohort with offsets 0..max_offset and the calendar month each offset names."""
    offset = F.explode(F.sequence(F.lit(0), F.lit(max_offset))).alias("month_offset")
    return sizes.select("cohort_month", "smbs_enrolled", offset).select(
        "cohort_month",
        "smbs_enrolled",
        "month_offset",
        F.add_months("cohort_month", F.col("month_offset")).alias("target_month"),
    )


def mart_smb_cohort_retention(
    dim: DataFrame,
    fct_invoices: DataFrame,
    as_of: dt.date | str = AS_OF,
    max_offset: int = MAX_OFFSET,
) -> DataFrame:
    """Share of each cohort's activated accounts whose captured-invoice activity span
    covers month N.  Offset 0 is 100%; a row whose accounts have all started but none is
    still active is left out, while a row before anyone started is kept at 0; months after
    `as_of` are dropped.

    Spans are first reduced to (cohort, first, last, accounts), so the spine join pairs a
    handful of rows per cohort whatever the number of accounts."""
    sizes = cohort_sizes(dim)
    span_counts = (
        account_activity_span(dim, fct_invoices)
        .groupBy("cohort_month", "first_capture_month", "last_capture_month")
        .agg(F.count(F.lit(1)).alias("accounts"))
    )
    spine = cohort_month_spine(sizes, max_offset).filter(F.col("target_month") <= _date(as_of))
    target = F.col("target_month")
    started = F.col("first_capture_month") <= target
    active = started & (F.col("last_capture_month") >= target)
    counted = (
        spine.join(span_counts, "cohort_month", "left")
        .groupBy("cohort_month", "month_offset", "target_month", "smbs_enrolled")
        .agg(
            F.coalesce(F.sum(F.when(active, F.col("accounts"))), F.lit(0)).cast("long").alias("active"),
            F.coalesce(F.sum(F.when(started, F.col("accounts"))), F.lit(0)).cast("long").alias("started"),
        )
        .filter((F.col("month_offset") == 0) | (F.col("active") > 0) | (F.col("started") == 0))
    )
    smbs_active = F.when(F.col("month_offset") == 0, F.col("smbs_enrolled")).otherwise(F.col("active"))
    return counted.select(
        "cohort_month",
        F.col("month_offset").cast("int").alias("months_since_enrollment"),
        F.col("target_month").alias("activity_month"),
        "smbs_enrolled",
        smbs_active.alias("smbs_active"),
        rounded_ratio(smbs_active * 100, F.col("smbs_enrolled"), 2).cast("decimal(7,2)").alias("retention_pct"),
    )


# ---------------------------------------------------------------- card lifecycle

def account_side(accounts: DataFrame) -> DataFrame:
    """The account rows of a join from a large table on smb_id, given a shuffle of their
    own so the join reads both sides from fresh shuffles on smb_id.

    Adaptive execution splits the join partition of a very large account only when both
    sides are such shuffles; an account side that arrives already partitioned by smb_id
    (for example straight out of the dimension's own join) would keep that partition in
    one task.  Repartitioning by smb_id and a second column is not mistaken for the join's
    partitioning, so the planner adds the smb_id shuffle above it.  The account side is
    narrow and far smaller than the table it is joined to."""
    second = [c for c in accounts.columns if c != "smb_id"][0]
    return accounts.repartition("smb_id", second)


CARD_NETWORK_ASSIGN_COLUMNS = (
    "virtual_card_id", "invoice_id", "smb_id", "industry", "card_network", "issue_month",
    "final_status", "was_first_time_success", "is_reissued_vc", "invoice_had_reissue",
    "hours_to_capture", "amount", "interchange_fee", "decline_reason", "chargeback_reason",
)


def assigned_cards(lifecycle: DataFrame, dim: DataFrame) -> DataFrame:
    """`card_network_assign` plus the capture time in microseconds (`capture_micros`)."""
    start = F.coalesce("issued_at", "reissued_at")
    cards = lifecycle.filter(start.isNotNull()).select(
        *[c for c in CARD_NETWORK_ASSIGN_COLUMNS if c not in ("industry", "card_network", "issue_month")],
        month_start(start).alias("issue_month"),
        micros_between(start, F.col("captured_at")).alias("capture_micros"),
    )
    accounts = account_side(dim.select("smb_id", "industry"))
    return cards.join(accounts, "smb_id").select(
        *[c if c != "card_network" else card_network("virtual_card_id").alias("card_network")
          for c in CARD_NETWORK_ASSIGN_COLUMNS],
        "capture_micros",
    )


def card_network_assign(lifecycle: DataFrame, dim: DataFrame) -> DataFrame:
    """Started cards of known accounts (one row per matching dimension row) with the
    account's industry, the month of the card's start and a network assigned from the
    card ID by hash parity."""
    return assigned_cards(lifecycle, dim).select(*CARD_NETWORK_ASSIGN_COLUMNS)


CARD_MART_KEYS = ("issue_month", "industry", "card_network")


def card_outcomes(lifecycle: DataFrame, dim: DataFrame) -> DataFrame:
    """Original cards and first-time successes per issue month, industry and network: the
    counts of the card mart alone, for reports that need no median."""
    return assigned_cards(lifecycle, dim).groupBy(*CARD_MART_KEYS).agg(
        F.count_if(~F.col("is_reissued_vc")).alias("original_vcs"),
        F.count_if(F.col("was_first_time_success")).alias("first_time_successes"),
    )


def mart_virtual_card_lifecycle(lifecycle: DataFrame, dim: DataFrame) -> DataFrame:
    """Card measures per issue month, industry and network: counts, first-time success and
    reissue rates over original cards, mean and exact interpolated median hours to capture
    (any status with a capture), and GMV, fees and mean amount of captured cards
    (charge-backs excluded; null when there are none)."""
    keys = list(CARD_MART_KEYS)
    # Written once, so that the measures and the median do not aggregate the events twice.
    # Only the median sorts, and only captured cards with their keys and times.
    shared_root(lifecycle.sparkSession)
    cards = assigned_cards(lifecycle, dim).select(
        *CARD_MART_KEYS, "is_reissued_vc", "was_first_time_success", "final_status",
        "invoice_had_reissue", "capture_micros", "amount", "interchange_fee",
    ).checkpoint()
    original = ~F.col("is_reissued_vc")
    is_captured = F.col("final_status") == "captured"
    measures = cards.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_vcs"),
        F.count_if(original).alias("original_vcs"),
        F.count_if(F.col("is_reissued_vc")).alias("reissued_vcs"),
        F.count_if(F.col("was_first_time_success")).alias("first_time_successes"),
        F.count_if(F.col("final_status") == "declined").alias("declined_count"),
        F.count_if(F.col("final_status") == "expired").alias("expired_count"),
        F.count_if(F.col("final_status") == "chargebacked").alias("chargebacked_count"),
        F.count_if(F.col("invoice_had_reissue") & original).alias("__reissued_originals"),
        F.sum(F.col("capture_micros").cast("decimal(28,0)")).alias("__micros_sum"),
        F.count("capture_micros").alias("__micros_n"),
        F.sum(F.when(is_captured, F.col("amount"))).alias("gmv_captured"),
        F.sum(F.when(is_captured, F.col("interchange_fee"))).alias("total_interchange_fees"),
        F.count(F.when(is_captured, F.col("amount"))).alias("__amount_n"),
    )
    middles = group_middle_values(cards, keys, "capture_micros", "__lo", "__hi")
    cond = [measures[k].eqNullSafe(middles[k]) for k in keys]
    joined = measures.join(middles, cond, "left").select(measures["*"], "__lo", "__hi")
    per_hour = F.lit(MICROS_PER_HOUR).cast("decimal(38,0)")
    return joined.select(
        *keys,
        "total_vcs",
        "original_vcs",
        "reissued_vcs",
        "first_time_successes",
        rounded_ratio(F.col("first_time_successes") * 100, "original_vcs", 2)
        .cast("decimal(7,2)").alias("first_time_success_rate_pct"),
        "declined_count",
        "expired_count",
        "chargebacked_count",
        rounded_ratio(F.col("__reissued_originals") * 100, "original_vcs", 2)
        .cast("decimal(7,2)").alias("reissue_rate_pct"),
        rounded_ratio("__micros_sum", F.col("__micros_n") * per_hour, 2)
        .cast("decimal(12,2)").alias("avg_hours_to_capture"),
        rounded_ratio(F.col("__lo").cast("decimal(38,0)") + F.col("__hi").cast("decimal(38,0)"),
                      per_hour * 2, 2)
        .cast("decimal(12,2)").alias("median_hours_to_capture"),
        F.col("gmv_captured").cast("decimal(22,2)").alias("gmv_captured"),
        F.col("total_interchange_fees").cast("decimal(22,4)").alias("total_interchange_fees"),
        rounded_ratio("gmv_captured", "__amount_n", 2, num_scale=2)
        .cast("decimal(14,2)").alias("avg_captured_amount"),
    )


# ---------------------------------------------------------------- channel unit economics

def channel_cohort_funnel(dim: DataFrame) -> DataFrame:
    """Acquired, activated and churned accounts and acquisition cost per channel and
    enrollment cohort; accounts without a channel are left out."""
    return (
        dim.filter(F.col("acquisition_channel").isNotNull())
        .groupBy(
            F.col("acquisition_channel").alias("channel"),
            F.col("enrollment_cohort_month").alias("cohort_month"),
        )
        .agg(
            F.count(F.lit(1)).alias("smbs_acquired"),
            F.count("activated_at").alias("activated_smbs"),
            F.count("churned_at").alias("churned_smbs"),
            F.sum("cac_usd").cast("decimal(20,2)").alias("total_cac"),
            F.count("cac_usd").alias("__cac_n"),
        )
        .select(
            "channel", "cohort_month", "smbs_acquired", "activated_smbs", "churned_smbs",
            "total_cac",
            rounded_ratio("total_cac", "__cac_n", 6, num_scale=2)
            .cast("decimal(16,6)").alias("avg_cac_per_smb"),
        )
    )


def account_revenue(fct_invoices: DataFrame) -> DataFrame:
    """Captured GMV (charged-back invoices included) and interchange revenue per account;
    null accounts form one group.  Partial aggregation keeps a very large account cheap."""
    return fct_invoices.groupBy("smb_id").agg(
        F.sum(F.when(F.col("was_captured"), F.col("invoice_amount"))).cast("decimal(22,2)").alias("gmv"),
        F.sum("total_interchange_fee").cast("decimal(22,4)").alias("revenue"),
    )


def mart_channel_unit_economics(
    dim: DataFrame,
    fct_invoices: DataFrame,
    as_of: dt.date | str = AS_OF,
    horizon_months: int = 24,
    cap: int = 2,
) -> DataFrame:
    """Per channel and cohort: the funnel, GMV and revenue (charge-backs included, 0 when
    none), revenue per activated account r, lifetime value least(r x horizon / months,
    r x cap) with months = days since the cohort / 30 (the first term skipped at 0 months),
    and LTV over the mean CAC.  Outputs are rounded only at the end, half away from zero."""
    base = dim.filter(F.col("acquisition_channel").isNotNull())
    revenue = account_revenue(fct_invoices).filter(F.col("smb_id").isNotNull())
    grouped = (
        base.join(revenue, "smb_id", "left")
        .groupBy(
            F.col("acquisition_channel").alias("channel"),
            F.col("enrollment_cohort_month").alias("cohort_month"),
        )
        .agg(
            F.count(F.lit(1)).alias("smbs_acquired"),
            F.count("activated_at").alias("activated_smbs"),
            F.count("churned_at").alias("churned_smbs"),
            F.sum("cac_usd").cast("decimal(20,2)").alias("total_cac"),
            F.count("cac_usd").alias("cac_n"),
            F.sum(F.coalesce(F.col("gmv"), F.lit(Decimal("0.00")))).cast("decimal(22,2)").alias("total_gmv"),
            F.sum(F.coalesce(F.col("revenue"), F.lit(Decimal("0.0000")))).cast("decimal(24,4)").alias("revenue4"),
        )
        .withColumn("days", F.datediff(_date(as_of), F.col("cohort_month")))
    )
    r4, a, d = F.col("revenue4"), F.col("activated_smbs"), F.col("days")
    n, cac = F.col("cac_n"), F.col("total_cac")
    h30 = horizon_months * 30
    # least(h30*R/(A*D), cap*R/A): with A > 0, the first is smaller exactly when
    # R*(h30 - cap*D) < 0 for D > 0, or R*(h30 - cap*D) > 0 for D < 0.
    sign_term = r4 * (F.lit(h30) - F.lit(cap) * d)
    use_first = ((d > 0) & (sign_term < 0)) | ((d < 0) & (sign_term > 0))
    ltv = F.when(use_first, rounded_ratio(r4 * h30, a * d, 2, num_scale=4)).otherwise(
        rounded_ratio(r4 * cap, a, 2, num_scale=4)
    )
    ratio = F.when(
        use_first, rounded_ratio(r4 * h30 * n, (a * d).cast("decimal(38,0)") * cac, 2, num_scale=4, den_scale=2)
    ).otherwise(rounded_ratio(r4 * cap * n, a.cast("decimal(38,0)") * cac, 2, num_scale=4, den_scale=2))
    return grouped.select(
        "channel",
        "cohort_month",
        "smbs_acquired",
        "activated_smbs",
        "churned_smbs",
        rounded_ratio(a * 100, "smbs_acquired", 2).cast("decimal(7,2)").alias("activation_rate_pct"),
        "total_cac",
        rounded_ratio(cac, n, 2, num_scale=2).cast("decimal(14,2)").alias("avg_cac_per_smb"),
        "total_gmv",
        F.round(r4, 2).cast("decimal(22,2)").alias("total_revenue"),
        rounded_ratio(r4, a, 2, num_scale=4).cast("decimal(22,2)").alias("revenue_per_activated_smb"),
        ltv.cast("decimal(22,2)").alias("ltv_estimate"),
        ratio.cast("decimal(22,2)").alias("ltv_cac_ratio"),
        rounded_ratio(d, F.lit(30), 1).cast("decimal(6,1)").alias("months_observed"),
    )


# ---------------------------------------------------------------- reconciliation exceptions

SLA_HOURS = 96
TOLERANCE = Decimal("0.02")


def captured_invoices_with_accounts(fct_invoices: DataFrame, dim: DataFrame) -> DataFrame:
    """Captured invoices of known accounts (one row per matching dimension row) with the
    account's name, industry and tier, and reconciliation timing in microseconds."""
    accounts = account_side(dim.select("smb_id", "business_name", "industry", "size_tier"))
    captured = fct_invoices.filter(F.col("was_captured")).select(
        "invoice_id", "smb_id", "invoice_amount",
        F.col("first_captured_at").alias("captured_at"),
        "reconciled_at", "reconciliation_status", "amount_received", "source_system",
    )
    return captured.join(accounts, "smb_id")


def exception_type(sla_hours, tolerance: Decimal = TOLERANCE):
    """First match: no_rec_record, unmatched, partial_large_delta, partial_small_delta,
    slow_reconciliation, else ok.  `sla_hours` may be a number or a column."""
    sla = sla_hours if not isinstance(sla_hours, (int, float, Decimal)) else F.lit(sla_hours)
    status = F.col("reconciliation_status")
    delta = F.col("amount_received") - F.col("invoice_amount")
    rec_micros = micros_between("captured_at", "reconciled_at")
    large = F.abs(delta) > F.col("invoice_amount") * F.lit(tolerance)
    return (
        F.when(status.isNull(), F.lit("no_rec_record"))
        .when(status == "unmatched", F.lit("unmatched"))
        .when((status == "partial") & large, F.lit("partial_large_delta"))
        .when(status == "partial", F.lit("partial_small_delta"))
        .when(rec_micros > sla.cast("decimal(20,6)") * F.lit(MICROS_PER_HOUR), F.lit("slow_reconciliation"))
        .otherwise(F.lit("ok"))
    )


def mart_reconciliation_exceptions(
    fct_invoices: DataFrame,
    dim: DataFrame,
    as_of: dt.date | str = AS_OF,
    sla_hours: int = SLA_HOURS,
    tolerance: Decimal = TOLERANCE,
) -> DataFrame:
    """Captured invoices of known accounts that did not reconcile cleanly, with the delta,
    hours to reconcile and hours since capture (to reconciliation, else to midnight on
    `as_of`; it can be negative), largest age first."""
    rows = captured_invoices_with_accounts(fct_invoices, dim)
    per_hour = F.lit(float(MICROS_PER_HOUR))
    end = F.coalesce(F.col("reconciled_at"), _date(as_of).cast("timestamp_ntz"))
    out = rows.select(
        "invoice_id", "smb_id", "business_name", "industry", "size_tier", "invoice_amount",
        "captured_at", "reconciled_at", "reconciliation_status", "amount_received",
        "source_system",
        (F.col("amount_received") - F.col("invoice_amount")).cast("decimal(13,2)").alias("reconciliation_delta"),
        (micros_between("captured_at", "reconciled_at").cast("double") / per_hour).alias("hours_to_reconcile"),
        (micros_between(F.col("captured_at"), end).cast("double") / per_hour).alias("hours_since_capture"),
        exception_type(sla_hours, tolerance).alias("exception_type"),
    )
    return out.filter(F.col("exception_type") != "ok").orderBy(
        F.col("hours_since_capture").desc_nulls_first(), F.col("invoice_id")
    )
