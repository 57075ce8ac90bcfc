"""Reports drawn from the marts and facts: chart data and headline figures.

Each report aggregates a mart or a fact that is already small relative to the events, and
re-derives rates from summed counts rather than averaging the marts' rounded rates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from paymart.functions.exprs import card_network, month_start, rounded_ratio
from paymart.operators.calendar import in_calendar
from paymart.operators.marts import (
    AS_OF,
    MAX_OFFSET,
    captured_invoices_with_accounts,
    cohort_month_spine,
    cohort_sizes,
    exception_type,
)

EXCEPTION_TYPES = ("unmatched", "partial_large_delta", "partial_small_delta")
SIZE_TIERS = ("small", "mid", "large")


def retention_matrix(retention: DataFrame, max_offset: int = 12) -> DataFrame:
    """Cohort by offset grid (offset_0 .. offset_N) of retention percentages; a missing
    mart row leaves its cell null.  The pivot values are fixed, so the schema is too."""
    offsets = list(range(max_offset + 1))
    grid = (
        retention.filter(F.col("months_since_enrollment") <= max_offset)
        .groupBy("cohort_month")
        .pivot("months_since_enrollment", offsets)
        .agg(F.max("retention_pct"))
    )
    return grid.select(
        "cohort_month",
        *[F.col(str(i)).cast("decimal(7,2)").alias(f"offset_{i}") for i in offsets],
    )


def success_trend(card_mart: DataFrame, through: dt.date | str = "2026-03-01") -> DataFrame:
    """First-time success per issue month and network from summed counts, unrounded."""
    return (
        card_mart.filter(F.col("issue_month") <= F.lit(str(through)).cast("date"))
        .groupBy("issue_month", "card_network")
        .agg(
            F.sum("original_vcs").cast("long").alias("original_vcs"),
            F.sum("first_time_successes").cast("long").alias("successes"),
        )
        .withColumn(
            "success_rate_pct",
            F.try_divide(F.col("successes").cast("double") * 100.0, F.col("original_vcs").cast("double")),
        )
    )


def monthly_card_volume(trend: DataFrame) -> DataFrame:
    """Original cards per issue month, all networks."""
    return trend.groupBy("issue_month").agg(F.sum("original_vcs").cast("long").alias("original_vcs"))


def channel_efficiency(economics: DataFrame) -> DataFrame:
    """Per channel: blended CAC, activation rate, CAC spent on accounts that never
    activated (estimated from blended CAC) and that waste over the worst channel's."""
    per_channel = economics.groupBy("channel").agg(
        F.sum("smbs_acquired").cast("long").alias("acquired"),
        F.sum("activated_smbs").cast("long").alias("activated"),
        F.sum("total_cac").cast("decimal(22,2)").alias("total_cac"),
        F.sum("total_revenue").cast("decimal(22,2)").alias("total_revenue"),
    )
    blended = F.try_divide(F.col("total_cac").cast("double"), F.col("acquired").cast("double"))
    derived = per_channel.select(
        "*",
        blended.alias("blended_cac"),
        F.try_divide(F.col("activated").cast("double") * 100.0, F.col("acquired").cast("double"))
        .alias("activation_rate_pct"),
        ((F.col("acquired") - F.col("activated")).cast("double") * blended).alias("wasted_cac"),
    )
    # One row: the worst channel's waste.
    worst = derived.agg(F.max("wasted_cac").alias("__worst"))
    return derived.crossJoin(F.broadcast(worst)).select(
        "channel", "acquired", "activated", "total_cac", "total_revenue", "blended_cac",
        "activation_rate_pct", "wasted_cac",
        F.when(F.col("__worst") != 0, F.try_divide(F.col("wasted_cac"), F.col("__worst")))
        .alias("waste_share"),
    )


def exception_matrix(exceptions: DataFrame, types: Sequence[str] = EXCEPTION_TYPES,
                     tiers: Sequence[str] = SIZE_TIERS) -> DataFrame:
    """Exceptions of the listed types counted per size tier (exact, case-sensitive
    match; other tiers are not counted), zero-filled, with a row total."""
    counts = exceptions.filter(F.col("exception_type").isin(*types)).groupBy("exception_type").agg(
        *[F.count_if(F.col("size_tier") == F.lit(t)).alias(t) for t in tiers]
    )
    total = sum((F.col(t) for t in tiers[1:]), F.col(tiers[0]))
    return counts.select("exception_type", *tiers, total.alias("total"))


def kpi_summary(smbs: DataFrame, lifecycle: DataFrame, fct_invoices: DataFrame,
                exceptions: DataFrame) -> DataFrame:
    """Headline figures in one row: activation rate, first-time card success, median days
    to cash, exception count and exception share of captured invoices.

    The median uses Spark's exact percentile; days to cash is a whole number of days, so
    the values it holds per task are bounded by the date range, not the row count."""
    started = F.coalesce("issued_at", "reissued_at").isNotNull()
    accounts = smbs.agg(
        rounded_ratio(F.count("activated_at") * 100, F.count(F.lit(1)), 1).alias("activation_rate_pct")
    )
    cards = lifecycle.agg(
        rounded_ratio(
            F.count_if(F.col("was_first_time_success") & started) * 100,
            F.count_if(started & ~F.col("is_reissued_vc")), 1,
        ).alias("first_time_success_pct")
    )
    invoices = fct_invoices.agg(
        F.percentile(F.col("days_to_cash"), F.lit(0.5)).alias("__median"),
        F.count_if(F.col("was_captured")).alias("__captured"),
    )
    counted = exceptions.agg(F.count(F.lit(1)).alias("exceptions"))
    # Each side is a single row.
    row = accounts.crossJoin(cards).crossJoin(invoices).crossJoin(counted)
    return row.select(
        F.col("activation_rate_pct").cast("decimal(5,1)").alias("activation_rate_pct"),
        F.col("first_time_success_pct").cast("decimal(5,1)").alias("first_time_success_pct"),
        F.round(F.col("__median").cast("decimal(20,2)"), 1).cast("decimal(8,1)").alias("median_days_to_cash"),
        "exceptions",
        rounded_ratio(F.col("exceptions") * 100, "__captured", 1)
        .cast("decimal(5,1)").alias("exception_share_pct"),
    )


def ltv_cac_by_channel(economics: DataFrame) -> DataFrame:
    """Unweighted mean LTV/CAC per channel over cohorts with a ratio, best first."""
    return (
        economics.groupBy("channel")
        .agg(F.sum("ltv_cac_ratio").alias("__sum"), F.count("ltv_cac_ratio").alias("__n"))
        .select(
            "channel",
            rounded_ratio("__sum", "__n", 2, num_scale=2).cast("decimal(22,2)").alias("avg_ltv_cac"),
        )
        .orderBy(F.col("avg_ltv_cac").desc_nulls_last(), F.col("channel"))
    )


def exception_risk_by_tier(exceptions: DataFrame) -> DataFrame:
    """Exposure per exception type and size tier: count, invoice dollars, absolute delta
    and the tier's share of the type's dollars."""
    per_tier = exceptions.groupBy("exception_type", "size_tier").agg(
        F.count(F.lit(1)).alias("exceptions"),
        F.sum("invoice_amount").cast("decimal(22,2)").alias("invoice_dollars"),
        F.sum(F.abs("reconciliation_delta")).cast("decimal(22,2)").alias("abs_delta"),
    )
    # The window runs over the aggregated rows: a few tiers per type.
    type_total = F.sum("invoice_dollars").over(Window.partitionBy("exception_type"))
    return per_tier.withColumn(
        "tier_share_pct",
        F.when(type_total != 0,
               F.try_divide(F.col("invoice_dollars").cast("double") * 100.0, type_total.cast("double"))),
    )


def retention_at_offset(retention: DataFrame, offset: int = 3) -> DataFrame:
    """Month-N retention of every cohort that has that row, by cohort."""
    return (
        retention.filter(F.col("months_since_enrollment") == offset)
        .select("cohort_month", "activity_month", "smbs_enrolled", "smbs_active", "retention_pct")
        .orderBy("cohort_month")
    )


def retention_point_in_time(dim: DataFrame, fct_invoices: DataFrame,
                            as_of: dt.date | str = AS_OF, max_offset: int = MAX_OFFSET) -> DataFrame:
    """Cohort retention where an account counts in a month only if it sent a captured
    invoice in that month; offset 0 is not forced and zero rows are kept."""
    spine = cohort_month_spine(cohort_sizes(dim), max_offset).filter(
        F.col("target_month") <= F.lit(str(as_of)).cast("date")
    )
    account_months = (
        fct_invoices.filter(F.col("was_captured") & F.col("smb_id").isNotNull())
        .select("smb_id", month_start("invoice_sent_at").alias("target_month"))
        .distinct()
    )
    accounts = (
        dim.filter(F.col("activated_at").isNotNull())
        .select("smb_id", F.col("enrollment_cohort_month").alias("cohort_month"))
        .distinct()
    )
    active = (
        accounts.join(account_months, "smb_id")
        .groupBy("cohort_month", "target_month")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    joined = spine.join(active, ["cohort_month", "target_month"], "left")
    smbs_active = F.coalesce(F.col("active"), F.lit(0)).cast("long")
    return joined.select(
        "cohort_month",
        F.col("month_offset").cast("int").alias("months_since_enrollment"),
        F.col("target_month").alias("activity_month"),
        "smbs_enrolled",
        smbs_active.alias("smbs_active"),
        rounded_ratio(smbs_active * 100, "smbs_enrolled", 2).cast("decimal(7,2)").alias("retention_pct"),
    )


def reissue_rate_by_industry(cards: DataFrame) -> DataFrame:
    """First-time success and reissue rates per industry from card counts."""
    original = ~F.col("is_reissued_vc")
    return (
        cards.groupBy("industry")
        .agg(
            F.count_if(original).alias("original_vcs"),
            F.count_if(F.col("was_first_time_success")).alias("first_time_successes"),
            F.count_if(F.col("invoice_had_reissue") & original).alias("reissued_originals"),
        )
        .select(
            "*",
            rounded_ratio(F.col("first_time_successes") * 100, "original_vcs", 2)
            .cast("decimal(7,2)").alias("first_time_success_rate_pct"),
            rounded_ratio(F.col("reissued_originals") * 100, "original_vcs", 2)
            .cast("decimal(7,2)").alias("reissue_rate_pct"),
        )
    )


def sla_sensitivity(spark: SparkSession, fct_invoices: DataFrame, dim: DataFrame,
                    hours: Sequence[int] = (48, 96)) -> DataFrame:
    """Exceptions (and slow ones) the reconciliation mart would list under each
    candidate slow-reconciliation threshold, other parameters at their defaults.  One scan
    of the captured invoices evaluates every threshold."""
    thresholds = spark.createDataFrame([(int(h),) for h in hours], T.StructType([
        T.StructField("sla_hours", T.IntegerType(), False)]))
    rows = captured_invoices_with_accounts(fct_invoices, dim)
    # The threshold list is a parameter of a few values.
    typed = rows.crossJoin(F.broadcast(thresholds)).select(
        "sla_hours", exception_type(F.col("sla_hours")).alias("t")
    )
    counts = typed.groupBy("sla_hours").agg(
        F.count_if(F.col("t") != "ok").alias("exceptions"),
        F.count_if(F.col("t") == "slow_reconciliation").alias("slow_exceptions"),
    )
    return thresholds.join(counts, "sla_hours", "left").select(
        "sla_hours",
        F.coalesce(F.col("exceptions"), F.lit(0)).cast("long").alias("exceptions"),
        F.coalesce(F.col("slow_exceptions"), F.lit(0)).cast("long").alias("slow_exceptions"),
    )


def defect_impact(events: DataFrame) -> DataFrame:
    """Size of the two event defects on raw events (exact types, repeated rows counted):
    oversized-fee share of captures, orphan share of cards, and captured fees before and
    after the fee repair."""
    from paymart.operators.quality import card_start_flags, oversized_fee

    is_capture = F.col("event_type") == F.lit("captured")
    bad = F.coalesce(oversized_fee(), F.lit(False))
    fee = F.col("interchange_fee")
    repaired = F.when(bad, rounded_ratio(fee, F.lit(100), 4, num_scale=4).cast("decimal(12,4)")).otherwise(fee)
    rows = events.agg(
        F.count_if(is_capture).alias("captures"),
        F.count_if(bad).alias("bad_fee_rows"),
        F.sum(F.when(is_capture, fee)).cast("decimal(22,4)").alias("fees_before"),
        F.sum(F.when(is_capture, repaired)).cast("decimal(22,4)").alias("fees_after"),
    )
    per_card = card_start_flags(events)
    cards = per_card.agg(
        F.count(F.lit(1)).alias("cards"),
        F.count_if((F.col("typed_rows") > 0) & ~F.col("has_start")).alias("orphan_cards"),
    )
    # Both sides are single rows.
    return rows.crossJoin(cards).select(
        "captures",
        "bad_fee_rows",
        F.try_divide(F.col("bad_fee_rows").cast("double") * 100.0, F.col("captures").cast("double"))
        .alias("bad_fee_rate_pct"),
        "cards",
        "orphan_cards",
        F.try_divide(F.col("orphan_cards").cast("double") * 100.0, F.col("cards").cast("double"))
        .alias("orphan_rate_pct"),
        "fees_before",
        "fees_after",
        F.try_divide(F.col("fees_before").cast("double"), F.col("fees_after").cast("double"))
        .alias("fee_inflation"),
    )


def daily_capture_volume(lifecycle: DataFrame) -> DataFrame:
    """Captured cards, charge-backs among them, GMV and fees per capture day and network,
    with the calendar's month label and weekend flag; days outside the calendar are left
    out."""
    day = in_calendar(F.to_date("captured_at"))
    cards = lifecycle.filter(F.col("captured_at").isNotNull()).select(
        day.alias("capture_date"),
        card_network("virtual_card_id").alias("card_network"),
        "final_status", "amount", "interchange_fee",
    ).filter(F.col("capture_date").isNotNull())
    per_day = cards.groupBy("capture_date", "card_network").agg(
        F.count(F.lit(1)).alias("captured_cards"),
        F.count_if(F.col("final_status") == "chargebacked").alias("chargebacked_cards"),
        F.sum("amount").cast("decimal(22,2)").alias("gmv"),
        F.sum("interchange_fee").cast("decimal(22,4)").alias("fees"),
    )
    dow = F.dayofweek("capture_date") - 1
    return per_day.select(
        "capture_date", "card_network",
        F.date_format("capture_date", "yyyy-MM").alias("year_month"),
        dow.isin(0, 6).alias("is_weekend"),
        "captured_cards", "chargebacked_cards", "gmv", "fees",
    )


def account_scorecard(smbs: DataFrame, fct_invoices: DataFrame, lifecycle: DataFrame,
                      exceptions: DataFrame) -> DataFrame:
    """Per account: invoices and captured invoices, GMV and revenue, cards and first-time
    successes, and invoices with a reconciliation exception.  Each source is reduced to
    one row per account before the joins."""
    from paymart.operators.marts import account_revenue

    accounts = smbs.groupBy("smb_id").agg(F.min("smb_status").alias("smb_status"))
    invoices = fct_invoices.groupBy("smb_id").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count_if(F.col("was_captured")).alias("captured_invoices"),
    )
    revenue = account_revenue(fct_invoices)
    cards = lifecycle.groupBy("smb_id").agg(
        F.count(F.lit(1)).alias("cards"),
        F.count_if(F.col("was_first_time_success")).alias("first_time_successes"),
    )
    flagged = exceptions.groupBy("smb_id").agg(F.count_distinct("invoice_id").alias("exception_invoices"))
    joined = (
        accounts.join(invoices, "smb_id", "left")
        .join(revenue, "smb_id", "left")
        .join(cards, "smb_id", "left")
        .join(flagged, "smb_id", "left")
    )
    zero = F.lit(0).cast("long")
    return joined.select(
        "smb_id",
        "smb_status",
        F.coalesce("invoices", zero).alias("invoices"),
        F.coalesce("captured_invoices", zero).alias("captured_invoices"),
        F.coalesce("gmv", F.lit(0).cast("decimal(22,2)")).cast("decimal(22,2)").alias("gmv"),
        F.coalesce("revenue", F.lit(0).cast("decimal(22,4)")).cast("decimal(22,4)").alias("revenue"),
        F.coalesce("cards", zero).alias("cards"),
        F.coalesce("first_time_successes", zero).alias("first_time_successes"),
        F.coalesce("exception_invoices", zero).alias("exception_invoices"),
    )
