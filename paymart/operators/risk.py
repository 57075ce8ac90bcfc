"""Reports on payment risk: dependence on single payers, why cards fail, money still owed, late chargebacks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paymart.functions.exprs import month_start, ratio
from paymart.operators.marts import AS_OF, account_side


def payer_concentration(fct_invoices: DataFrame) -> DataFrame:
    """Share of all invoices and captured dollars per payer, and the cumulative shares of
    all payers with at least as many invoices.  Payers with equally many share a rank.
    Invoices without a payer count in the totals but get no row.

    Ranks and running sums are taken over the distinct invoice counts, not over the payers:
    n invoices have fewer than sqrt(2n) + 1 distinct counts, so one task can order them."""
    zero = F.lit(0).cast("decimal(22,2)")
    payers = fct_invoices.groupBy("payer_id").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.coalesce(F.sum(F.when(F.col("was_captured"), F.col("invoice_amount"))), zero)
        .cast("decimal(22,2)").alias("captured_amount"),
        # As an aggregate, the test stays above the grouping, which both uses then share.
        F.bool_and(F.col("payer_id").isNotNull()).alias("named"),
    )
    counts = payers.groupBy("invoices").agg(
        F.count_if("named").alias("payers"),
        F.sum(F.when(F.col("named"), F.col("captured_amount")).otherwise(zero)).alias("captured"),
        F.sum("invoices").alias("all_invoices"),
        F.sum("captured_amount").alias("all_captured"),
    )
    busiest = Window.orderBy(F.desc("invoices"))
    so_far = busiest.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    busier = busiest.rowsBetween(Window.unboundedPreceding, -1)
    everything = busiest.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    steps = counts.select(
        "invoices",
        (F.coalesce(F.sum("payers").over(busier), F.lit(0)) + 1).alias("payer_rank"),
        F.sum(F.col("invoices") * F.col("payers")).over(so_far).alias("running_invoices"),
        F.sum("captured").over(so_far).alias("running_captured"),
        F.sum("all_invoices").over(everything).alias("total_invoices"),
        F.sum("all_captured").over(everything).alias("total_captured"),
    )
    return payers.filter("named").join(F.broadcast(steps), "invoices").select(
        "payer_id",
        "invoices",
        "captured_amount",
        (ratio("invoices", "total_invoices") * 100).alias("invoice_share_pct"),
        (ratio("captured_amount", "total_captured") * 100).alias("captured_share_pct"),
        "payer_rank",
        (ratio("running_invoices", "total_invoices") * 100).alias("cumulative_invoice_share_pct"),
        (ratio("running_captured", "total_captured") * 100).alias("cumulative_captured_share_pct"),
    )


def decline_reason_breakdown(lifecycle: DataFrame, smbs: DataFrame) -> DataFrame:
    """Declined and charged-back cards per issue month, industry and reason, with their rate
    over all started cards of that month and industry.  Cards that never started or whose
    account is unknown are left out; null industries and reasons are groups of their own."""
    start = F.coalesce("issued_at", "reissued_at")
    status = F.col("final_status")
    cards = lifecycle.filter(start.isNotNull()).select(
        "smb_id",
        month_start(start).alias("issue_month"),
        F.when(status.isin("declined", "chargebacked"), status).alias("outcome"),
        F.when(status == "declined", F.col("decline_reason"))
        .when(status == "chargebacked", F.col("chargeback_reason")).alias("reason"),
    )
    counted = cards.join(account_side(smbs.select("smb_id", "industry")), "smb_id").groupBy(
        "issue_month", "industry", "outcome", "reason"
    ).agg(F.count(F.lit(1)).alias("cards"))
    started = F.sum("cards").over(Window.partitionBy("issue_month", "industry"))
    return counted.withColumn("started_cards", started).filter(F.col("outcome").isNotNull()).withColumn(
        "rate_pct", ratio("cards", "started_cards") * 100
    )


def receivables_aging(fct_invoices: DataFrame, as_of: dt.date | str = AS_OF) -> DataFrame:
    """What each account was owed at the start of `as_of`, split by days overdue.

    An invoice is open from when it is sent until its first capture; a later chargeback does not
    reopen it.  Unknown accounts are kept, and invoices without one form a group.
    """
    day = F.lit(str(as_of)).cast("date")
    start = F.lit(str(as_of)).cast("timestamp_ntz")
    captured = F.coalesce(F.col("first_captured_at") < start, F.lit(False))
    overdue = F.datediff(day, "due_date")
    parts = {
        "open_amount": F.lit(True),
        "not_due": overdue <= 0,
        "overdue_1_30": overdue.between(1, 30),
        "overdue_31_60": overdue.between(31, 60),
        "overdue_61_90": overdue.between(61, 90),
        "overdue_over_90": overdue > 90,
        "no_due_date": F.col("due_date").isNull(),
    }
    owed = lambda part: F.coalesce(F.sum(F.when(part, F.col("invoice_amount"))), F.lit(0)).cast("decimal(22,2)")
    return fct_invoices.filter((F.col("invoice_sent_at") < start) & ~captured).groupBy("smb_id").agg(
        F.count(F.lit(1)).alias("open_invoices"), *[owed(part).alias(name) for name, part in parts.items()])


def chargeback_development(lifecycle: DataFrame, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Per capture month and months since: the cards charged back by then, their amount and share.

    Older months show how much is still to come for recent ones.  A chargeback dated before its
    capture counts from the capture month on.
    """
    day = F.lit(str(as_of)).cast("date")
    captured = month_start("captured_at")
    age = F.greatest(F.months_between(month_start("chargeback_at"), captured).cast("int"), F.lit(0))
    ages = lifecycle.filter(F.col("captured_at").isNotNull()).groupBy(
        captured.alias("capture_month"), F.when(F.col("chargeback_at").isNotNull(), age).alias("age")
    ).agg(F.count(F.lit(1)).alias("cards"), F.sum("amount").alias("amount"))
    last = F.floor(F.months_between(F.trunc(day, "month"), "capture_month")).cast("int")
    months = ages.groupBy("capture_month").agg(F.sum("cards").alias("captured_cards")).filter(F.col("capture_month") <= day).select(
        "capture_month", "captured_cards", F.explode(F.sequence(F.lit(0), last)).alias("months_since_capture"))
    so_far = Window.partitionBy("capture_month").orderBy("months_since_capture")
    total = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0))
    counted = months.join(ages.withColumnRenamed("age", "months_since_capture"), ["capture_month", "months_since_capture"], "left")
    return counted.select(
        "capture_month", "months_since_capture", "captured_cards", total("cards").alias("charged_back_cards"),
        total("amount").cast("decimal(22,2)").alias("charged_back_amount")
    ).withColumn("chargeback_rate_pct", ratio("charged_back_cards", "captured_cards") * 100)


def overcharged_invoices(invoices: DataFrame, events: DataFrame) -> DataFrame:
    """Invoices whose captures add up to more than their amount, and what is still to be refunded.

    `events` are staged ones, so a repeated delivery is no second charge.  Chargebacks count as refunds;
    invoices that these settle in full stay in the list with nothing due.  An invoice without captures has
    0 captured, which is above a negative amount.
    """
    captured, returned = F.col("event_type") == "captured", F.col("event_type") == "chargeback"
    dollars = lambda part: F.coalesce(F.sum(F.when(part, F.col("amount"))), F.lit(0)).cast("decimal(22,2)")
    # By card first: the cards of an invoice are then counted without a second copy of the events.
    cards = events.filter(F.col("invoice_id").isNotNull() & (captured | returned)).groupBy("invoice_id", "virtual_card_id").agg(
        F.count_if(captured).alias("captures"), dollars(captured).alias("captured"), dollars(returned).alias("returned"))
    charged = cards.groupBy("invoice_id").agg(
        F.sum("captures").alias("captures"), F.count_if((F.col("captures") > 0) & F.col("virtual_card_id").isNotNull()).alias("cards"),
        F.sum("captured").cast("decimal(22,2)").alias("captured_amount"), F.sum("returned").cast("decimal(22,2)").alias("charged_back_amount"))
    due = F.col("captured_amount") - F.col("charged_back_amount") - F.col("invoice_amount")
    return invoices.select("invoice_id", "smb_id", "payer_id", "invoice_amount").join(charged, "invoice_id", "left").fillna(
        0, ["captures", "cards", "captured_amount", "charged_back_amount"]).filter(
        F.col("captured_amount") > F.col("invoice_amount")).withColumn("refund_due", F.greatest(due, F.lit(0)).cast("decimal(22,2)"))
