"""What acquired accounts bring: when they pay back, how long they stay, and why retention moves."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paymart.functions.exprs import MICROS_PER_HOUR, days_between, micros_between, month_start, ratio, rounded_ratio
from paymart.functions.ranking import group_middle_values
from paymart.operators.marts import AS_OF, account_activity_span, account_revenue, account_side

DAYS_PER_MONTH = 30


def running_revenue(fct_invoices: DataFrame) -> DataFrame:
    """For each account and capture time with a fee: all fees up to and including that time.

    Fees are added up by hour first.  Only hours are summed over a whole account, and single times only
    within their hour, so the invoices of a very large account spread over many tasks.
    """
    fees = fct_invoices.filter(
        F.col("smb_id").isNotNull() & F.col("first_captured_at").isNotNull() & F.col("total_interchange_fee").isNotNull()
    ).groupBy("smb_id", "first_captured_at").agg(F.sum("total_interchange_fee").alias("fee"))
    fees = fees.withColumn("hour", F.date_trunc("hour", "first_captured_at"))
    up_to = lambda time, *part: F.sum("fee").over(
        Window.partitionBy("smb_id", *part).orderBy(time).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    hours = fees.groupBy("smb_id", "hour").agg(F.sum("fee").alias("fee"))
    before = hours.select("smb_id", "hour", (up_to("hour") - F.col("fee")).alias("before"))
    return fees.withColumn("within", up_to("first_captured_at", "hour")).join(before, ["smb_id", "hour"]).select(
        "smb_id", "first_captured_at", (F.col("before") + F.col("within")).alias("revenue"))


def acquisition_payback(dim: DataFrame, fct_invoices: DataFrame) -> DataFrame:
    """Per channel and enrollment cohort: how many accounts have earned back what they cost to
    acquire, and the median days that took.

    An account pays back at the first capture with which its interchange revenue reaches its
    cost; later refunds of fees don't undo that.  One that cost nothing pays back when acquired.
    """
    accounts = dim.filter(F.col("acquisition_channel").isNotNull() & F.col("cac_usd").isNotNull()).select(
        "smb_id", "cac_usd", F.col("acquisition_channel").alias("channel"),
        F.col("enrollment_cohort_month").alias("cohort_month"), "acquired_at")
    costs = account_side(accounts.filter(F.col("cac_usd") > 0).select("smb_id", "cac_usd").distinct())
    reached = running_revenue(fct_invoices).join(costs, "smb_id").filter(F.col("revenue") >= F.col("cac_usd"))
    paid = reached.groupBy("smb_id", "cac_usd").agg(F.min("first_captured_at").alias("reached_at"))
    paid_at = F.when(F.col("cac_usd") <= 0, F.col("acquired_at")).otherwise(F.col("reached_at"))
    return (
        accounts.join(paid, ["smb_id", "cac_usd"], "left")
        .withColumn("days", days_between("acquired_at", paid_at))
        .groupBy("channel", "cohort_month")
        .agg(F.count(F.lit(1)).alias("accounts"), F.count(paid_at).alias("paid_back_accounts"),
             # Exact: its memory grows with the distinct day counts, not with the accounts.
             F.percentile("days", F.lit(0.5)).cast("decimal(10,1)").alias("median_days_to_payback"))
        .select("channel", "cohort_month", "accounts", "paid_back_accounts",
                rounded_ratio(F.col("paid_back_accounts") * 100, "accounts", 2).cast("decimal(5,2)").alias("paid_back_pct"),
                "median_days_to_payback")
    )


def channel_survival_ltv(dim: DataFrame, fct_invoices: DataFrame, as_of: dt.date | str = AS_OF, horizon: int = 24) -> DataFrame:
    """Per channel and month since activation: the accounts still at risk of leaving, those that
    left, the share that survives (Kaplan-Meier) and the revenue expected up to then.

    `dim` is the account dimension after the churn backfill.  Accounts that have not left by `as_of` count
    as at risk until then.  The expected revenue is the channel's mean per account and month,
    weighted with the share alive at the start of each month.
    """
    today = F.lit(str(as_of)).cast("date")
    activated, churned = F.to_date("activated_at"), F.to_date("churned_at")
    left = F.coalesce(churned <= today, F.lit(False))
    days = F.greatest(F.datediff(F.when(left, churned).otherwise(today), activated), F.lit(0))
    accounts = dim.filter(F.col("acquisition_channel").isNotNull() & (activated <= today)).select(
        "smb_id", F.col("acquisition_channel").alias("channel"), left.alias("left"), F.floor(days / DAYS_PER_MONTH).cast("int").alias("full_months"))
    revenue = account_revenue(fct_invoices).select("smb_id", "revenue")
    # One row for each channel and number of months: every curve is drawn from these few.
    lengths = accounts.join(revenue, "smb_id", "left").groupBy("channel", "full_months").agg(
        F.count(F.lit(1)).alias("accounts"), F.count_if("left").alias("left"), F.sum("revenue").alias("revenue"))
    months = F.sequence(F.lit(1), F.lit(horizon))
    curve = lengths.withColumn("month", F.explode(months)).groupBy("channel", "month").agg(
        F.coalesce(F.sum(F.when(F.col("full_months") >= F.col("month") - 1, F.col("accounts"))), F.lit(0)).alias("at_risk"),
        F.coalesce(F.sum(F.when(F.col("full_months") == F.col("month") - 1, F.col("left"))), F.lit(0)).alias("churned"),
        ratio(F.coalesce(F.sum("revenue"), F.lit(0)), F.sum(F.col("accounts") * (F.col("full_months") + 1))).alias("monthly"))
    so_far = Window.partitionBy("channel").orderBy("month")
    staying = F.coalesce(1 - ratio("churned", "at_risk"), F.lit(1.0))
    curve = curve.withColumn("survival", F.product(staying).over(so_far))
    at_start = F.lag("survival", 1, 1.0).over(so_far)
    return curve.withColumn("at_start", at_start).select(
        "channel", "month", "at_risk", "churned", "survival", (F.col("monthly") * F.sum("at_start").over(so_far)).alias("ltv"))


def retention_mix_effect(dim: DataFrame, fct_invoices: DataFrame, as_of: dt.date | str = AS_OF, offset: int = 3) -> DataFrame:
    """Each cohort's retention after `offset` months beside the one to expect from its mix alone.

    The expected rate gives every account the usual rate of its segment over all cohorts: once by
    acquisition channel and once by account size.  What it does not follow of the real rate,
    the mix does not explain.  Unknown channels and sizes are segments of their own.
    """
    month = F.add_months("enrollment_cohort_month", offset)
    accounts = dim.filter(F.col("activated_at").isNotNull() & (month <= F.lit(str(as_of)).cast("date")))
    spans = account_activity_span(dim, fct_invoices).select("smb_id", "first_capture_month", "last_capture_month")
    retained = F.coalesce(month.between(F.col("first_capture_month"), F.col("last_capture_month")), F.lit(False))
    segments = F.explode(F.array(*[F.struct(F.lit(c).alias("segment_by"), F.col(c).alias("segment")) for c in ("acquisition_channel", "size_tier")]))
    counted = accounts.join(spans, "smb_id", "left").select(
        F.col("enrollment_cohort_month").alias("cohort_month"), retained.alias("retained"), segments.alias("s")
    ).groupBy("s.segment_by", "s.segment", "cohort_month").agg(
        F.count(F.lit(1)).alias("accounts"), F.count_if("retained").alias("retained_accounts"))
    whole = Window.partitionBy("segment_by", "segment")
    usual = ratio(F.sum("retained_accounts").over(whole), F.sum("accounts").over(whole))
    return counted.withColumn("expected", F.col("accounts") * usual).groupBy("segment_by", "cohort_month").agg(
        F.sum("accounts").alias("accounts"), F.sum("retained_accounts").alias("retained_accounts"), F.sum("expected").alias("expected")
    ).select("segment_by", "cohort_month", "accounts", "retained_accounts",
             (ratio("retained_accounts", "accounts") * 100).alias("retention_pct"), (ratio("expected", "accounts") * 100).alias("expected_pct"))


def cac_waste_breakdown(dim: DataFrame) -> DataFrame:
    """Where a channel wastes acquisition cost on accounts that never activate: by campaign, by
    account size and by the weeks from acquisition to enrollment.

    `concentration` compares a segment's wasted share with that of its whole channel, so 1 everywhere is an
    even spread.  Unknown campaigns, sizes and weeks are segments of their own.
    """
    accounts = dim.filter(F.col("acquisition_channel").isNotNull() & F.col("cac_usd").isNotNull())
    segments = {"campaign": F.col("acquisition_campaign"), "size_tier": F.col("size_tier"),
                "weeks_to_enroll": F.floor(F.col("days_acquisition_to_enroll") / 7).cast("string")}
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("breakdown"), value.alias("segment")) for name, value in segments.items()]))
    unused = F.col("activated_at").isNull()
    dollars = lambda c: F.coalesce(c, F.lit(0)).cast("decimal(20,2)")
    counted = accounts.select(F.col("acquisition_channel").alias("channel"), each.alias("s"), "cac_usd", unused.alias("unused")).groupBy(
        "channel", "s.breakdown", "s.segment").agg(
        F.count(F.lit(1)).alias("accounts"), F.count_if("unused").alias("never_activated"),
        dollars(F.sum("cac_usd")).alias("total_cac"), dollars(F.sum(F.when(F.col("unused"), F.col("cac_usd")))).alias("wasted_cac"))
    # Each breakdown holds all of the channel's accounts.
    channel = Window.partitionBy("channel", "breakdown")
    usual = ratio(F.sum("wasted_cac").over(channel), F.sum("total_cac").over(channel)) * 100
    return counted.withColumn("wasted_pct", ratio("wasted_cac", "total_cac") * 100).withColumn("concentration", ratio("wasted_pct", usual))


def onboarding_load(smbs: DataFrame, as_of: dt.date | str = AS_OF, window_days: int = 14) -> DataFrame:
    """Per enrollment month: how many other accounts were waiting for activation when an account
    enrolled, and how many of the month's accounts were activated in time.

    An account waits from enrollment to activation, `window_days` at most.  Months whose accounts may still be
    within that time at `as_of` are left out.
    """
    limit = F.col("enrolled_at") + F.make_dt_interval(F.lit(window_days))
    accounts = smbs.select("enrolled_at", "activated_at", month_start("enrolled_at").alias("cohort_month"), limit.alias("limit"),
                           F.least("activated_at", limit).alias("until"))
    waits = F.col("until") > F.col("enrolled_at")
    # Who waits at a time: all that began by then, less all that ended by then.
    steps = accounts.select(F.inline(F.array(
        F.struct(F.col("enrolled_at").alias("time"), F.lit(1).alias("enrolled"), waits.cast("int").alias("began"), F.lit(0).alias("ended")),
        F.struct(F.when(waits, F.col("until")).alias("time"), F.lit(0).alias("enrolled"), F.lit(0).alias("began"), F.lit(1).alias("ended"))))
    ).filter(F.col("time").isNotNull()).groupBy("time").agg(
        F.sum("enrolled").alias("enrolled"), F.sum("began").alias("began"), (F.sum("began") - F.sum("ended")).alias("change"))
    # Only hours are summed over all time, and single times within their hour.
    steps = steps.withColumn("hour", F.date_trunc("hour", "time"))
    hours = steps.groupBy("hour").agg(F.sum("change").alias("change"))
    before = hours.select("hour", (F.sum("change").over(Window.orderBy("hour")) - F.col("change")).alias("before"))
    within = F.sum("change").over(Window.partitionBy("hour").orderBy("time"))
    waiting = steps.withColumn("within", within).join(before, "hour").filter(F.col("enrolled") > 0).groupBy(
        month_start("time").alias("cohort_month")).agg(
        F.sum(F.col("enrolled") * (F.col("before") + F.col("within")) - F.col("began")).alias("others"))
    hours_taken = accounts.select("cohort_month", micros_between("enrolled_at", "activated_at").alias("micros"))
    middle = group_middle_values(hours_taken, ["cohort_month"], "micros")
    cohorts = accounts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("accounts"), F.count_if(F.col("activated_at") <= F.col("limit")).alias("in_time"))
    last = F.date_add(F.last_day("cohort_month"), window_days)
    return cohorts.filter(last <= F.lit(str(as_of)).cast("date")).join(waiting, "cohort_month").join(middle, "cohort_month", "left").select(
        "cohort_month", "accounts", ratio("others", "accounts").alias("avg_waiting"), (ratio("in_time", "accounts") * 100).alias("activated_in_time_pct"),
        ((F.col("lower_middle") + F.col("upper_middle")) / 2 / MICROS_PER_HOUR).alias("median_hours_to_activate"))
