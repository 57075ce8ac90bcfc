"""What is known of single accounts: monthly statements, and the record behind each new card."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paymart.functions.exprs import month_start
from paymart.operators.calendar import CALENDAR_START
from paymart.operators.marts import AS_OF
from paymart.sources.storage import written_once

STATEMENT_SUMS = {"billed": "decimal(22,2)", "settled": "decimal(22,2)", "interchange_fees": "decimal(22,4)", "charged_back": "decimal(22,2)"}


def account_statement(fct_invoices: DataFrame, chargebacks: DataFrame, since: dt.date | str = CALENDAR_START,
                      as_of: dt.date | str = AS_OF) -> DataFrame:
    """Per account and month: what it billed, what was settled, and the balance still owed to it.

    An invoice is billed when sent and settled at its first capture, though never before it was sent.
    `chargebacks` holds the chargeback times (`chargeback_at`) of each `invoice_id`; the earliest counts, and
    changes no balance.  Only what happened before `as_of` counts.  Statements run from the first
    billing, or from the month of `since`, to the month of `as_of`, quiet months included; earlier months
    are in the first opening balance.  Invoices without an account share one statement.
    """
    returned = chargebacks.filter(F.col("invoice_id").isNotNull()).groupBy("invoice_id").agg(F.min("chargeback_at").alias("returned_at"))
    sent, captured, amount = F.col("invoice_sent_at"), F.col("first_captured_at"), F.col("invoice_amount")

    def change(time, **sums):
        return F.struct(time.alias("time"), *[sums.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in STATEMENT_SUMS.items()],
                        F.lit("billed" in sums).alias("bills"))

    changes = fct_invoices.join(returned, "invoice_id", "left").select("smb_id", F.inline(F.array(
        change(sent, billed=amount),
        change(F.when(captured.isNotNull(), F.greatest(captured, sent)), settled=amount, interchange_fees=F.col("total_interchange_fee")),
        change(F.col("returned_at"), charged_back=amount))))
    months = changes.filter(F.col("time") < F.lit(str(as_of)).cast("timestamp_ntz")).groupBy("smb_id", month_start("time").alias("month")).agg(
        *[F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name) for name, kind in STATEMENT_SUMS.items()], F.bool_or("bills").alias("bills"))
    # An account has one row a month here, however many invoices it sends.
    account = Window.partitionBy("smb_id")
    in_order = account.orderBy("month")
    after_last = F.add_months(month_start(F.lit(str(as_of)).cast("date")), 1)
    balances = months.select(
        "*", F.sum(F.col("billed") - F.col("settled")).over(in_order).alias("closing"),
        F.min(F.when(F.col("bills"), F.col("month"))).over(account).alias("first_billing"),
        F.coalesce(F.lead("month").over(in_order), after_last).alias("next_month"),
    ).filter(F.col("month") >= F.col("first_billing"))
    # A month's balance stands until the next one with a change.
    quiet = F.col("n") > 0
    each = balances.withColumn("n", F.explode(F.sequence(F.lit(0), F.months_between("next_month", "month").cast("int") - 1)))
    found = lambda name: F.when(quiet, F.lit(0)).otherwise(F.col(name)).cast(STATEMENT_SUMS[name])
    return each.select(
        "smb_id", F.add_months("month", F.col("n")).alias("month"),
        (F.col("closing") - found("billed") + found("settled")).cast("decimal(22,2)").alias("opening_balance"),
        *[found(name).alias(name) for name in STATEMENT_SUMS], F.col("closing").cast("decimal(22,2)").alias("closing_balance"),
    ).filter(F.col("month") >= month_start(F.lit(str(since)).cast("date")))


# What a card adds to the record of its account and payer: the time it counts from, and its type.
RECORD = {"cards": ("started_at", "bigint"), "declines": ("declined_at", "bigint"), "chargebacks": ("chargeback_at", "bigint"),
          "captured_amount": ("captured_at", "decimal(22,2)")}


def _adds(name: str):
    return F.coalesce(F.col("amount"), F.lit(0)) if name == "captured_amount" else F.lit(1)


def _record_before(cards: DataFrame, key: str) -> DataFrame:
    """For each value of `key` and time at which one of its cards changed: the record up to, not including, that time.

    Only hours are summed over all cards of a key, and single times only within their hour, so the cards
    of a very large account spread over many tasks.
    """
    changes = F.inline(F.array(*[
        F.struct(F.col(time).alias("time"), *[(_adds(name) if name == other else F.lit(0)).cast(kind).alias(other) for other, (_, kind) in RECORD.items()])
        for name, (time, _) in RECORD.items()]))
    total = [F.sum(name).alias(name) for name in RECORD]
    times = cards.filter(F.col(key).isNotNull()).select(key, "started_at", "declined_at", "chargeback_at", "captured_at", "amount").select(
        key, changes).filter(F.col("time").isNotNull()).groupBy(key, "time").agg(*total).withColumn("hour", F.date_trunc("hour", "time"))

    def earlier(window, suffix):
        before = window.rowsBetween(Window.unboundedPreceding, -1)
        return [F.coalesce(F.sum(name).over(before), F.lit(0)).alias(name + suffix) for name in RECORD]

    hours = times.groupBy(key, "hour").agg(*total).select(key, "hour", *earlier(Window.partitionBy(key).orderBy("hour"), "_before"))
    within = times.select(key, "hour", "time", *earlier(Window.partitionBy(key, "hour").orderBy("time"), "_within"))
    return within.join(hours, [key, "hour"]).select(
        key, F.col("time").alias("started_at"), *[(F.col(f"{name}_before") + F.col(f"{name}_within")).alias(f"{key}_{name}") for name in RECORD])


def card_track_record(lifecycle: DataFrame, invoices: DataFrame) -> DataFrame:
    """Each started card with the record that its account and its payer had at that moment, and how it ended.

    The record holds the other cards of the same account or payer, and of those only what happened before
    this card's start: starts, declines, chargebacks and captured dollars.  Without an account or payer it is null.
    """
    cards = written_once(lifecycle.filter(F.col("virtual_card_id").isNotNull()).join(
        invoices.filter(F.col("invoice_id").isNotNull()).select("invoice_id", "payer_id"), "invoice_id", "left").select(
        "virtual_card_id", "smb_id", "payer_id", F.coalesce("issued_at", "reissued_at").alias("started_at"),
        "declined_at", "chargeback_at", "captured_at", "amount", "final_status"), "card_track_record")
    started = cards.filter(F.col("started_at").isNotNull())

    def others(key, name):
        time, kind = RECORD[name]
        own = F.when(F.col(time) < F.col("started_at"), _adds(name)).otherwise(F.lit(0))
        return (F.col(f"{key}_{name}") - own).cast(kind)

    for key in ("smb_id", "payer_id"):
        started = started.join(_record_before(cards, key), [key, "started_at"], "left")
    return started.select(
        "virtual_card_id", "smb_id", "payer_id", "started_at", *[others("smb_id", name).alias(f"account_{name}") for name in RECORD],
        *[others("payer_id", name).alias(f"payer_{name}") for name in RECORD if name != "captured_amount"], "final_status")
