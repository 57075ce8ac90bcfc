"""Approximate quantiles for very large groups.

`percentile_approx` keeps a bounded summary per group and task instead of every value,
so a group of any size fits in memory.  With accuracy 10,000 the returned value's rank
is within 0.0001 x n of the exact one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACCURACY = 10_000


def approx_capture_hours_quantiles(cards: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """50th, 90th and 99th percentile hours to capture per issue month, industry and
    network, over cards with a capture."""
    q = F.percentile_approx("hours_to_capture", [0.5, 0.9, 0.99], accuracy)
    return (
        cards.filter(F.col("hours_to_capture").isNotNull())
        .groupBy("issue_month", "industry", "card_network")
        .agg(F.count(F.lit(1)).alias("captured_cards"), q.alias("__q"))
        .select(
            "issue_month", "industry", "card_network", "captured_cards",
            F.col("__q")[0].alias("p50_hours"),
            F.col("__q")[1].alias("p90_hours"),
            F.col("__q")[2].alias("p99_hours"),
        )
    )


def approx_days_to_cash_median(fct_invoices: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Median and 90th percentile days to cash per invoice month (null month a group)."""
    q = F.percentile_approx("days_to_cash", [0.5, 0.9], accuracy)
    return (
        fct_invoices.filter(F.col("days_to_cash").isNotNull())
        .groupBy("invoice_month")
        .agg(F.count(F.lit(1)).alias("captured_invoices"), q.alias("__q"))
        .select(
            "invoice_month", "captured_invoices",
            F.col("__q")[0].cast("int").alias("p50_days"),
            F.col("__q")[1].cast("int").alias("p90_days"),
        )
    )
