"""Pricing card payments from the interchange rate card."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.functions.exprs import rounded_ratio
from paymart.functions.joins import broadcast_if_small

DEFAULT_BPS = 250


def interchange_fee(payments: DataFrame, rates: DataFrame, default_bps: int = DEFAULT_BPS) -> DataFrame:
    """Price each payment (card, network, industry, amount) from the staged rate card by
    lower-cased network and industry, ignoring effective dates; pairs without a rate (and
    null industries) use `default_bps`.  fee = amount x bps / 10,000, rounded half away
    from zero to 4 places.  More than one rate for a pair raises an error.

    The rate card has one row per (network, industry); it is broadcast only after its size
    is checked."""
    card = rates.groupBy("card_network", "industry").agg(
        F.min("rate_bps").alias("__bps"), F.count(F.lit(1)).alias("__n")
    )
    card = card.select(
        F.col("card_network").alias("__network"),
        F.col("industry").alias("__industry"),
        F.when(F.col("__n") == 1, F.col("__bps"))
        .otherwise(F.raise_error(F.concat(F.lit("more than one interchange rate for "),
                                          F.col("card_network"), F.lit("/"), F.col("industry"))))
        .alias("__bps"),
    )
    keyed = payments.withColumn("__network", F.lower("card_network")).withColumn(
        "__industry", F.lower("industry")
    )
    priced = keyed.join(broadcast_if_small(card), ["__network", "__industry"], "left")
    bps = F.coalesce(F.col("__bps").cast("int"), F.lit(default_bps))
    return priced.select(
        "virtual_card_id",
        "card_network",
        "industry",
        "amount",
        bps.alias("rate_bps"),
        rounded_ratio(F.col("amount") * bps, F.lit(10000), 4, num_scale=2)
        .cast("decimal(16,4)").alias("interchange_fee"),
    )
