"""Which published figures change when the data behind them is corrected."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The columns that tell a mart's rows apart, under the names the report gives them.
MART_KEYS = {
    "mart_virtual_card_lifecycle": {"month": "issue_month", "industry": "industry", "card_network": "card_network"},
    "mart_channel_unit_economics": {"month": "cohort_month", "channel": "channel"},
}
KEY_TYPES = {"month": "date", "channel": "string", "industry": "string", "card_network": "string"}


def figures(name: str, mart: DataFrame) -> DataFrame:
    """A mart's figures as rows: its keys, the figure's name and its value."""
    keys = MART_KEYS[name]
    named = [F.struct(F.lit(c).alias("figure"), F.col(c).cast("double").alias("value")) for c in mart.columns if c not in keys.values()]
    return mart.select(
        F.lit(name).alias("mart"), *[(F.col(keys[k]) if k in keys else F.lit(None)).cast(kind).alias(k) for k, kind in KEY_TYPES.items()],
        F.inline(F.array(*named)))


def restatement_report(reported: dict[str, DataFrame], corrected: dict[str, DataFrame]) -> DataFrame:
    """Every figure that differs between two builds of the same marts, given by name.

    A row that only one build has is listed with each figure that it fills.  Equal builds give no rows.
    """
    sides = [figures(name, mart).withColumn("side", F.lit(side))
             for side, marts in (("reported", reported), ("corrected", corrected)) for name, mart in marts.items()]
    # Both builds as groups of one table: unlike a join, that also pairs rows with null keys.
    value = lambda side: F.max(F.when(F.col("side") == side, F.col("value"))).alias(side)
    return reduce(DataFrame.unionByName, sides).groupBy("mart", *KEY_TYPES, "figure").agg(value("reported"), value("corrected")).filter(
        ~F.col("reported").eqNullSafe(F.col("corrected")))
