"""The daily calendar dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CALENDAR_START = dt.date(2024, 10, 1)
CALENDAR_END = dt.date(2027, 12, 31)


def dim_date(
    spark: SparkSession,
    start: dt.date | str = CALENDAR_START,
    end: dt.date | str = CALENDAR_END,
) -> DataFrame:
    """One row per day from start to end inclusive: ISO week, Sunday-based day of week
    (Sunday is 0), three-letter English month and day names, month, quarter and year
    starts, a weekend flag and the `yyyy-MM` label."""
    d = F.col("date_key")
    days = spark.range(1).select(
        F.explode(
            F.sequence(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date"))
        ).alias("date_key")
    )
    dow = F.dayofweek(d) - 1
    return days.select(
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMM").alias("month_name"),
        F.weekofyear(d).alias("week_of_year"),
        dow.alias("day_of_week"),
        F.date_format(d, "EEE").alias("day_name"),
        F.dayofmonth(d).alias("day_of_month"),
        F.trunc(d, "month").alias("month_start_date"),
        F.trunc(d, "quarter").alias("quarter_start_date"),
        F.trunc(d, "year").alias("year_start_date"),
        dow.isin(0, 6).alias("is_weekend"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
    )


def in_calendar(day: Column, start: dt.date | str = CALENDAR_START,
                end: dt.date | str = CALENDAR_END) -> Column:
    """The day itself when the calendar holds it, else null.  The calendar is one unbroken
    run of days, so this equals a left join to it without the join."""
    lo = F.lit(str(start)).cast("date")
    hi = F.lit(str(end)).cast("date")
    return F.when((day >= lo) & (day <= hi), day)
