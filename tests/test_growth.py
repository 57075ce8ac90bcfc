"""Account value reports over a few made-up accounts, checked against values worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from paymart.operators import growth

JAN = dt.date(2025, 1, 1)
INVOICES = "smb_id string, first_captured_at timestamp_ntz, total_interchange_fee decimal(22,4), was_captured boolean, invoice_amount decimal(12,2), invoice_sent_at timestamp_ntz"


def invoice(smb, captured, fee):
    return smb, captured, None if fee is None else D(fee), captured is not None, D(100), captured


def at(day, hour=0, minute=0):
    return dt.datetime(2025, 1, day, hour, minute)


def test_payback_is_the_first_time_that_revenue_reaches_cost(spark):
    dim = spark.createDataFrame([
        ("equal", "web", D(10), at(1), JAN),      # 4 + 6 at the same moment
        ("refund", "web", D(10), at(1), JAN),     # reaches 12, falls to 3, ends at 11
        ("never", "web", D(10), at(1), JAN),      # 9.99
        ("free", "web", D(0), at(5), JAN),        # pays back when acquired
        ("twice", "web", D(5), at(2), JAN),       # two acquisition records, each with its cost
        ("twice", "fair", D(50), at(2), JAN),
        ("early", "fair", D(1), at(20), JAN),     # captured before it was acquired
        ("unknown", None, D(1), at(1), JAN), ("costless", "web", None, at(1), JAN),
    ], "smb_id string, acquisition_channel string, cac_usd decimal(10,2), acquired_at timestamp_ntz, enrollment_cohort_month date")
    invoices = spark.createDataFrame([
        invoice("equal", at(3, 9, 30), 4), invoice("equal", at(3, 9, 30), 6), invoice("equal", at(2), None),
        invoice("refund", at(4, 10, 5), 12), invoice("refund", at(4, 10, 6), -9), invoice("refund", at(9), 8),
        invoice("never", at(2), "9.99"), invoice("never", None, 5),
        invoice("twice", at(3), 5), invoice("twice", at(10), 45), invoice("early", at(10), 1), invoice(None, at(2), 99),
    ], INVOICES)
    found = {r[0]: tuple(r)[1:] for r in growth.acquisition_payback(dim, invoices).collect()}
    assert found == {
        "web": (JAN, 5, 4, D("80.00"), D("1.5")),  # 2, 3, 0 and 1 days
        "fair": (JAN, 2, 2, D("100.00"), D("-1.0")),  # 8 and -10 days
    }
    assert growth.acquisition_payback(dim.limit(0), invoices).count() == 0


def test_running_revenue_of_a_large_account_is_spread(spark):
    start = F.lit("2025-01-01").cast("timestamp_ntz")
    invoices = spark.range(3000).select(
        F.when(F.col("id") < 2900, "big").otherwise("small").alias("smb_id"),
        F.timestamp_add("MINUTE", F.col("id").cast("int"), start).alias("first_captured_at"),
        F.lit(1).cast("decimal(22,4)").alias("total_interchange_fee"))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = growth.running_revenue(invoices).withColumn("task", F.spark_partition_id()).where("smb_id = 'big'").toPandas()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert sorted(found.revenue.astype(int)) == list(range(1, 2901))
    assert found.groupby("task").size().max() < 1450


def survivors(spark, rows):
    return spark.createDataFrame(rows, "smb_id string, acquisition_channel string, activated_at timestamp_ntz, churned_at timestamp_ntz")


def test_survival_with_an_empty_month_and_one_where_all_leave(spark):
    day = lambda n: dt.datetime(2025, 1, 1) + dt.timedelta(days=n)
    dim = survivors(spark, [
        ("a", "web", day(0), day(10)), ("b", "web", day(0), day(29)), ("c", "web", day(0), day(95)), ("d", "web", day(0), day(100)),
        ("e", "fair", day(0), day(900)), ("f", "fair", day(0), None),  # leaving after the date is not leaving
        ("g", "fair", day(50), day(40)), ("h", "fair", day(900), None), ("i", "fair", None, None), ("j", None, day(0), None),
    ])
    invoices = spark.createDataFrame([invoice("a", at(2), 6), invoice("c", at(2), 14), invoice("i", at(2), 99)], INVOICES)
    found = growth.channel_survival_ltv(dim, invoices, as_of="2025-04-30", horizon=5).collect()
    web = [tuple(r)[1:] for r in found if r.channel == "web"]
    # 20 of revenue over 1 + 1 + 4 + 4 months.
    assert web == [(1, 4, 2, 0.5, 2.0), (2, 2, 0, 0.5, 3.0), (3, 2, 0, 0.5, 4.0), (4, 2, 2, 0.0, 5.0), (5, 0, 0, 0.0, 5.0)]
    fair = [tuple(r)[1:] for r in found if r.channel == "fair"]
    assert fair[0] == (1, 3, 1, pytest.approx(2 / 3), 0.0) and fair[3][:3] == (4, 2, 0) and fair[4][:3] == (5, 0, 0)


def test_expected_retention_follows_the_mix(spark):
    feb = dt.date(2025, 2, 1)
    rows = [("a", "web", None, JAN), ("b", "web", None, JAN), ("c", "fair", "big", JAN), ("d", "web", "big", feb), ("e", "fair", "big", feb),
            ("f", None, "big", feb), ("late", "web", None, dt.date(2026, 1, 1))]
    dim = spark.createDataFrame([(*r, at(1)) for r in rows] + [("idle", "web", None, JAN, None)],
                                "smb_id string, acquisition_channel string, size_tier string, enrollment_cohort_month date, activated_at timestamp_ntz")
    april, may = dt.datetime(2025, 4, 9), dt.datetime(2025, 5, 1)
    invoices = spark.createDataFrame([
        invoice("a", april, 1), invoice("b", dt.datetime(2025, 3, 31), 1),  # b stops a month too early
        invoice("c", dt.datetime(2025, 1, 2), 1), invoice("c", may, 1), invoice("d", may, 1)], INVOICES)
    found = {(r.segment_by, r.cohort_month): tuple(r)[2:] for r in growth.retention_mix_effect(dim, invoices).collect()}
    web, fair = 2 / 3, 1 / 2  # usual rates; the unknown channel's is 0, that of no size 1/2 and of "big" 1/2
    near = lambda *v: tuple(pytest.approx(x) for x in v)
    assert found == {
        ("acquisition_channel", JAN): near(3, 2, 200 / 3, 100 * (2 * web + fair) / 3),
        ("acquisition_channel", feb): near(3, 1, 100 / 3, 100 * (web + fair + 0) / 3),
        ("size_tier", JAN): near(3, 2, 200 / 3, 50), ("size_tier", feb): near(3, 1, 100 / 3, 50),
    }


def test_wasted_cost_is_compared_with_the_channel(spark):
    at = dt.datetime(2025, 1, 1)
    rows = [("ads", "a", "small", D(30), None, 6), ("ads", "a", "mid", D(10), at, 7), ("ads", None, "small", D(60), at, -1),
            ("mail", "m", None, D(0), None, None), (None, "x", "mid", D(9), None, 1), ("ads", "x", "mid", None, None, 1)]
    dim = spark.createDataFrame(rows, "acquisition_channel string, acquisition_campaign string, size_tier string, cac_usd decimal(10,2), "
                                      "activated_at timestamp_ntz, days_acquisition_to_enroll int")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in growth.cac_waste_breakdown(dim).collect()}
    assert found[("ads", "campaign", "a")] == (2, 1, D(40), D(30), 75.0, 2.5)
    assert found[("ads", "campaign", None)] == (1, 0, D(60), D(0), 0.0, 0.0)
    assert found[("mail", "size_tier", None)] == (1, 1, D(0), D(0), None, None)
    assert {k[2] for k in found if k[:2] == ("ads", "weeks_to_enroll")} == {"0", "1", "-1"} and len(found) == 10


def test_accounts_waiting_when_others_enroll(spark):
    day = lambda month, n, hour=0: dt.datetime(2025, month, n, hour)
    rows = [(day(1, 1), day(1, 3)), (day(1, 1), None),  # wait for each other; the second for 14 days
            (day(1, 3), day(1, 2)),  # never waits; sees the second
            (day(1, 15), day(1, 31)),  # sees no one, activates too late
            (day(2, 1), None), (day(4, 1), None)]
    smbs = spark.createDataFrame(rows, "enrolled_at timestamp_ntz, activated_at timestamp_ntz")
    found = sorted(tuple(r) for r in growth.onboarding_load(smbs, "2025-04-30").collect())
    assert found == [(dt.date(2025, 1, 1), 4, 0.75, 50.0, 48.0), (dt.date(2025, 2, 1), 1, 0.0, 0.0, None)]
