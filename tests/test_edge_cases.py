"""Edge cases: empty raw tables, the session time zone, duplicated acquisition records,
invoices outside the calendar, cohorts after the as-of date and zero acquisition cost."""

import datetime as dt
import os
from decimal import Decimal as D

import pytest

from paymart.operators import facts, marts, quality
from paymart.operators.dimensions import dim_smb
from paymart.plans import queries
from paymart.sources.schemas import RAW_SCHEMAS
from tests.oracle_compare import rows_of

RUNNERS = [n for n in dir(queries) if not n.startswith("_") and callable(getattr(queries, n))
           and getattr(getattr(queries, n), "__module__", "") == queries.__name__]


@pytest.fixture(scope="module")
def empty_location(spark, scratch):
    location = os.path.join(scratch, "empty_raw")
    for name, schema in RAW_SCHEMAS.items():
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(os.path.join(location, f"{name}.parquet"))
    return location


@pytest.mark.parametrize("name", RUNNERS)
def test_every_query_runs_on_empty_tables(spark, empty_location, name):
    df = getattr(queries, name)(spark, empty_location)
    rows = df.collect()
    if name == "kpi_summary":
        assert len(rows) == 1 and rows[0].exceptions == 0
    elif name in ("dq_row_count", "dq_non_empty", "dq_suite", "repair_audit", "build_warehouse",
                  "refresh_dashboard_data", "repair_and_rebuild", "defect_impact", "sla_sensitivity",
                  "dq_schema_contract"):
        assert rows
    elif name == "sql_over_models":
        assert rows == []


def test_results_do_not_depend_on_the_session_time_zone(spark, data_dir):
    location = os.path.join(data_dir, "sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = {n: rows_of(getattr(queries, n)(spark, location)) for n in (
            "fct_payment_lifecycle", "mart_reconciliation_exceptions", "daily_capture_volume")}
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        for name, expected in utc.items():
            assert rows_of(getattr(queries, name)(spark, location)) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def _rows(spark, table, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[table])


def test_dimension_and_marts_on_awkward_accounts(spark):
    t = dt.datetime
    smbs = _rows(spark, "raw_smbs", [
        ("a", "n", "retail", "co", t(2025, 1, 5), t(2025, 1, 6), None, "small"),
        ("b", "n", "retail", "co", t(2026, 4, 2), t(2026, 4, 3), None, "small"),   # cohort after as-of
    ])
    acquisitions = _rows(spark, "raw_acquisitions", [
        ("q1", "a", "organic", "organic_202501", D("0.00"), t(2025, 1, 1)),      # zero cost
        ("q2", "a", "webinar", "webinar_202501", D("50.00"), t(2025, 1, 2)),     # second record
        ("q3", "b", "organic", "organic_202604", D("10.00"), t(2026, 4, 1)),
    ])
    invoices = _rows(spark, "raw_invoices", [
        ("i1", "a", "p", D("100.00"), t(2024, 9, 30, 10), None),                  # before the calendar
        ("i2", "b", "p", D("100.00"), t(2026, 4, 10, 10), dt.date(2026, 5, 10)),
    ])
    events = _rows(spark, "raw_payment_events", [
        ("e1", "i1", "a", "k1", "vc_issued", t(2024, 9, 30, 11), D("100.00"), None, None, None),
        ("e2", "i1", "a", "k1", "captured", t(2024, 10, 1, 11), D("100.00"), D("2.5000"), None, None),
        ("e3", "i1", "a", "k1", "captured", t(2024, 10, 2, 11), D("100.00"), D("2.5000"), None, None),
        ("e4", "i2", "b", "k2", "vc_issued", t(2026, 4, 10, 11), D("100.00"), None, None, None),
        ("e5", "i2", "b", "k2", "captured", t(2026, 4, 10, 12), D("100.00"), D("3.0000"), None, None),
    ])
    recs = _rows(spark, "raw_reconciliations", [])
    dim = dim_smb(smbs, acquisitions, today="2026-03-31")
    assert dim.filter("smb_id = 'a'").count() == 2
    grain = quality.dq_schema_contract(
        {"raw_smbs": smbs, "raw_acquisitions": acquisitions, "raw_interchange_rates": _rows(spark, "raw_interchange_rates", []),
         "raw_invoices": invoices, "raw_payment_events": events, "raw_reconciliations": recs},
        {"dim_smb": dim},
    ).filter("table_name = 'dim_smb'").first()
    assert (grain.violations, grain.passed) == (1, False)
    fi = facts.fct_invoices(invoices, events, recs)
    i1 = fi.filter("invoice_id = 'i1'").first()
    assert i1.invoice_date is None and i1.invoice_month is None and i1.days_to_cash == 1
    assert i1.total_interchange_fee == D("5.0000") and i1.vc_count == 1
    lc = facts.fct_payment_lifecycle(events).filter("virtual_card_id = 'k1'").first()
    assert lc.event_count == 3 and lc.captured_at == t(2024, 10, 1, 11) and lc.interchange_fee == D("2.5000")
    econ = {(r.channel, r.cohort_month.isoformat()): r for r in marts.mart_channel_unit_economics(dim, fi).collect()}
    organic_a = econ[("organic", "2025-01-01")]
    assert organic_a.ltv_cac_ratio is None and organic_a.avg_cac_per_smb == D("0.00")
    late = econ[("organic", "2026-04-01")]
    # The cohort starts a day after the as-of date: months are negative, so the uncapped
    # term 3.00 x 24 / (-1/30) is the smaller one.
    assert late.months_observed == D("0.0")
    assert (late.ltv_estimate, late.ltv_cac_ratio) == (D("-2160.00"), D("-216.00"))
    retention = marts.mart_smb_cohort_retention(dim, fi)
    assert retention.filter("cohort_month = '2026-04-01'").count() == 0
