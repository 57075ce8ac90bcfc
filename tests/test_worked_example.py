"""Models over a hand-built example, checked against values derived by hand."""

from decimal import Decimal as D

import pytest

from paymart.operators import facts, marts, quality, repairs
from paymart.operators.dimensions import dim_smb
from paymart.sources.raw import RawTables
from tests.worked_example import raw_tables, ts


@pytest.fixture(scope="module")
def raw(spark):
    return RawTables(**dict(zip(
        ["smbs", "acquisitions", "rates", "invoices", "events", "reconciliations"],
        raw_tables(spark).values(),
    )))


@pytest.fixture(scope="module")
def repaired(raw):
    """Models read the tables after the fee and orphan repairs and the churn backfill."""
    return raw.replace(
        events=repairs.repair_planted_defects(raw.events),
        smbs=repairs.backfill_churn(raw.smbs, raw.events),
    )


@pytest.fixture(scope="module")
def models(repaired):
    dim = dim_smb(repaired.smbs, repaired.acquisitions, today="2026-03-31")
    fi = facts.fct_invoices(repaired.invoices, repaired.events, repaired.reconciliations)
    lc = facts.fct_payment_lifecycle(repaired.events)
    return dim, fi, lc


def test_checks_find_the_planted_defects(raw):
    fees = quality.dq_fee_ratio(raw.events).collect()
    assert [r.event_id for r in fees] == ["e08"]
    worst = quality.dq_fee_offenders(raw.events).collect()
    assert worst[0].fee_pct == D("250.00")
    assert [r.virtual_card_id for r in quality.dq_orphan_cards(raw.events).collect()] == ["c4a"]


def test_repairs(raw, repaired):
    fixed = {r.event_id: r for r in repaired.events.collect()}
    assert len(fixed) == 23
    assert fixed["e08"].interchange_fee == D("5.0000")
    issue = fixed["fixevt_000001"]
    assert (issue.virtual_card_id, issue.event_type, issue.event_ts, issue.amount, issue.invoice_id) == (
        "c4a", "vc_issued", ts("2025-03-11 09:59"), D("400.00"), "i3")
    churned = {r.smb_id: r.churned_at for r in repaired.smbs.collect()}
    assert churned == {"s1": ts("2025-05-04 17:00"), "s2": ts("2025-05-10 10:29"),
                       "s3": None, "s4": None, "s5": None}
    assert quality.dq_fee_ratio(repaired.events).count() == 0
    assert quality.dq_orphan_cards(repaired.events).count() == 0


def test_invoice_fact(models):
    _, fi, _ = models
    rows = {r.invoice_id: r for r in fi.collect()}
    outcomes = {k: r.invoice_outcome for k, r in rows.items()}
    assert outcomes == {"i1": "captured", "i2": "captured", "i3": "chargebacked", "i4": "in_flight",
                        "i5": "captured", "i6": "no_payment_attempt", "i7": "captured", "i8": "captured"}
    assert rows["i2"].vc_count == 2
    assert (rows["i8"].reconciliation_status, rows["i8"].amount_received) == ("unmatched", D("600.00"))
    assert rows["i6"].vc_count == 0 and rows["i6"].total_interchange_fee is None
    assert rows["i3"].reconciliation_status == "partial"


def test_retention(models):
    dim, fi, _ = models
    got = {(r.cohort_month.isoformat(), r.months_since_enrollment): (r.smbs_enrolled, r.smbs_active, r.retention_pct)
           for r in marts.mart_smb_cohort_retention(dim, fi).collect()}
    assert got == {
        ("2025-01-01", 0): (2, 2, D("100.00")),
        ("2025-01-01", 1): (2, 1, D("50.00")),
        ("2025-01-01", 2): (2, 2, D("100.00")),
        ("2025-12-01", 0): (1, 1, D("100.00")),
        ("2025-12-01", 1): (1, 0, D("0.00")),
        ("2025-12-01", 2): (1, 1, D("100.00")),
        ("2026-02-01", 0): (1, 1, D("100.00")),
        ("2026-02-01", 1): (1, 0, D("0.00")),
    }


def test_card_mart(models):
    dim, _, lc = models
    rows = {(r.issue_month.isoformat(), r.industry): r for r in marts.mart_virtual_card_lifecycle(lc, dim).collect()}
    assert {r.card_network for r in rows.values()} == {"visa"}
    expected = {
        ("2025-01-01", "retail"): (1, 1, 0, 1, D("100.00"), 0, 0, 0, D("0.00"), D("24.00"), D("24.00"),
                                   D("1000.00"), D("25.0000"), D("1000.00")),
        ("2025-03-01", "retail"): (3, 2, 1, 1, D("50.00"), 0, 1, 1, D("50.00"), D("3.25"), D("3.25"),
                                   D("200.00"), D("5.0000"), D("200.00")),
        ("2026-01-01", "services"): (1, 1, 0, 0, D("0.00"), 1, 0, 0, D("0.00"), None, None, None, None, None),
        ("2026-02-01", "services"): (3, 3, 0, 3, D("100.00"), 0, 0, 0, D("0.00"), D("17.00"), D("12.00"),
                                     D("1700.00"), D("42.5000"), D("566.67")),
    }
    assert set(rows) == set(expected)
    for key, values in expected.items():
        r = rows[key]
        assert (r.total_vcs, r.original_vcs, r.reissued_vcs, r.first_time_successes,
                r.first_time_success_rate_pct, r.declined_count, r.expired_count, r.chargebacked_count,
                r.reissue_rate_pct, r.avg_hours_to_capture, r.median_hours_to_capture, r.gmv_captured,
                r.total_interchange_fees, r.avg_captured_amount) == values, key


def test_unit_economics(models):
    dim, fi, _ = models
    rows = {(r.channel, r.cohort_month.isoformat()): r for r in marts.mart_channel_unit_economics(dim, fi).collect()}
    assert set(rows) == {("organic", "2025-01-01"), ("webinar", "2025-12-01")}
    organic = rows[("organic", "2025-01-01")]
    assert (organic.smbs_acquired, organic.activated_smbs, organic.churned_smbs) == (3, 2, 2)
    assert (organic.activation_rate_pct, organic.total_cac, organic.avg_cac_per_smb) == (D("66.67"), D("60.00"), D("20.00"))
    assert (organic.total_gmv, organic.total_revenue, organic.revenue_per_activated_smb) == (D("1600.00"), D("40.00"), D("20.00"))
    assert (organic.ltv_estimate, organic.ltv_cac_ratio, organic.months_observed) == (D("31.72"), D("1.59"), D("15.1"))
    webinar = rows[("webinar", "2025-12-01")]
    assert (webinar.smbs_acquired, webinar.activated_smbs, webinar.churned_smbs) == (1, 1, 0)
    assert (webinar.total_gmv, webinar.total_revenue, webinar.revenue_per_activated_smb) == (D("1700.00"), D("42.50"), D("42.50"))
    assert (webinar.ltv_estimate, webinar.ltv_cac_ratio, webinar.months_observed) == (D("85.00"), D("0.85"), D("4.0"))


def test_reconciliation_exceptions(models):
    dim, fi, _ = models
    rows = marts.mart_reconciliation_exceptions(fi, dim).collect()
    got = [(r.invoice_id, r.exception_type, r.reconciliation_delta, round(r.hours_since_capture, 6)) for r in rows]
    assert got == [
        ("i5", "no_rec_record", None, 1129.5),
        ("i7", "slow_reconciliation", D("0.00"), round(96 + 1 / 60, 6)),
        ("i8", "unmatched", D("0.00"), 48.0),
        ("i2", "partial_small_delta", D("-4.00"), 24.0),
        ("i3", "partial_large_delta", D("-20.00"), 24.0),
    ]


def test_interchange_pricing(spark, repaired, models):
    from paymart.operators.pricing import interchange_fee
    from paymart.operators.staging import stg_interchange_rates

    dim, _, lc = models
    payments = marts.card_network_assign(lc, dim).select("virtual_card_id", "card_network", "industry", "amount")
    priced = {r.virtual_card_id: r for r in interchange_fee(payments, stg_interchange_rates(repaired.rates)).collect()}
    assert (priced["c1b"].rate_bps, priced["c1b"].interchange_fee) == (260, D("26.0000"))
    assert (priced["c6b"].rate_bps, priced["c6b"].interchange_fee) == (250, D("20.0000"))
    assert priced["c2"].amount == D("200.00")
