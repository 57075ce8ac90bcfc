"""Checks find the defects in the dirty tables, repairs remove them, and the repairs
follow their own rules (exact types, one division per run, numbering)."""

import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from paymart.operators import quality, repairs
from paymart.sources.raw import RawTables
from paymart.sources.schemas import RAW_SCHEMAS


@pytest.fixture(scope="module")
def raw(spark, data_dir):
    return RawTables.load(spark, os.path.join(data_dir, "sf0.01"))


def test_red_then_green(raw):
    assert quality.dq_fee_ratio(raw.events).count() > 0
    assert quality.dq_orphan_cards(raw.events).filter(F.col("virtual_card_id").isNotNull()).count() > 0
    fixed = repairs.repair_planted_defects(raw.events)
    assert quality.dq_fee_ratio(fixed).count() == 0
    assert quality.dq_orphan_cards(fixed).filter(F.col("virtual_card_id").isNotNull()).count() == 0
    suite = {r.check: (r.observed, r.passed) for r in quality.dq_suite(raw.replace(events=fixed).as_dict()).collect()}
    assert suite["fee_bad_row_count"] == (0, True)
    assert suite["orphan_card_count"][1] or suite["orphan_card_count"][0] <= 1


def test_repairs_keep_every_other_row(raw):
    fixed = repairs.repair_fee_scale(raw.events)
    assert fixed.count() == raw.events.count()
    # Multiset difference: exactly the offending rows (repeats included) changed.
    assert raw.events.exceptAll(fixed).count() == quality.dq_fee_ratio(raw.events).count()
    assert fixed.exceptAll(raw.events).count() == quality.dq_fee_ratio(raw.events).count()


def _events(spark, rows):
    full = [r + (None,) * (10 - len(r)) for r in rows]
    return spark.createDataFrame(full, RAW_SCHEMAS["raw_payment_events"])


def test_fee_repair_rules(spark):
    import datetime as dt
    t = dt.datetime(2025, 5, 1, 12, 0)
    events = _events(spark, [
        ("a", "i", "s", "c", "captured", t, D("100.00"), D("10.0000")),    # exactly 10%: passes
        ("b", "i", "s", "c", "captured", t, D("100.00"), D("2000.0000")),  # 2000%: still 20% after one run
        ("c", "i", "s", "c", "CAPTURED", t, D("100.00"), D("500.0000")),   # upper case: not a repair
        ("d", "i", "s", "c", "captured", t, D("0.00"), D("5.0000")),       # zero amount: never offends
        ("e", "i", "s", "c", "captured", t, None, D("5.0000")),
        ("f", "i", "s", "c", "captured", t, D("3.00"), D("0.0050")),
        ("g", "i", "s", "c", "captured", t, D("1319.49"), D("3536.2332")),
    ])
    once = {r.event_id: r.interchange_fee for r in repairs.repair_fee_scale(events).collect()}
    assert once == {"a": D("10.0000"), "b": D("20.0000"), "c": D("500.0000"), "d": D("5.0000"),
                    "e": D("5.0000"), "f": D("0.0050"), "g": D("35.3623")}
    twice = {r.event_id: r.interchange_fee for r in repairs.repair_fee_scale(repairs.repair_fee_scale(events)).collect()}
    assert twice["b"] == D("0.2000")


def test_orphan_repair_rules(spark):
    import datetime as dt
    t = dt.datetime(2025, 5, 1, 12, 0)
    events = _events(spark, [
        ("e1", "i1", "s1", "k2", "authorized", t, D("5.00")),
        ("e0", "i9", "s9", "k2", "captured", t, D("6.00")),              # tie on time: smaller ID wins
        ("e2", "i2", "s2", "k1", "VC_ISSUED", t, D("7.00")),              # upper case does not start a card
        ("e3", "i3", "s3", None, "authorized", t, D("8.00")),             # null card: counted, never repaired
        ("e4", "i4", "s4", "k3", None, t, D("9.00")),                     # only null types: not an orphan
        ("e5", "i5", "s5", "k4", "reissued", t, D("1.00")),
        ("e6", "i6", "s6", "k5", "expired", t - dt.timedelta(days=1), None),
    ])
    orphans = sorted((r.virtual_card_id is None, r.virtual_card_id or "") for r in quality.dq_orphan_cards(events).collect())
    assert orphans == [(False, "k1"), (False, "k2"), (False, "k5"), (True, "")]
    added = {r.virtual_card_id: r for r in repairs.repair_orphan_cards(events).filter(F.col("event_id").startswith("fixevt_")).collect()}
    assert sorted(added) == ["k1", "k2", "k5"]
    assert [added[k].event_id for k in ("k1", "k2", "k5")] == ["fixevt_000001", "fixevt_000002", "fixevt_000003"]
    assert (added["k2"].invoice_id, added["k2"].amount) == ("i9", D("6.00"))
    assert added["k5"].amount is None and added["k5"].event_ts == t - dt.timedelta(days=1, minutes=1)
    later = {r.event_id for r in repairs.synthetic_issue_events(events, first_number=1_000_000).collect()}
    assert "fixevt_1000000" in later


def test_churn_backfill_rules(spark):
    import datetime as dt
    smbs = spark.createDataFrame([
        ("s1", "n", "x", "co", dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2), None, "small"),
        ("s2", "n", "x", "co", dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2), dt.datetime(2025, 2, 1), "small"),
        ("s3", "n", "x", "co", dt.datetime(2025, 1, 1), None, None, "small"),
        ("s4", "n", "x", "co", dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2), None, "small"),
        ("s5", "n", "x", "co", dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2), None, "small"),
    ], RAW_SCHEMAS["raw_smbs"])
    now = dt.datetime(2025, 12, 31, 8, 0)
    events = _events(spark, [
        ("e1", "i", "s1", "c", "captured", now - dt.timedelta(days=90)),
        ("e2", "i", "s2", "c", "captured", now - dt.timedelta(days=61)),
        ("e3", "i", "s3", "c", "captured", now - dt.timedelta(days=90)),
        ("e4", "i", "s4", "c", "captured", now - dt.timedelta(days=60)),   # exactly 60 days: stays
        ("e5", "i", "s5", "c", "Captured", now - dt.timedelta(days=90)),   # not an exact capture
        ("e6", "i", "x", "c", "captured", now),
    ])
    out = {r.smb_id: r.churned_at for r in repairs.backfill_churn(smbs, events).collect()}
    assert out == {"s1": now - dt.timedelta(days=30), "s2": now - dt.timedelta(days=1), "s3": None,
                   "s4": None, "s5": None}
    again = {r.smb_id: r.churned_at for r in repairs.backfill_churn(repairs.backfill_churn(smbs, events), events).collect()}
    assert again == out
    audit = {r.repair: r.rows_affected for r in repairs.repair_audit(smbs, events).collect()}
    assert audit["churn_backfill"] == 2
