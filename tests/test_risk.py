"""Risk reports over a few made-up rows, checked against values worked out by hand."""

import datetime as dt
from decimal import Decimal as D

from paymart.operators import risk


def test_payer_shares_count_invoices_without_a_payer(spark):
    rows = [("a", D(10), True), ("a", D(20), True), ("a", D(5), False), ("b", D(30), True), ("c", None, True),
            (None, D(40), True), *[(None, D(7), False)] * 4]
    invoices = spark.createDataFrame(rows, "payer_id string, invoice_amount decimal(12,2), was_captured boolean")
    found = {r[0]: tuple(r)[1:] for r in risk.payer_concentration(invoices).collect()}
    assert found == {
        "a": (3, D(30), 30.0, 30.0, 1, 30.0, 30.0),
        "b": (1, D(30), 10.0, 30.0, 2, 50.0, 60.0),
        "c": (1, D(0), 10.0, 0.0, 2, 50.0, 60.0),
    }
    assert risk.payer_concentration(invoices.limit(0)).count() == 0


def test_decline_rates_are_over_all_started_cards(spark):
    day = dt.datetime(2025, 1, 5)
    cards = [
        ("s1", day, None, "declined", "limit", None),
        ("s1", day, None, "declined", "limit", None),
        ("s1", day, None, "captured", "limit", None),
        ("s1", None, day, "chargebacked", "limit", None),
        ("s1", None, None, "declined", "limit", None),  # never started
        ("s9", day, None, "declined", "limit", None),  # unknown account
    ]
    lifecycle = spark.createDataFrame(cards, "smb_id string, issued_at timestamp_ntz, reissued_at timestamp_ntz, "
                                             "final_status string, decline_reason string, chargeback_reason string")
    smbs = spark.createDataFrame([("s1", "retail")], "smb_id string, industry string")
    month = dt.date(2025, 1, 1)
    assert {tuple(r) for r in risk.decline_reason_breakdown(lifecycle, smbs).collect()} == {
        (month, "retail", "declined", "limit", 2, 4, 50.0),
        (month, "retail", "chargebacked", None, 1, 4, 25.0),
    }


def test_aging_splits_what_was_open_at_the_date(spark):
    sent, due = dt.datetime(2025, 1, 1), lambda n: dt.date(2025, 6, 30) - dt.timedelta(days=n)
    rows = [("a", D(1), sent, due(-5), None), ("a", D(2), sent, due(0), None), ("a", D(4), sent, due(1), None), ("a", D(8), sent, due(30), None),
            ("a", D(16), sent, due(31), None), ("a", D(32), sent, due(61), None), ("a", D(64), sent, due(91), None), ("a", D(128), sent, None, None),
            ("a", None, sent, due(1), None), ("a", D(-3), sent, due(1), dt.datetime(2025, 6, 30)),  # captured on the date: still open
            ("a", D(999), sent, due(1), dt.datetime(2025, 6, 29, 23, 59)), ("a", D(999), dt.datetime(2025, 6, 30), due(1), None),
            (None, None, sent, None, None), ("paid", D(5), sent, due(1), sent)]
    invoices = spark.createDataFrame(rows, "smb_id string, invoice_amount decimal(12,2), invoice_sent_at timestamp_ntz, due_date date, first_captured_at timestamp_ntz")
    found = {r[0]: tuple(r)[1:] for r in risk.receivables_aging(invoices, "2025-06-30").collect()}
    assert found == {"a": (10, D(252), D(3), D(9), D(16), D(32), D(64), D(128)), None: (1, *[D(0)] * 7)}
    assert found["a"][1] == sum(found["a"][2:])


def test_chargebacks_build_up_by_month(spark):
    at = lambda month, day: dt.datetime(2025, month, day)
    cards = [(at(1, 31), at(2, 1), D(10)), (at(1, 1), at(4, 30), None), (at(1, 2), None, D(99)), (at(1, 3), dt.datetime(2024, 1, 1), D(5)),
             (at(3, 1), None, D(1)), (None, at(2, 1), D(7)), (at(6, 1), None, D(1)), (at(1, 4), at(9, 1), D(50))]
    lifecycle = spark.createDataFrame(cards, "captured_at timestamp_ntz, chargeback_at timestamp_ntz, amount decimal(12,2)")
    found = sorted(tuple(r) for r in risk.chargeback_development(lifecycle, "2025-05-01").collect())
    january, march = dt.date(2025, 1, 1), dt.date(2025, 3, 1)
    assert found == [(january, 0, 5, 1, D(5), 20.0), (january, 1, 5, 2, D(15), 40.0), (january, 2, 5, 2, D(15), 40.0),
                     (january, 3, 5, 3, D(15), 60.0), (january, 4, 5, 3, D(15), 60.0),
                     *[(march, n, 1, 0, D(0), 0.0) for n in range(3)]]


def test_overcharged_invoices_net_of_chargebacks(spark):
    invoices = spark.createDataFrame(
        [("twice", D(10)), ("returned", D(10)), ("exact", D(10)), ("unknown", None), ("no card", D(-5)), ("quiet", D(1)), ("credit", D(-3))],
        "invoice_id string, invoice_amount decimal(12,2)").selectExpr("*", "'s' smb_id", "'p' payer_id")
    events = [("twice", "c1", "captured", D(10)), ("twice", "c1", "captured", D(10)), ("twice", "c2", "captured", None), ("twice", "c3", "authorized", D(99)),
              ("returned", "c4", "captured", D(15)), ("returned", "c5", "chargeback", D(15)), ("exact", "c6", "captured", D(10)),
              ("unknown", "c7", "captured", D(10)), ("no card", None, "captured", None), (None, "c8", "captured", D(99)), ("lost", "c9", "captured", D(9))]
    events = spark.createDataFrame(events, "invoice_id string, virtual_card_id string, event_type string, amount decimal(12,2)")
    found = {r.invoice_id: tuple(r)[4:] for r in risk.overcharged_invoices(invoices, events).collect()}
    assert found == {"twice": (3, 2, D(20), D(0), D(10)), "returned": (1, 1, D(15), D(15), D(0)), "no card": (1, 0, D(0), D(0), D(5)),
                     "credit": (0, 0, D(0), D(0), D(3))}
