"""Statements, track records and restated figures over a few made-up rows, worked out by hand."""

import datetime as dt
import os
from decimal import Decimal as D

from paymart.operators import accounts, oracle, restatement
from paymart.plans import queries
from tests.oracle_compare import _norm, duckdb_over


def at(month, day, hour=0):
    return dt.datetime(2025, month, day, hour)


def test_statement_carries_the_balance_through_quiet_months(spark):
    invoices = spark.createDataFrame([
        ("i1", "a", D(100), at(1, 5), at(3, 2), D(2)),
        ("i2", "a", D(10), at(1, 9), at(1, 1), D(1)),     # captured before it was sent: settled when sent
        ("i3", "a", None, at(3, 1), None, None),
        ("i4", "a", D(7), at(5, 1), at(6, 1), D(5)),      # captured on the last date itself: too late
        ("i5", None, D(3), at(5, 31), None, None),
        ("i6", "late", D(3), at(6, 1), None, None),
    ], "invoice_id string, smb_id string, invoice_amount decimal(12,2), invoice_sent_at timestamp_ntz, first_captured_at timestamp_ntz, total_interchange_fee decimal(22,4)")
    chargebacks = spark.createDataFrame([("i1", at(4, 9)), ("i1", at(4, 1)), ("i1", None), ("i2", dt.datetime(2024, 1, 1)), (None, at(4, 1))],
                                        "invoice_id string, chargeback_at timestamp_ntz")
    found = {(r[0], r[1].month): tuple(r)[2:] for r in accounts.account_statement(invoices, chargebacks, "2025-02-15", "2025-06-01").collect()}
    zero = D(0)
    assert found == {
        ("a", 2): (D(100), zero, zero, zero, zero, D(100)),
        ("a", 3): (D(100), zero, D(100), D(2), zero, zero),
        ("a", 4): (zero, zero, zero, zero, D(100), zero),
        ("a", 5): (zero, D(7), zero, zero, zero, D(7)),
        ("a", 6): (D(7), zero, zero, zero, zero, D(7)),
        (None, 5): (zero, D(3), zero, zero, zero, D(3)),
        (None, 6): (D(3), zero, zero, zero, zero, D(3)),
    }
    assert accounts.account_statement(invoices.limit(0), chargebacks).count() == 0


def test_track_record_holds_only_what_other_cards_did_before(spark):
    none = None
    cards = [
        ("c1", "i1", "a", at(1, 1, 9), none, none, none, at(1, 2), D(50), "captured"),
        ("c2", "i1", "a", none, at(1, 1, 9), none, none, none, none, "in_flight_post_reissue"),  # starts with c1
        ("c3", "i2", "a", at(1, 2), none, at(1, 1), none, none, D(5), "declined"),               # declined before its own start
        ("c4", "i3", "a", at(1, 2, 1), none, none, none, none, D(5), "in_flight"),
        ("c5", "i1", "b", at(2, 1), none, none, none, none, D(5), "in_flight"),
        ("c6", "i2", "a", none, none, none, at(1, 1), at(1, 1), none, "chargebacked"),           # never started
        ("c7", none, none, at(3, 1), none, none, none, none, D(5), "in_flight"),
        (none, "i1", "a", at(1, 1), none, at(1, 1), at(1, 1), at(1, 1), D(999), "chargebacked"),
    ]
    lifecycle = spark.createDataFrame(cards, "virtual_card_id string, invoice_id string, smb_id string, issued_at timestamp_ntz, reissued_at timestamp_ntz, "
                                             "declined_at timestamp_ntz, chargeback_at timestamp_ntz, captured_at timestamp_ntz, amount decimal(12,2), final_status string")
    invoices = spark.createDataFrame([("i1", "p"), ("i2", "q"), (None, "r")], "invoice_id string, payer_id string")
    found = {r[0]: tuple(r)[4:11] for r in accounts.card_track_record(lifecycle, invoices).collect()}
    assert found == {
        "c1": (0, 1, 1, D(0), 0, 0, 0),
        "c2": (0, 1, 1, D(0), 0, 0, 0),
        "c3": (2, 0, 1, D(0), 0, 0, 1),
        "c4": (3, 1, 1, D(50), none, none, none),
        "c5": (0, 0, 0, D(0), 2, 0, 0),
        "c7": (none,) * 7,
    }


def test_restatement_lists_each_changed_figure(spark):
    columns = "channel string, cohort_month date, accounts long, revenue decimal(12,2)"
    month = dt.date(2025, 1, 1)
    mart = lambda *rows: {"mart_channel_unit_economics": spark.createDataFrame(list(rows), columns)}
    before = mart(("ads", month, 1, D(10)), ("web", month, 2, None), (None, month, 3, D(1)), ("gone", month, 4, None))
    after = mart(("ads", month, 1, D(9)), ("web", month, 2, None), (None, month, 3, None))
    name = "mart_channel_unit_economics"
    assert {tuple(r) for r in restatement.restatement_report(before, after).collect()} == {
        (name, month, "ads", None, None, "revenue", 10.0, 9.0), (name, month, None, None, None, "revenue", 1.0, None),
        (name, month, "gone", None, None, "accounts", 4.0, None)}
    assert restatement.restatement_report(before, before).count() == 0


def test_restatement_of_the_repaired_events_matches_two_builds_in_sql(spark, data_dir):
    location = os.path.join(data_dir, "odd")

    def build(con):
        found = {}
        for mart, keys in restatement.MART_KEYS.items():
            rows = con.execute(oracle.statement(mart))
            names = [c[0] for c in rows.description]
            for row in rows.fetchall():
                values = dict(zip(names, row))
                key = tuple(_norm(values[keys[k]]) if k in keys else None for k in restatement.KEY_TYPES)
                found |= {(mart, *key, c): float(v) for c, v in values.items() if c not in keys.values() and v is not None}
        return found

    reported, repaired = duckdb_over(location), duckdb_over(location)
    repaired.execute("CREATE TABLE repaired AS " + oracle.statement("repair_planted_defects"))
    repaired.execute("CREATE OR REPLACE VIEW raw_payment_events AS SELECT * FROM repaired")
    old, new = build(reported), build(repaired)
    expected = {(*key, old.get(key), new.get(key)) for key in old.keys() | new.keys() if old.get(key) != new.get(key)}
    assert expected
    assert {tuple(_norm(v) if i < 6 else v for i, v in enumerate(r)) for r in queries.restatement_report(spark, location).collect()} == expected
