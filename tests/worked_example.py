"""A small hand-built set of raw tables whose model outputs were derived by hand.

Five accounts and eight invoices; the card IDs are chosen so that every card hashes to
the visa network.  Card c4a is never issued (an orphan), c3d's fee is stored 100 times too
large, and c3d is the replacement of the expired c2.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import DataFrame, SparkSession

from paymart.sources.schemas import RAW_SCHEMAS


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


SMBS = [
    ("s1", " Alder Goods ", "Retail", "co", ts("2025-01-10 00:00"), ts("2025-01-12 00:00"), None, "small"),
    ("s2", "Birch Supply", "retail", "ca", ts("2025-01-20 00:00"), ts("2025-01-20 00:00"), None, "large"),
    ("s3", "Cedar Shop", "retail", "tx", ts("2025-01-25 00:00"), None, None, "small"),
    ("s4", "Dogwood Services", "services", "ny", ts("2025-12-05 00:00"), ts("2025-12-06 00:00"), None, "mid"),
    ("s5", "Elm Works", "services", "wa", ts("2026-02-02 00:00"), ts("2026-02-03 00:00"), None, "small"),
]

ACQUISITIONS = [
    ("a1", "s1", "organic", "organic_202501", D("10.00"), ts("2025-01-01 00:00")),
    ("a2", "s2", "ORGANIC", "organic_202501", D("20.00"), ts("2025-01-01 00:00")),
    ("a3", "s3", "organic", "organic_202501", D("30.00"), ts("2025-01-01 00:00")),
    ("a4", "s4", "webinar", "webinar_202512", D("100.00"), ts("2025-11-20 00:00")),
]

RATES = [
    ("r1", "VISA", "retail", 260, dt.date(2024, 10, 1)),
    ("r2", "visa", "Services", 250, dt.date(2024, 10, 1)),
]

INVOICES = [
    ("i1", "s1", "p1", D("1000.00"), ts("2025-01-15 10:00"), dt.date(2025, 2, 14)),
    ("i2", "s1", "p1", D("200.00"), ts("2025-03-03 10:00"), dt.date(2025, 4, 2)),
    ("i3", "s2", "p2", D("400.00"), ts("2025-03-10 10:00"), dt.date(2025, 4, 9)),
    ("i4", "s4", "p3", D("100.00"), ts("2026-01-08 10:00"), dt.date(2026, 2, 7)),
    ("i5", "s4", "p3", D("800.00"), ts("2026-02-10 10:00"), dt.date(2026, 3, 12)),
    ("i6", "s5", "p4", D("50.00"), ts("2026-02-20 10:00"), None),
    ("i7", "s4", "p3", D("300.00"), ts("2026-02-15 10:00"), dt.date(2026, 3, 17)),
    ("i8", "s4", "p5", D("600.00"), ts("2026-02-16 10:00"), dt.date(2026, 3, 18)),
]


def _event(eid, inv, smb, card, kind, when, amount, fee=None, decline=None, chargeback=None):
    return (eid, inv, smb, card, kind, ts(when), amount, fee, decline, chargeback)


EVENTS = [
    _event("e01", "i1", "s1", "c1b", "vc_issued", "2025-01-15 10:30", D("1000.00")),
    _event("e02", "i1", "s1", "c1b", "authorized", "2025-01-16 10:00", D("1000.00")),
    _event("e03", "i1", "s1", "c1b", "captured", "2025-01-16 10:30", D("1000.00"), D("25.0000")),
    _event("e04", "i2", "s1", "c2", "vc_issued", "2025-03-03 10:30", D("200.00")),
    _event("e05", "i2", "s1", "c2", "expired", "2025-03-05 10:30", None),
    _event("e06", "i2", "s1", "c3d", "reissued", "2025-03-05 11:00", D("200.00")),
    _event("e07", "i2", "s1", "c3d", "authorized", "2025-03-05 16:45", D("200.00")),
    _event("e08", "i2", "s1", "c3d", "captured", "2025-03-05 17:00", D("200.00"), D("500.0000")),
    _event("e09", "i3", "s2", "c4a", "authorized", "2025-03-11 10:00", D("400.00")),
    _event("e10", "i3", "s2", "c4a", "captured", "2025-03-11 10:29", D("400.00"), D("10.0000")),
    _event("e11", "i3", "s2", "c4a", "chargeback", "2025-04-01 10:00", D("400.00"), None, None, "fraud"),
    _event("e12", "i4", "s4", "c5", "vc_issued", "2026-01-08 10:30", D("100.00")),
    _event("e13", "i4", "s4", "c5", "declined", "2026-01-08 12:30", D("100.00"), None, "insufficient_funds"),
    _event("e14", "i5", "s4", "c6b", "vc_issued", "2026-02-10 10:30", D("800.00")),
    _event("e15", "i5", "s4", "c6b", "authorized", "2026-02-11 22:00", D("800.00")),
    _event("e16", "i5", "s4", "c6b", "captured", "2026-02-11 22:30", D("800.00"), D("20.0000")),
    _event("e17", "i7", "s4", "c7", "vc_issued", "2026-02-15 10:30", D("300.00")),
    _event("e18", "i7", "s4", "c7", "authorized", "2026-02-15 22:00", D("300.00")),
    _event("e19", "i7", "s4", "c7", "captured", "2026-02-15 22:30", D("300.00"), D("7.5000")),
    _event("e20", "i8", "s4", "c8d", "vc_issued", "2026-02-16 10:30", D("600.00")),
    _event("e21", "i8", "s4", "c8d", "authorized", "2026-02-16 13:00", D("600.00")),
    _event("e22", "i8", "s4", "c8d", "captured", "2026-02-16 13:30", D("600.00"), D("15.0000")),
]

RECONCILIATIONS = [
    ("r1", "i1", D("1000.00"), ts("2025-01-20 10:30"), "matched", "ERP_A"),
    ("r2", "i2", D("196.00"), ts("2025-03-06 17:00"), "partial", "ERP_B"),
    ("r3", "i3", D("380.00"), ts("2025-03-12 10:29"), "Partial", "erp_a"),
    ("r4", "i7", D("300.00"), ts("2026-02-19 22:31"), "matched", "MANUAL"),
    ("r5", "i8", None, ts("2026-02-17 13:30"), "unmatched", "ERP_A"),
    ("r6", "i8", D("600.00"), ts("2026-02-18 13:30"), "matched", "ERP_A"),
]


def raw_tables(spark: SparkSession) -> dict[str, DataFrame]:
    rows = {
        "raw_smbs": SMBS, "raw_acquisitions": ACQUISITIONS, "raw_interchange_rates": RATES,
        "raw_invoices": INVOICES, "raw_payment_events": EVENTS, "raw_reconciliations": RECONCILIATIONS,
    }
    return {name: spark.createDataFrame(data, RAW_SCHEMAS[name]) for name, data in rows.items()}
