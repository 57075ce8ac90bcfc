"""Approximate quantiles stay within their rank tolerance; the incremental invoice refresh
equals a full rebuild."""

import math
import os

import pytest
from pyspark.sql import functions as F

from paymart.operators import approx, facts
from paymart.plans.incremental import initial_fct_invoices, refresh_fct_invoices
from paymart.plans import queries
from paymart.sources.raw import RawTables
from paymart.sources.sinks import read_model
from tests.oracle_compare import rows_of


def _within_rank(values, got, q):
    n = len(values)
    target = math.ceil(q * n)
    ordered = sorted(values)
    positions = [i + 1 for i, v in enumerate(ordered) if v == got]
    return positions and min(abs(p - target) for p in positions) <= 0.01 * n


@pytest.fixture(scope="module")
def location(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_capture_hour_quantiles(spark, location):
    cards = queries.card_network_assign(spark, location)
    keys = ["issue_month", "industry", "card_network"]
    groups = {}
    for r in cards.filter(F.col("hours_to_capture").isNotNull()).select(*keys, "hours_to_capture").collect():
        groups.setdefault(tuple(r[k] for k in keys), []).append(r.hours_to_capture)
    got = approx.approx_capture_hours_quantiles(cards).collect()
    assert len(got) == len(groups)
    for r in got:
        values = groups[tuple(r[k] for k in keys)]
        assert r.captured_cards == len(values)
        for q, v in ((0.5, r.p50_hours), (0.9, r.p90_hours), (0.99, r.p99_hours)):
            assert _within_rank(values, v, q)


def test_days_to_cash_quantiles(spark, location):
    fct = queries.fct_invoices(spark, location)
    groups = {}
    for r in fct.filter(F.col("days_to_cash").isNotNull()).select("invoice_month", "days_to_cash").collect():
        groups.setdefault(r.invoice_month, []).append(r.days_to_cash)
    got = approx.approx_days_to_cash_median(fct).collect()
    assert len(got) == len(groups)
    for r in got:
        values = groups[r.invoice_month]
        assert r.captured_invoices == len(values)
        assert _within_rank(values, r.p50_days, 0.5) and _within_rank(values, r.p90_days, 0.9)


def test_incremental_refresh_equals_full_rebuild(spark, data_dir, fresh_dir):
    raw = RawTables.load(spark, os.path.join(data_dir, "odd"))
    cut = F.lit("2025-11-15 00:00:00").cast("timestamp_ntz")
    inv_old = F.col("invoice_sent_at") < cut
    ev_old = F.col("event_ts") < cut
    rc_old = F.coalesce(F.col("reconciled_at") < cut, F.lit(True))
    history, fact = os.path.join(fresh_dir, "history"), os.path.join(fresh_dir, "fact")
    first = initial_fct_invoices(spark, history, fact, raw.invoices.filter(inv_old),
                                 raw.events.filter(ev_old), raw.reconciliations.filter(rc_old))
    before = {r.invoice_id: r for r in first.collect()}
    batch = (raw.invoices.filter(~inv_old), raw.events.filter(~ev_old), raw.reconciliations.filter(~rc_old))
    after = refresh_fct_invoices(spark, history, fact, *batch)
    full = facts.fct_invoices(raw.invoices, raw.events, raw.reconciliations)
    assert rows_of(after) == rows_of(full)
    touched = {r.invoice_id for df in batch for r in df.select("invoice_id").collect()}
    for r in after.collect():
        if r.invoice_id not in touched and r.invoice_id in before:
            assert r == before[r.invoice_id]
    refresh_fct_invoices(spark, history, fact, *batch)
    assert rows_of(read_model(spark, fact)) == rows_of(full)
