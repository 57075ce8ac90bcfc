"""Repeated rows are found by their keys; only rows that share one are compared."""

import datetime as dt
import re
from decimal import Decimal as D

import pytest

from paymart.functions.copies import SHARED, distinct_rows, mark_shared
from paymart.operators import facts, repairs
from paymart.operators.staging import stg_payment_events
from paymart.sources.delivery import check_table
from paymart.sources.ingest import shared_keys, split_batch
from paymart.sources.schemas import RAW_SCHEMAS
from tests.oracle_compare import rows_of


def _events(spark):
    row = lambda n, card, kind: (f"e{n}", f"i{n % 3}", "s1", card, kind, dt.datetime(2025, 4, 1, n), D(5), None, None, None)
    rows = [row(1, "c1", "vc_issued"), row(2, "c1", "captured"), row(3, "c2", "captured"), row(4, "c2", "authorized"), row(3, "c2", "captured")]
    return spark.createDataFrame(rows, RAW_SCHEMAS["raw_payment_events"])


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture()
def no_own_broadcasts(spark):
    """A session that, left to itself, would shuffle both sides of every join."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _joins(df):
    return re.findall(r"(\w+Join) \[__key", df._jdf.queryExecution().executedPlan().toString())


def test_rows_alone_under_their_key_are_not_compared(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("b", 1), ("b", 2), ("c", 3), (None, 4), (None, 4)], "id string, n int")
    assert {(r.id, r[SHARED]) for r in mark_shared(rows, "id").collect()} == {("a", True), ("b", True), ("c", False), (None, True)}
    assert rows_of(distinct_rows(rows, "id")) == rows_of(rows.distinct())


def test_staged_events_move_only_shared_rows(spark):
    staged = stg_payment_events(_events(spark))
    assert staged.count() == 4
    assert re.match(r"Union", _plan(staged))


def test_delivery_moves_only_shared_rows(spark):
    checked = check_table("raw_payment_events", _events(spark))
    assert sorted((r.event_id, r.copies, r.status) for r in checked.collect()) == [
        ("e1", 1, "loaded"), ("e2", 1, "loaded"), ("e3", 2, "loaded"), ("e4", 1, "loaded")]
    assert re.match(r"Union", _plan(checked))


def test_only_events_of_orphan_cards_are_compared_in_full(spark):
    first = repairs.orphan_first_events(_events(spark))
    assert [(r.virtual_card_id, r.event_id) for r in first.collect()] == [("c2", "e3")]
    assert "LeftSemi" in _plan(first)


def test_card_fact_alone_groups_once_by_card(spark):
    assert not re.search(r"Aggregate \[virtual_card_id#\d+, invoice_id#\d+\]", _plan(facts.fct_payment_lifecycle(_events(spark))))


def test_staged_events_stay_where_they_are(spark, no_own_broadcasts):
    assert set(_joins(stg_payment_events(_events(spark)))) == {"BroadcastHashJoin"}


def test_loaded_batch_and_store_stay_where_they_are(spark, no_own_broadcasts):
    events = _events(spark)
    parts = split_batch(events, events.limit(1), shared_keys(events, events.limit(1), "event_id"))
    assert [_joins(part) for part in parts] == [["BroadcastHashJoin"]] * 3
    assert [sorted(r.event_id for r in part.collect()) for part in parts] == [["e2", "e4"], ["e1", "e3", "e3"], ["e1"]]


def test_events_of_other_cards_stay_where_they_are(spark, no_own_broadcasts):
    first = repairs.orphan_first_events(_events(spark))
    assert _joins(first) == ["BroadcastHashJoin"]
    assert [(r.virtual_card_id, r.event_id) for r in first.collect()] == [("c2", "e3")]
