"""Streaming jobs end with the same tables as the batch jobs, across restarts, repeated
deliveries and late events.  The input is built by the test."""

import datetime as dt
import os
import random
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from paymart.operators import facts, quality
from paymart.operators.staging import stg_payment_events
from paymart.session import STREAMING_STATE
from paymart.sources.ingest import ingest_raw_batch
from paymart.sources.schemas import RAW_SCHEMAS
from paymart.streaming import jobs
from paymart.streaming.source import event_stream, raw_stream
from tests.oracle_compare import rows_of


def _made_up_events():
    rnd = random.Random(3)
    t0 = dt.datetime(2025, 4, 1, 9, 0)
    rows = []
    for card in range(40):
        inv = f"i{card // 2}" if card % 9 else None
        cid = f"c{card}" if card % 13 else None
        start = "vc_issued" if card % 7 else ("reissued" if card % 2 else "authorized")
        kinds = [start, "authorized", "captured"] + (["chargeback"] if card % 5 == 0 else [])
        for step, kind in enumerate(kinds):
            amount = D("100.00") + card
            fee = (amount * D("0.025") * (100 if card % 11 == 0 else 1)).quantize(D("0.0001")) if kind == "captured" else None
            rows.append((f"e{card:03d}{step}", inv, f"s{card % 3}", cid, kind.upper() if card % 17 == 0 else kind,
                         t0 + dt.timedelta(hours=card + step * rnd.randint(1, 30)), amount, fee, None, None))
    rows += rows[::6]      # repeated deliveries
    rnd.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def batches(spark):
    """The made-up events cut into four groups, late chargebacks in the last."""
    rows = _made_up_events()
    late = [r for r in rows if r[4] == "chargeback"]
    rest = [r for r in rows if r[4] != "chargeback"]
    cut = len(rest) // 3
    return [rest[:cut], rest[cut:2 * cut], rest[2 * cut:], late]


@pytest.fixture(scope="module")
def whole(spark, batches):
    return spark.createDataFrame([r for b in batches for r in b], RAW_SCHEMAS["raw_payment_events"])


def _run(spark, root, batches, start):
    """Land the groups one at a time, restarting the stream from its checkpoint after
    each, so every group is a new run that resumes the last."""
    source = os.path.join(root, "source")
    checkpoint = os.path.join(root, "checkpoint")
    for rows in batches:
        spark.createDataFrame(rows, RAW_SCHEMAS["raw_payment_events"]).repartition(2).write.mode("append").parquet(source)
        start(event_stream(spark, source, max_files_per_trigger=1), checkpoint).awaitTermination()


def test_card_lifecycle_stream(spark, fresh_dir, batches, whole):
    table = os.path.join(fresh_dir, "cards")
    _run(spark, fresh_dir, batches, lambda s, c: jobs.stream_card_lifecycle(s, table, c))
    assert rows_of(jobs.read_card_lifecycle(spark, table)) == rows_of(facts.fct_payment_lifecycle(whole))


def test_invoice_rollup_stream(spark, fresh_dir, batches, whole):
    table = os.path.join(fresh_dir, "invoices")
    _run(spark, fresh_dir, batches, lambda s, c: jobs.stream_invoice_event_rollup(s, table, c))
    expected = facts.invoice_event_rollup(stg_payment_events(whole))
    assert rows_of(jobs.read_invoice_event_rollup(spark, table)) == rows_of(expected)


def test_orphan_stream(spark, fresh_dir, batches, whole):
    table = os.path.join(fresh_dir, "orphans")
    _run(spark, fresh_dir, batches, lambda s, c: jobs.stream_orphan_cards(s, table, c))
    got = rows_of(jobs.read_orphan_cards(spark, table))
    flags = quality.card_start_flags(whole.dropDuplicates(["event_id"]))
    expected = flags.filter((F.col("typed_rows") > 0) & ~F.col("has_start")).select(
        "virtual_card_id", "event_count", "first_event_ts")
    assert got == rows_of(expected)
    assert len(got[1]) > 0


def test_fee_alert_stream(spark, fresh_dir, batches, whole):
    sink = os.path.join(fresh_dir, "alerts")
    _run(spark, fresh_dir, batches, lambda s, c: jobs.stream_fee_anomalies(s, sink, c))
    expected = quality.dq_fee_ratio(whole).dropDuplicates(["event_id"]).withColumn("fee_pct", quality.fee_pct())
    got = rows_of(jobs.read_fee_alerts(spark, sink))
    assert got == rows_of(expected) and len(got[1]) > 0


def test_ingest_stream(spark, fresh_dir, batches, whole):
    store, quarantine = os.path.join(fresh_dir, "events"), os.path.join(fresh_dir, "quarantine")
    _run(spark, fresh_dir, batches, lambda s, c: jobs.stream_ingest_payment_events(spark, s, store, quarantine, c))
    batch_store = os.path.join(fresh_dir, "batch_events")
    expected = ingest_raw_batch(spark, whole, batch_store, os.path.join(fresh_dir, "batch_quarantine"))
    assert rows_of(jobs.read_ingested_events(spark, store)) == rows_of(expected)


def test_facts_from_landed_events_remember_no_ids(spark, fresh_dir, batches, whole):
    """Each job resumes after every landed group, repeated deliveries included."""
    path = lambda name: os.path.join(fresh_dir, name)
    for rows in (batches[0] + batches[1], batches[1] + batches[2] + batches[3]):
        spark.createDataFrame(rows, RAW_SCHEMAS["raw_payment_events"]).write.mode("append").parquet(path("source"))
        jobs.stream_ingest_payment_events(spark, event_stream(spark, path("source")), path("events"), path("quarantine"), path("landing")).awaitTermination()
        query = jobs.stream_card_lifecycle(event_stream(spark, path("events")), path("cards"), path("checkpoint"), unique=True)
        query.awaitTermination()
        assert len(query.lastProgress["stateOperators"]) == 1  # the cards alone
    assert rows_of(jobs.read_card_lifecycle(spark, path("cards"))) == rows_of(facts.fct_payment_lifecycle(whole))


@pytest.mark.parametrize("start, counted", [
    (jobs.stream_invoice_event_rollup, "lower(event_type) = 'captured'"),
    (jobs.stream_orphan_cards, "event_type NOT IN ('vc_issued', 'reissued')"),
])
def test_only_ids_of_counted_events_are_remembered(spark, fresh_dir, whole, start, counted):
    source, table, checkpoint = (os.path.join(fresh_dir, name) for name in ("source", "table", "checkpoint"))
    whole.write.parquet(source)
    query = start(event_stream(spark, source), table, checkpoint)
    query.awaitTermination()
    remembered = sum(state["numRowsUpdated"] for progress in query.recentProgress
                     for state in progress["stateOperators"] if state["operatorName"] == "dedupe")
    assert remembered == whole.filter(counted).select("event_id").distinct().count() > 0


def test_state_is_on_disk_in_any_session(spark, fresh_dir, batches, whole):
    """Also where the session names no state store; its own settings stay as they were."""
    plain = spark.newSession()
    kept = {key: plain.conf.get(key, None) for key in STREAMING_STATE}
    for key in STREAMING_STATE:
        plain.conf.unset(key)
    source, table, checkpoint = (os.path.join(fresh_dir, name) for name in ("source", "cards", "checkpoint"))
    try:
        before = {key: plain.conf.get(key, None) for key in STREAMING_STATE}
        whole.write.parquet(source)
        query = jobs.stream_card_lifecycle(event_stream(plain, source), table, checkpoint)
        query.awaitTermination()
        assert {key: plain.conf.get(key, None) for key in STREAMING_STATE} == before
    finally:
        for key, value in kept.items():
            if value is not None:
                plain.conf.set(key, value)
    operators = query.lastProgress["stateOperators"]
    assert operators and all(any(name.startswith("rocksdb") for name in state["customMetrics"]) for state in operators)


def test_compacted_log_reads_the_same(spark, fresh_dir, batches, whole):
    from paymart.streaming.source import compact_change_log

    table = os.path.join(fresh_dir, "cards")
    source = os.path.join(fresh_dir, "source")
    checkpoint = os.path.join(fresh_dir, "checkpoint")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, RAW_SCHEMAS["raw_payment_events"]).write.mode("append").parquet(source)
        jobs.stream_card_lifecycle(event_stream(spark, source, 1), table, checkpoint).awaitTermination()
        if i in (1, 2):
            assert compact_change_log(spark, table, ["virtual_card_id"]) > 0
    assert rows_of(jobs.read_card_lifecycle(spark, table)) == rows_of(facts.fct_payment_lifecycle(whole))


def test_overdue_reconciliations_stream(spark, fresh_dir):
    """Made-up captures and records; an invoice leaves the list when a record in time comes late."""
    at = lambda day, hour=0: dt.datetime(2025, 4, day, hour)
    capture = lambda n, inv, when, amount, kind="captured": (f"e{n}", inv, None, None, kind, when, amount, None, None, None)
    record = lambda n, inv, when: (f"r{n}", inv, None, when, "matched", None)
    never, late = capture(1, "never", at(1), D(5)), capture(2, "late", at(2), D(7))
    events = [[never, late, capture(3, "undated", at(1), D(1)), capture(4, None, at(1), D(1))],
              [never, capture(5, "late", at(1), None, "Captured"), capture(6, "in time", at(1), D(1)), capture(7, "never", at(3), D(6)),
               capture(8, "recent", at(26), D(1)), capture(9, "issued", at(1), D(1), "vc_issued")]]
    records = [[record(1, "late", at(5, 1)), record(2, "in time", at(9)), record(3, None, at(1))],
               [record(1, "late", at(5, 1)), record(4, "in time", at(5)), record(5, "undated", None), record(6, "no capture", at(1))]]
    tables = {"raw_payment_events": events, "raw_reconciliations": records}
    listed = []
    for n in range(2):
        streams = []
        for name, batches in tables.items():
            source = os.path.join(fresh_dir, name)
            spark.createDataFrame(batches[n], RAW_SCHEMAS[name]).repartition(2).write.mode("append").parquet(source)
            streams.append(raw_stream(spark, name, source, 1))
        jobs.stream_overdue_reconciliations(*streams, os.path.join(fresh_dir, "table"), os.path.join(fresh_dir, "checkpoint")).awaitTermination()
        found = jobs.read_overdue_reconciliations(spark, os.path.join(fresh_dir, "table"), as_of="2025-04-30")
        listed.append({r[0]: tuple(r)[1:] for r in found.collect()})
    assert set(listed[0]) == {"never", "undated"}
    assert listed[1] == {"never": (at(1), D(11), at(5), None), "late": (at(1), D(7), at(5), at(5, 1))}


def test_overdue_stream_keeps_no_second_state(spark, fresh_dir, whole):
    """A capture that comes twice counts once without a list of event IDs beside the captures."""
    source, records, table = (os.path.join(fresh_dir, name) for name in ("events", "records", "table"))
    whole.write.parquet(source)
    spark.createDataFrame([], RAW_SCHEMAS["raw_reconciliations"]).write.parquet(records)
    streams = event_stream(spark, source, 1), raw_stream(spark, "raw_reconciliations", records)
    query = jobs.stream_overdue_reconciliations(*streams, table, os.path.join(fresh_dir, "checkpoint"))
    query.awaitTermination()
    assert len(query.lastProgress["stateOperators"]) == 1
    captures = whole.dropDuplicates(["event_id"]).filter("lower(event_type) = 'captured' AND invoice_id IS NOT NULL")
    expected = {r[0]: r[1] for r in captures.groupBy("invoice_id").agg(F.sum("amount")).collect()}
    found = jobs.read_overdue_reconciliations(spark, table).select("invoice_id", "captured_amount").collect()
    assert {r[0]: r[1] for r in found} == expected
