"""Stored tables: atomic model replacement, appends, clustered layout and batch loads."""

import datetime as dt
import glob
import os
from decimal import Decimal as D
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from paymart.sources import sinks
from paymart.sources.ingest import ingest_raw_batch, shared_keys, with_key_hash
from paymart.sources.raw import raw_scan
from paymart.sources.schemas import RAW_SCHEMAS
from paymart.sources.storage import shared_root


def test_materialize_replaces_all_at_once(spark, fresh_dir, data_dir):
    target = os.path.join(fresh_dir, "model")
    invoices = raw_scan(spark, os.path.join(data_dir, "sf0.001"), "raw_invoices")
    sinks.materialize_model(invoices.limit(10), target)
    first = sinks.committed_version(spark, target)
    sinks.materialize_model(invoices, target)
    back = sinks.read_model(spark, target)
    assert back.exceptAll(invoices).count() == 0 and invoices.exceptAll(back).count() == 0
    assert back.schema == invoices.schema
    # A write that never committed is invisible.
    invoices.limit(3).write.parquet(os.path.join(target, "versions", "99999999999999999999-dead"))
    assert sinks.committed_version(spark, target) > first
    assert sinks.read_model(spark, target).count() == invoices.count()


def test_bulk_append_by_name(spark, fresh_dir):
    schema = RAW_SCHEMAS["raw_reconciliations"]
    target = os.path.join(fresh_dir, "recs")
    rows = [("r1", "i1", D("1.00"), dt.datetime(2025, 1, 1), "matched", "A"),
            ("r1", "i1", D("1.00"), dt.datetime(2025, 1, 1), "matched", "A")]
    df = spark.createDataFrame(rows, schema)
    df.write.parquet(target)
    sinks.bulk_append(df.limit(0), target)
    assert spark.read.parquet(target).count() == 2
    sinks.bulk_append(df.select("source_system", "reconciliation_id"), target)
    back = spark.read.parquet(target)
    assert back.columns == schema.fieldNames()
    assert back.count() == 4
    assert back.filter(F.col("invoice_id").isNull()).count() == 2


def test_clustered_write_keeps_rows_and_buckets(spark, fresh_dir, data_dir):
    events = raw_scan(spark, os.path.join(data_dir, "sf0.001"), "raw_payment_events")
    target = os.path.join(fresh_dir, "clustered")
    back = sinks.clustered_write(events, "test_clustered_events", target, partition_by="event_month",
                                 partition_expr=F.date_format("event_ts", "yyyy-MM"), buckets=4)
    assert back.columns == events.columns
    assert back.exceptAll(events).count() == 0 and events.exceptAll(back).count() == 0
    months = [d for d in os.listdir(target) if d.startswith("event_month=")]
    assert months
    for month in months:
        names = [os.path.basename(p) for p in glob.glob(os.path.join(target, month, "*.parquet"))]
        buckets = {n.split("_")[-1].split(".")[0] for n in names}
        assert len(buckets) <= 4
    # Joins on the bucket key read the table without a shuffle of its side.
    plan = spark.table("test_clustered_events").groupBy("invoice_id").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(invoice_id" not in plan


def _events(spark, rows):
    return spark.createDataFrame([r + (None,) * (10 - len(r)) for r in rows], RAW_SCHEMAS["raw_payment_events"])


def test_ingest_quarantines_and_is_idempotent(spark, fresh_dir):
    t = dt.datetime(2025, 6, 1, 9, 0)
    batch = _events(spark, [
        ("e1", "i1", "s1", "c1", "captured", t, D("5.00")),
        ("e1", "i1", "s1", "c1", "captured", t, D("5.00")),   # identical repeat: kept once
        ("e2", "i1", "s1", "c1", "vc_issued", t, D("5.00")),
        ("e2", "i1", "s1", "c1", "vc_issued", t, D("6.00")),   # differing copies: both quarantined
        (None, "i1", "s1", "c1", "authorized", t),
        ("e3", "i1", "s1", "c1", " Expired ", None),
    ])
    store, quarantine = os.path.join(fresh_dir, "events"), os.path.join(fresh_dir, "quarantine")
    stored = ingest_raw_batch(spark, batch, store, quarantine)
    assert sorted(r.event_id for r in stored.collect()) == ["e1"]
    reasons = sorted(r.reason for r in spark.read.parquet(quarantine).collect())
    assert reasons == ["conflicting_copies_in_batch", "conflicting_copies_in_batch", "null_event_id", "null_event_ts"]
    again = ingest_raw_batch(spark, batch, store, quarantine)
    assert again.count() == 1 and spark.read.parquet(quarantine).count() == 4
    later = _events(spark, [("e1", "i1", "s1", "c1", "captured", t, D("9.99")),
                            ("e4", "i1", "s1", "c1", "chargeback", t, D("5.00"))])
    stored = ingest_raw_batch(spark, later, store, quarantine)
    assert sorted(r.event_id for r in stored.collect()) == ["e1", "e4"]
    assert "conflicts_with_stored" in {r.reason for r in spark.read.parquet(quarantine).collect()}
    empty = ingest_raw_batch(spark, later.limit(0), store, quarantine)
    assert empty.count() == 2


def test_a_cluster_must_name_its_shared_folder():
    """Stand-ins for a cluster session with and without the setting."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda folder: None)
    session = lambda conf: SimpleNamespace(sparkContext=context, conf=conf)
    assert shared_root(session({"spark.checkpoint.dir": "hdfs:///shared/"})) == "hdfs:///shared"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(session({"spark.sql.warehouse.dir": "/warehouse"}))


def test_only_shared_keys_need_a_closer_look(spark):
    """Keys that a batch repeats or the store holds; not those that stand alone on either side."""
    keys = lambda *values: spark.createDataFrame([(v,) for v in values], "event_id string")
    found = shared_keys(keys("alone", "twice", "twice", "stored"), keys("stored", "old", "old"), "event_id")
    expected = with_key_hash(keys("twice", "stored"), "event_id").select("__key")
    assert sorted(found.collect()) == sorted(expected.collect())
