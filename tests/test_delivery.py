"""Loading deliveries of the raw tables: made-up rows that break one rule each."""

import datetime as dt
import os

import pytest

from paymart.sources import delivery, sinks
from paymart.sources.raw import RawTables
from paymart.sources.schemas import PRIMARY_KEYS, RAW_SCHEMAS

DAY = dt.datetime(2025, 1, 1)


def tables(spark, **rows):
    """Raw tables from {table: rows given as {column: value}}; other columns are null."""
    made = [spark.createDataFrame([tuple(r.get(c) for c in s.fieldNames()) for r in rows.get(t[4:], [])], s) for t, s in RAW_SCHEMAS.items()]
    return RawTables(*made)


def sample(spark):
    account = lambda i, **more: {"smb_id": i, "enrolled_at": DAY, **more}
    invoice = lambda i, smb: {"invoice_id": i, "smb_id": smb, "invoice_sent_at": DAY}
    event = lambda i, inv, **more: {"event_id": i, "invoice_id": inv, "event_ts": DAY, **more}
    return tables(
        spark,
        smbs=[account("s1"), account("s1"), account("s1"), account("s2", state="California"), account("s3", industry="a"),
              account("s3", industry="b"), account(None), {"smb_id": "s4"}],
        acquisitions=[{"acquisition_id": "a1", "smb_id": "s1", "acquired_at": DAY}, {"acquisition_id": "a2", "smb_id": "s2", "acquired_at": DAY}],
        invoices=[invoice("i1", "s1"), invoice("i2", "s2"), invoice("i3", None), invoice("i4", "nobody")],
        payment_events=[event("e1", "i1", smb_id="nobody"), event("e2", "i2"), event("e3", "i2"), event("e4", None), event("e4", None),
                        event("e5", "i4", decline_reason="x" * 51)],
        reconciliations=[{"reconciliation_id": "r1", "invoice_id": "i1"}, {"reconciliation_id": "r2", "invoice_id": "i2"}],
    )


def test_rejections_cascade_and_counts_add_up(spark, fresh_dir):
    counts = delivery.load_delivery(spark, sample(spark), fresh_dir).collect()
    assert {r.table_name: tuple(r)[1:] for r in counts} == {
        "raw_smbs": (8, 2, 5, 0, 1), "raw_acquisitions": (2, 0, 0, 1, 1), "raw_interchange_rates": (0, 0, 0, 0, 0),
        "raw_invoices": (4, 0, 0, 2, 2), "raw_payment_events": (6, 1, 1, 2, 2), "raw_reconciliations": (2, 0, 0, 1, 1),
    }
    assert all(r.received_rows == sum(tuple(r)[2:]) for r in counts)
    loaded = delivery.loaded_tables(spark, fresh_dir).as_dict()
    keys = {t: sorted(r[0] for r in df.select(PRIMARY_KEYS[t]).collect()) for t, df in loaded.items()}
    assert keys == {"raw_smbs": ["s1"], "raw_acquisitions": ["a1"], "raw_interchange_rates": [], "raw_invoices": ["i1", "i3"],
                    "raw_payment_events": ["e1", "e4"], "raw_reconciliations": ["r1"]}
    assert all(df.schema == RAW_SCHEMAS[t] for t, df in loaded.items())
    reasons = {r.smb_id: r.reason for r in delivery.rejected_rows(spark, fresh_dir, "raw_smbs").collect()}
    assert reasons == {"s2": "state is longer than 2", "s3": "smb_id has differing rows", None: "smb_id is null", "s4": "enrolled_at is null"}
    reasons = {r.event_id: r.reason for r in delivery.rejected_rows(spark, fresh_dir, "raw_payment_events").collect()}
    assert reasons == {"e2": "invoice_id is not in raw_invoices", "e3": "invoice_id is not in raw_invoices", "e5": "decline_reason is longer than 50"}


def test_loading_again_changes_nothing_and_a_stopped_load_keeps_the_old_delivery(spark, fresh_dir, monkeypatch):
    first = delivery.load_delivery(spark, sample(spark), fresh_dir).collect()
    rows = lambda: {t: sorted(map(str, df.collect())) for t, df in delivery.loaded_tables(spark, fresh_dir).as_dict().items()}
    before = rows()
    assert delivery.load_delivery(spark, sample(spark), fresh_dir).collect() == first and rows() == before
    check = delivery.check_table

    def stop(table, *rest):
        if table == "raw_payment_events":
            raise RuntimeError("stopped")
        return check(table, *rest)

    monkeypatch.setattr(delivery, "check_table", stop)
    with pytest.raises(RuntimeError):
        delivery.load_delivery(spark, tables(spark), fresh_dir)
    assert rows() == before


def test_rebuilding_a_model_leaves_a_bounded_number_of_copies(spark, fresh_dir):
    elsewhere = sinks.materialize_model(spark.range(1), fresh_dir)
    sinks._written.clear()  # as if another process had written it
    read = None
    for i in range(10):
        sinks.materialize_model(spark.range(i + 1), fresh_dir)
        if i == 8:
            read = sinks.read_model(spark, fresh_dir)
    copies = os.listdir(os.path.join(fresh_dir, "versions"))
    assert len(copies) == sinks.COPIES + 1 and elsewhere in copies
    assert sinks.read_model(spark, fresh_dir).count() == 10 and read.count() == 9
