"""Stored tables keep their columns, their place and their rows apart."""

import os

from paymart.plans import queries
from paymart.sources.sinks import bulk_append, read_model
from paymart.sources.storage import job_location


def test_append_with_fewer_columns_keeps_the_others(spark, fresh_dir):
    target = fresh_dir + "/table"
    spark.createDataFrame([(1, "a")], "id long, name string").write.parquet(target)
    for i in (2, 3, 4):
        bulk_append(spark.createDataFrame([(i, "ignored")], "id long, name string"), target, columns=["id"])
    for file in os.listdir(target):
        if file.endswith(".parquet"):
            assert spark.read.parquet(f"{target}/{file}").columns == ["id", "name"]
    assert {tuple(r) for r in spark.read.parquet(target).collect()} == {(1, "a"), (2, None), (3, None), (4, None)}


def test_clustered_tables_of_two_folders_stay_apart(spark, data_dir):
    small, odd = (os.path.join(data_dir, f) for f in ("sf0.001", "odd"))
    first = queries.clustered_write(spark, small)
    queries.clustered_write(spark, odd)
    assert first.count() == spark.read.parquet(small + "/raw_payment_events.parquet").count()


def test_job_location_does_not_depend_on_the_session(spark):
    assert job_location(spark, "job", "input").startswith(spark.conf.get("spark.sql.warehouse.dir"))


def test_models_are_stored_with_their_repeated_keys(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for name, key in (("dim_smb", "smb_id"), ("fct_invoices", "invoice_id")):
        rows = getattr(queries, name)(spark, folder)
        target = job_location(spark, name, folder)
        assert read_model(spark, target).exceptAll(rows).isEmpty()
        repeated = {r[0] for r in rows.groupBy(key).count().where("count > 1").collect()}
        assert {r[0] for r in read_model(spark, target + "_grain_violations").collect()} == repeated


def test_repairs_report_the_rows_they_touch(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    before = spark.read.parquet(folder + "/raw_payment_events.parquet")
    report = lambda job: {r.repair: r.rows_affected for r in read_model(spark, job_location(spark, job, folder) + "_report").collect()}
    fees = queries.repair_fee_scale(spark, folder)
    changed = before.exceptAll(fees).count()
    inserted = queries.repair_orphan_cards(spark, folder).count() - before.count()
    assert report("repair_fee_scale") == {"fee_scale": changed} and changed > 0
    assert report("repair_orphan_cards") == {"orphan_cards": inserted}
    queries.repair_planted_defects(spark, folder)
    assert report("repair_planted_defects") == {"fee_scale": changed, "orphan_cards": inserted}
