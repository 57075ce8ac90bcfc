"""Whole-warehouse jobs: build every model, refresh the dashboard tables, and the
check-repair-rebuild cycle.

Each model is stored with `materialize_model`, which replaces it atomically, and the marts
are built from the stored facts, so a mart never recomputes the event aggregation.  A job
stopped part-way can simply be run again: every model it had committed is replaced by an
identical copy.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paymart.operators import facts, marts, quality, repairs, reports
from paymart.operators.calendar import dim_date
from paymart.operators.dimensions import dim_smb
from paymart.operators.staging import stg_payment_events, stg_smbs
from paymart.sources.raw import RawTables
from paymart.sources.sinks import read_model, read_version, store_model
from paymart.sources.storage import child

log = logging.getLogger(__name__)
Result = TypeVar("Result")

MODELS = (
    "dim_date", "dim_smb", "fct_invoices", "fct_payment_lifecycle",
    "mart_smb_cohort_retention", "mart_virtual_card_lifecycle",
    "mart_channel_unit_economics", "mart_reconciliation_exceptions",
)
#: What each row of a model stands for.
GRAIN = {"dim_smb": "smb_id", "fct_invoices": "invoice_id", "fct_payment_lifecycle": "virtual_card_id"}
REPORTS = ("retention_matrix", "success_trend", "channel_efficiency", "exception_matrix", "kpi_summary")

_COUNTS = T.StructType([
    T.StructField("name", T.StringType(), False),
    T.StructField("row_count", T.LongType(), False),
])


def _store(df: DataFrame, location: str, counts: dict[str, int] | None = None,
           name: str | None = None) -> DataFrame:
    """Store `df` as the model at `location`, note its row count, and return the stored
    copy (read back, so later steps scan the files instead of recomputing)."""
    version, rows = store_model(df, location)
    if counts is not None and name is not None:
        counts[name] = rows
    return read_version(df.sparkSession, location, version)


def store_keyed(df: DataFrame, location: str, key: str, counts: dict[str, int] | None = None,
                name: str | None = None) -> DataFrame:
    """Store a model that should hold one row per `key`, and return the stored copy.  Keys with
    more rows are kept as they are, stored under `<location>_grain_violations` and logged."""
    stored = _store(df, location, counts, name)
    repeated = stored.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)
    found = store_model(repeated, f"{location}_grain_violations")[1]
    if found:
        log.warning("%s: %d values of %s have more than one row", location, found, key)
    return stored


def build_models(spark: SparkSession, raw: RawTables, out: str,
                 as_of: dt.date | str = marts.AS_OF, today: dt.date | str | None = None) -> DataFrame:
    """Build and store the eight models from `raw` under `out/<model>`; returns one row
    per model with the number of rows stored.  The account dimension and both facts are
    checked for keys with more than one row (`store_keyed`)."""
    counts: dict[str, int] = {}

    def keep(name: str, df: DataFrame) -> DataFrame:
        if name in GRAIN:
            return store_keyed(df, child(out, name), GRAIN[name], counts, name)
        return _store(df, child(out, name), counts, name)

    # Both facts merge the same (card, invoice) aggregation of de-duplicated events:
    # compute it once.  It is a cache, not a lineage cut; a lost block is recomputed.
    pairs = facts.card_invoice_pairs(stg_payment_events(raw.events)).persist(StorageLevel.DISK_ONLY)
    try:
        first = run_concurrently({
            "dim_date": lambda: keep("dim_date", dim_date(spark)),
            "dim_smb": lambda: keep("dim_smb", dim_smb(raw.smbs, raw.acquisitions, today)),
            # The invoice fact fills the pairs cache that the card fact then reads.
            "fct_invoices": lambda: keep(
                "fct_invoices", facts.fct_invoices(raw.invoices, raw.events, raw.reconciliations, pairs=pairs)),
        })
        dim, fi = first["dim_smb"], first["fct_invoices"]
        run_concurrently({
            "cards": lambda: keep("mart_virtual_card_lifecycle", marts.mart_virtual_card_lifecycle(
                keep("fct_payment_lifecycle", facts.fct_payment_lifecycle(raw.events, pairs=pairs)), dim)),
            "retention": lambda: keep(
                "mart_smb_cohort_retention", marts.mart_smb_cohort_retention(dim, fi, as_of)),
            "economics": lambda: keep(
                "mart_channel_unit_economics", marts.mart_channel_unit_economics(dim, fi, as_of)),
            "exceptions": lambda: keep(
                "mart_reconciliation_exceptions", marts.mart_reconciliation_exceptions(fi, dim, as_of)),
        })
    finally:
        pairs.unpersist()
    rows = [(name, counts[name]) for name in MODELS]
    return spark.createDataFrame(rows, _COUNTS).withColumnRenamed("name", "model")


def run_concurrently(steps: dict[str, Callable[[], Result]]) -> dict[str, Result]:
    """Run independent steps from separate threads, so Spark schedules their jobs side by
    side; returns each step's result and re-raises the first failure."""
    with ThreadPoolExecutor(max_workers=max(1, len(steps))) as pool:
        futures = {name: pool.submit(step) for name, step in steps.items()}
        return {name: future.result() for name, future in futures.items()}


def build_warehouse(spark: SparkSession, location: str, out: str,
                    as_of: dt.date | str = marts.AS_OF, today: dt.date | str | None = None) -> DataFrame:
    """Read the six raw tables at `location` and build the warehouse under `out`."""
    return build_models(spark, RawTables.load(spark, location), out, as_of, today)


def load_models(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """The stored models of a warehouse built under `out`."""
    return {name: read_model(spark, child(out, name)) for name in MODELS}


def dashboard_reports(spark: SparkSession, raw_smbs: DataFrame, models: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The chart and headline tables, from stored models."""
    trend = reports.success_trend(models["mart_virtual_card_lifecycle"])
    return {
        "retention_matrix": reports.retention_matrix(models["mart_smb_cohort_retention"]),
        "success_trend": trend,
        "channel_efficiency": reports.channel_efficiency(models["mart_channel_unit_economics"]),
        "exception_matrix": reports.exception_matrix(models["mart_reconciliation_exceptions"]),
        "kpi_summary": reports.kpi_summary(
            stg_smbs(raw_smbs), models["fct_payment_lifecycle"], models["fct_invoices"],
            models["mart_reconciliation_exceptions"],
        ),
    }


def refresh_dashboard_data(spark: SparkSession, location: str, warehouse: str, out: str) -> DataFrame:
    """Compute the five dashboard tables from the warehouse stored under `warehouse`
    (accounts from the raw tables at `location`) and store each under `out/<report>`;
    returns one row per report with the rows stored."""
    models = load_models(spark, warehouse)
    raw_smbs = RawTables.load(spark, location).smbs
    tables = dashboard_reports(spark, raw_smbs, models)
    counts: dict[str, int] = {}
    run_concurrently({
        name: (lambda name=name: _store(tables[name], child(out, name), counts, name)) for name in REPORTS
    })
    rows = [(name, counts[name]) for name in REPORTS]
    return spark.createDataFrame(rows, _COUNTS).withColumnRenamed("name", "report")


def repair_and_rebuild(spark: SparkSession, location: str, out: str,
                       as_of: dt.date | str = marts.AS_OF, today: dt.date | str | None = None) -> DataFrame:
    """Check the raw tables, repair fees and orphan cards into `out/raw_payment_events`,
    rebuild and store the models from the repaired events under `out/warehouse`, check
    again; returns the suite for both phases."""
    raw = RawTables.load(spark, location)
    before = _store(quality.dq_suite(raw.as_dict()), child(out, "checks_before"))
    repaired_events = _store(repairs.repair_planted_defects(raw.events), child(out, "raw_payment_events"))
    repaired = raw.replace(events=repaired_events)
    build_models(spark, repaired, child(out, "warehouse"), as_of, today)
    after = _store(quality.dq_suite(repaired.as_dict()), child(out, "checks_after"))
    return (
        before.select(F.lit("before").alias("phase"), "check", "observed", "passed")
        .unionByName(after.select(F.lit("after").alias("phase"), "check", "observed", "passed"))
    )
