"""One runner per query: each takes a SparkSession and the location of the raw tables
(a folder holding `<table>.parquet` for the six raw tables) and returns a DataFrame.

Runners use the library's defaults (as-of date 2026-03-31, thresholds, sample sizes).
Runners that store tables write under the session's shared checkpoint folder, in a folder
derived from the input location, and return what they stored, read back.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.operators import accounts, approx, facts, growth, marts, pricing, quality, repairs, reports, restatement, risk, staging
from paymart.operators.dimensions import dim_smb as build_dim_smb
from paymart.plans import warehouse as wh
from paymart.sources import delivery, sinks
from paymart.sources.ingest import ingest_raw_batch as ingest_batch
from paymart.sources.raw import RawTables
from paymart.sources.raw import raw_scan as scan
from paymart.sources.sql import sql_over_models as run_sql
from paymart.sources.storage import child, job_location, run_location, written_once

log = logging.getLogger(__name__)

# The date tenure is measured to when a runner is not given one: the run date.
TODAY: dt.date | str | None = None


def _raw(spark: SparkSession, location: str) -> RawTables:
    return RawTables.load(spark, location)


def _dim(raw: RawTables) -> DataFrame:
    return build_dim_smb(raw.smbs, raw.acquisitions, TODAY)


def _fct_invoices(raw: RawTables) -> DataFrame:
    return facts.fct_invoices(raw.invoices, raw.events, raw.reconciliations)


def _captures(raw: RawTables) -> DataFrame:
    """The invoice fact for reports that need no reconciliations: those columns are null."""
    return facts.fct_invoices(raw.invoices, raw.events, raw.reconciliations.filter("false"))


def _lifecycle(raw: RawTables) -> DataFrame:
    return facts.fct_payment_lifecycle(raw.events)


def _both_facts(raw: RawTables) -> tuple[DataFrame, DataFrame]:
    """The card and the invoice fact, from one pass over the events: what both are made of is written once."""
    pairs = written_once(facts.card_invoice_pairs(staging.stg_payment_events(raw.events)), "card_invoice_pairs")
    return (facts.fct_payment_lifecycle(raw.events, pairs=pairs),
            facts.fct_invoices(raw.invoices, raw.events, raw.reconciliations, pairs=pairs))


def _exceptions(raw: RawTables) -> DataFrame:
    return marts.mart_reconciliation_exceptions(_fct_invoices(raw), _dim(raw))


def _retention(raw: RawTables) -> DataFrame:
    return marts.mart_smb_cohort_retention(_dim(raw), _fct_invoices(raw))


def _economics(raw: RawTables) -> DataFrame:
    return marts.mart_channel_unit_economics(_dim(raw), _fct_invoices(raw))


def _cards(raw: RawTables) -> DataFrame:
    return marts.card_network_assign(_lifecycle(raw), _dim(raw))


def _stored(spark: SparkSession, location: str, name: str, model: DataFrame) -> DataFrame:
    """A model stored in place of its earlier copy and read back, its grain checked."""
    target = job_location(spark, name, location)
    if name in wh.GRAIN:
        return wh.store_keyed(model, target, wh.GRAIN[name])
    return sinks.read_version(spark, target, sinks.materialize_model(model, target))


def _repaired(spark: SparkSession, location: str, job: str, table: DataFrame, touched: DataFrame) -> DataFrame:
    """A repaired table, stored and read back.  How many rows each repair touches is counted
    before, stored under `<target>_report` and logged."""
    target = job_location(spark, job, location)
    report = f"{target}_report"
    for row in sinks.read_version(spark, report, sinks.materialize_model(touched, report)).collect():
        log.info("%s: %s touches %d rows", job, row.repair, row.rows_affected)
    return sinks.read_version(spark, target, sinks.materialize_model(table, target))


# ---------------------------------------------------------------- sources and sinks

def raw_scan(spark: SparkSession, location: str) -> DataFrame:
    """The raw invoices under their declared schema."""
    return scan(spark, location, "raw_invoices")


def clustered_write(spark: SparkSession, location: str) -> DataFrame:
    """Raw events stored partitioned by event month, bucketed by invoice and sorted by
    event time, read back."""
    events = scan(spark, location, "raw_payment_events")
    target = job_location(spark, "clustered_write", location)
    return sinks.clustered_write(
        events, "paymart_events_" + target.rsplit("/", 1)[-1], target,
        partition_by="event_month", partition_expr=F.date_format("event_ts", "yyyy-MM"),
        bucket_by="invoice_id", sort_by="event_ts",
    )


def sql_over_models(spark: SparkSession, location: str) -> DataFrame:
    """Monthly invoice outcomes from SQL over the raw tables and models as views."""
    raw = _raw(spark, location)
    views = dict(raw.as_dict())
    views["dim_smb"] = _dim(raw)
    views["fct_invoices"] = _fct_invoices(raw)
    statement = """
        SELECT f.invoice_month, f.invoice_outcome, d.size_tier,
               COUNT(*) AS invoices, SUM(f.invoice_amount) AS invoice_amount
        FROM fct_invoices f JOIN dim_smb d ON d.smb_id = f.smb_id
        GROUP BY f.invoice_month, f.invoice_outcome, d.size_tier
        ORDER BY f.invoice_month, f.invoice_outcome, d.size_tier
    """
    return run_sql(spark, views, statement)


def ingest_raw_batch(spark: SparkSession, location: str) -> DataFrame:
    """The raw events loaded as one batch into a new, empty events store."""
    target = run_location(spark, "ingest_raw_batch")
    batch = scan(spark, location, "raw_payment_events")
    return ingest_batch(spark, batch, child(target, "events"), child(target, "quarantine"))


def load_raw_tables(spark: SparkSession, location: str) -> DataFrame:
    """The folder's raw tables loaded as one delivery, in place of the one loaded before."""
    return delivery.load_delivery(spark, _raw(spark, location), job_location(spark, "load_raw_tables", location))


# ---------------------------------------------------------------- staging

def stg_smbs(spark: SparkSession, location: str) -> DataFrame:
    return staging.stg_smbs(scan(spark, location, "raw_smbs"))


def stg_acquisitions(spark: SparkSession, location: str) -> DataFrame:
    return staging.stg_acquisitions(scan(spark, location, "raw_acquisitions"))


def stg_interchange_rates(spark: SparkSession, location: str) -> DataFrame:
    return staging.stg_interchange_rates(scan(spark, location, "raw_interchange_rates"))


def stg_invoices(spark: SparkSession, location: str) -> DataFrame:
    return staging.stg_invoices(scan(spark, location, "raw_invoices"))


def stg_payment_events(spark: SparkSession, location: str) -> DataFrame:
    return staging.stg_payment_events(scan(spark, location, "raw_payment_events"))


def stg_reconciliations(spark: SparkSession, location: str) -> DataFrame:
    return staging.stg_reconciliations(scan(spark, location, "raw_reconciliations"))


# ---------------------------------------------------------------- models

def dim_smb(spark: SparkSession, location: str) -> DataFrame:
    return _stored(spark, location, "dim_smb", _dim(_raw(spark, location)))


def fct_invoices(spark: SparkSession, location: str) -> DataFrame:
    return _stored(spark, location, "fct_invoices", _fct_invoices(_raw(spark, location)))


def fct_payment_lifecycle(spark: SparkSession, location: str) -> DataFrame:
    return _stored(spark, location, "fct_payment_lifecycle", _lifecycle(_raw(spark, location)))


def invoice_event_rollup(spark: SparkSession, location: str) -> DataFrame:
    return facts.invoice_event_rollup(stg_payment_events(spark, location))


def invoice_reconciliation_rollup(spark: SparkSession, location: str) -> DataFrame:
    return facts.invoice_reconciliation_rollup(stg_reconciliations(spark, location))


def card_milestones(spark: SparkSession, location: str) -> DataFrame:
    return facts.card_milestones(stg_payment_events(spark, location))


def interchange_fee(spark: SparkSession, location: str) -> DataFrame:
    """Started cards of known accounts priced from the rate card."""
    raw = _raw(spark, location)
    payments = _cards(raw).select("virtual_card_id", "card_network", "industry", "amount")
    return pricing.interchange_fee(payments, staging.stg_interchange_rates(raw.rates))


def cohort_sizes(spark: SparkSession, location: str) -> DataFrame:
    return marts.cohort_sizes(_dim(_raw(spark, location)))


def account_activity_span(spark: SparkSession, location: str) -> DataFrame:
    raw = _raw(spark, location)
    return marts.account_activity_span(_dim(raw), _fct_invoices(raw))


def cohort_month_spine(spark: SparkSession, location: str) -> DataFrame:
    return marts.cohort_month_spine(marts.cohort_sizes(_dim(_raw(spark, location))))


def card_network_assign(spark: SparkSession, location: str) -> DataFrame:
    return _cards(_raw(spark, location))


def channel_cohort_funnel(spark: SparkSession, location: str) -> DataFrame:
    return marts.channel_cohort_funnel(_dim(_raw(spark, location)))


def account_revenue(spark: SparkSession, location: str) -> DataFrame:
    return marts.account_revenue(_fct_invoices(_raw(spark, location)))


# ---------------------------------------------------------------- marts

def mart_smb_cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    return _stored(spark, location, "mart_smb_cohort_retention", _retention(_raw(spark, location)))


def mart_virtual_card_lifecycle(spark: SparkSession, location: str) -> DataFrame:
    raw = _raw(spark, location)
    mart = marts.mart_virtual_card_lifecycle(_lifecycle(raw), _dim(raw))
    return _stored(spark, location, "mart_virtual_card_lifecycle", mart)


def mart_channel_unit_economics(spark: SparkSession, location: str) -> DataFrame:
    return _stored(spark, location, "mart_channel_unit_economics", _economics(_raw(spark, location)))


def mart_reconciliation_exceptions(spark: SparkSession, location: str) -> DataFrame:
    stored = _stored(spark, location, "mart_reconciliation_exceptions", _exceptions(_raw(spark, location)))
    # Files read back come in any order.
    return stored.orderBy(F.col("hours_since_capture").desc_nulls_first(), "invoice_id")


# ---------------------------------------------------------------- reports

def retention_matrix(spark: SparkSession, location: str) -> DataFrame:
    return reports.retention_matrix(_retention(_raw(spark, location)))


def success_trend(spark: SparkSession, location: str) -> DataFrame:
    raw = _raw(spark, location)
    return reports.success_trend(marts.card_outcomes(_lifecycle(raw), _dim(raw)))


def monthly_card_volume(spark: SparkSession, location: str) -> DataFrame:
    return reports.monthly_card_volume(success_trend(spark, location))


def channel_efficiency(spark: SparkSession, location: str) -> DataFrame:
    return reports.channel_efficiency(_economics(_raw(spark, location)))


def exception_matrix(spark: SparkSession, location: str) -> DataFrame:
    return reports.exception_matrix(_exceptions(_raw(spark, location)))


def kpi_summary(spark: SparkSession, location: str) -> DataFrame:
    raw = _raw(spark, location)
    cards, invoices = _both_facts(raw)
    exceptions = marts.mart_reconciliation_exceptions(invoices, _dim(raw))
    return reports.kpi_summary(staging.stg_smbs(raw.smbs), cards, invoices, exceptions)


def ltv_cac_by_channel(spark: SparkSession, location: str) -> DataFrame:
    return reports.ltv_cac_by_channel(_economics(_raw(spark, location)))


def exception_risk_by_tier(spark: SparkSession, location: str) -> DataFrame:
    return reports.exception_risk_by_tier(_exceptions(_raw(spark, location)))


def retention_at_offset(spark: SparkSession, location: str) -> DataFrame:
    return reports.retention_at_offset(_retention(_raw(spark, location)))


def retention_point_in_time(spark: SparkSession, location: str) -> DataFrame:
    raw = _raw(spark, location)
    return reports.retention_point_in_time(_dim(raw), _fct_invoices(raw))


def reissue_rate_by_industry(spark: SparkSession, location: str) -> DataFrame:
    return reports.reissue_rate_by_industry(_cards(_raw(spark, location)))


def sla_sensitivity(spark: SparkSession, location: str) -> DataFrame:
    raw = _raw(spark, location)
    return reports.sla_sensitivity(spark, _fct_invoices(raw), _dim(raw))


def defect_impact(spark: SparkSession, location: str) -> DataFrame:
    return reports.defect_impact(scan(spark, location, "raw_payment_events"))


def daily_capture_volume(spark: SparkSession, location: str) -> DataFrame:
    return reports.daily_capture_volume(_lifecycle(_raw(spark, location)))


def account_scorecard(spark: SparkSession, location: str) -> DataFrame:
    raw = _raw(spark, location)
    cards, invoices = _both_facts(raw)
    exceptions = marts.mart_reconciliation_exceptions(invoices, _dim(raw))
    return reports.account_scorecard(staging.stg_smbs(raw.smbs), invoices, cards, exceptions)


def payer_concentration(spark: SparkSession, location: str) -> DataFrame:
    return risk.payer_concentration(_fct_invoices(_raw(spark, location)))


def decline_reason_breakdown(spark: SparkSession, location: str) -> DataFrame:
    raw = _raw(spark, location)
    return risk.decline_reason_breakdown(_lifecycle(raw), staging.stg_smbs(raw.smbs))


def receivables_aging(spark: SparkSession, location: str) -> DataFrame:
    return risk.receivables_aging(_captures(_raw(spark, location)))


def chargeback_development(spark: SparkSession, location: str) -> DataFrame:
    return risk.chargeback_development(_lifecycle(_raw(spark, location)))


def acquisition_payback(spark: SparkSession, location: str) -> DataFrame:
    raw = _raw(spark, location)
    return growth.acquisition_payback(_dim(raw), _captures(raw))


def channel_survival_ltv(spark: SparkSession, location: str) -> DataFrame:
    raw = _raw(spark, location)
    dim = _dim(raw.replace(smbs=repairs.backfill_churn(raw.smbs, raw.events)))
    return growth.channel_survival_ltv(dim, _captures(raw))


def retention_mix_effect(spark: SparkSession, location: str) -> DataFrame:
    raw = _raw(spark, location)
    return growth.retention_mix_effect(_dim(raw), _captures(raw))


def cac_waste_breakdown(spark: SparkSession, location: str) -> DataFrame:
    return growth.cac_waste_breakdown(_dim(_raw(spark, location)))


def onboarding_load(spark: SparkSession, location: str) -> DataFrame:
    return growth.onboarding_load(_raw(spark, location).smbs)


def overcharged_invoices(spark: SparkSession, location: str) -> DataFrame:
    raw = _raw(spark, location)
    return risk.overcharged_invoices(raw.invoices, staging.stg_payment_events(raw.events))


def account_statement(spark: SparkSession, location: str) -> DataFrame:
    raw = _raw(spark, location)
    pairs = written_once(facts.card_invoice_pairs(staging.stg_payment_events(raw.events)), "card_invoice_pairs")
    invoices = facts.fct_invoices(raw.invoices, raw.events, raw.reconciliations.filter("false"), pairs=pairs)
    return accounts.account_statement(invoices, pairs)


def card_track_record(spark: SparkSession, location: str) -> DataFrame:
    raw = _raw(spark, location)
    return accounts.card_track_record(_lifecycle(raw), raw.invoices)


def restatement_report(spark: SparkSession, location: str) -> DataFrame:
    """The card and channel marts built from the events as they came and as repaired, compared figure by figure."""
    raw = _raw(spark, location)
    dim = _dim(raw)

    def build(tables: RawTables) -> dict[str, DataFrame]:
        cards, invoices = _both_facts(tables)
        return {"mart_virtual_card_lifecycle": marts.mart_virtual_card_lifecycle(cards, dim),
                "mart_channel_unit_economics": marts.mart_channel_unit_economics(dim, invoices)}

    return restatement.restatement_report(build(raw), build(raw.replace(events=repairs.repair_planted_defects(raw.events))))


def approx_capture_hours_quantiles(spark: SparkSession, location: str) -> DataFrame:
    return approx.approx_capture_hours_quantiles(_cards(_raw(spark, location)))


def approx_days_to_cash_median(spark: SparkSession, location: str) -> DataFrame:
    return approx.approx_days_to_cash_median(_fct_invoices(_raw(spark, location)))


# ---------------------------------------------------------------- data quality

def dq_row_count(spark: SparkSession, location: str) -> DataFrame:
    raw = _raw(spark, location)
    return quality.dq_row_count(raw.smbs, raw.events)


def dq_non_empty(spark: SparkSession, location: str) -> DataFrame:
    return quality.dq_non_empty(_raw(spark, location).as_dict())


def dq_unique(spark: SparkSession, location: str) -> DataFrame:
    raw = _raw(spark, location)
    return quality.dq_unique(raw.smbs, raw.events, raw.invoices)


def dq_foreign_key(spark: SparkSession, location: str) -> DataFrame:
    raw = _raw(spark, location)
    return quality.dq_foreign_key(raw.events, raw.invoices, raw.smbs)


def dq_positive(spark: SparkSession, location: str) -> DataFrame:
    return quality.dq_positive(scan(spark, location, "raw_invoices"))


def dq_temporal_order(spark: SparkSession, location: str) -> DataFrame:
    return quality.dq_temporal_order(scan(spark, location, "raw_smbs"))


def dq_time_window(spark: SparkSession, location: str) -> DataFrame:
    return quality.dq_time_window(scan(spark, location, "raw_payment_events"))


def dq_fee_ratio(spark: SparkSession, location: str) -> DataFrame:
    return quality.dq_fee_ratio(scan(spark, location, "raw_payment_events"))


def dq_fee_offenders(spark: SparkSession, location: str) -> DataFrame:
    return quality.dq_fee_offenders(scan(spark, location, "raw_payment_events"))


def dq_orphan_cards(spark: SparkSession, location: str) -> DataFrame:
    return quality.dq_orphan_cards(scan(spark, location, "raw_payment_events"))


def dq_orphan_sample(spark: SparkSession, location: str) -> DataFrame:
    return quality.dq_orphan_sample(scan(spark, location, "raw_payment_events"))


def dq_schema_contract(spark: SparkSession, location: str) -> DataFrame:
    raw = _raw(spark, location)
    models = {"dim_smb": _dim(raw), "fct_invoices": _fct_invoices(raw), "fct_payment_lifecycle": _lifecycle(raw)}
    return quality.dq_schema_contract(raw.as_dict(), models)


def dq_retention_sanity(spark: SparkSession, location: str) -> DataFrame:
    return quality.dq_retention_sanity(retention_point_in_time(spark, location))


def dq_suite(spark: SparkSession, location: str) -> DataFrame:
    return quality.dq_suite(_raw(spark, location).as_dict())


# ---------------------------------------------------------------- repairs

def repair_fee_scale(spark: SparkSession, location: str) -> DataFrame:
    """Events with oversized fees rescaled, written to a new location and read back."""
    events = scan(spark, location, "raw_payment_events")
    touched = repairs.event_defects(events).where("repair = 'fee_scale'")
    return _repaired(spark, location, "repair_fee_scale", repairs.repair_fee_scale(events), touched)


def repair_orphan_cards(spark: SparkSession, location: str) -> DataFrame:
    """Events plus synthetic issue events for orphan cards, written to a new location."""
    events = scan(spark, location, "raw_payment_events")
    touched = repairs.event_defects(events).where("repair = 'orphan_cards'")
    return _repaired(spark, location, "repair_orphan_cards", repairs.repair_orphan_cards(events), touched)


def repair_planted_defects(spark: SparkSession, location: str) -> DataFrame:
    """Events with both repairs, stored and read back."""
    events = scan(spark, location, "raw_payment_events")
    return _repaired(spark, location, "repair_planted_defects", repairs.repair_planted_defects(events),
                     repairs.event_defects(events))


def backfill_churn(spark: SparkSession, location: str) -> DataFrame:
    """Accounts with the churn backfill applied, written in place of a stored copy."""
    raw = _raw(spark, location)
    return _repaired(spark, location, "backfill_churn", repairs.backfill_churn(raw.smbs, raw.events),
                     repairs.churned_accounts(raw.smbs, raw.events))


def repair_audit(spark: SparkSession, location: str) -> DataFrame:
    raw = _raw(spark, location)
    return repairs.repair_audit(raw.smbs, raw.events)


# ---------------------------------------------------------------- whole-warehouse jobs

def build_warehouse(spark: SparkSession, location: str) -> DataFrame:
    return wh.build_warehouse(spark, location, job_location(spark, "warehouse", location), today=TODAY)


def refresh_dashboard_data(spark: SparkSession, location: str) -> DataFrame:
    """Build the warehouse for `location`, then store the dashboard tables from it."""
    warehouse = job_location(spark, "warehouse", location)
    wh.build_warehouse(spark, location, warehouse, today=TODAY)
    return wh.refresh_dashboard_data(spark, location, warehouse, job_location(spark, "dashboard", location))


def repair_and_rebuild(spark: SparkSession, location: str) -> DataFrame:
    return wh.repair_and_rebuild(spark, location, job_location(spark, "repair_and_rebuild", location), today=TODAY)
