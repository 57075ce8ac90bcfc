"""Data-quality checks on the raw tables.

Each check returns its violations (or its measured counts) as a DataFrame, so a failure
can be inspected at full size; `dq_suite` reduces them to one summary row per assertion.
Event types are compared exactly here: an upper-case type is a defect the checks see.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.functions.exprs import rounded_ratio
from paymart.sources.schemas import MAX_LENGTHS, PRIMARY_KEYS, REFERENCES, REQUIRED_COLUMNS

SMB_BOUNDS = (4800, 5100)
EVENT_MINIMUM = 100_001
WINDOW_LO = dt.datetime(2024, 10, 1)
WINDOW_HI = dt.datetime(2026, 5, 1)
MAX_FEE_RATIO = Decimal("0.10")
SAMPLE_SIZE = 5
START_TYPES = ("vc_issued", "reissued")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _ts(value: dt.datetime | str) -> Column:
    return F.lit(str(value)).cast("timestamp_ntz")


# ---------------------------------------------------------------- volume

def row_count_check(df: DataFrame, table_name: str, lower: int | None, upper: int | None) -> DataFrame:
    """One row: the table's row count and whether it lies within the inclusive bounds (a
    null bound is not checked)."""
    n = F.count(F.lit(1))
    ok = F.lit(True)
    if lower is not None:
        ok = ok & (n >= lower)
    if upper is not None:
        ok = ok & (n <= upper)
    return df.agg(
        F.lit(table_name).alias("table_name"),
        n.alias("row_count"),
        F.lit(lower).cast("long").alias("lower_bound"),
        F.lit(upper).cast("long").alias("upper_bound"),
        ok.alias("passed"),
    )


def dq_row_count(smbs: DataFrame, events: DataFrame, smb_bounds=SMB_BOUNDS,
                 event_minimum: int = EVENT_MINIMUM) -> DataFrame:
    """Accounts within their bounds and events at or above their minimum."""
    return row_count_check(smbs, "raw_smbs", *smb_bounds).unionByName(
        row_count_check(events, "raw_payment_events", event_minimum, None)
    )


def dq_non_empty(tables: dict[str, DataFrame]) -> DataFrame:
    """Each table's row count and whether it has at least one row."""
    return _union([
        df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        .withColumn("passed", F.col("row_count") > 0)
        for name, df in tables.items()
    ])


# ---------------------------------------------------------------- keys

def duplicated_keys(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Key values held by more than one row (identical rows included); null is a value."""
    return (
        df.groupBy(F.col(key).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select(F.lit(table_name).alias("table_name"), "key_value", "occurrences")
    )


def dq_unique(smbs: DataFrame, events: DataFrame, invoices: DataFrame) -> DataFrame:
    """Duplicated smb_id, event_id and invoice_id values."""
    return _union([
        duplicated_keys(smbs, "raw_smbs", "smb_id"),
        duplicated_keys(events, "raw_payment_events", "event_id"),
        duplicated_keys(invoices, "raw_invoices", "invoice_id"),
    ])


def unmatched_references(child: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose reference is set and matches no parent key."""
    parents = parent.select(F.col(parent_key).alias(key)).filter(F.col(key).isNotNull())
    return child.filter(F.col(key).isNotNull()).join(parents, key, "left_anti")


def missing_parents(child: DataFrame, child_id: str, key: str, parent: DataFrame,
                    parent_key: str, relation: str) -> DataFrame:
    """Child rows whose reference is null or matches no parent key.  Null references are
    violations by definition and are taken by a filter, so they never meet in one join
    partition; only set references go through the anti join."""
    unset = child.filter(F.col(key).isNull())
    unmatched = unmatched_references(child, key, parent, parent_key)
    return unset.unionByName(unmatched.select(*unset.columns)).select(
        F.lit(relation).alias("relation"),
        F.col(child_id).alias("child_id"),
        F.col(key).alias("missing_key"),
    )


def dq_foreign_key(events: DataFrame, invoices: DataFrame, smbs: DataFrame) -> DataFrame:
    """Events without an invoice and invoices without an account."""
    return missing_parents(
        events, "event_id", "invoice_id", invoices, "invoice_id", "events_to_invoices"
    ).unionByName(
        missing_parents(invoices, "invoice_id", "smb_id", smbs, "smb_id", "invoices_to_smbs")
    )


# ---------------------------------------------------------------- values and times

def dq_positive(invoices: DataFrame) -> DataFrame:
    """Invoices with an amount at or below zero; a null amount passes."""
    return invoices.filter(F.col("invoice_amount") <= 0).select("invoice_id", "invoice_amount")


def dq_temporal_order(smbs: DataFrame) -> DataFrame:
    """Accounts activated strictly before they enrolled; a null activation passes."""
    return smbs.filter(F.col("activated_at") < F.col("enrolled_at")).select(
        "smb_id", "enrolled_at", "activated_at"
    )


def outside_window(lo=WINDOW_LO, hi=WINDOW_HI) -> Column:
    ts = F.col("event_ts")
    late_ok = F.col("event_type") != F.lit("chargeback")
    return ((ts < _ts(lo)) | (ts > _ts(hi))) & late_ok


def dq_time_window(events: DataFrame, lo=WINDOW_LO, hi=WINDOW_HI) -> DataFrame:
    """Events outside [lo, hi]; chargebacks (exactly that type) and null types are exempt."""
    return events.filter(outside_window(lo, hi)).select("event_id", "event_type", "event_ts")


# ---------------------------------------------------------------- planted defects

def oversized_fee(max_ratio: Decimal = MAX_FEE_RATIO) -> Column:
    """A capture (exact type) with a positive amount and a fee above max_ratio of it.
    Written as a product so no division runs on a zero amount."""
    return (
        (F.col("event_type") == F.lit("captured"))
        & (F.col("amount") > 0)
        & (F.col("interchange_fee") > F.col("amount") * F.lit(Decimal(str(max_ratio))))
    )


def dq_fee_ratio(events: DataFrame, max_ratio: Decimal = MAX_FEE_RATIO) -> DataFrame:
    """Captures whose fee exceeds max_ratio of a positive amount (exactly 10% passes)."""
    # The bare predicate (a null result drops the row) splits into conjuncts that reach
    # the Parquet scan as pushed filters.
    return events.filter(oversized_fee(max_ratio)).select(
        "event_id", "invoice_id", "amount", "interchange_fee"
    )


def fee_pct() -> Column:
    return rounded_ratio(
        F.col("interchange_fee") * 100, F.col("amount"), 2, num_scale=4, den_scale=2
    ).cast("decimal(12,2)")


def dq_fee_offenders(events: DataFrame, k: int = SAMPLE_SIZE,
                     max_ratio: Decimal = MAX_FEE_RATIO) -> DataFrame:
    """The k worst oversized fees by fee percentage, ties by event ID."""
    return (
        dq_fee_ratio(events, max_ratio)
        .withColumn("fee_pct", fee_pct())
        .orderBy(F.col("fee_pct").desc(), F.col("event_id").asc())
        .limit(k)
    )


def card_start_flags(events: DataFrame) -> DataFrame:
    """Per card (null IDs one group): whether some row starts it (exact types), how many
    rows carry a type, the row count and the first event time."""
    return events.groupBy("virtual_card_id").agg(
        F.bool_or(F.coalesce(F.col("event_type").isin(*START_TYPES), F.lit(False))).alias("has_start"),
        F.count("event_type").alias("typed_rows"),
        F.count(F.lit(1)).alias("event_count"),
        F.min("event_ts").alias("first_event_ts"),
    )


def _is_orphan() -> Column:
    return (F.col("typed_rows") > 0) & ~F.col("has_start")


def dq_orphan_cards(events: DataFrame) -> DataFrame:
    """Cards with typed events but no vc_issued or reissued event (exact types)."""
    return card_start_flags(events).filter(_is_orphan()).select("virtual_card_id")


def dq_orphan_sample(events: DataFrame, k: int = SAMPLE_SIZE) -> DataFrame:
    """The k orphan cards with the smallest IDs (null last), with row count and first
    event time."""
    return (
        card_start_flags(events)
        .filter(_is_orphan())
        .select("virtual_card_id", "event_count", "first_event_ts")
        .orderBy(F.col("virtual_card_id").asc_nulls_last())
        .limit(k)
    )


# ---------------------------------------------------------------- schema contract

def _rules_row(df: DataFrame, table_name: str, rules: list[tuple[str, str, Column]]) -> DataFrame:
    """One pass over `df` computing every (rule, column) violation count, as rows."""
    aggregated = df.agg(*[expr.alias(f"r{i}") for i, (_, _, expr) in enumerate(rules)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name"),
                 F.col(f"r{i}").cast("long").alias("violations"))
        for i, (rule, column, _) in enumerate(rules)
    ])).alias("r")
    return aggregated.select(stacked).select(
        F.lit(table_name).alias("table_name"), "r.rule", "r.column_name", "r.violations"
    )


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def dq_schema_contract(tables: dict[str, DataFrame], models: dict[str, DataFrame]) -> DataFrame:
    """One row per declared rule with its violation count: unique keys of the raw tables
    and model grains, required columns, references (a null reference passes) and maximum
    text lengths.  Raw tables are scanned once each for their row rules."""
    frames = []
    for name, df in tables.items():
        rules = []
        key = PRIMARY_KEYS[name]
        rules.append(("not_null", key, _count_if(F.col(key).isNull())))
        for column in REQUIRED_COLUMNS.get(name, ()):
            rules.append(("not_null", column, _count_if(F.col(column).isNull())))
        for column, limit in MAX_LENGTHS[name].items():
            rules.append(("max_length", column, _count_if(F.char_length(column) > limit)))
        frames.append(_rules_row(df, name, rules))
        frames.append(_unique_rule(df, name, key))
    for name, key in (("dim_smb", "smb_id"), ("fct_invoices", "invoice_id"),
                      ("fct_payment_lifecycle", "virtual_card_id")):
        if name in models:
            frames.append(_unique_rule(models[name], name, key))
    for child, column, parent, parent_key in REFERENCES:
        frames.append(unmatched_references(tables[child], column, tables[parent], parent_key).agg(
            F.lit(child).alias("table_name"), F.lit("reference").alias("rule"),
            F.lit(column).alias("column_name"), F.count(F.lit(1)).alias("violations"),
        ))
    return _union(frames).withColumn("passed", F.col("violations") == 0)


def _unique_rule(df: DataFrame, table_name: str, key: str) -> DataFrame:
    return (
        df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        .agg(F.count_if(F.col("n") > 1).alias("violations"))
        .select(F.lit(table_name).alias("table_name"), F.lit("unique").alias("rule"),
                F.lit(key).alias("column_name"), "violations")
    )


# ---------------------------------------------------------------- retention sanity

def dq_retention_sanity(point_in_time: DataFrame) -> DataFrame:
    """Cohorts whose point-in-time retention rises from month 0 to month 1."""
    offset = F.col("months_since_enrollment")
    return (
        point_in_time.filter(offset.isin(0, 1))
        .groupBy("cohort_month")
        .agg(
            F.max(F.when(offset == 0, F.col("retention_pct"))).alias("pct_0"),
            F.max(F.when(offset == 1, F.col("retention_pct"))).alias("pct_1"),
            F.count_if(offset == 0).alias("__n0"),
            F.count_if(offset == 1).alias("__n1"),
        )
        .filter((F.col("__n0") > 0) & (F.col("__n1") > 0) & (F.col("pct_1") > F.col("pct_0")))
        .select("cohort_month", "pct_0", "pct_1")
    )


# ---------------------------------------------------------------- suite

SUITE_CHECKS = (
    "smbs_row_count", "events_row_count", "all_tables_non_empty", "smb_id_unique",
    "event_id_unique", "invoice_id_unique", "events_have_invoice", "invoices_have_smb",
    "invoice_amount_positive", "activation_after_enrollment", "events_within_window",
    "fee_within_range", "fee_bad_row_count", "every_card_issued", "orphan_card_count",
)


def _measures(df: DataFrame, **measures: Column) -> DataFrame:
    """One pass over `df`: a row (measure, value) for each aggregate."""
    counted = df.agg(*[expr.cast("long").alias(name) for name, expr in measures.items()])
    return counted.select(F.explode(F.create_map(*[x for name in measures for x in (F.lit(name), F.col(name))]))
                          .alias("measure", "value"))


def dq_suite(tables: dict[str, DataFrame], smb_bounds=SMB_BOUNDS,
             event_minimum: int = EVENT_MINIMUM, k: int = SAMPLE_SIZE) -> DataFrame:
    """The fifteen raw-data assertions, one row each with the observed value and whether
    it passed.

    The events are read four times: for all rules on single rows, for repeated keys, for
    cards and for references.  The checks on samples of `k` offenders follow from the counts."""
    smbs, events, invoices = (tables[t] for t in ("raw_smbs", "raw_payment_events", "raw_invoices"))
    rows = F.count(F.lit(1))
    row_rules = {
        "raw_smbs": {"early_activations": _count_if(F.col("activated_at") < F.col("enrolled_at"))},
        "raw_payment_events": {
            "outside_window": _count_if(outside_window()),
            "oversized_fees": _count_if(oversized_fee()),
            "events_unset": F.count_if(F.col("invoice_id").isNull()),
        },
        "raw_invoices": {
            "low_amounts": _count_if(F.col("invoice_amount") <= 0),
            "invoices_unset": F.count_if(F.col("smb_id").isNull()),
        },
    }
    frames = [_measures(df, **{name: rows}, **row_rules.get(name, {})) for name, df in tables.items()]
    frames += [
        _measures(duplicated_keys(smbs, "raw_smbs", "smb_id"), repeated_smbs=rows),
        _measures(duplicated_keys(events, "raw_payment_events", "event_id"), repeated_events=rows),
        _measures(duplicated_keys(invoices, "raw_invoices", "invoice_id"), repeated_invoices=rows),
        _measures(unmatched_references(events, "invoice_id", invoices, "invoice_id"), events_unmatched=rows),
        _measures(unmatched_references(invoices, "smb_id", smbs, "smb_id"), invoices_unmatched=rows),
        _measures(dq_orphan_cards(events), orphan_cards=rows),
    ]
    # Some twenty rows, whatever the size of the tables.
    measured = _union(frames).agg(F.map_from_entries(F.collect_list(F.struct("measure", "value"))).alias("m"))
    m = F.col("m")
    empty = sum((F.when(m[name] == 0, 1).otherwise(0) for name in tables), F.lit(0))
    observed = dict(zip(SUITE_CHECKS, (
        m["raw_smbs"], m["raw_payment_events"], empty, m["repeated_smbs"], m["repeated_events"],
        m["repeated_invoices"], m["events_unset"] + m["events_unmatched"],
        m["invoices_unset"] + m["invoices_unmatched"], m["low_amounts"], m["early_activations"],
        m["outside_window"], F.least(m["oversized_fees"], F.lit(k)), m["oversized_fees"],
        F.least(m["orphan_cards"], F.lit(k)), m["orphan_cards"],
    ), strict=True))
    passed = {"smbs_row_count": observed["smbs_row_count"].between(*smb_bounds),
              "events_row_count": observed["events_row_count"] >= event_minimum}
    return measured.select(F.explode(F.array(*[
        F.struct(F.lit(check).alias("check"), value.cast("long").alias("observed"),
                 passed.get(check, value == 0).alias("passed"))
        for check, value in observed.items()
    ])).alias("s")).select("s.*")
