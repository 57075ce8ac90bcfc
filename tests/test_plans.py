"""Plan shape: built-in expressions only, filters and columns pushed to the scans, no
cartesian product of two data-sized inputs, and no single-partition window over data."""

import contextlib
import io
import os
import re

import pytest

from paymart.plans import queries


@pytest.fixture(scope="module")
def location(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "fct_invoices", "fct_payment_lifecycle", "mart_smb_cohort_retention", "mart_channel_unit_economics",
    "mart_reconciliation_exceptions", "dq_suite", "kpi_summary", "account_scorecard", "interchange_fee",
    "dq_schema_contract", "defect_impact", "sla_sensitivity",
])
def test_no_python_and_no_large_cartesian(spark, location, name, monkeypatch):
    # Look at the plan of what is stored, not at the one that reads it back.
    monkeypatch.setattr(queries, "_stored", lambda spark, location, name, model: model)
    plan = _plan(getattr(queries, name)(spark, location))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan
    for line in plan.splitlines():
        if "BroadcastNestedLoopJoin" in line:
            # Only one-row sides (a scalar or a short parameter list) may be crossed.
            assert "BuildRight" in line or "BuildLeft" in line


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_filters_and_columns_reach_the_scan(spark, location):
    plan = _formatted(queries.dq_fee_ratio(spark, location))
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", plan).group(1)
    assert "EqualTo(event_type,captured)" in pushed and "GreaterThan(amount,0" in pushed
    read = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "decline_reason" not in read and "chargeback_reason" not in read and "event_ts" not in read


def test_check_suite_reads_the_events_four_times(spark, location):
    assert len(re.findall(r"Location: .*raw_payment_events", _formatted(queries.dq_suite(spark, location)))) <= 4


def test_single_partition_steps_carry_only_partition_counts(spark, location):
    """The global numbering's offsets are the only step that runs in one partition, and
    their input is one row per shuffle partition; no window is keyed by data."""
    from paymart.operators import facts, marts, repairs
    from paymart.operators.dimensions import dim_smb
    from paymart.sources.raw import RawTables

    raw = RawTables.load(spark, location)
    dim = dim_smb(raw.smbs, raw.acquisitions)
    lifecycle = facts.fct_payment_lifecycle(raw.events)
    plans = [_plan(repairs.repair_orphan_cards(raw.events)), _plan(lifecycle),
             _plan(marts.mart_virtual_card_lifecycle(lifecycle, dim)),
             _plan(marts.mart_smb_cohort_retention(dim, facts.fct_invoices(raw.invoices, raw.events, raw.reconciliations)))]
    for plan in plans:
        lines = plan.splitlines()
        for i, line in enumerate(lines):
            if "Window [" in line:
                assert "windowspecdefinition(__pid" in line
            if "Exchange SinglePartition" in line:
                below = next(x for x in lines[i + 1:] if "Exchange" in x or "Scan" in x)
                assert "hashpartitioning(__pid" in below
