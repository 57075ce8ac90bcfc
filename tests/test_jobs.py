"""Whole-warehouse jobs: stored models equal the models computed directly, reruns replace
rather than add, and the check-repair-rebuild cycle reports the suite before and after."""

import os

import pytest

from paymart.operators import facts, quality, repairs
from paymart.plans import warehouse
from paymart.sources.raw import RawTables
from paymart.sources.sinks import committed_version
from tests.oracle_compare import rows_of


@pytest.fixture(scope="module")
def location(data_dir):
    return os.path.join(data_dir, "odd")


def test_build_twice_replaces(spark, location, fresh_dir):
    out = os.path.join(fresh_dir, "warehouse")
    first = {r.model: r.row_count for r in warehouse.build_warehouse(spark, location, out, today="2026-03-31").collect()}
    v1 = committed_version(spark, os.path.join(out, "fct_invoices"))
    second = {r.model: r.row_count for r in warehouse.build_warehouse(spark, location, out, today="2026-03-31").collect()}
    assert first == second and set(first) == set(warehouse.MODELS)
    assert committed_version(spark, os.path.join(out, "fct_invoices")) > v1
    stored = warehouse.load_models(spark, out)
    raw = RawTables.load(spark, location)
    assert rows_of(stored["fct_invoices"]) == rows_of(facts.fct_invoices(raw.invoices, raw.events, raw.reconciliations))
    assert stored["dim_date"].count() == 1187


def test_repair_and_rebuild_phases(spark, location, fresh_dir):
    got = warehouse.repair_and_rebuild(spark, location, os.path.join(fresh_dir, "cycle"), today="2026-03-31")
    raw = RawTables.load(spark, location)
    before = quality.dq_suite(raw.as_dict())
    after = quality.dq_suite(raw.replace(events=repairs.repair_planted_defects(raw.events)).as_dict())
    for phase, expected in (("before", before), ("after", after)):
        assert rows_of(got.filter(got.phase == phase).drop("phase")) == rows_of(expected)
    passed = {r.check: r.passed for r in got.filter(got.phase == "after").collect()}
    assert passed["fee_bad_row_count"] and passed["fee_within_range"]
    assert os.path.isdir(os.path.join(fresh_dir, "cycle", "warehouse", "mart_virtual_card_lifecycle"))
