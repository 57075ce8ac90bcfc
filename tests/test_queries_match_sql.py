"""Every query with a DuckDB statement returns the same rows as that statement.

Runs on the small dirty tables (nulls, repeated rows and keys) and on sf0.01."""

import os

import pytest

from paymart.operators import oracle
from paymart.plans import queries
from tests.oracle_compare import assert_same, duckdb_over

NAMES = [n for n in oracle.available() if hasattr(queries, n)]
# On sf0.01 only the models and marts are compared again; the dirty copy covers every query.
AT_SCALE = {"dim_smb", "fct_invoices", "fct_payment_lifecycle", "mart_smb_cohort_retention",
            "mart_virtual_card_lifecycle", "mart_channel_unit_economics", "mart_reconciliation_exceptions",
            "dq_suite", "kpi_summary", "repair_planted_defects"}


CASES = [("odd", n) for n in NAMES] + [("sf0.01", n) for n in NAMES if n in AT_SCALE]
_connections: dict[str, object] = {}


def _con(location: str):
    if location not in _connections:
        _connections[location] = duckdb_over(location)
    return _connections[location]


@pytest.mark.parametrize("folder,name", CASES)
def test_query_matches_sql(spark, data_dir, folder, name):
    location = os.path.join(data_dir, folder)
    df = getattr(queries, name)(spark, location)
    assert_same(df, _con(location), oracle.statement(name))


ORDERED = ["mart_reconciliation_exceptions", "retention_at_offset", "ltv_cac_by_channel",
           "dq_fee_offenders", "dq_orphan_sample"]


@pytest.mark.parametrize("name", ORDERED)
def test_ordered_query_keeps_its_order(spark, data_dir, name):
    from tests.oracle_compare import assert_same_order

    location = os.path.join(data_dir, "sf0.01")
    assert_same_order(getattr(queries, name)(spark, location), duckdb_over(location), oracle.statement(name))
