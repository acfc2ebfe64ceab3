"""Each report job equals its reference SQL (DuckDB) over the sf0.01 tables."""

from __future__ import annotations

import os

import pytest

from partnerlens.plans import jobs
from tests.oracle import compare, duck, rows_of_duck, rows_of_spark

SQL_DIR = os.path.join(os.path.dirname(jobs.__file__), "sql")

# Job name -> reference SQL file (without .sql).
CASES = {
    "load_stores": "load_stores",
    "load_delivery_orders": "load_delivery_orders",
    "load_order_resolutions": "load_order_resolutions",
    "load_store_metrics": "load_store_metrics",
    "load_reviews": "load_reviews",
    "report_windows": "report_windows",
    "export_ready": "export_ready",
    "customer_retention_all_partners": "customer_retention_all_partners",
    "store_name_history": "store_name_history",
    "report_input_audit": "report_input_audit",
    "order_history_refresh": "load_delivery_orders",
    "customer_reach_all_partners": "customer_reach_all_partners",
    "customer_lifetime_all_partners": "customer_lifetime_all_partners",
    "partner_customer_overlap": "partner_customer_overlap",
    "campaign_effect_all_partners": "campaign_effect_all_partners",
    "store_failure_causes": "store_failure_causes",
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, sf001, con, name):
    with open(os.path.join(SQL_DIR, f"{CASES[name]}.sql"), encoding="utf-8") as f:
        sql = f.read()
    cols, rows = rows_of_spark(getattr(jobs, name)(spark, sf001))
    dcols, drows = rows_of_duck(con, sql)
    assert compare(cols, rows, dcols, drows) is None
    assert rows, "the standard run should have rows at sf0.01"
