"""Physical plans: date filters reach the scan, the partner's stores are
broadcast, only needed columns are read, and no Python runs per row."""

from __future__ import annotations

from partnerlens import Partner, load_tables
from partnerlens.functions.calendar import Grain
from partnerlens.operators import kpis, scorecard, stores

RUN = Partner("ua", "NORDA", "2025-09-01", "2026-02-11")


def _plan(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_financial_plan(spark, sf001):
    plan = _plan(kpis.financial(load_tables(spark, sf001), RUN))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line and "order_date" in line]
    assert pushed
    for f in ("EqualTo(state,delivered)", "GreaterThanOrEqual(order_date,2025-09-01)",
              "LessThanOrEqual(order_date,2026-01-31)"):
        assert f in pushed[0]
    assert "EqualTo(country,ua)" in plan and "EqualTo(partner,NORDA)" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Expand" not in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(kpis.failed_orders(load_tables(spark, sf001), RUN, Grain.WEEK))
    scans = [block for block in plan.split("\n\n") if "delivery_orders.parquet" in block]
    assert scans
    for block in scans:
        schema = [line for line in block.splitlines() if line.startswith("ReadSchema")][0]
        assert "state" in schema and "menu_price" not in schema and "gmv_local" not in schema


def test_metric_and_review_plans(spark, sf001):
    t = load_tables(spark, sf001)
    for df in (kpis.quality(t, RUN, Grain.DAY), scorecard.store_scorecard(t, RUN),
               stores.customer_reviews(t, RUN)):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
        assert "BroadcastHashJoin" in plan
