"""Flat report rows against the operators run for one partner at a time."""

from __future__ import annotations

import uuid
from datetime import date

from partnerlens import AllPartners, Partner, Requests, load_tables
from partnerlens.operators import kpis, scorecard, stores
from partnerlens.operators.audit import input_audit
from partnerlens.operators.customers import retention
from partnerlens.operators.history import store_names
from partnerlens.plans.report import partner_report, report_sections, weekly_sections
from partnerlens.session import shared_folder
from partnerlens.sources import sinks
from partnerlens.sources.sinks import export_ready, merge_table
from tests.builders import frame, metric, order, store, tables
from tests.oracle import rows_match


def _own(rows, columns):
    return [{c: row[c] for c in columns} for row in rows]


def test_request_sections_equal_single_runs(spark, sf001):
    t = load_tables(spark, sf001)
    found = report_sections(t, Requests()).collect()
    nested = {row.request_id: row for row in partner_report(t, Requests(), generated_at="x").collect()}
    runs = {row.request_id: row for row in found if row.section == "run"}
    assert runs.keys() == nested.keys() and len(runs) == 25
    busy = sorted(runs, key=lambda k: -sum(row.request_id == k for row in found))[:2]
    for k in busy:
        run = Partner(runs[k].country, runs[k].partner, runs[k].data_start, runs[k].as_of)
        for name, df in {
            "monthly.financial": kpis.financial(t, run),
            "weekly.failed_reasons": kpis.failed_reasons(t, run, kpis.Grain.WEEK),
            "weekly.acceptance_availability": kpis.quality(t, run, kpis.Grain.DAY),
            "acceptance_current": kpis.quality_current(t, run),
            "top_stores": stores.top_stores(t, run),
            "store_weekly": scorecard.store_scorecard(t, run),
            "customer_reviews": stores.customer_reviews(t, run),
        }.items():
            rows = sorted((r for r in found if r.request_id == k and r.section == name), key=lambda r: r.position)
            assert [r.position for r in rows] == list(range(1, len(rows) + 1))
            want = [r.asDict() for r in export_ready(df).collect()]
            assert want and rows_match(_own(rows, df.columns), want), name
            document = nested[k]
            for part in name.split("."):
                document = document[part]
            assert rows_match([r.asDict() for r in document], want), name


def test_weekly_sections_agree_on_delivered_orders(spark, sf001):
    t = load_tables(spark, sf001)
    scope = AllPartners("2025-09-01", "2026-02-11")
    found = weekly_sections(t, scope).collect()
    counts = {}
    for row in found:
        count = {"financial": row.orders, "operational": row.delivered_orders,
                 "failed_orders": row.delivered or None}.get(row.section)
        if count is not None:
            counts.setdefault((row.country, row.partner, row.period), []).append(count)
    assert counts and all(len(c) == 3 and len(set(c)) == 1 for c in counts.values())
    assert len({row.section for row in found}) == 6


def test_retention_follows_the_first_order(spark):
    t = tables(spark, stores=[store(1)], orders=[
        order(1, 1, "2025-09-05", user=1, is_first_order=True), order(2, 1, "2025-11-05", user=1),
        order(3, 1, "2025-09-09", user=2, is_first_order=True), order(4, 1, "2025-09-10", user=3),
        order(5, 1, "2025-10-01", user=2, state="failed"), order(6, 1, "2025-10-01", user=None, is_first_order=True)])
    rows = retention(t, AllPartners("2025-09-01", "2026-02-11")).collect()
    assert [tuple(r)[2:] for r in rows] == [("2025-09", "2025-09", 2, 2, 100.0), ("2025-09", "2025-11", 2, 1, 50.0)]


def test_names_return_and_gaps_are_filled(spark):
    days = [("2025-01-01", None), ("2025-01-02", "A"), ("2025-01-05", "B"), ("2025-01-06", None), ("2025-01-08", "A")]
    orders = [order(k, 1, day, name=name, city=None) for k, (day, name) in enumerate(days)]
    orders += [order(20, 1, "2025-01-05", name=None), order(21, None, "2025-01-05"), order(22, 1, None)]
    rows = store_names(frame(spark, "delivery_orders", orders)).orderBy("valid_from").collect()
    # The one known city fills every date.
    assert [tuple(r)[1:] for r in rows] == [
        ("A", "Kyiv", date(2025, 1, 1), date(2025, 1, 4)), ("B", "Kyiv", date(2025, 1, 5), date(2025, 1, 7)),
        ("A", "Kyiv", date(2025, 1, 8), None)]


def test_audit_reports_every_check_on_empty_tables(spark):
    rows = input_audit(tables(spark)).collect()
    assert len(rows) == 14 and {(r.checked_rows, r.failed_rows) for r in rows} == {(0, 0)}


def test_audit_tells_repeated_from_restated(spark):
    monday = "2026-01-12 00:00:00"
    t = tables(spark, stores=[store(1)], metrics=[
        metric(1, monday, acc=(1, 1)), metric(1, monday, acc=(1, 1)), metric(1, monday, acc=(1, 2)),
        metric(None, monday), metric(None, monday, acc=(1, 1)), metric(1, "2026-01-13 00:00:00")])
    found = {r.check_name: r.failed_rows for r in input_audit(t).collect() if r.table_name == "store_metrics"}
    assert found == {"unknown_store": 2, "off_monday": 1, "repeated": 1, "restated": 3}


def test_merged_orders_move_between_days(spark):
    target = shared_folder(spark, "tests", f"orders-{uuid.uuid4().hex[:8]}")

    def merge(*orders):
        rows = merge_table(frame(spark, "delivery_orders", list(orders)), target, key="order_id", partition="order_date")
        return {(r.order_id, str(r.order_date), r.store_name) for r in rows.collect()}

    first = merge(order(1, 1, "2025-01-01"), order(2, 1, "2025-01-02"), order(3, 1, None), order(4, 1, "2025-01-04"))
    assert first == {(1, "2025-01-01", "S"), (2, "2025-01-02", "S"), (3, "None", "S"), (4, "2025-01-04", "S")}
    moved = [order(1, 1, "2025-01-02", name=None), order(3, 1, "2025-01-05"), order(5, 1, None)]
    after = {(1, "2025-01-02", None), (2, "2025-01-02", "S"), (3, "2025-01-05", "S"), (4, "2025-01-04", "S"), (5, "None", "S")}
    assert merge(*moved) == after
    assert merge(*moved) == after


def test_a_new_table_gets_its_rows_without_a_copy(spark, monkeypatch):
    monkeypatch.setattr(sinks, "stored_copy", None)
    target = shared_folder(spark, "tests", f"orders-{uuid.uuid4().hex[:8]}")
    orders = [order(1, 1, "2025-01-01", name="A"), order(1, 1, "2025-01-01", name="B"), order(2, 1, None), order(None, 1, "2025-01-03", name="C"),
              order(None, 1, "2025-01-03", name="D")]
    rows = sinks.merge_table(frame(spark, "delivery_orders", orders).drop("order_ref"), target, key="order_id", partition="order_date")
    assert sorted((r.order_id or 0, r.store_name) for r in rows.collect()) == [(0, "D"), (1, "B"), (2, "S")]
