"""Every-partner and per-request runs equal the single-partner runs, and
the sections agree with each other."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from partnerlens import AllPartners, Partner, Requests, load_tables
from partnerlens.operators import kpis, scorecard, stores
from tests.builders import frame, store, tables
from tests.oracle import compare, rows_of_spark

RUN = Partner("ua", "NORDA", "2025-09-01", "2026-02-11")


def _same(a, b):
    ca, ra = rows_of_spark(a)
    cb, rb = rows_of_spark(b)
    assert compare(ca, ra, cb, rb) is None


def test_all_partners_slice_equals_single_run(spark, sf001):
    t = load_tables(spark, sf001)
    every = AllPartners(RUN.data_start, RUN.as_of)
    for country, partner in [("ua", "NORDA"), ("pl", "SUSHI OSTRIV"), ("ua", "BURGER MIST")]:
        one = Partner(country, partner, RUN.data_start, RUN.as_of)
        part = (F.col("country") == country) & (F.col("partner") == partner)
        _same(kpis.financial(t, every).where(part).drop("country", "partner"), kpis.financial(t, one))
        _same(scorecard.store_scorecard(t, every).where(part).drop("country", "partner"),
              scorecard.store_scorecard(t, one))
        _same(stores.customer_reviews(t, every).where(part).drop("country", "partner"),
              stores.customer_reviews(t, one))


def test_request_equals_its_single_run(spark, sf001):
    t = load_tables(spark, sf001)
    req = frame(spark, "report_requests", [
        dict(request_id=1, country="ua", partner="NORDA", data_start=date(2025, 9, 1), as_of=date(2026, 2, 8)),
        dict(request_id=1, country="ua", partner="NORDA", data_start=date(2025, 9, 1), as_of=date(2026, 2, 8)),
        dict(request_id=2, country="ua", partner="NORDA", data_start=date(2025, 12, 1), as_of=date(2026, 1, 1)),
        dict(request_id=3, country="ua", partner="Norda", data_start=date(2025, 9, 1), as_of=date(2026, 2, 8)),
    ])
    by_request = Requests(req)
    got = kpis.financial(t, by_request)
    for rid, start, as_of in [(1, date(2025, 9, 1), date(2026, 2, 8)), (2, date(2025, 12, 1), date(2026, 1, 1))]:
        one = Partner("ua", "NORDA", start, as_of)
        _same(got.where(F.col("request_id") == rid).drop("request_id"), kpis.financial(t, one))
        _same(scorecard.store_scorecard(t, by_request).where(F.col("request_id") == rid).drop("request_id"),
              scorecard.store_scorecard(t, one))
    assert got.where(F.col("request_id") == 3).count() == 0


def test_sections_agree(spark, sf001):
    t = load_tables(spark, sf001)
    fin = {r.period: r for r in kpis.financial(t, RUN).collect()}
    ops = {r.period: r for r in kpis.operational(t, RUN).collect()}
    failed = {r.period: r for r in kpis.failed_orders(t, RUN).collect()}
    assert fin.keys() == ops.keys()
    for p, r in fin.items():
        assert r.orders == ops[p].delivered_orders == failed[p].delivered
        assert r.users_activated <= r.active_users
    card = scorecard.store_scorecard(t, RUN)
    enriched = scorecard.store_sales_enriched(t, RUN)
    zero = scorecard.zero_order_stores(t, RUN)
    assert card.count() == enriched.count() + zero.count()
    assert enriched.join(zero, ["period", "store_id"]).count() == 0
    assert enriched.count() == stores.store_sales(t, RUN, None).count()


def test_repartitioning_changes_nothing(spark, sf001):
    t = load_tables(spark, sf001)
    from partnerlens.sources.tables import Tables
    shuffled = Tables(spark, frames={
        name: getattr(t, name).repartition(13)
        for name in ("stores", "delivery_orders", "order_resolutions", "store_metrics", "reviews")})
    _same(scorecard.store_scorecard(shuffled, RUN), scorecard.store_scorecard(t, RUN))
    _same(kpis.failed_reasons(shuffled, RUN), kpis.failed_reasons(t, RUN))


def test_approximate_customers_within_five_percent(spark, sf001):
    t = load_tables(spark, sf001)
    every = AllPartners(RUN.data_start, RUN.as_of)
    exact = {(r.country, r.partner, r.period): r for r in kpis.financial(t, every).collect()}
    approx = kpis.active_users_approx(t, every).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r.country, r.partner, r.period)]
        for got, want in ((r.active_users, e.active_users), (r.users_activated, e.users_activated)):
            assert abs(got - want) <= 0.05 * want and (got == 0) == (want == 0)


def test_keyed_scopes_never_share_stores(spark):
    t = tables(spark, stores=[store(k, partner=f"P{k}") for k in range(3)])
    for k in [0, 1, 2] * 10:
        keyed = Partner("ua", f"P{k}", RUN.data_start, RUN.as_of).keyed()
        assert [r.store_id for r in keyed.stores(t).collect()] == [k]
