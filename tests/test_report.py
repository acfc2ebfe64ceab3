"""The nested report: every section present, ordered, empty sections as []."""

from __future__ import annotations

import json

from partnerlens import Partner, load_tables
from partnerlens.operators import kpis, scorecard, stores
from partnerlens.plans.report import partner_report, report_payload
from partnerlens.sources.sinks import export_ready
from tests.builders import metric, order, store, tables
from tests.oracle import rows_match

RUN = Partner("ua", "NORDA", "2025-09-01", "2026-02-11", "Norda Pizza")


def test_report_sections_equal_the_operators(spark, sf001):
    t = load_tables(spark, sf001)
    doc = partner_report(t, RUN, generated_at="2026-02-11 06:00 UTC").collect()
    assert len(doc) == 1
    d = doc[0]
    assert (d.partner_name, d.partner_display, d.data_end, d.weekly_start, d.weekly_end) == (
        "NORDA", "Norda Pizza", "2026-01-31", "2026-01-12", "2026-02-08")
    assert [r.asDict() for r in d.monthly.financial] == [r.asDict() for r in kpis.financial(t, RUN).collect()]
    assert [r.asDict() for r in d.weekly.failed_reasons] == [
        r.asDict() for r in kpis.failed_reasons(t, RUN, kpis.Grain.WEEK).collect()]
    assert [r.asDict() for r in d.customer_reviews] == [
        r.asDict() for r in stores.customer_reviews(t, RUN).collect()]
    assert d.network_store_count == stores.network_store_count(t, RUN).first().network_store_count
    assert len(d.acceptance_current) == 1


def test_sections_equal_the_operators_on_the_whole_tables(spark, sf001):
    # The report's sections read one filtered copy of the partner's orders,
    # reviews and metrics; each must equal its operator over the whole tables.
    t = load_tables(spark, sf001)
    d = partner_report(t, RUN, generated_at="x").collect()[0]
    series = {"financial": kpis.financial, "operational": kpis.operational,
              "failed_orders": kpis.failed_orders, "failed_reasons": kpis.failed_reasons,
              "campaigns": kpis.campaigns}
    for grain, doc in ((kpis.Grain.MONTH, d.monthly), (kpis.Grain.WEEK, d.weekly)):
        for name, op in series.items():
            want = [r.asDict() for r in export_ready(op(t, RUN, grain)).collect()]
            assert rows_match([r.asDict() for r in doc[name]], want), (grain, name)
            assert want, (grain, name)
    for grain, doc in ((kpis.Grain.MONTH, d.monthly), (kpis.Grain.DAY, d.weekly)):
        want = [r.asDict() for r in export_ready(kpis.quality(t, RUN, grain)).collect()]
        assert rows_match([r.asDict() for r in doc.acceptance_availability], want) and want
    now = [r.asDict() for r in export_ready(kpis.quality_current(t, RUN)).collect()]
    assert rows_match([r.asDict() for r in d.acceptance_current], now)
    tops = [r.asDict() for r in export_ready(stores.top_stores(t, RUN, 15)).collect()]
    assert rows_match([r.asDict() for r in d.top_stores], tops) and tops
    card = scorecard.store_scorecard(t, RUN).orderBy(*scorecard.scorecard_order())
    want = [r.asDict() for r in export_ready(card).collect()]
    assert rows_match([r.asDict() for r in d.store_weekly], want) and want


def test_empty_sections_are_empty_lists(spark):
    t = tables(spark, stores=[store(1)], orders=[order(1, 1, "2024-01-01")])
    payload = report_payload(partner_report(t, RUN, generated_at="x")).first().payload
    doc = json.loads(payload)
    assert doc["monthly"]["financial"] == [] and doc["store_weekly"] == []
    assert doc["network_store_count"] == 1
    assert doc["acceptance_current"] == [
        {"acceptance_rate": None, "availability_rate": None, "avg_rating": None}]


def test_the_scorecard_list_has_every_row(spark):
    stores_ = [store(k) for k in range(10_050)]
    quiet = [metric(k, "2026-02-02 00:00:00", avail=(1, 1)) for k in range(10_050)]
    t = tables(spark, stores=stores_, orders=[order(1, 1, "2026-02-03")], metrics=quiet)
    doc = partner_report(t, Partner("ua", "NORDA", "2025-09-01", "2026-02-11")).select("store_weekly").first()
    assert len(doc.store_weekly) == 10_050
