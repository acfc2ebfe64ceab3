"""Financial and campaign series against worked answers, for every kind of run.

The orders are made up for the test.
"""

from __future__ import annotations

from datetime import date

import pytest

from partnerlens import AllPartners, Partner, Requests
from partnerlens.functions.calendar import Grain, Span
from partnerlens.operators import kpis
from tests.builders import order, store, tables

RUN = Partner("ua", "NORDA", "2025-12-01", "2026-02-11")
# Three orders of two customers: menu 10 + 20 + 30, gross 10 + 15 + 25 (1 + 1 + 2 EUR), refunded 5.
JANUARY = dict(orders=3, merchant_price_local=60.0, merchant_price_per_order=20.0, gmv_local=50.0,
               aov_local=50 / 3, users_activated=1, active_users=2, refund_rate_pct=10.0, local_per_eur=12.5)
DECEMBER = dict(orders=1, merchant_price_local=8.0, merchant_price_per_order=8.0, gmv_local=0.0, aov_local=0.0,
                users_activated=0, active_users=0, refund_rate_pct=None, local_per_eur=0.0)
OTHER = dict(orders=1, merchant_price_local=7.0, merchant_price_per_order=7.0, gmv_local=6.0, aov_local=6.0,
             users_activated=0, active_users=1, refund_rate_pct=None, local_per_eur=3.0)
CAMPAIGNS = dict(campaigns_discount_local=4.5, platform_spend_eur=3.0, merchant_spend_eur=0.75, campaign_orders=1)


@pytest.fixture(scope="module")
def given(spark):
    return tables(
        spark, stores=[store(1), store(2, partner="OTHER"), store(3, partner=None)],
        orders=[
            order(1, 1, "2026-01-12", menu=10, gmv=10, gmv_eur=1, user=1, is_first_order=True,
                  incentive_local=4.5, platform_spend_marketing=1, platform_spend_other=2),
            order(2, 1, "2026-01-13", menu=20, gmv=15, gmv_eur=1, user=2, refunded=5, incentive_local=0,
                  merchant_spend_liquidity=0.75),
            order(3, 1, "2026-01-18", menu=30, gmv=25, gmv_eur=2, user=2),
            order(4, 1, "2025-12-31", menu=8, gmv=0, gmv_eur=2, user=None),
            order(5, 1, "2026-01-14", state="rejected", menu=99, user=3),
            order(6, 1, "2026-02-09", menu=99, user=3),
            order(7, 2, "2026-01-12", menu=7, gmv=6, gmv_eur=2, user=1),
            order(8, 3, "2026-01-12", menu=99, user=1),
        ],
        requests=[dict(request_id=k, country="ua", partner="NORDA", partner_display="Norda",
                       data_start=start, as_of=date(2026, 2, 11))
                  for k, start in ((1, date(2025, 12, 1)), (2, date(2026, 1, 1)), (2, date(2026, 1, 1)))])


def rows(frame):
    return [row.asDict() for row in frame.collect()]


def check(found, *wanted):
    assert len(found) == len(wanted)
    for row, answer in zip(found, wanted):
        assert row.keys() == answer.keys()
        for name, value in answer.items():
            assert row[name] == (pytest.approx(value, rel=1e-12) if isinstance(value, float) else value), name


def test_monthly(spark, given):
    check(rows(kpis.financial(given, RUN)), dict(period="2025-12", **DECEMBER), dict(period="2026-01", **JANUARY))


def test_weekly_and_history(spark, given):
    week = dict(period="2026-01-12", **JANUARY)
    check(rows(kpis.financial(given, RUN, Grain.WEEK)), week)
    check(rows(kpis.financial(given, RUN, Grain.WEEK, Span.WEEK_HISTORY)), dict(period="2025-12-29", **DECEMBER), week)


@pytest.mark.parametrize("grain, january", [(Grain.MONTH, "2026-01"), (Grain.WEEK, "2026-01-12")])
def test_every_partner(spark, given, grain, january):
    found = rows(kpis.financial(given, AllPartners("2026-01-01", "2026-02-11"), grain))
    check(found, dict(country="ua", partner="NORDA", period=january, **JANUARY),
          dict(country="ua", partner="OTHER", period=january, **OTHER))


def test_by_request(spark, given):
    check(rows(kpis.financial(given, Requests())), dict(request_id=1, period="2025-12", **DECEMBER),
          dict(request_id=1, period="2026-01", **JANUARY), dict(request_id=2, period="2026-01", **JANUARY))


def test_campaigns(spark, given):
    none = dict(campaigns_discount_local=None, platform_spend_eur=0.0, merchant_spend_eur=0.0, campaign_orders=0)
    week = dict(period="2026-01-12", **CAMPAIGNS)
    check(rows(kpis.campaigns(given, RUN)), dict(period="2025-12", **none), dict(period="2026-01", **CAMPAIGNS))
    check(rows(kpis.campaigns(given, RUN, Grain.WEEK)), week)
    check(rows(kpis.campaigns(given, RUN, Grain.WEEK, Span.WEEK_HISTORY)), dict(period="2025-12-29", **none), week)
    check(rows(kpis.campaigns(given, AllPartners("2026-01-01", "2026-02-11"))),
          dict(country="ua", partner="NORDA", period="2026-01", **CAMPAIGNS),
          dict(country="ua", partner="OTHER", period="2026-01", **none))
