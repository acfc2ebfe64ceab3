"""Each report job equals the same section worked out in plain Python over the sf0.01 tables."""

from __future__ import annotations

import pytest

from partnerlens.plans import jobs
from tests.oracle import compare, rows_of_spark
from tests.plain import HISTORY, MONTHS, WEEKS, Plain, month, week

PARTNER = {
    "operational_monthly": lambda t: t.operational(MONTHS, month),
    "operational_weekly": lambda t: t.operational(WEEKS, week),
    "operational_weekly_history": lambda t: t.operational(HISTORY, week),
    "failed_orders_monthly": lambda t: t.failed_orders(MONTHS, month),
    "failed_orders_weekly": lambda t: t.failed_orders(WEEKS, week),
    "failed_orders_weekly_history": lambda t: t.failed_orders(HISTORY, week),
    "failed_reasons_monthly": lambda t: t.failed_reasons(MONTHS, month),
    "failed_reasons_weekly": lambda t: t.failed_reasons(WEEKS, week),
    "quality_monthly": lambda t: t.quality(MONTHS, month),
    "quality_weekly": lambda t: t.quality(WEEKS, str),
    "quality_current": Plain.quality_current,
    "top_stores": Plain.top_stores,
    "network_stores": Plain.catalogue,
    "network_store_count": Plain.catalogue_size,
    "store_sales_weekly": Plain.store_sales,
    "store_quality_weekly": Plain.store_quality,
    "store_ratings_weekly": Plain.store_ratings,
    "customer_reviews": Plain.reviews,
    "store_sales_enriched": lambda t: [row for row in t.scorecard() if row["orders"]],
    "zero_order_stores": lambda t: [row for row in t.scorecard() if not row["orders"]],
    "store_scorecard": Plain.scorecard,
    "scorecard_export": Plain.scorecard,
    "store_scorecard_refresh": Plain.scorecard,
    "store_scorecard_history": lambda t: t.scorecard(HISTORY),
}
ALL_PARTNERS = {
    "operational_monthly_all_partners": lambda t: t.operational(MONTHS, month),
    "failed_orders_monthly_all_partners": lambda t: t.failed_orders(MONTHS, month),
    "failed_reasons_monthly_all_partners": lambda t: t.failed_reasons(MONTHS, month),
    "quality_monthly_all_partners": lambda t: t.quality(MONTHS, month),
    "quality_current_all_partners": Plain.quality_current,
    "top_stores_all_partners": Plain.top_stores,
    "network_store_count_all_partners": Plain.catalogue_size,
    "customer_reviews_all_partners": Plain.reviews,
    "store_scorecard_all_partners": Plain.scorecard,
    "store_scorecard_refresh_all_partners": Plain.scorecard,
}


@pytest.fixture(scope="module")
def one_partner(sf001):
    return Plain(sf001)


@pytest.fixture(scope="module")
def all_partners(sf001):
    return Plain(sf001, None)


def check(found, wanted):
    columns, rows = rows_of_spark(found)
    assert wanted and set(columns) == set(wanted[0])
    assert compare(columns, rows, columns, [tuple(row[name] for name in columns) for row in wanted]) is None


@pytest.mark.parametrize("name", PARTNER)
def test_one_partner(spark, sf001, one_partner, name):
    check(getattr(jobs, name)(spark, sf001), PARTNER[name](one_partner))


@pytest.mark.parametrize("name", ALL_PARTNERS)
def test_every_partner(spark, sf001, all_partners, name):
    check(getattr(jobs, name)(spark, sf001), ALL_PARTNERS[name](all_partners))
