"""Hand-made rows for the semantics that are easy to get wrong.

Run date 2026-02-11 (a Wednesday): months 2025-09-01..2026-01-31, weeks
2026-01-12..2026-02-08, previous month January 2026, trailing week from
2026-02-04. All rows are made up for the tests.
"""

from __future__ import annotations

import pytest

from partnerlens import Partner
from partnerlens.functions.calendar import Grain
from partnerlens.operators import kpis, scorecard, stores
from tests.builders import metric, order, resolution_rows, review, store, tables

RUN = Partner("ua", "NORDA", "2025-09-01", "2026-02-11")


def one(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0]


def test_basket_value_differs_between_sections(spark):
    t = tables(spark, stores=[store(1)], orders=[order(1, 1, "2026-01-13", menu=80, gmv=100)])
    assert one(kpis.financial(t, RUN)).aov_local == 100
    assert one(stores.store_sales(t, RUN)).aov_local == 80


def test_zero_denominators_give_null(spark):
    t = tables(spark, stores=[store(1)],
               orders=[order(1, 1, "2026-01-13", gmv=0, gmv_eur=0, refunded=5)])
    row = one(kpis.financial(t, RUN))
    assert row.refund_rate_pct is None and row.local_per_eur is None


def test_null_flag_stays_in_denominator(spark):
    flags = [True, False, None, False]
    t = tables(spark, stores=[store(1)],
               orders=[order(i, 1, "2026-01-13", is_bad=f) for i, f in enumerate(flags)])
    assert one(kpis.operational(t, RUN)).bad_order_rate == 25.0


def test_null_state_is_placed_but_not_failed(spark):
    states = ["delivered", "failed", None, "delivered", "Delivered"]
    t = tables(spark, stores=[store(1)],
               orders=[order(i, 1, "2026-01-13", state=s) for i, s in enumerate(states)])
    row = one(kpis.failed_orders(t, RUN, Grain.WEEK))
    assert (row.total_placed, row.delivered, row.failed_total) == (5, 2, 2)
    assert row.failed_rate_pct == 40.0


def test_resolution_rows_count_each_time(spark):
    t = tables(
        spark, stores=[store(1)],
        orders=[order(1, 1, "2026-01-13", state="failed"), order(2, 1, "2026-01-13", state="failed"),
                order(3, 1, "2026-01-13", state="delivered")],
        resolutions=resolution_rows([(1, "late", "store"), (1, "late", "store"), (3, "late", "store"),
                                     (1, None, None)]),
    )
    rows = {(r.reason, r.actor_type): r.cnt for r in kpis.failed_reasons(t, RUN, Grain.WEEK).collect()}
    assert rows == {("late", "store"): 2, (None, None): 1}


def test_all_null_campaign_columns(spark):
    t = tables(spark, stores=[store(1)], orders=[order(1, 1, "2026-01-13")])
    row = one(kpis.campaigns(t, RUN, Grain.WEEK))
    assert row.campaigns_discount_local is None
    assert (row.platform_spend_eur, row.merchant_spend_eur, row.campaign_orders) == (0.0, 0.0, 0)


def test_distinct_customers_per_grain(spark):
    t = tables(spark, stores=[store(1)],
               orders=[order(1, 1, "2026-01-13", user=7, is_first_order=True),
                       order(2, 1, "2026-01-20", user=7), order(3, 1, "2026-01-20", user=None)])
    weeks = kpis.financial(t, RUN, Grain.WEEK).collect()
    assert [(r.active_users, r.users_activated) for r in weeks] == [(1, 1), (1, 0)]
    month = one(kpis.financial(t, RUN, Grain.MONTH))
    assert (month.orders, month.active_users, month.users_activated) == (3, 1, 1)


def test_null_value_with_weight_lowers_the_mean(spark):
    t = tables(spark, stores=[store(1)],
               metrics=[metric(1, "2026-01-12 00:00:00", acc=(0.9, 10)),
                        metric(1, "2026-01-12 00:00:00", acc=(None, 10), avail=(0.5, 0))])
    row = one(kpis.quality(t, RUN, Grain.DAY))
    assert row.acceptance_rate == 45.0
    assert row.availability_rate is None


def test_half_up_rounding_from_exact_quotient(spark):
    # 0.12345 * 100 = 12.345 -> 12.3; 2 x 0.12350 over weight 2 -> 12.35 -> 12.4
    t = tables(spark, stores=[store(1), store(2)],
               metrics=[metric(1, "2026-01-12 00:00:00", acc=(0.1235, 1), rating=(4.0005, 2)),
                        metric(1, "2026-01-12 00:00:00", acc=(0.1235, 1), rating=(4.0005, 2))])
    row = one(kpis.quality(t, RUN, Grain.DAY))
    assert row.acceptance_rate == 12.4
    assert row.avg_rating == 4.001


def test_current_quality_is_one_row_even_when_empty(spark):
    t = tables(spark, stores=[store(1)])
    row = one(kpis.quality_current(t, RUN))
    assert (row.acceptance_rate, row.availability_rate, row.avg_rating) == (None, None, None)


def test_current_quality_ignores_rows_after_the_run_date(spark):
    t = tables(spark, stores=[store(1)],
               metrics=[metric(1, "2026-02-09 00:00:00", acc=(0.5, 1)),
                        metric(1, "2026-02-11 23:00:00", acc=(0.7, 1)),
                        metric(1, "2026-02-12 00:00:00", acc=(0.1, 1)),
                        metric(1, "2026-02-03 23:59:59", acc=(0.1, 1))])
    assert one(kpis.quality_current(t, RUN)).acceptance_rate == 60.0


def test_metric_on_the_last_day_counts_only_at_midnight(spark):
    t = tables(spark, stores=[store(1)],
               metrics=[metric(1, "2026-02-08 00:00:00", acc=(0.5, 1)),
                        metric(1, "2026-02-08 10:00:00", acc=(0.9, 1))])
    assert one(kpis.quality(t, RUN, Grain.DAY)).acceptance_rate == 50.0


def test_tuesday_metric_gives_its_own_zero_order_row(spark):
    t = tables(spark, stores=[store(1)],
               orders=[order(1, 1, "2026-01-13")],
               metrics=[metric(1, "2026-01-13 00:00:00", avail=(0.8, 1))])
    rows = scorecard.store_scorecard(t, RUN).collect()
    assert [(r.period, r.orders, r.availability_rate) for r in rows] == [
        ("2026-01-12", 1, None), ("2026-01-13", 0, 80.0)]


def test_inactive_store_in_partner_totals_not_in_store_table(spark):
    t = tables(spark, stores=[store(1, status="inactive")], orders=[order(1, 1, "2026-01-13")])
    assert one(kpis.financial(t, RUN, Grain.WEEK)).orders == 1
    assert one(stores.top_stores(t, RUN)).orders == 1
    assert stores.store_sales(t, RUN).count() == 0


def test_catalogue_cap_does_not_cap_the_count(spark):
    t = tables(spark, stores=[store(1, "b"), store(2, "a"), store(3, "c")])
    assert [r.store_id for r in stores.network_stores(t, RUN, 2).collect()] == [2, 1]
    assert one(stores.network_store_count(t, RUN)).network_store_count == 3


def test_ties_at_the_cap_take_the_earlier_name(spark):
    t = tables(spark, stores=[store(1), store(2)],
               orders=[order(1, 1, "2026-01-13", name="Zeta", menu=5),
                       order(2, 2, "2026-01-13", name="Alpha", menu=5)])
    assert [r.store_name for r in stores.top_stores(t, RUN, 1).collect()] == ["Alpha"]


def test_namesakes_merge_in_ranking_and_renames_split_store_weeks(spark):
    t = tables(spark, stores=[store(1), store(2)],
               orders=[order(1, 1, "2026-01-13", name="Twin"), order(2, 2, "2026-01-14", name="Twin"),
                       order(3, 1, "2026-01-15", name="Twin (old)")])
    top = {r.store_name: r.orders for r in stores.top_stores(t, RUN).collect()}
    assert top == {"Twin": 2, "Twin (old)": 1}
    sales = sorted((r.store_id, r.store_name) for r in stores.store_sales(t, RUN).collect())
    assert sales == [(1, "Twin"), (1, "Twin (old)"), (2, "Twin")]


def test_only_spaces_are_trimmed_from_comments(spark):
    comments = [None, "", "   ", "\t", "ok", " x "]
    t = tables(spark, stores=[store(1)],
               reviews=[review(1, "2026-01-13", comment=c) for c in comments])
    row = one(stores.store_ratings(t, RUN))
    assert (row.reviews_count, row.comments_count) == (6, 3)


def test_ignored_ratings_drop_and_null_counts(spark):
    t = tables(spark, stores=[store(1)],
               reviews=[review(1, "2026-01-13", rating=1, ignored=True),
                        review(1, "2026-01-13", rating=4, ignored=False),
                        review(1, "2026-01-13", rating=2, ignored=None),
                        review(1, "2026-01-13", rating=None)])
    row = one(stores.store_ratings(t, RUN))
    assert (row.reviews_count, row.avg_review_rating) == (3, 3.0)


def test_orphan_review_keeps_null_order_ref(spark):
    t = tables(spark, stores=[store(1)], orders=[order(5, 1, "2024-01-01", state="failed")],
               reviews=[review(1, "2026-01-13", order_id=5), review(1, "2026-01-14", order_id=99),
                        review(1, "2026-01-15", order_id=None)])
    refs = [r.order_ref for r in stores.customer_reviews(t, RUN).collect()]
    assert refs == [None, None, "R5"]


def test_zero_order_row_without_any_availability(spark):
    t = tables(spark, stores=[store(1, "Cafe", "Lviv")],
               metrics=[metric(1, "2026-01-19 00:00:00", avail=(0, 5))],
               reviews=[review(1, "2026-01-20"), review(1, "2026-01-27")])
    rows = scorecard.store_scorecard(t, RUN).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.period, r.store_name, r.city, r.orders, r.merchant_price_local, r.aov_local) == (
        "2026-01-19", "Cafe", "Lviv", 0, 0.0, None)
    assert (r.availability_rate, r.reviews_count, r.comments_count) == (0.0, 1, 1)


def test_sales_row_keeps_null_price_and_city(spark):
    t = tables(spark, stores=[store(1, city="Lviv")],
               orders=[order(1, 1, "2026-01-13", menu=None, city=None)])
    r = one(scorecard.store_scorecard(t, RUN))
    assert (r.city, r.merchant_price_local, r.aov_local, r.orders) == (None, None, None, 1)


def test_big_store_id_stays_exact(spark):
    big = 2**53 + 1
    t = tables(spark, stores=[store(big)], orders=[order(1, big, "2026-01-13")])
    assert one(scorecard.store_scorecard(t, RUN)).store_id == big


def test_partner_match_is_exact(spark):
    t = tables(spark, stores=[store(1, partner="Norda"), store(2, partner="NORDA "), store(3)],
               orders=[order(i, i, "2026-01-13") for i in (1, 2, 3)])
    assert one(kpis.financial(t, RUN, Grain.WEEK)).orders == 1


@pytest.mark.parametrize("grain", [Grain.MONTH, Grain.WEEK])
def test_out_of_window_rows_are_absent(spark, grain):
    t = tables(spark, stores=[store(1)],
               orders=[order(1, 1, "2025-08-31"), order(2, 1, "2026-02-01" if grain is Grain.MONTH
                                                              else "2026-02-09")])
    assert kpis.financial(t, RUN, grain).count() == 0


def test_order_reference_decides_a_tie_at_the_review_cap(spark):
    t = tables(spark, stores=[store(1)], orders=[order(k, 1, "2026-01-13") for k in (3, 1, 2)],
               reviews=[review(1, "2026-01-14", order_id=k) for k in (3, 1, 2)])
    run = Partner("ua", "NORDA", "2025-09-01", "2026-02-11")
    assert [r.order_ref for r in stores.customer_reviews(t, run, limit=2).collect()] == ["R1", "R2"]
