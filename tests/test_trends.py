"""Customer, store and partner trends against worked answers and brute force. All rows are made up for the tests."""

from __future__ import annotations

import itertools
import math
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from partnerlens import AllPartners, load_tables
from partnerlens.functions.calendar import Grain
from partnerlens.functions.graphs import components
from partnerlens.operators import benchmarks, customers, delivery_times, history, kpis, quarantine, rollup, spellings, store_trends
from partnerlens.session import fresh_folder
from tests.builders import metric, order, resolution_rows, review, store, tables
from tests.oracle import compare, rows_of_spark

RUN = AllPartners("2025-09-01", "2026-02-11")


def found(frame, *columns):
    return sorted((tuple(row) for row in (frame.select(*columns) if columns else frame).collect()), key=str)


def test_percentiles_are_values_of_the_group(spark):
    minutes = [None, float("nan"), *map(float, range(1, 101))]
    t = tables(spark, stores=[store(1)], orders=[
        order(k, 1, "2026-01-13", delivery_minutes=value) for k, value in enumerate(minutes)] + [order(999, 1, "2026-02-03")])
    first, second = delivery_times.delivery_times(t, RUN).collect()
    assert first.delivered_orders == 102 and first.median_delivery_minutes in (49, 50, 51) and first.p95_delivery_minutes in (94, 95, 96)
    assert first.median_courier_minutes is None and tuple(second)[3:] == (1, None, None, None, None)


def test_sketches_of_weeks_can_be_united(spark):
    rows = spark.range(10_000).selectExpr("id % 10 as week", "cast(id as double) as delivery_minutes", "cast(null as double) as courier_minutes")
    united = delivery_times.time_sketches(rows, ["week"]).agg(F.kll_merge_agg_double("delivery_minutes_sketch").alias("all"))
    assert abs(united.select(F.kll_sketch_get_quantile_double("all", F.lit(0.5))).first()[0] - 5000) < 100


def test_any_choice_of_weeks_gives_exact_customers(spark):
    days = {1: ["2025-09-02", "2025-09-16"], 2: ["2025-09-09"], 3: ["2025-09-02", "2025-09-03"]}
    t = tables(spark, stores=[store(1)], orders=[
        order(10 * user + k, 1, day, user=user) for user, own in days.items() for k, day in enumerate(own)])
    sets = customers.week_sets(t, RUN)
    first, second, third = date(2025, 9, 1), date(2025, 9, 8), date(2025, 9, 15)
    assert customers.reached(sets, [first, third]).first().customers == 2
    runs = {tuple(row)[-3:] for row in customers.reach_of_runs(sets, first, third).collect()}
    assert runs == {(first, first, 2), (first, second, 3), (first, third, 3), (second, second, 1), (second, third, 2), (third, third, 1)}


def test_customers_still_active_lower_no_curve(spark):
    orders = [order(1, 1, "2025-09-01", user=1, is_first_order=True), order(2, 1, "2025-09-11", user=1),
              order(3, 1, "2025-09-01", user=2, is_first_order=True), order(4, 1, "2026-01-30", user=2), order(5, 1, "2025-09-05", user=3),
              order(6, 1, "2025-10-01", user=4, is_first_order=True), order(7, 1, "2026-01-31", user=5, is_first_order=True)]
    curve = found(customers.lifetimes(tables(spark, stores=[store(1)], orders=orders), RUN), "days", "at_risk", "stopped", "remaining_pct")
    assert curve == [(0, 4, 1, 75.0), (10, 2, 1, 37.5)]


def cheapest_split(series):
    n = len(series)
    noise = sum((a - b) ** 2 for a, b in zip(series, series[1:])) / (2 * (n - 1))

    def cost(places):
        runs = [series[a:b] for a, b in itertools.pairwise([0, *places, n])]
        return sum(sum((x - sum(run) / len(run)) ** 2 for x in run) for run in runs) + 3 * noise * math.log(n) * len(places)

    splits = [places for k in range(n // 4) for places in itertools.combinations(range(4, n - 3), k)
              if all(b - a >= 4 for a, b in itertools.pairwise([0, *places, n]))]
    return list(min(splits, key=lambda places: (round(cost(places), 7), len(places), places)))


def test_level_shifts_are_the_cheapest_split():
    draw = random.Random(7)
    shifted = 0
    for _ in range(150):
        series = [draw.randint(0, 3) + 6 * (k >= draw.choice([5, 9])) for k in range(draw.randint(8, 17))]
        assert store_trends.level_shifts(series) == cheapest_split(series)
        shifted += bool(store_trends.level_shifts(series))
    assert shifted > 20 and store_trends.level_shifts([5] * 20) == [] == store_trends.level_shifts([1, 9, 1])


def test_a_lasting_rise_is_found_and_empty_weeks_count(spark):
    weeks = [date.fromordinal(date(2025, 12, 8).toordinal() + 7 * k) for k in range(9)]
    counts = [1, 0, 1, 1, 5, 6, 5, 6, 5]
    t = tables(spark, stores=[store(1)], orders=[
        order(100 * k + j, 1, str(day)) for k, (day, n) in enumerate(zip(weeks, counts)) for j in range(n)])
    assert found(store_trends.sales_shifts(t, RUN)) == [(1, "2026-01-05", 0.75, 5.4)]


def test_reasons_count_once_an_order(spark):
    t = tables(spark, stores=[store(1)], orders=[order(k, 1, "2026-01-13", state="failed", menu=k) for k in range(1, 6)],
               resolutions=resolution_rows([(1, "late", "store"), (1, "late", "courier"), (1, "late", "store"), (2, "late", "store"), (2, "closed", "store"), (3, None, "store")]))
    assert found(store_trends.failure_causes(t, RUN)) == [(1, "late", 5, 2, 40.0, 3.0)]


def test_reviews_and_metrics_belong_to_the_name_of_their_day(spark):
    t = tables(spark, stores=[store(1)], orders=[order(1, 1, "2025-10-05", name="Old"), order(2, 1, "2025-11-01", name="New")],
               reviews=[review(1, "2025-10-04"), review(1, "2025-10-05", rating=4), review(1, "2025-10-31", rating=2), review(1, "2025-11-01", comment=None),
                        review(1, "2025-12-01", ignored=True), review(2, "2025-12-01")],
               metrics=[metric(1, "2025-10-31 23:00:00", acc=(0.5, 2)), metric(1, "2025-11-01 00:00:00", acc=(1, 1))])
    rows = found(history.quality_by_name(t), "store_name", "reviews_count", "comments_count", "avg_review_rating", "acceptance_rate", "avg_rating")
    assert rows == [("New", 1, 0, 5.0, 100.0, None), ("Old", 2, 2, 3.0, 50.0, None)]


def test_levels_agree_with_the_series_and_each_other(spark, sf001):
    t = load_tables(spark, sf001)
    rows = rollup.drilldown(t, RUN).cache()
    for series in (kpis.financial(t, RUN), kpis.operational(t, RUN), kpis.failed_orders(t, RUN), kpis.campaigns(t, RUN)):
        same = [c for c in series.columns if c in rows.columns]
        partners = rows.where("level = 'partner' and partner is not null" + ("" if "total_placed" in same else " and orders > 0"))
        assert compare(*rows_of_spark(partners.select(*same)), *rows_of_spark(series.select(*same))) is None
    assert len({tuple(row)[1:] for row in rows.groupBy("level").agg(F.sum("total_placed"), F.sum("orders"), F.sum("campaign_orders")).collect()}) == 1


def test_missing_partner_and_city_are_groups(spark):
    t = tables(spark, stores=[store(1, partner=None, city=None), store(2, city=None), store(3, country=None)],
               orders=[order(1, 1, "2026-01-13"), order(2, 2, "2026-01-13", state="failed"), order(3, 3, "2026-01-13")])
    rows = found(rollup.drilldown(t, RUN), "level", "partner", "city", "store_id", "total_placed", "orders", "active_stores", "gmv_local")
    assert rows == sorted([("country", None, None, None, 2, 1, 1, 10.0), ("partner", None, None, None, 1, 1, 1, 10.0), ("city", None, None, None, 1, 1, 1, 10.0),
                           ("store", None, None, 1, 1, 1, 1, 10.0), ("partner", "NORDA", None, None, 1, 0, 0, None),
                           ("city", "NORDA", None, None, 1, 0, 0, None), ("store", "NORDA", None, 2, 1, 0, 0, None)], key=str)


def test_a_customer_counts_once_at_every_level(spark):
    t = tables(spark, stores=[store(1, city="A"), store(2, city="A"), store(3, city="B"), store(4, city="B", partner="OTHER")],
               orders=[order(k, k % 4 + 1, "2026-01-13", user=7, is_first_order=k == 6) for k in range(8)] + [order(9, 1, "2026-01-13", user=None)])
    rows = rollup.drilldown(t, RUN)
    assert found(rows.where("partner is null or partner = 'NORDA'"), "level", "city", "store_id", "active_users", "users_activated") == sorted([
        ("country", None, None, 1, 1), ("partner", None, None, 1, 1), ("city", "A", None, 1, 0), ("city", "B", None, 1, 1),
        ("store", "A", 1, 1, 0), ("store", "A", 2, 1, 0), ("store", "B", 3, 1, 1)], key=str)
    # Rows per customer are never copied for the levels.
    copies = [line for line in rows._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Expand" in line]
    assert copies and not [line for line in copies if "user_id" in line]


def test_equal_peers_share_a_position(spark):
    t = tables(spark, stores=[store(k, partner=f"P{k}") for k in range(4)],
               orders=[order(k, k, "2026-01-13", gmv=gmv) for k, gmv in enumerate([5, 9, 9, 1])])
    rows = benchmarks.partner_benchmarks(t, RUN).where("measure = 'aov_local'")
    assert found(rows, "partner", "value", "peers", "peer_median", "position") == [
        ("P0", 5.0, 4, 7.0, 3), ("P1", 9.0, 4, 7.0, 1), ("P2", 9.0, 4, 7.0, 1), ("P3", 1.0, 4, 7.0, 4)]


@pytest.mark.parametrize("name, key", [
    ("Суші Острів", "sushiostriv"), ("Згорани Їжак", "zghoranyyizhak"), ("Знам'янка", "znamianka"), ("Щось-Є 24", "shchosye24"), ("МАЙЯ", "maiia")])
def test_names_are_romanised(spark, name, key):
    assert spark.range(1).select(spellings.latin_key(F.lit(name))).first()[0] == key


def test_spellings_of_one_place_are_grouped(spark):
    names = ["Суші Острів", "Sushi Ostriv", "sushi  ostriv!", "Sushi Ostrov", "Sushy Ostrov", "Яма", "Я ма", "Yama", "Bar 1", "Bar 2", "Norda Grill 1", "Norda Grill 2"]
    rows = [store(k, name=name, city=city) for k, (name, city) in enumerate([*((name, None) for name in names), ("Sushi Ostriv", None), ("Sushi Ostrof", "Kyiv"), (None, "Kyiv")])]
    preferred = {(row.city, row.store_name): (row.stores, row.preferred_name) for row in spellings.name_spellings(tables(spark, stores=rows).stores).collect()}
    assert len(preferred) == 13 and preferred["Kyiv", "Sushi Ostrof"] == (1, "Sushi Ostrof") and preferred[None, "Sushi Ostriv"] == (2, "Sushi Ostriv")
    assert {preferred[None, name][1] for name in names[:5]} == {"Sushi Ostriv"} and {preferred[None, name][1] for name in names[5:8]} == {"Yama"}
    assert all(preferred[None, name][1] == name for name in names[8:])


def test_components_of_structs_and_chains(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(20)], "a long, b long").selectExpr("struct(null as x, a as y) a", "struct(null as x, b as y) b")
    assert {(row.a.y, row.b.y) for row in components(links).collect()} == {(k, 0) for k in range(1, 21)}


def test_every_row_is_accepted_or_rejected_once(spark, sf0001):
    t = load_tables(spark, sf0001)
    folder = fresh_folder(spark, "quarantine-test")
    rejected = quarantine.quarantine(t, folder)
    clean = load_tables(spark, folder)
    numbers = {row.table_name: row["count"] for row in rejected.groupBy("table_name").count().collect()}
    for name in ("delivery_orders", "order_resolutions", "store_metrics", "reviews"):
        assert clean.table(name).count() + numbers.get(name, 0) == t.table(name).count()
        assert clean.table(name).exceptAll(t.table(name)).count() == 0
    again = clean.replaced(stores=t.stores)
    assert sum(numbers.values()) > 0 == quarantine.quarantine(again, fresh_folder(spark, "quarantine-test")).count()


def test_rejected_rows_name_the_first_reason(spark):
    t = tables(spark, stores=[store(1)], orders=[order(1, 1, "2026-01-13"), order(2, 9, None), order(3, 1, None)],
               resolutions=resolution_rows([(1, "late", "store"), (1, "late", "store"), (2, "late", "store"), (None, "x", "y")]),
               reviews=[review(1, "2026-01-13"), review(1, "2026-01-13"), review(None, "2026-01-13"), review(None, "2026-01-13")])
    rows = found(quarantine.quarantine(t, fresh_folder(spark, "quarantine-test")), "table_name", "check_name", "order_id")
    assert rows == sorted([("delivery_orders", "unknown_store", 2), ("delivery_orders", "no_date", 3), ("order_resolutions", "repeated", 1), ("order_resolutions", "unknown_order", 2),
                           ("order_resolutions", "unknown_order", None), ("reviews", "repeated", None), ("reviews", "unknown_store", None), ("reviews", "unknown_store", None)], key=str)
