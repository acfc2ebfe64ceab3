"""Customers of each partner: who keeps ordering, for how long, in which weeks and from whom else.

Every measure first reduces orders to one row per partner and customer, so
customers are shuffled, never single orders.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partnerlens.functions.calendar import Grain, Span, period_label
from partnerlens.functions.measures import rate_pct
from partnerlens.functions.predicates import delivered
from partnerlens.plans.scope import PERIOD, Scope
from partnerlens.sources.tables import Tables


#: Days without an order after which a customer counts as lost.
IDLE_DAYS = 56


def purchases(tables: Tables, scope: Scope, span: Span, grain: Grain | None = None) -> DataFrame:
    """Delivered orders of known customers in ``span``."""
    orders = tables.delivery_orders.where(delivered() & F.col("user_id").isNotNull())
    return scope.attach(tables, orders, on="order_date", span=span, grain=grain)


def retention(tables: Tables, scope: Scope) -> DataFrame:
    """Customers of each monthly cohort who order again, per month since.

    A customer's cohort with a partner is the month of their earliest
    delivered first order in the window; customers without one are left out.
    A customer's row holds the months they ordered in.
    """
    customers = purchases(tables, scope, Span.MONTHS, Grain.MONTH).groupBy(*scope.keys, "user_id").agg(
        F.min(F.when(F.col("is_first_order"), F.col(PERIOD))).alias("_cohort"),
        F.collect_set(PERIOD).alias("_months"),
    )
    active = (
        customers.select(*scope.keys, "_cohort", F.explode("_months").alias(PERIOD))
        .where(F.col(PERIOD) >= F.col("_cohort"))
        .groupBy(*scope.keys, "_cohort", PERIOD).agg(F.count(F.lit(1)).alias("active_users"))
    )
    # Everyone in a cohort ordered in its first month, so the largest count is the cohort's size.
    cohort = Window.partitionBy(*scope.keys, "_cohort")
    sized = active.withColumn("cohort_users", F.max("active_users").over(cohort))
    return scope.output(
        sized,
        [
            period_label(F.col("_cohort"), Grain.MONTH).alias("cohort"),
            period_label(F.col(PERIOD), Grain.MONTH).alias("period"),
            "cohort_users",
            "active_users",
            rate_pct(F.col("active_users"), F.col("cohort_users")).alias("retention_pct"),
        ],
        order=["cohort", "period"],
    )


def lifetimes(tables: Tables, scope: Scope, idle_days: int = IDLE_DAYS) -> DataFrame:
    """Share of new customers who still order after so many days, per scope.

    A customer starts with their earliest delivered first order in the window
    and has stopped if their last order lies ``idle_days`` or more before the
    window's end. Customers who may still come back count as at risk up to
    their last order, then leave without having stopped, so recent customers
    don't lower the curve. Each row is a day on which someone stopped, with
    the share that remains after it.
    """
    end = F.lit(scope.envelope(tables, Span.MONTHS)[1])
    customers = purchases(tables, scope, Span.MONTHS).groupBy(*scope.keys, "user_id").agg(
        F.min(F.when(F.col("is_first_order"), F.col("order_date"))).alias("start"), F.max("order_date").alias("last"))
    lost = F.date_diff(end, "last") >= idle_days
    days = customers.where(F.col("start").isNotNull()).groupBy(
        *scope.keys, F.date_diff("last", "start").alias("days")).agg(
        F.count(F.lit(1)).alias("ended"), F.count_if(lost).alias("stopped"))
    # One row per scope and day of a lifetime: as many as the window has days at most.
    by_days = Window.partitionBy(*scope.keys).orderBy("days")
    risk = days.withColumn("at_risk", F.sum("ended").over(by_days.rowsBetween(0, Window.unboundedFollowing)))
    so_far = by_days.rowsBetween(Window.unboundedPreceding, 0)
    curve = risk.withColumn("remaining_pct", 100 * F.product(1 - F.col("stopped") / F.col("at_risk")).over(so_far))
    return scope.output(curve.where("stopped > 0"), ["days", "at_risk", "stopped", "remaining_pct"], order=["days"])


def week_sets(tables: Tables, scope: Scope, span: Span = Span.WEEK_HISTORY) -> DataFrame:
    """``weeks, customers``: how many customers ordered in exactly these weeks, per scope.

    Customers of several weeks can't be added up, but these rows can: a
    customer is in one row only, so the exact number of customers of any
    choice of weeks is the sum over the rows that share a week with it (see
    ``reached``). The table is as small as the number of different habits and
    needs no orders. ``weeks`` holds Mondays in order.
    """
    customers = purchases(tables, scope, span, Grain.WEEK).groupBy(*scope.keys, "user_id").agg(
        F.array_sort(F.collect_set(PERIOD)).alias("weeks"))
    return customers.groupBy(*scope.keys, "weeks").agg(F.count(F.lit(1)).alias("customers"))


def reached(sets: DataFrame, weeks: list[date], keys: tuple[str, ...] = ("country", "partner")) -> DataFrame:
    """Exact customers of any choice of ``weeks`` (Mondays), from ``week_sets``."""
    chosen = F.array(*map(F.lit, weeks)).cast("array<date>")
    return sets.where(F.arrays_overlap("weeks", chosen)).groupBy(*keys).agg(F.sum("customers").alias("customers"))


def reach_of_runs(sets: DataFrame, first: date, last: date, keys: tuple[str, ...] = ("country", "partner")) -> DataFrame:
    """``first_week, last_week, customers`` of every unbroken run of weeks in which someone ordered.

    ``first`` and ``last`` are the Mondays of the first and last week of
    ``sets``. A customer is new to a run in their first week within it. That
    week is new to every run that starts after their week before, so the
    customers of a run are the sum of those new to it, week by week.
    """
    week = timedelta(days=7)
    orders = sets.select(*keys, "customers", F.posexplode("weeks").alias("i", "week"), "weeks")
    before = F.coalesce(F.get("weeks", F.col("i") - 1), F.lit(first - week))
    gaps = orders.groupBy(*keys, before.alias("before"), "week").agg(F.sum("customers").alias("new"))
    starts = F.explode(F.sequence(F.date_add("before", 7), F.col("week"), F.lit(week)))
    new = gaps.withColumn("first_week", starts).groupBy(*keys, "first_week", "week").agg(F.sum("new").alias("new"))
    run = Window.partitionBy(*keys, "first_week").orderBy("week")
    totals = new.select(*keys, "first_week", "week", F.sum("new").over(run).alias("customers"),
                        F.coalesce(F.date_sub(F.lead("week").over(run), 7), F.lit(last)).alias("until"))
    return totals.select(*keys, "first_week", F.explode(F.sequence("week", "until", F.lit(week))).alias("last_week"), "customers")


def overlap(tables: Tables, scope: Scope) -> DataFrame:
    """Customers that each partner shares with every other partner of its country.

    ``scope`` covers several partners. A customer is paired only with the few
    partners they order from themselves, and pairs are counted before they
    are shuffled.
    """
    partners = purchases(tables, scope, Span.MONTHS).groupBy("country", "user_id").agg(
        F.collect_set("partner").alias("partners"))
    own = partners.select("country", F.explode("partners").alias("partner"), "partners")
    pairs = own.select("country", "partner", F.explode("partners").alias("other_partner")).groupBy(
        "country", "partner", "other_partner").agg(F.count(F.lit(1)).alias("shared_customers"))
    # A partner paired with itself has all of its customers.
    customers = pairs.where("partner = other_partner").select("country", "partner", F.col("shared_customers").alias("customers"))
    return pairs.where("partner != other_partner").join(customers, ["country", "partner"]).select(
        "country", "partner", "other_partner", "customers", "shared_customers",
        rate_pct(F.col("shared_customers"), F.col("customers")).alias("shared_pct"))
