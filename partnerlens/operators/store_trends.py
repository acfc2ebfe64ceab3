"""What moves a store's sales: lasting shifts of level, campaigns, and the reasons of failed orders.

All three reduce the orders to one row per store and week, or per store and
reason, before anything is compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partnerlens.functions.calendar import Grain, Span, in_span, period_start
from partnerlens.functions.joins import join_small
from partnerlens.functions.measures import as_double, rate_pct, ratio
from partnerlens.functions.predicates import delivered, undelivered
from partnerlens.plans.scope import Scope
from partnerlens.sources.tables import Tables

#: Least number of weeks at one level of sales.
LEAST_RUN = 4
#: Cost of a shift, in variances times the logarithm of the number of weeks.
SHIFT_COST = 3
#: Least share of a store's failed orders, in percent, that a reported reason has.
MIN_SHARE = 25


def _dated(tables: Tables, scope: Scope, span: Span) -> DataFrame:
    first, last = scope.envelope(tables, span)
    return tables.delivery_orders.where(in_span(F.col("order_date"), F.lit(first), F.lit(last)))


def level_shifts(series: list[int]) -> list[int]:
    """Places where a series moves to another level: its cheapest split into runs of at least ``LEAST_RUN``.

    A split costs the squared distances from each run's mean plus, per shift,
    ``SHIFT_COST`` times the variance between neighbours times ln(n). Splits
    of equal cost are decided by fewer, then by earlier shifts.
    """
    n = len(series)
    steps = sum((a - b) ** 2 for a, b in zip(series, series[1:]))
    if n < 2 * LEAST_RUN or not steps:
        return []
    shift = SHIFT_COST * steps / (2 * (n - 1)) * math.log(n)
    # Splits are compared by sum**2 / length of their runs, in whole numbers, so that equal splits are exactly equal.
    whole = math.lcm(*range(1, n + 1))
    sums = [0]
    for value in series:
        sums.append(sums[-1] + value)
    best: list[tuple[int, list[int]] | None] = [(0, [])] + [None] * n
    for end in range(LEAST_RUN, n + 1):
        for start in range(end - LEAST_RUN + 1):
            if best[start] is None:
                continue
            fit = best[start][0] + (sums[end] - sums[start]) ** 2 * (whole // (end - start))
            places = [*best[start][1], start] if start else []
            if best[end] is None:
                best[end] = fit, places
                continue
            other, held = best[end]
            # With unequal numbers of shifts costs are never equal, as the logarithm is irrational.
            gain = fit - other if len(places) == len(held) else (fit - other) / whole - shift * (len(places) - len(held))
            if gain > 0 or gain == 0 and places < held:
                best[end] = fit, places
    return best[n][1]


def sales_shifts(tables: Tables, scope: Scope) -> DataFrame:
    """``store_id, shift_week, orders_before, orders_after``: weeks in which a store's sales moved to a lasting level.

    A series has the delivered orders of each complete week from the store's
    first order on; weeks without orders count 0. Stores are independent, and
    each is one short list by the time Python sees it.
    """
    last = scope.envelope(tables, Span.WEEK_HISTORY)[1] - timedelta(days=6)
    orders = _dated(tables, scope, Span.WEEK_HISTORY).where(delivered() & F.col("store_id").isNotNull())
    weeks = orders.groupBy("store_id", period_start(F.col("order_date"), Grain.WEEK).alias("week")).agg(
        F.count(F.lit(1)).alias("n"))
    series = weeks.groupBy("store_id").agg(F.min("week").alias("first"), F.map_from_entries(
        F.collect_list(F.struct(F.date_diff("week", F.lit(last)), "n"))).alias("weeks")).select(
        "store_id", "first", F.transform(
            F.sequence(F.date_diff("first", F.lit(last)), F.lit(0), F.lit(7)),
            lambda day: F.coalesce(F.try_element_at("weeks", day), F.lit(0))).alias("series"))

    def shifts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for store, first, values in zip(batch["store_id"], batch["first"], batch["series"]):
                values = [int(value) for value in values]
                ends = level_shifts(values)
                means = [sum(values[a:b]) / (b - a) for a, b in zip([0, *ends], [*ends, len(values)])]
                found += [(store, (first + timedelta(weeks=place)).isoformat(), before, after)
                          for place, before, after in zip(ends, means, means[1:])]
            yield pd.DataFrame(found, columns=["store_id", "shift_week", "orders_before", "orders_after"])

    return series.mapInPandas(shifts, "store_id long, shift_week string, orders_before double, orders_after double")


def campaign_effect(tables: Tables, scope: Scope) -> DataFrame:
    """Orders in the week after a campaign, against stores of equal sales without one, per partner.

    A campaign week is a store's week with a discounted order. Its twins are
    weeks without one of stores in the same country and week that had equally
    many orders then and the week before. Twins are averaged per country, week
    and pair of counts first, so campaign weeks meet one row each, not every
    store like them.
    """
    first, last = scope.envelope(tables, Span.WEEK_HISTORY)
    stores = tables.stores.where(F.col("country").isNotNull()).select("store_id", "country", "partner")
    sold = _dated(tables, scope, Span.WEEK_HISTORY).where(delivered()).groupBy(
        "store_id", period_start(F.col("order_date"), Grain.WEEK).alias("week")).agg(
        F.count(F.lit(1)).alias("orders"), F.coalesce(F.bool_or(F.col("incentive_local") > 0), F.lit(False)).alias("campaign"))
    # Each week also brings its count to the week after and the week before.
    near = F.explode(F.array(*[F.struct(F.lit(days).alias("days"), F.lit(name).alias("as"))
                               for days, name in ((0, "own"), (7, "before"), (-7, "next"))]))
    placed = sold.withColumn("near", near).groupBy("store_id", F.date_add("week", F.col("near.days")).alias("week")).agg(
        *[F.sum(F.when(F.col("near.as") == name, F.col("orders"))).alias(name) for name in ("own", "before", "next")],
        F.bool_or(F.when(F.col("near.as") == "own", F.col("campaign"))).alias("campaign"))
    inner = F.col("week").between(F.lit(first + timedelta(days=7)), F.lit(last - timedelta(days=13)))
    weeks = join_small(placed.where(F.col("own").isNotNull() & inner).fillna(0, ["before", "next"]), stores, "store_id")
    like = ["country", "week", "own", "before"]
    twins = weeks.where(~F.col("campaign")).groupBy(*like).agg(F.avg("next").alias("twin_next"))
    matched = weeks.where(F.col("campaign") & F.col("partner").isNotNull()).join(twins, like, "left")
    twin = F.col("twin_next").isNotNull()
    return matched.groupBy("country", "partner").agg(
        F.count(F.lit(1)).alias("campaign_weeks"), F.count_if(twin).alias("matched_weeks"),
        F.avg(F.when(twin, F.col("next"))).alias("next_orders"), F.avg("twin_next").alias("twin_next_orders"),
    ).withColumn("lift", ratio(F.col("next_orders"), F.col("twin_next_orders")))


def failure_causes(tables: Tables, scope: Scope, min_share: float = MIN_SHARE) -> DataFrame:
    """Reasons that at least ``min_share`` percent of a store's failed orders have, with the menu value lost to them.

    An order counts once for each different reason it has, however often and
    by whom it is given.
    """
    failed = _dated(tables, scope, Span.MONTHS).where(undelivered() & F.col("store_id").isNotNull())
    reasons = tables.order_resolutions.where("order_id is not null and reason is not null").select("order_id", "reason").distinct()
    totals = failed.groupBy("store_id").agg(F.count(F.lit(1)).alias("failed_orders"))
    causes = failed.select("order_id", "store_id", "menu_price").join(reasons, "order_id").groupBy("store_id", "reason").agg(
        F.count(F.lit(1)).alias("reason_orders"), F.sum("menu_price").alias("lost"))
    return causes.join(totals, "store_id").where(F.col("reason_orders") * 100 >= F.col("failed_orders") * min_share).select(
        "store_id", "reason", "failed_orders", "reason_orders",
        rate_pct(F.col("reason_orders"), F.col("failed_orders")).alias("share_pct"), as_double(F.col("lost")).alias("lost_menu_value"))
