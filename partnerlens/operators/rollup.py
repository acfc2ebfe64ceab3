"""All order measures of the report at once.

``order_measures`` sums orders twice in one grouping, per customer and per
store, so that a second, much smaller grouping can count distinct customers
and stores next to the plain sums. ``drilldown`` gives the same measures for
every level of the network.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partnerlens.functions.calendar import DEFAULT_SPAN, Grain, Span, in_span, period_label, period_start
from partnerlens.functions.joins import join_small
from partnerlens.functions.measures import rate_pct
from partnerlens.functions.predicates import delivered, undelivered
from partnerlens.operators import kpis
from partnerlens.plans.scope import PERIOD, Scope
from partnerlens.sources.schemas import MERCHANT_SPEND_COLUMNS, PLATFORM_SPEND_COLUMNS
from partnerlens.sources.tables import Tables

#: Levels of the network and the store columns that name a group of each.
LEVELS = {
    "country": ("country",),
    "partner": ("country", "partner"),
    "city": ("country", "partner", "city"),
    "store": ("country", "partner", "city", "store_id"),
}
SUMMED = {
    "_menu": "menu_price", "_gmv": "gmv_local", "_refunded": "refunded", "_gmv_eur": "gmv_eur",
    "_discount": "incentive_local", "dm_sum": "delivery_minutes", "cm_sum": "courier_minutes",
}
SPENT = {"_platform": PLATFORM_SPEND_COLUMNS, "_merchant": MERCHANT_SPEND_COLUMNS}


def _counted(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False)).cast("int")


def measured(orders: DataFrame, *keys: str | Column) -> tuple[DataFrame, list[str]]:
    """One row per order with ``keys`` and what it adds to each measure, and the measures' names.

    An undelivered order adds only to ``total_placed`` and ``failed_total``.
    """
    done = delivered()
    adds = {
        "total_placed": F.lit(1), "failed_total": _counted(undelivered()), "orders": _counted(done),
        "first": _counted(done & F.col("is_first_order")),
        "dm_n": _counted(done & F.col("delivery_minutes").isNotNull()),
        "cm_n": _counted(done & F.col("courier_minutes").isNotNull()),
        "campaign_orders": _counted(done & (F.col("incentive_local") > 0)),
        **{name: _counted(done & F.col(flag)) for name, flag in kpis.FLAGS.items()},
        **{name: F.when(done, F.col(column)) for name, column in SUMMED.items()},
        **{name: F.when(done, reduce(add, (F.coalesce(c, F.lit(0)) for c in columns))) for name, columns in SPENT.items()},
    }
    return orders.select(*keys, *[value.alias(name) for name, value in adds.items()]), list(adds)


def _totals(members: DataFrame, keys: list[str], adds: list[str]) -> DataFrame:
    """Measures per ``keys`` from sums per customer (``by_store`` 0) and per store ``_store`` (``by_store`` 1)."""
    customer = (F.col("by_store") == 0) & F.col("user_id").isNotNull()
    return members.groupBy(*keys).agg(
        *[F.sum(F.when(F.col("by_store") == 0, F.col(name))).alias(name) for name in adds],
        F.count_if(customer & (F.col("first") > 0)).alias("users_activated"),
        F.count_if(customer & (F.col("orders") > 0)).alias("active_users"),
        F.count_if((F.col("by_store") == 1) & (F.col("orders") > 0)).alias("active_stores"),
    ).withColumns({"delivered": F.col("orders"), "delivered_orders": F.col("orders")})


def order_measures(tables: Tables, scope: Scope, grain: Grain, span: Span | None = None) -> DataFrame:
    """Totals behind the financial, operational, failed-order and campaign series, per scope and period."""
    rows = scope.attach(tables, tables.delivery_orders, on="order_date", span=span or DEFAULT_SPAN[grain], grain=grain)
    keys = [*scope.keys, PERIOD]
    facts, adds = measured(rows, *keys, "user_id", F.col("store_id").alias("_store"))
    members = facts.groupingSets([[*keys, "user_id"], [*keys, "_store"]], *keys, "user_id", "_store").agg(
        F.grouping("user_id").alias("by_store"), *[F.sum(name).alias(name) for name in adds])
    return _totals(members, keys, adds)


def _new_customers(orders: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys`` and for each level, the customers whose first row of a period and group of that level stands there.

    Adding these up over a level's group counts each of its customers once.
    Every level uses the same order of rows, so they are sorted once.
    """
    buyers = orders.where(delivered() & F.col("user_id").isNotNull()).select(
        *keys, "user_id", _counted(F.col("is_first_order")).alias("first")).repartition(PERIOD, "user_id", "country")
    columns = []
    for level, names in LEVELS.items():
        rows = Window.partitionBy(PERIOD, "user_id", *names).orderBy(*LEVELS["store"][len(names):], "first").rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        columns += [(F.count(F.lit(1)).over(rows) == 1).cast("int").alias(f"active_{level}"),
                    ((F.col("first") == 1) & (F.sum("first").over(rows) == 1)).cast("int").alias(f"activated_{level}")]
    return buyers.select(*keys, *columns).groupBy(*keys).agg(
        *[F.sum(f"{kind}_{level}").alias(f"{kind}_{level}") for level in LEVELS for kind in ("active", "activated")])


def drilldown(tables: Tables, scope: Scope, grain: Grain = Grain.MONTH, span: Span | None = None) -> DataFrame:
    """Every order measure per period for each country, partner, city and store, in one table.

    All stores with a country count, independent ones (NULL partner) as a
    group of their own; ``scope`` gives the dates. Orders and customers are
    both reduced to a row per store and period before they are copied for the
    levels.
    """
    first, last = scope.envelope(tables, span or DEFAULT_SPAN[grain])
    dated = tables.delivery_orders.where(in_span(F.col("order_date"), F.lit(first), F.lit(last))).drop("city")
    stores = tables.stores.where(F.col("country").isNotNull()).select(*LEVELS["store"])
    orders = join_small(dated, stores, "store_id").withColumn(PERIOD, period_start(F.col("order_date"), grain))
    names = [*LEVELS["store"], PERIOD]
    facts, adds = measured(orders, *names)
    own = facts.groupBy(*names).agg(*[F.sum(name).alias(name) for name in adds]).unionByName(
        _new_customers(orders, names), allowMissingColumns=True).withColumn("_store", F.col("store_id"))
    members = own.groupingSets([[*level, PERIOD, "_store"] for level in LEVELS.values()], *names, "_store").agg(
        F.when(F.grouping("partner") == 1, "country").when(F.grouping("city") == 1, "partner")
        .when(F.grouping("store_id") == 1, "city").otherwise("store").alias("level"),
        *[F.sum(name).alias(name) for name in own.columns if name not in (*names, "_store")])

    def customers(kind: str) -> Column:
        own_level = F.coalesce(*[F.when(F.col("level") == level, F.col(f"{kind}_{level}")) for level in LEVELS])
        return F.coalesce(F.sum(own_level), F.lit(0))

    found = members.groupBy("level", *names).agg(
        *[F.sum(name).alias(name) for name in adds], customers("activated").alias("users_activated"),
        customers("active").alias("active_users"), F.count_if(F.col("orders") > 0).alias("active_stores"),
    ).withColumns({"delivered": F.col("orders"), "delivered_orders": F.col("orders")})
    return found.select(
        "level", *LEVELS["store"], period_label(F.col(PERIOD), grain).alias("period"), "total_placed", "failed_total",
        rate_pct(F.col("failed_total"), F.col("total_placed")).alias("failed_rate_pct"),
        *kpis.financial_columns(grain)[1:], *kpis.operational_columns(), *kpis.campaign_columns())
