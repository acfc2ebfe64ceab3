"""Partner KPI series: one row per period (month, Monday week or metric day).

Each operator reads the fact table through ``Scope.attach`` (window filter
pushed to the scan, in-scope stores joined on ``store_id``) and aggregates
with built-in expressions only. Periods without qualifying rows are absent.

* ``financial``: orders, menu value, GMV, order value, activated and active
  customers, refund rate and implied exchange rate of delivered orders.
* ``operational``: delivered orders, trading stores, four flag rates and two
  mean durations of delivered orders.
* ``failed_orders``: placed, delivered and failed counts over all states.
* ``failed_reasons``: resolution rows of undelivered orders by reason and
  actor, dated by the order.
* ``campaigns``: discounts, platform and merchant campaign spend and
  discounted orders of delivered orders.
* ``quality`` / ``quality_current``: weighted acceptance, availability and
  rating from weekly store metrics.
* ``active_users_approx``: HLL sketch estimates of active and activated
  customers, one pass with no distinct shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerlens.functions import calendar as cal
from partnerlens.functions.calendar import DEFAULT_SPAN, Grain, Span, TimeBound, period_label
from partnerlens.functions.joins import at_most, broadcast_limit, join_small
from partnerlens.functions.measures import (
    as_double,
    count_where,
    rate_pct,
    ratio,
    sum_across,
    weighted_mean,
    weighted_sums,
)
from partnerlens.functions.predicates import delivered, undelivered
from partnerlens.plans.scope import PERIOD, Scope
from partnerlens.sources.schemas import MERCHANT_SPEND_COLUMNS, PLATFORM_SPEND_COLUMNS
from partnerlens.sources.tables import Tables

QUALITY_MEASURES = ("acceptance", "availability", "rating")


def _span(grain: Grain, span: Span | None) -> Span:
    return span if span is not None else DEFAULT_SPAN[grain]


def _period(grain: Grain):
    return period_label(F.col(PERIOD), grain).alias("period")


def delivered_orders(tables: Tables, scope: Scope, grain: Grain, span: Span, **kw) -> DataFrame:
    """Delivered orders of the scope's stores in ``span``, with period key."""
    return scope.attach(
        tables, tables.delivery_orders.where(delivered()),
        on="order_date", span=span, grain=grain, **kw,
    )


# --- financial ----------------------------------------------------------------


def customer_totals(tables: Tables, scope: Scope, grain: Grain, span: Span,
                    orders: DataFrame | None = None) -> DataFrame:
    """Delivered orders summed per scope, period and customer.

    ``orders`` replaces the delivery_orders table, e.g. with newly arrived rows.
    """
    source = tables.delivery_orders if orders is None else orders
    rows = scope.attach(tables, source.where(delivered()), on="order_date", span=span, grain=grain)
    return rows.groupBy(*scope.keys, PERIOD, "user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("menu_price").alias("menu"),
        F.sum("gmv_local").alias("gmv"),
        F.sum("refunded").alias("refunded"),
        F.sum("gmv_eur").alias("gmv_eur"),
        count_where(F.col("is_first_order")).alias("first"),
    )


def financial_frame(per_user: DataFrame, scope: Scope) -> DataFrame:
    """Exact financial totals per scope and period from ``customer_totals``.

    Distinct customers are counted in two steps: orders are first combined per
    (period, customer) with their partial sums, then customers are counted per
    period. This avoids expanding every row once per distinct aggregate, and
    the hot-store skew is absorbed by the partial aggregation of each step.
    """
    return per_user.groupBy(*scope.keys, PERIOD).agg(
        F.sum("n").alias("orders"),
        F.sum("menu").alias("_menu"),
        F.sum("gmv").alias("_gmv"),
        F.sum("refunded").alias("_refunded"),
        F.sum("gmv_eur").alias("_gmv_eur"),
        count_where(F.col("user_id").isNotNull() & (F.col("first") > 0)).alias("users_activated"),
        F.count("user_id").alias("active_users"),
    )


def financial_columns(grain: Grain):
    """Output columns of the financial KPIs from ``financial_frame`` totals."""
    return [
        _period(grain),
        "orders",
        as_double(F.col("_menu")).alias("merchant_price_local"),
        ratio(F.col("_menu"), F.col("orders")).alias("merchant_price_per_order"),
        as_double(F.col("_gmv")).alias("gmv_local"),
        ratio(F.col("_gmv"), F.col("orders")).alias("aov_local"),
        "users_activated",
        "active_users",
        (ratio(F.col("_refunded"), F.col("_gmv")) * F.lit(100.0)).alias("refund_rate_pct"),
        ratio(F.col("_gmv"), F.col("_gmv_eur")).alias("local_per_eur"),
    ]


def financial(
    tables: Tables, scope: Scope, grain: Grain = Grain.MONTH, span: Span | None = None
) -> DataFrame:
    """Financial KPIs of delivered orders per month or Monday week."""
    f = financial_frame(customer_totals(tables, scope, grain, _span(grain, span)), scope)
    return scope.output(f, financial_columns(grain), order=["period"])


# --- operational --------------------------------------------------------------

FLAGS = {
    "honey_order_rate": "is_honey",
    "bad_order_rate": "is_bad",
    "late_delivery_rate": "is_late_delivery",
    "late_pickup_rate": "is_late_pickup",
}


def operational(
    tables: Tables, scope: Scope, grain: Grain = Grain.MONTH, span: Span | None = None
) -> DataFrame:
    """Operational KPIs of delivered orders: counts, flag rates, durations.

    A NULL flag stays in the row count, so it lowers the rate.
    """
    rows = delivered_orders(tables, scope, grain, _span(grain, span))
    per_store = rows.groupBy(*scope.keys, PERIOD, "store_id").agg(
        F.count(F.lit(1)).alias("n"),
        *[count_where(F.col(flag)).alias(name) for name, flag in FLAGS.items()],
        F.sum("delivery_minutes").alias("dm_sum"),
        F.count("delivery_minutes").alias("dm_n"),
        F.sum("courier_minutes").alias("cm_sum"),
        F.count("courier_minutes").alias("cm_n"),
    )
    f = per_store.groupBy(*scope.keys, PERIOD).agg(
        F.sum("n").alias("delivered_orders"),
        F.count("store_id").alias("active_stores"),
        *[F.sum(name).alias(name) for name in FLAGS],
        F.sum("dm_sum").alias("dm_sum"),
        F.sum("dm_n").alias("dm_n"),
        F.sum("cm_sum").alias("cm_sum"),
        F.sum("cm_n").alias("cm_n"),
    )
    return scope.output(f, [_period(grain), "delivered_orders", *operational_columns()], order=["period"])


def operational_columns() -> list[Column]:
    """Output columns of the operational KPIs after the number of delivered orders."""
    return [
        "active_stores",
        *[rate_pct(F.col(name), F.col("delivered_orders")).alias(name) for name in FLAGS],
        ratio(F.col("dm_sum"), F.col("dm_n")).alias("avg_delivery_minutes"),
        ratio(F.col("cm_sum"), F.col("cm_n")).alias("avg_courier_delivery_min"),
    ]


# --- failed orders ------------------------------------------------------------


def failed_orders_frame(tables: Tables, scope: Scope, grain: Grain, span: Span,
                        orders: DataFrame | None = None) -> DataFrame:
    """Placed, delivered and failed counts per scope and period.

    ``orders`` replaces the delivery_orders table, e.g. with newly arrived rows.
    """
    source = tables.delivery_orders if orders is None else orders
    rows = scope.attach(tables, source, on="order_date", span=span, grain=grain)
    return rows.groupBy(*scope.keys, PERIOD).agg(
        F.count(F.lit(1)).alias("total_placed"),
        count_where(delivered()).alias("delivered"),
        count_where(undelivered()).alias("failed_total"),
    )


def failed_orders_columns(grain: Grain):
    return [
        _period(grain),
        "total_placed",
        "delivered",
        "failed_total",
        rate_pct(F.col("failed_total"), F.col("total_placed")).alias("failed_rate_pct"),
    ]


def failed_orders(
    tables: Tables, scope: Scope, grain: Grain = Grain.MONTH, span: Span | None = None
) -> DataFrame:
    """Placed, delivered and failed orders over all states.

    A NULL state is placed but neither delivered nor failed.
    """
    f = failed_orders_frame(tables, scope, grain, _span(grain, span))
    return scope.output(f, failed_orders_columns(grain), order=["period"])


def failed_reasons(
    tables: Tables, scope: Scope, grain: Grain = Grain.MONTH, span: Span | None = None
) -> DataFrame:
    """Resolution rows of undelivered orders by reason and actor.

    Rows are dated by their order. Every resolution row counts (an order with
    two counts twice); orders without one are absent. The scoped orders are
    reduced to (order_id, period) before the join; the resolutions carry no
    date, so when those orders are proven few they are broadcast and the
    resolution scan probes them without shuffling the resolution table.
    """
    orders = scope.attach(
        tables, tables.delivery_orders.where(undelivered()),
        on="order_date", span=_span(grain, span), grain=grain,
    ).select(*scope.keys, PERIOD, "order_id")
    rows = join_small(tables.order_resolutions, orders, "order_id",
                      small_is_bounded=_few_undelivered(tables, scope, _span(grain, span)))
    f = rows.groupBy(*scope.keys, PERIOD, "reason", "actor_type").agg(
        F.count(F.lit(1)).alias("cnt")
    )
    return scope.output(
        f,
        [_period(grain), "reason", "actor_type", "cnt"],
        order=["period", F.desc("cnt"), F.asc_nulls_first("reason"),
               F.asc_nulls_first("actor_type")],
    )


def _few_undelivered(tables: Tables, scope: Scope, span: Span) -> bool:
    """Whether the scope's undelivered orders of ``span`` fit a broadcast; only that span's orders are read."""
    window, cache = scope.envelope(tables, span), scope.memo(tables)
    if ("few_undelivered", window) not in cache:
        orders = scope.attach(tables, tables.delivery_orders.where(undelivered()), on="order_date", span=span)
        cache["few_undelivered", window] = at_most(orders, broadcast_limit(orders))
    return cache["few_undelivered", window]


# --- campaigns ----------------------------------------------------------------


def campaigns(
    tables: Tables, scope: Scope, grain: Grain = Grain.MONTH, span: Span | None = None
) -> DataFrame:
    """Customer discounts, platform and merchant spend, discounted orders.

    Discounts are in local currency and spend in EUR; they are never added.
    All-NULL spend columns give 0 spend, while all-NULL discounts give NULL.
    """
    rows = delivered_orders(tables, scope, grain, _span(grain, span))
    f = rows.groupBy(*scope.keys, PERIOD).agg(
        F.sum("incentive_local").alias("_discount"),
        sum_across(PLATFORM_SPEND_COLUMNS).alias("_platform"),
        sum_across(MERCHANT_SPEND_COLUMNS).alias("_merchant"),
        count_where(F.col("incentive_local") > 0).alias("campaign_orders"),
    )
    return scope.output(f, [_period(grain), *campaign_columns()], order=["period"])


def campaign_columns() -> list[Column]:
    """Output columns of the campaign KPIs from their sums."""
    return [
        as_double(F.col("_discount")).alias("campaigns_discount_local"),
        as_double(F.col("_platform")).alias("platform_spend_eur"),
        as_double(F.col("_merchant")).alias("merchant_spend_eur"),
        "campaign_orders",
    ]


# --- quality ------------------------------------------------------------------


def quality_sums(df: DataFrame, keys) -> DataFrame:
    """Exact weighted-mean numerators and divisors of the three measures."""
    aggs = []
    for m in QUALITY_MEASURES:
        aggs += weighted_sums(f"{m}_value", f"{m}_weight", m)
    return df.groupBy(*keys).agg(*aggs)


def quality_rates(order=QUALITY_MEASURES):
    """Rounded rates from ``quality_sums`` columns, in the given order."""
    spec = {
        "acceptance": ("acceptance_rate", 100, 1),
        "availability": ("availability_rate", 100, 1),
        "rating": ("avg_rating", 1, 3),
    }
    cols = []
    for m in order:
        name, scale, digits = spec[m]
        cols.append(weighted_mean(F.col(f"{m}_vw"), F.col(f"{m}_w"), scale, digits).alias(name))
    return cols


def scoped_metrics(tables: Tables, scope: Scope, span: Span, grain: Grain | None,
                   bound: TimeBound = TimeBound.STAMP, metrics: DataFrame | None = None,
                   **kw) -> DataFrame:
    """Metric rows of the scope's stores stamped within ``span``.

    ``metrics`` replaces the store_metrics table, e.g. with newly arrived rows.
    """
    source = tables.store_metrics if metrics is None else metrics
    return scope.attach(
        tables, source, on="metric_ts", span=span, grain=grain,
        timestamp=True, bound=bound, **kw,
    )


def quality(
    tables: Tables, scope: Scope, grain: Grain = Grain.MONTH, span: Span | None = None
) -> DataFrame:
    """Weighted acceptance, availability and rating per month or metric day.

    Rows are labelled by their own stamp: a week's row goes wholly to its
    stamp's month, and weekly output is keyed by calendar day, not truncated
    to weeks. On the window's last day only a 00:00 stamp counts.
    """
    f = quality_frame(tables, scope, grain, _span(grain, span))
    return scope.output(f, [_period(grain), *quality_rates()], order=["period"])


def quality_frame(tables: Tables, scope: Scope, grain: Grain, span: Span,
                  metrics: DataFrame | None = None) -> DataFrame:
    """Exact weighted-mean sums per scope and period."""
    rows = scoped_metrics(tables, scope, span, grain, metrics=metrics)
    return quality_sums(rows, [*scope.keys, PERIOD])


def quality_current(tables: Tables, scope: Scope) -> DataFrame:
    """The three weighted means over the trailing seven days up to the run date.

    Always one row per scope, all NULL when no metric row qualifies.
    """
    rows = scoped_metrics(tables, scope, Span.TRAILING_WEEK, None, bound=TimeBound.DAY)
    sums = quality_sums(rows, scope.keys)
    spine = scope.spine(tables).select(*scope.keys)
    return scope.output(spine.join(sums, list(scope.keys), "left"), quality_rates())


# --- approximate customers ----------------------------------------------------


def customer_sketches(rows: DataFrame, keys, lg_k: int = 14) -> DataFrame:
    """Mergeable HLL sketches of active and activated customers per group.

    Each task keeps one compact sketch per group (exact lists while a group
    is small, at most 2^lg_k buckets after), and sketches of different
    periods or partners can later be unioned without re-reading orders.
    """
    first = F.when(F.col("is_first_order"), F.col("user_id"))
    return rows.groupBy(*keys).agg(
        F.hll_sketch_agg("user_id", lg_k).alias("active_sketch"),
        F.hll_sketch_agg(first, lg_k).alias("activated_sketch"),
    )


def active_users_approx(
    tables: Tables, scope: Scope, grain: Grain = Grain.MONTH, span: Span | None = None,
    *, lg_k: int = 14,
) -> DataFrame:
    """Approximate active and activated customers per period (HLL sketches).

    With ``lg_k`` = 14 the relative standard error is under 1%, so counts
    stay well within 5% of exact; a group with no customer estimates 0.
    There is no distinct shuffle: tasks send one sketch per group.
    """
    rows = delivered_orders(tables, scope, grain, _span(grain, span))
    f = customer_sketches(rows, [*scope.keys, PERIOD], lg_k)
    return scope.output(
        f,
        [
            _period(grain),
            F.hll_sketch_estimate("active_sketch").alias("active_users"),
            F.hll_sketch_estimate("activated_sketch").alias("users_activated"),
        ],
        order=["period"],
    )
