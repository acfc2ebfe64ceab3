"""Store-level sections: rankings, the catalogue, store-week tables, reviews.

* ``top_stores``: best (name, city) pairs by last month's menu value, grouped
  by the order's own store name and city, so namesakes merge.
* ``network_stores`` / ``network_store_count``: the catalogue of active,
  ready stores and its uncapped size.
* ``store_sales`` / ``store_quality`` / ``store_ratings``: per store and
  week (metric day for quality) over the four complete weeks.
* ``customer_reviews``: the newest commented, counted reviews with the order
  reference when the order is known.

Frames named ``*_frame`` are the uncapped, unsorted forms the scorecard and
the report build on; the public functions add the output shape, the order and
the row cap (``limit=None`` removes it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partnerlens.functions.calendar import Grain, Span, period_label
from partnerlens.functions.joins import lookup
from partnerlens.functions.measures import as_double, count_where, ratio
from partnerlens.functions.predicates import counted_rating, delivered, has_comment
from partnerlens.operators.kpis import quality_rates, quality_sums, scoped_metrics
from partnerlens.plans.scope import PERIOD, Scope
from partnerlens.sources.tables import Tables

def week_label():
    return period_label(F.col(PERIOD), Grain.WEEK).alias("period")


def _ordered(scope: Scope, df: DataFrame, order, limit, columns) -> DataFrame:
    return scope.output(scope.top_k(df, order, limit), columns, order=order)


# --- top stores ---------------------------------------------------------------

def top_stores_order():
    return [
        F.desc_nulls_last("_menu"),
        F.asc_nulls_first("store_name"),
        F.asc_nulls_first("city"),
    ]


def top_stores(tables: Tables, scope: Scope, k: int | None = 15, *, with_rank: bool = False) -> DataFrame:
    """First ``k`` (store_name, city) groups by menu value of delivered orders
    in the calendar month before the run date, per scope."""
    rows = scope.attach(
        tables, tables.delivery_orders.where(delivered()),
        on="order_date", span=Span.PREVIOUS_MONTH,
    )
    groups = rows.groupBy(*scope.keys, "store_name", "city").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("menu_price").alias("_menu"),
    )
    ranked = scope.top_k(groups, top_stores_order(), k, rank_col="rank")
    cols = [F.col("rank").cast("int").alias("rank")] if with_rank else []
    cols += ["store_name", "city", "orders", as_double(F.col("_menu")).alias("merchant_price_local")]
    return scope.output(ranked, cols, order=[F.col("rank")])


# --- catalogue ----------------------------------------------------------------


def network_stores(tables: Tables, scope: Scope, limit: int | None = 1000) -> DataFrame:
    """Active, ready stores of the scope by name, capped at ``limit`` per scope."""
    stores = scope.stores(tables, active=True, columns=("store_name", "city"))
    order = [F.asc_nulls_first("store_name"), F.col("store_id")]
    return _ordered(scope, stores, order, limit, ["store_id", "store_name", "city"])


def network_store_count(tables: Tables, scope: Scope) -> DataFrame:
    """Number of active, ready stores per scope; 0 for a scope with none."""
    counts = scope.stores(tables, active=True).groupBy(*scope.keys).agg(
        F.count(F.lit(1)).alias("n")
    )
    spine = scope.spine(tables).select(*scope.keys)
    joined = spine.join(counts, list(scope.keys), "left")
    return scope.output(joined, [F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("network_store_count")])


# --- store weeks --------------------------------------------------------------


def store_sales_frame(tables: Tables, scope: Scope, span: Span = Span.WEEKS) -> DataFrame:
    """Delivered orders of active stores per (week, store_id, order's name, city)."""
    orders = tables.delivery_orders.where(delivered()).select(
        "store_id", "order_date", "store_name", "city", F.lit(1).alias("orders"), F.col("menu_price").alias("_menu"))
    rows = scope.attach(
        tables, scope.by_day(tables, orders, ["store_name", "city"]),
        on="order_date", span=span, grain=Grain.WEEK, active=True,
    )
    return rows.groupBy(*scope.keys, PERIOD, "store_id", "store_name", "city").agg(
        F.sum("orders").alias("orders"), F.sum("_menu").alias("_menu"))


def store_sales_order():
    return [
        F.col("period"), F.desc("orders"), F.col("store_id"),
        F.asc_nulls_first("store_name"), F.asc_nulls_first("city"),
    ]


def store_sales_columns():
    return [
        week_label(), "store_id", "store_name", "city", "orders",
        as_double(F.col("_menu")).alias("merchant_price_local"),
        ratio(F.col("_menu"), F.col("orders")).alias("aov_local"),
    ]


def store_sales(tables: Tables, scope: Scope, limit: int | None = 5000,
                span: Span = Span.WEEKS) -> DataFrame:
    """Orders, menu value and basket size per active store and week.

    Basket size here is menu value per order. A renamed store gives one row
    per name it traded under that week.
    """
    f = store_sales_frame(tables, scope, span).select(*scope.keys, *store_sales_columns())
    order = store_sales_order()
    return scope.output(scope.top_k(f, order, limit), [c for c in f.columns if c not in scope.keys], order=order)


def store_quality_frame(tables: Tables, scope: Scope, span: Span = Span.WEEKS) -> DataFrame:
    """Weighted quality per active store and metric day, with the store's
    catalogue name and city."""
    rows = scoped_metrics(
        tables, scope, span, Grain.DAY, active=True, store_columns=("store_name", "city"),
    )
    sums = quality_sums(rows, [*scope.keys, PERIOD, "store_id", "store_name", "city"])
    return sums.select(
        *scope.keys, PERIOD, "store_id", "store_name", "city",
        *quality_rates(("availability", "acceptance", "rating")),
    )


def store_quality(tables: Tables, scope: Scope, limit: int | None = 5000,
                  span: Span = Span.WEEKS) -> DataFrame:
    """Weighted availability, acceptance and rating per active store and day."""
    f = store_quality_frame(tables, scope, span).select(
        *scope.keys, period_label(F.col(PERIOD), Grain.DAY).alias("period"), "store_id",
        "store_name", "availability_rate", "acceptance_rate", "avg_rating",
    )
    order = [F.col("period"), F.asc_nulls_first("store_name"), F.col("store_id")]
    return scope.output(scope.top_k(f, order, limit), [c for c in f.columns if c not in scope.keys], order=order)


def store_rating_sums(tables: Tables, scope: Scope, span: Span = Span.WEEKS,
                      reviews: DataFrame | None = None) -> DataFrame:
    """Counted reviews summed per active store and week of the review date.

    ``reviews`` replaces the reviews table, e.g. with newly arrived rows.
    """
    source = tables.reviews if reviews is None else reviews
    rows = scope.attach(
        tables, source.where(counted_rating()),
        on="created_date", span=span, grain=Grain.WEEK, active=True,
    )
    return rows.groupBy(*scope.keys, PERIOD, "store_id").agg(
        F.sum("rating").alias("_rating_sum"),
        F.count("rating").alias("_rating_n"),
        F.count(F.lit(1)).alias("reviews_count"),
        count_where(has_comment()).alias("comments_count"),
    )


def mean_ratings(sums: DataFrame) -> DataFrame:
    """``store_rating_sums`` with the mean rating in place of its sum and count."""
    mean = ratio(F.col("_rating_sum"), F.col("_rating_n")).alias("avg_review_rating")
    return sums.select("*", mean).drop("_rating_sum", "_rating_n")


def store_ratings_frame(tables: Tables, scope: Scope, span: Span = Span.WEEKS) -> DataFrame:
    """Mean rating and review counts per active store and week."""
    return mean_ratings(store_rating_sums(tables, scope, span))


def store_ratings(tables: Tables, scope: Scope, limit: int | None = 5000,
                  span: Span = Span.WEEKS) -> DataFrame:
    """Mean rating, review count and comment count per active store and week.

    Ignored ratings are dropped (NULL means counted); a review with a NULL
    rating still counts as a review.
    """
    f = store_ratings_frame(tables, scope, span).select(
        *scope.keys, week_label(), "store_id", "avg_review_rating", "reviews_count", "comments_count",
    )
    order = [F.col("period"), F.col("store_id")]
    return scope.output(scope.top_k(f, order, limit), [c for c in f.columns if c not in scope.keys], order=order)


# --- customer reviews ---------------------------------------------------------

REVIEW_COLUMNS = ("period", "store_id", "store_name", "city", "rating", "comment",
                  "created_at", "order_ref")


def with_order_refs(tables: Tables, rows: DataFrame) -> DataFrame:
    """Add the ``order_ref`` of each row's order, NULL when unknown."""
    return lookup(rows, tables.delivery_orders, "order_id", ["order_ref"])


def qualifying_reviews(tables: Tables, scope: Scope, span: Span = Span.WEEKS,
                       reviews: DataFrame | None = None) -> DataFrame:
    """Commented, counted reviews of active stores in ``span``, feed columns.

    ``reviews`` replaces the reviews table, e.g. with newly arrived rows.
    """
    source = tables.reviews if reviews is None else reviews
    return scope.attach(
        tables, source.where(has_comment() & counted_rating()),
        on="created_date", span=span, grain=Grain.WEEK, active=True,
        store_columns=("store_name", "city"),
    ).select(
        *scope.keys, week_label(), "store_id", "store_name", "city", "rating", "comment",
        F.col("created_ts").cast("string").alias("created_at"), "created_ts", "order_id",
    )


def review_order():
    return [F.desc_nulls_last("created_ts")] + [F.asc_nulls_first(c) for c in REVIEW_COLUMNS]


def customer_reviews(tables: Tables, scope: Scope, limit: int | None = 2000,
                     span: Span = Span.WEEKS) -> DataFrame:
    """Newest ``limit`` reviews per scope; repeated reviews stay.

    The order reference is the last tie-breaker, so reviews are cut by the
    other columns first, ties kept, and only those left are looked up.
    """
    rows = scope.top_k(qualifying_reviews(tables, scope, span), review_order()[:-1], limit, ties=True)
    rows = with_order_refs(tables, rows)
    return scope.output(scope.top_k(rows, review_order(), limit), list(REVIEW_COLUMNS),
                        order=review_order())
