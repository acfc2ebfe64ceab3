"""The store-by-week scorecard of a partner's active stores.

Two disjoint kinds of rows:

* a **sales row** for every store-week-name of ``store_sales``, with the
  quality measures of the same (period, store_id) and its review measures
  (``store_sales_enriched``);
* a **zero-order row** for every ``store_quality`` (period, store_id) with
  no sales row under any name, carrying the catalogue name and city, 0
  orders and 0 menu value (``zero_order_stores``).

Both come from one full outer join of the uncapped sales and quality frames
on (scope, period, store_id), followed by a left join of the ratings; each
input is read once and every join key is an aggregate, so the joins shuffle
aggregated store-weeks, never facts. Quality is keyed by metric day, so only
Monday-stamped metrics meet a sales week; a metric stamped on a Tuesday gives
a zero-order row dated that Tuesday.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partnerlens.functions.calendar import Grain, Span, period_label
from partnerlens.functions.measures import as_double, ratio
from partnerlens.operators.stores import store_quality_frame, store_ratings_frame, store_sales_frame
from partnerlens.plans.scope import PERIOD, Scope
from partnerlens.sources.tables import Tables

SCORECARD_COLUMNS = (
    "period", "store_id", "store_name", "city", "orders", "merchant_price_local", "aov_local",
    "availability_rate", "acceptance_rate", "avg_rating", "avg_review_rating",
    "reviews_count", "comments_count",
)

KIND = "_zero_order"

# Sales rows first in sales order, then zero-order rows by period, name, id.
def scorecard_order():
    return [
        F.col(KIND), F.col("period"), F.desc("orders"),
        F.when(~F.col(KIND), F.col("store_id")), F.asc_nulls_first("store_name"),
        F.col("store_id"), F.asc_nulls_first("city"),
    ]


def scorecard_frame(tables: Tables, scope: Scope, span: Span = Span.WEEKS) -> DataFrame:
    """All scorecard rows with scope keys and the row-kind flag."""
    keys = [*scope.keys, PERIOD, "store_id"]
    sales = store_sales_frame(tables, scope, span).withColumn("_sales", F.lit(True))
    quality = store_quality_frame(tables, scope, span).withColumnsRenamed(
        {"store_name": "_q_name", "city": "_q_city"}
    )
    ratings = store_ratings_frame(tables, scope, span)
    joined = sales.join(quality, keys, "full").join(ratings, keys, "left")
    is_sales = F.col("_sales").isNotNull()
    return joined.select(
        *scope.keys,
        (~is_sales).alias(KIND),
        period_label(F.col(PERIOD), Grain.DAY).alias("period"),
        "store_id",
        F.when(is_sales, F.col("store_name")).otherwise(F.col("_q_name")).alias("store_name"),
        F.when(is_sales, F.col("city")).otherwise(F.col("_q_city")).alias("city"),
        F.when(is_sales, F.col("orders")).otherwise(F.lit(0)).cast("bigint").alias("orders"),
        F.when(is_sales, as_double(F.col("_menu"))).otherwise(F.lit(0.0)).alias("merchant_price_local"),
        F.when(is_sales, ratio(F.col("_menu"), F.col("orders"))).alias("aov_local"),
        "availability_rate", "acceptance_rate", "avg_rating", "avg_review_rating",
        F.coalesce(F.col("reviews_count"), F.lit(0)).cast("bigint").alias("reviews_count"),
        F.coalesce(F.col("comments_count"), F.lit(0)).cast("bigint").alias("comments_count"),
    )


def store_scorecard(tables: Tables, scope: Scope, span: Span = Span.WEEKS) -> DataFrame:
    """Sales rows plus zero-order rows: the published store table."""
    f = scorecard_frame(tables, scope, span)
    return scope.output(f.orderBy(*scope.out_keys, *scorecard_order()), list(SCORECARD_COLUMNS))


def store_sales_enriched(tables: Tables, scope: Scope, span: Span = Span.WEEKS) -> DataFrame:
    """Each sales row with its week's quality and review measures."""
    f = scorecard_frame(tables, scope, span).where(~F.col(KIND))
    return scope.output(f.orderBy(*scope.out_keys, *scorecard_order()), list(SCORECARD_COLUMNS))


def zero_order_stores(tables: Tables, scope: Scope, span: Span = Span.WEEKS) -> DataFrame:
    """A zero-order row for each quality store-day without any sales row."""
    f = scorecard_frame(tables, scope, span).where(F.col(KIND))
    return scope.output(f.orderBy(*scope.out_keys, *scorecard_order()), list(SCORECARD_COLUMNS))
