"""Dated history of store names and cities, as the orders recorded them, and quality under each name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partnerlens.functions.measures import count_where, ratio, weighted_sums
from partnerlens.functions.predicates import counted_rating, has_comment
from partnerlens.operators.kpis import QUALITY_MEASURES, quality_rates
from partnerlens.sources.tables import Tables


def store_names(orders: DataFrame) -> DataFrame:
    """One row per store and unbroken run of order dates with one name and city.

    A date's name is that of its highest ``order_id`` that has one, else the
    nearest earlier date's, else the nearest later one's; cities likewise, on
    their own. ``valid_to`` is the day before the next row's ``valid_from``,
    NULL on a store's latest row. Orders without a store or date don't count.

    Orders are first reduced to one row per store and date, so a busy store
    brings no more rows to its window than there are days.
    """
    def latest(column: str) -> Column:
        known = F.when(F.col(column).isNotNull(), F.struct("order_id", column))
        return F.max(known)[column].alias(column)

    days = orders.where(F.col("store_id").isNotNull() & F.col("order_date").isNotNull()).groupBy(
        "store_id", "order_date").agg(latest("store_name"), latest("city"))
    by_date = Window.partitionBy("store_id").orderBy("order_date")
    so_far = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    from_now = by_date.rowsBetween(Window.currentRow, Window.unboundedFollowing)

    def filled(column: str) -> Column:
        return F.coalesce(F.last(column, ignorenulls=True).over(so_far),
                          F.first(column, ignorenulls=True).over(from_now)).alias(column)

    named = days.select("store_id", "order_date", filled("store_name"), filled("city"))
    label = F.struct("store_name", "city")
    starts = named.withColumn("_before", F.lag(label).over(by_date)).where(~F.col("_before").eqNullSafe(label))
    return starts.select(
        "store_id", "store_name", "city", F.col("order_date").alias("valid_from"),
        F.date_sub(F.lead("order_date").over(by_date), 1).alias("valid_to"),
    )


def quality_by_name(tables: Tables) -> DataFrame:
    """Ratings and weekly quality of every store under each name and city it traded under.

    A review or metrics row belongs to the name valid on its day; rows from
    before a store's first name, without a date or of unknown stores belong to
    none. Both tables are first summed per store and day. Names and days are
    then put in one order per store, in which each day takes the last name
    before it, so days and names are never paired.
    """
    reviews = tables.reviews.where(counted_rating()).groupBy("store_id", F.col("created_date").alias("day")).agg(
        F.count(F.lit(1)).alias("reviews_count"), count_where(has_comment()).alias("comments_count"),
        F.sum("rating").alias("_rating_sum"), F.count("rating").alias("_rating_n"))
    metrics = tables.store_metrics.groupBy("store_id", F.to_date("metric_ts").alias("day")).agg(
        *[c for m in QUALITY_MEASURES for c in weighted_sums(f"{m}_value", f"{m}_weight", m)])
    names = store_names(tables.delivery_orders).select(
        "store_id", F.col("valid_from").alias("day"), F.struct("store_name", "city", "valid_from", "valid_to").alias("name"))
    days = names.unionByName(reviews, allowMissingColumns=True).unionByName(metrics, allowMissingColumns=True)
    so_far = Window.partitionBy("store_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    sums = [F.sum(c).alias(c) for c in days.columns if c not in ("store_id", "day", "name")]
    found = days.where("day is not null and store_id is not null").withColumn("name", F.last("name", ignorenulls=True).over(so_far)).where(
        F.col("name").isNotNull()).groupBy("store_id", "name").agg(*sums)
    none = F.lit(0).cast("bigint")
    return found.select(
        "store_id", "name.*", F.coalesce("reviews_count", none).alias("reviews_count"),
        F.coalesce("comments_count", none).alias("comments_count"),
        ratio(F.col("_rating_sum"), F.col("_rating_n")).alias("avg_review_rating"),
        *quality_rates(("availability", "acceptance", "rating")))
