"""Audit of the report inputs: rows that a report would drop, double or misplace.

Each table's row checks share one pass. Unknown orders are found by reducing
resolutions and reviews to counts per order id first, so a popular id is one
row when it meets the orders.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerlens.functions.joins import join_small
from partnerlens.sources.tables import Tables


def _results(table: str, totals: DataFrame, checks: list[str]) -> DataFrame:
    """One row per check from a single row with ``rows`` and a column of failures for each check."""
    zero = F.lit(0).cast("bigint")
    found = F.array(*[F.struct(F.lit(c).alias("check_name"),
                               F.coalesce("rows", zero).alias("checked_rows"),
                               F.coalesce(c, zero).alias("failed_rows")) for c in checks])
    return totals.select(F.lit(table).alias("table_name"), F.inline(found))


def _row_checks(table: str, rows: DataFrame, **failing: Column) -> DataFrame:
    """Checks that each row passes or fails by itself."""
    totals = rows.agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(c).alias(name) for name, c in failing.items()])
    return _results(table, totals, list(failing))


def _copies(rows: DataFrame) -> DataFrame:
    """Distinct rows with their number of copies ``n``."""
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n"))


def _repeated(table: str, rows: DataFrame) -> DataFrame:
    totals = _copies(rows).agg(F.sum("n").alias("rows"), F.sum(F.col("n") - 1).alias("repeated"))
    return _results(table, totals, ["repeated"])


def _metric_versions(metrics: DataFrame) -> DataFrame:
    """Repeated and restated metric rows; both follow from the distinct rows of a store and stamp."""
    stamps = _copies(metrics).groupBy("store_id", "metric_ts").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("versions"))
    restated = F.col("store_id").isNotNull() & F.col("metric_ts").isNotNull() & (F.col("versions") > 1)
    totals = stamps.agg(F.sum("n").alias("rows"), F.sum(F.col("n") - F.col("versions")).alias("repeated"),
                        F.sum(F.when(restated, F.col("n"))).alias("restated"))
    return _results("store_metrics", totals, ["repeated", "restated"])


def _unknown_orders(tables: Tables) -> list[DataFrame]:
    """Resolutions and reviews whose order is missing from the orders, found in one join."""
    one, none = F.lit(1).alias("resolutions"), F.lit(0).alias("resolutions")
    cited = tables.order_resolutions.select("order_id", one, F.lit(0).alias("reviews")).unionByName(
        tables.reviews.select("order_id", none, F.lit(1).alias("reviews")))
    ids = cited.groupBy("order_id").agg(F.sum("resolutions").alias("resolutions"), F.sum("reviews").alias("reviews"))
    known = tables.delivery_orders.select("order_id").distinct().withColumn("known", F.lit(True))
    missing = F.col("known").isNull()
    totals = ids.join(known, "order_id", "left").agg(
        F.struct(F.sum("resolutions").alias("rows"), F.sum(F.when(missing, F.col("resolutions"))).alias("unknown_order"))
        .alias("order_resolutions"),
        F.struct(F.sum("reviews").alias("rows"), F.sum(F.when(missing, F.col("reviews"))).alias("unknown_order"))
        .alias("reviews"))
    return [_results(table, totals.select(f"{table}.*"), ["unknown_order"]) for table in ("order_resolutions", "reviews")]


def input_audit(tables: Tables) -> DataFrame:
    """``table_name, check_name, checked_rows, failed_rows`` for every check, also those nothing fails."""
    stores = tables.stores.select("store_id").distinct().withColumn("_known", F.lit(True))

    def with_store(rows: DataFrame) -> DataFrame:
        return join_small(rows, stores, "store_id", "left")

    stamp, partner = F.col("metric_ts"), F.col("partner")
    unknown = F.col("_known").isNull()
    monday = F.coalesce(stamp == F.date_trunc("week", stamp).cast("timestamp_ntz"), F.lit(False))
    checks = [
        _row_checks("delivery_orders", with_store(tables.delivery_orders), unknown_store=unknown,
                    no_date=F.col("order_date").isNull(), no_state=F.col("state").isNull()),
        _row_checks("store_metrics", with_store(tables.store_metrics), unknown_store=unknown, off_monday=~monday),
        _row_checks("reviews", with_store(tables.reviews), unknown_store=unknown, no_date=F.col("created_date").isNull()),
        _row_checks("stores", tables.stores, partner_spelling=partner.rlike("[a-z]") | partner.startswith(" ")
                    | partner.endswith(" ")),
        _repeated("order_resolutions", tables.order_resolutions),
        _repeated("reviews", tables.reviews),
        _metric_versions(tables.store_metrics),
        *_unknown_orders(tables),
    ]
    return reduce(DataFrame.unionByName, checks)
