"""Splitting fact tables into rows a report can use and rejected rows with the reason."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerlens.functions.joins import join_small
from partnerlens.session import stored_copy
from partnerlens.sources.tables import Tables, table_path

#: Date column of each table that has one.
DATES = {"delivery_orders": "order_date", "store_metrics": "metric_ts", "reviews": "created_date"}
REJECTED = "rejected_rows"


def _judged(rows: DataFrame, **failing: Column) -> DataFrame:
    """``rows`` with ``check_name``, the first check that fails, or NULL."""
    return rows.withColumn("check_name", F.coalesce(*[F.when(c, F.lit(name)) for name, c in failing.items()]))


def _once(rows: DataFrame) -> DataFrame:
    """Judged rows in which all but one of equal rows are marked as repeated.

    Equal rows are counted, not gathered, so any number of copies is one row
    until they are told apart.
    """
    counted = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).cast("int").alias("_n"))
    passed = F.concat(F.array(F.lit(None).cast("string")), F.array_repeat(F.lit("repeated"), F.col("_n") - 1))
    marks = F.when(F.col("check_name").isNull(), passed).otherwise(F.array_repeat("check_name", F.col("_n")))
    return counted.withColumn("check_name", F.explode(marks)).drop("_n")


def quarantine(tables: Tables, target: str) -> DataFrame:
    """Write each fact table's usable rows and all rejected rows to new folders in ``target``; return the rejected.

    Rejected are rows of unknown stores, rows without a date, resolutions of
    unknown or rejected orders, and, except among orders, all but one of equal
    rows. Usable rows keep their schema in ``<table>.parquet``, so the folder
    can be read like the one the tables came from; a second pass over it
    rejects nothing. Rejected rows have ``table_name, check_name, store_id,
    order_id, row_json``.
    """
    known = F.col("_known").isNull()
    stores = tables.stores.select("store_id").distinct().withColumn("_known", F.lit(True))

    def judged(name: str) -> DataFrame:
        rows = join_small(tables.table(name), stores, "store_id", "left")
        return _judged(rows, unknown_store=known, no_date=F.col(DATES[name]).isNull()).drop("_known")

    marked = {"delivery_orders": stored_copy(judged("delivery_orders"), "judged-delivery_orders")}
    placed = marked["delivery_orders"].where("check_name is null").select("order_id").distinct().withColumn("_known", F.lit(True))
    resolutions = _judged(tables.order_resolutions.join(placed, "order_id", "left"), unknown_order=known).drop("_known")
    for name, rows in (("order_resolutions", resolutions), ("store_metrics", judged("store_metrics")), ("reviews", judged("reviews"))):
        marked[name] = stored_copy(_once(rows), f"judged-{name}")

    rejected = []
    for name, rows in marked.items():
        columns = tables.table(name).columns
        rows.where("check_name is null").select(*columns).write.parquet(table_path(target, name))
        ids = [(F.col(c) if c in columns else F.lit(None).cast("bigint")).alias(c) for c in ("store_id", "order_id")]
        rejected.append(rows.where("check_name is not null").select(
            F.lit(name).alias("table_name"), "check_name", *ids,
            F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).alias("row_json")))
    folder = table_path(target, REJECTED)
    found = reduce(DataFrame.unionByName, rejected)
    found.write.parquet(folder)
    return tables.spark.read.schema(found.schema).parquet(folder)
