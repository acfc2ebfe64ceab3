"""Report sections kept current while fact rows stream in.

A fact table (orders, metrics or reviews) is read as a stream of appended
Parquet files with its declared schema; the other tables are read whole. Each
micro-batch goes once through the batch operator's own first step, which sums
it into small mergeable rows (per customer, store or period), and these are
written to a folder of their own. Reading a result adds up the rows of all
micro-batches and applies the batch operator's output shape, so it equals the
batch section over the same rows, whatever their arrival order or batch sizes.
Rows that arrive after later-dated ones still count.

No totals are kept in memory or rewritten. A micro-batch's folder counts once
Spark has marked it complete and never changes after that: a replay after a
restart skips it, and a reader sees whole micro-batches only. Folders are kept
apart by streaming query, so a query with a new checkpoint adds to a result
that is kept. From time to time the rows so far are merged into one folder,
after which older ones are no longer read and may be deleted. Before the first
micro-batch a result is empty.

The review feed stores qualifying reviews; their order references are looked
up when the feed is read, once for all of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from partnerlens.functions.calendar import DEFAULT_SPAN, Grain, Span
from partnerlens.operators import kpis, stores
from partnerlens.plans.scope import PERIOD, Scope
from partnerlens.sources import schemas
from partnerlens.sources.sinks import matching_paths
from partnerlens.sources.tables import Tables

# The file that Spark adds to a folder once a write is complete.
COMPLETE = "_SUCCESS"
# The property that holds a streaming query's id, which lasts as long as its checkpoint, while it runs.
QUERY_ID = "sql.streaming.queryId"
# Micro-batches after which the rows so far are written together.
MERGE_EVERY = 100


def read_stream(
    spark: SparkSession, source: str, table: str, *, files_per_batch: int | None = None
) -> DataFrame:
    """Parquet files appended to folder ``source`` as a stream of ``table`` rows."""
    declared = schemas.TABLES[table][0]
    reader = spark.readStream.schema(declared)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def start_sums(rows: DataFrame, summed: Callable[[DataFrame], DataFrame], result: str, checkpoint: str,
           once: bool, keys: list[str] | None = None, mode: str = "append") -> StreamingQuery:
    """Write ``summed`` of every micro-batch of ``rows`` to its own folder in ``result``.

    Every ``MERGE_EVERY`` micro-batches, their rows are also written together,
    added up per ``keys`` if given, so that a reader opens few folders.
    """
    def keep(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = f"{result.rstrip('/')}/query={spark.sparkContext.getLocalProperty(QUERY_ID)}"
        if not matching_paths(spark, f"{folder}/batch={batch_id:012}/{COMPLETE}"):
            summed(batch).write.mode("overwrite").parquet(f"{folder}/batch={batch_id:012}")
        if (batch_id + 1) % MERGE_EVERY == 0 and not matching_paths(spark, f"{folder}/merged={batch_id:012}/{COMPLETE}"):
            parts = spark.read.parquet(*_current(spark, folder))
            sums = added_up(parts, keys) if keys else parts
            # Sums of decimals get wider types, but all folders are read together.
            like = [F.col(field.name).cast(field.dataType).alias(field.name) for field in parts.schema]
            sums.select(*like).write.mode("overwrite").parquet(f"{folder}/merged={batch_id:012}")

    writer = rows.writeStream.foreachBatch(keep).outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _current(spark: SparkSession, folder: str) -> list[str]:
    """Folders that together hold one query's rows: its last merged one and the micro-batches since."""
    done = {kind: [path.removesuffix(f"/{COMPLETE}") for path in matching_paths(spark, f"{folder}/{kind}=*/{COMPLETE}")]
            for kind in ("merged", "batch")}
    last = done["merged"][-1:]
    return last + [path for path in done["batch"] if not last or path.split("=")[-1] > last[0].split("=")[-1]]


def stored_sums(tables: Tables, result: str, like: DataFrame) -> DataFrame:
    """The rows of all complete micro-batches, in the columns of ``like``."""
    done = [path for query in matching_paths(tables.spark, f"{result.rstrip('/')}/query=*") for path in _current(tables.spark, query)]
    if not done:
        return tables.spark.createDataFrame([], like.schema)
    return tables.spark.read.schema(like.schema).parquet(*done)


def added_up(parts: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``keys``, every other column summed."""
    return parts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in parts.columns if c not in keys])


# --- financial ----------------------------------------------------------------


def financial_stream(
    tables: Tables, scope: Scope, orders: DataFrame, result: str, checkpoint: str,
    *, grain: Grain = Grain.MONTH, span: Span | None = None, once: bool = True,
) -> StreamingQuery:
    """Keep the financial KPIs in folder ``result`` current as orders arrive."""
    span = span or DEFAULT_SPAN[grain]
    return start_sums(orders, lambda batch: kpis.customer_totals(tables, scope, grain, span, batch),
                  result, checkpoint, once, [*scope.keys, PERIOD, "user_id"])


def read_financial(tables: Tables, scope: Scope, result: str, grain: Grain = Grain.MONTH) -> DataFrame:
    parts = stored_sums(tables, result, kpis.customer_totals(tables, scope, grain, DEFAULT_SPAN[grain]))
    totals = kpis.financial_frame(added_up(parts, [*scope.keys, PERIOD, "user_id"]), scope)
    return scope.output(totals, kpis.financial_columns(grain), order=["period"])


# --- failed orders ------------------------------------------------------------


def failed_orders_stream(
    tables: Tables, scope: Scope, orders: DataFrame, result: str, checkpoint: str,
    *, grain: Grain = Grain.WEEK, span: Span | None = None, once: bool = True,
) -> StreamingQuery:
    """Keep placed, delivered and failed counts current as orders arrive."""
    span = span or DEFAULT_SPAN[grain]
    return start_sums(orders, lambda batch: kpis.failed_orders_frame(tables, scope, grain, span, batch),
                  result, checkpoint, once, [*scope.keys, PERIOD])


def read_failed_orders(tables: Tables, scope: Scope, result: str, grain: Grain = Grain.WEEK) -> DataFrame:
    parts = stored_sums(tables, result, kpis.failed_orders_frame(tables, scope, grain, DEFAULT_SPAN[grain]))
    return scope.output(added_up(parts, [*scope.keys, PERIOD]), kpis.failed_orders_columns(grain), order=["period"])


# --- quality ------------------------------------------------------------------


def quality_stream(
    tables: Tables, scope: Scope, metrics: DataFrame, result: str, checkpoint: str,
    *, grain: Grain = Grain.DAY, span: Span | None = None, once: bool = True,
) -> StreamingQuery:
    """Keep the weighted quality sums current as metric rows arrive.

    Restated and repeated metric rows all count, as in the batch section.
    """
    span = span or DEFAULT_SPAN[grain]
    return start_sums(metrics, lambda batch: kpis.quality_frame(tables, scope, grain, span, batch),
                  result, checkpoint, once, [*scope.keys, PERIOD])


def read_quality(tables: Tables, scope: Scope, result: str, grain: Grain = Grain.DAY) -> DataFrame:
    parts = stored_sums(tables, result, kpis.quality_frame(tables, scope, grain, DEFAULT_SPAN[grain]))
    return scope.output(added_up(parts, [*scope.keys, PERIOD]), [kpis._period(grain), *kpis.quality_rates()],
                        order=["period"])


# --- store ratings ------------------------------------------------------------


def store_ratings_stream(
    tables: Tables, scope: Scope, reviews: DataFrame, result: str, checkpoint: str,
    *, span: Span = Span.WEEKS, once: bool = True,
) -> StreamingQuery:
    """Keep per-store weekly rating means and counts current as reviews arrive."""
    return start_sums(reviews, lambda batch: stores.store_rating_sums(tables, scope, span, batch),
                  result, checkpoint, once, [*scope.keys, PERIOD, "store_id"])


def read_store_ratings(tables: Tables, scope: Scope, result: str) -> DataFrame:
    parts = stored_sums(tables, result, stores.store_rating_sums(tables, scope))
    return scope.output(
        stores.mean_ratings(added_up(parts, [*scope.keys, PERIOD, "store_id"])),
        [stores.week_label(), "store_id", "avg_review_rating", "reviews_count", "comments_count"],
        order=["period", "store_id"],
    )


# --- review feed --------------------------------------------------------------


def customer_reviews_stream(
    tables: Tables, scope: Scope, reviews: DataFrame, result: str, checkpoint: str,
    *, span: Span = Span.WEEKS, once: bool = True,
) -> StreamingQuery:
    """Append each qualifying review to ``result``."""
    return start_sums(reviews, lambda batch: stores.qualifying_reviews(tables, scope, span, batch),
                  result, checkpoint, once)


def read_customer_reviews(tables: Tables, scope: Scope, result: str) -> DataFrame:
    """All reviews of the feed, with the references of the orders known by now."""
    feed = stored_sums(tables, result, stores.qualifying_reviews(tables, scope))
    return stores.with_order_refs(tables, feed).select(*scope.out_keys, *stores.REVIEW_COLUMNS)
