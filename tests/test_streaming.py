"""Streams reach the batch result whatever the arrival order, batch sizes
and restarts, counting rows that arrive after later-dated ones."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from partnerlens import Partner, load_tables
from partnerlens.functions.calendar import Grain
from partnerlens.operators import kpis, stores
from partnerlens.session import shared_folder
from partnerlens.sources.tables import load_table
from partnerlens.streaming import corrections
from partnerlens.streaming import kpis as streams
from tests.builders import frame, order, store, tables
from tests.oracle import compare, rows_of_spark

RUN = Partner("ua", "NORDA", "2025-09-01", "2026-02-11")


def _folders(spark, name):
    base = shared_folder(spark, "tests", f"{name}-{uuid.uuid4().hex[:8]}")
    return f"{base}/landing", f"{base}/result", f"{base}/state"


def _arrive(spark, df, landing, parts, seed):
    """Append ``df`` to ``landing`` in ``parts`` files, newest dates first."""
    shuffled = df.withColumn("_p", F.pmod(F.xxhash64(*df.columns, F.lit(seed)), F.lit(parts)))
    for p in range(parts):
        shuffled.where(F.col("_p") == p).drop("_p").write.mode("append").parquet(landing)


def _run(spark, table, folder, start, parts=4):
    df = load_table(spark, os.path.join(folder, f"{table}.parquet"), table)
    landing, result, state = _folders(spark, table)
    late_first = df.orderBy(F.desc(df.columns[2]))
    _arrive(spark, late_first.where(F.xxhash64(*df.columns) % 2 == 0), landing, parts, 1)
    start(streams.read_stream(spark, landing, table, files_per_batch=1), result, state).awaitTermination()
    _arrive(spark, late_first.where(F.xxhash64(*df.columns) % 2 != 0), landing, parts, 2)
    start(streams.read_stream(spark, landing, table, files_per_batch=3), result, state).awaitTermination()
    return result


def _same(a, b):
    ca, ra = rows_of_spark(a)
    cb, rb = rows_of_spark(b)
    assert compare(ca, ra, cb, rb) is None


def test_financial_stream_equals_batch(spark, sf0001):
    t = load_tables(spark, sf0001)
    result = _run(spark, "delivery_orders", sf0001,
                  lambda s, r, c: streams.financial_stream(t, RUN, s, r, c))
    _same(streams.read_financial(t, RUN, result), kpis.financial(t, RUN))


def test_failed_orders_stream_equals_batch(spark, sf0001):
    t = load_tables(spark, sf0001)
    result = _run(spark, "delivery_orders", sf0001,
                  lambda s, r, c: streams.failed_orders_stream(t, RUN, s, r, c))
    _same(streams.read_failed_orders(t, RUN, result), kpis.failed_orders(t, RUN, Grain.WEEK))


def test_quality_stream_equals_batch(spark, sf0001):
    t = load_tables(spark, sf0001)
    result = _run(spark, "store_metrics", sf0001,
                  lambda s, r, c: streams.quality_stream(t, RUN, s, r, c))
    _same(streams.read_quality(t, RUN, result), kpis.quality(t, RUN, Grain.DAY))


def test_review_streams_equal_batch(spark, sf0001):
    t = load_tables(spark, sf0001)
    result = _run(spark, "reviews", sf0001,
                  lambda s, r, c: streams.store_ratings_stream(t, RUN, s, r, c))
    _same(streams.read_store_ratings(t, RUN, result), stores.store_ratings(t, RUN, None))
    feed = _run(spark, "reviews", sf0001,
                lambda s, r, c: streams.customer_reviews_stream(t, RUN, s, r, c))
    _same(streams.read_customer_reviews(t, RUN, feed), stores.customer_reviews(t, RUN, None))


def test_a_new_checkpoint_adds_to_a_kept_result(spark, sf0001, monkeypatch):
    monkeypatch.setattr(streams, "MERGE_EVERY", 2)
    t = load_tables(spark, sf0001)
    parts = t.delivery_orders.randomSplit([0.5, 0.5], 3)
    _, result, _ = _folders(spark, "kept")
    for part in parts:
        landing, _, state = _folders(spark, "again")
        _arrive(spark, part, landing, 3, 1)
        streams.financial_stream(t, RUN, streams.read_stream(spark, landing, "delivery_orders", files_per_batch=1), result, state).awaitTermination()
    _same(streams.read_financial(t, RUN, result), kpis.financial(t, RUN))


def test_higher_revisions_replace_lower_ones_whole(spark):
    t = tables(spark, stores=[store(1), store(2, partner="OTHER")])
    columns = ["order_id", "store_id", "order_date", "state", "gmv_local", "refunded"]
    given = [
        [(1, [order(1, 1, "2026-01-13", gmv=10)]), (2, [order(2, 1, "2026-01-13", gmv=5, refunded=1)]), (1, [order(3, 1, "2026-01-05", gmv=7)])],
        [(2, [order(1, 2, "2026-01-20", gmv=None)]), (1, [order(2, 1, "2026-01-13", gmv=99)]), (2, [order(2, 1, "2026-01-13", gmv=5, refunded=1)]),
         (3, [order(3, 1, None)]), (2, [order(3, 1, "2026-01-13", state="failed")])]]
    landing, result, state = _folders(spark, "revisions")
    for batch in given:
        for revision, rows in batch:
            frame(spark, "delivery_orders", rows).select(*columns).withColumn("revision", F.lit(revision).cast("long")).write.mode("append").parquet(landing)
        arriving = spark.readStream.schema(spark.read.parquet(landing).schema).parquet(landing)
        corrections.corrections_stream(t, arriving, result, state).awaitTermination()
    assert sorted(map(tuple, corrections.read_corrections(t, result).collect())) == [
        ("ua", "NORDA", "2026-01-12", 1, 1, 0, 5.0, 1.0), ("ua", "OTHER", "2026-01-19", 1, 1, 0, None, None)]


def test_a_revision_touches_only_the_state_of_its_order(spark):
    t = tables(spark, stores=[store(1)])
    landing, result, state = _folders(spark, "touched")
    touched = []
    for revision, ids in ((1, (1, 2, 3)), (2, (2,))):
        rows = frame(spark, "delivery_orders", [order(k, 1, "2026-01-13") for k in ids])
        rows.withColumn("revision", F.lit(revision).cast("long")).write.mode("append").parquet(landing)
        arriving = spark.readStream.schema(spark.read.parquet(landing).schema).parquet(landing)
        query = corrections.corrections_stream(t, arriving, result, state)
        query.awaitTermination()
        touched.append(max(p["stateOperators"][0]["numRowsUpdated"] for p in query.recentProgress if p["stateOperators"]))
    assert touched == [3, 1]


def test_results_are_empty_before_the_first_batch_and_skip_broken_ones(spark, sf0001):
    t = load_tables(spark, sf0001)
    _, result, _ = _folders(spark, "none-yet")
    # A folder without Spark's mark of completion, as a write that broke off leaves it.
    t.reviews.limit(5).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{result}/query=a/batch=000000000000")
    for read, like in ((streams.read_customer_reviews, stores.customer_reviews), (streams.read_financial, kpis.financial),
                       (streams.read_store_ratings, stores.store_ratings)):
        found = read(t, RUN, result)
        assert found.columns == like(t, RUN).columns and found.count() == 0
