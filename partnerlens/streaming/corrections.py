"""Weekly order totals kept current while orders stream in and later revisions replace earlier ones.

For each order the stream keeps the revisions it has received in its state
store. When a higher one arrives, the order's old values are taken out of the
result and its new ones put in, also where the two belong to different weeks or
stores; repeated and outdated revisions change nothing. Each micro-batch
writes only these changes, added up per store and week, so the stored result
stays small and is read by adding it up.

Every order has a state entry of its own, so a micro-batch reads and writes
only those of the orders it brings, however many are stored. The state lies in
RocksDB under the query's checkpoint, from which a restart or another executor
takes it up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from partnerlens.functions.calendar import Grain, period_label, period_start
from partnerlens.functions.joins import join_small
from partnerlens.functions.predicates import delivered, has_partner, undelivered
from partnerlens.sources.tables import Tables
from partnerlens.streaming import kpis as streams

#: Orders are kept in RocksDB. Counting all its entries would cost another look-up for every one written.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
KEYS = ["store_id", "week"]
MONEY = ("gmv_local", "refunded")
#: What an order adds to its store and week; money in hundredths, next to the number of known amounts.
COUNTS = ["placed", "delivered", "failed", *MONEY, *(f"{name}_known" for name in MONEY)]
CHANGES = "store_id bigint, week date, " + ", ".join(f"{name} bigint" for name in COUNTS)


def _changes(received: Column) -> Column:
    """What this micro-batch changes for an order: its new highest revision, and the one before with ``sign`` -1.

    ``received`` are the order's revisions, each with the negative time of its
    micro-batch, so that of equal revisions the one already held stays.
    """
    latest = F.array_max(received)
    before = F.array_max(F.filter(received, lambda row: row["age"] != _age()))
    return F.when(~latest.eqNullSafe(before), F.array(
        F.struct(F.lit(1).alias("sign"), latest.alias("row")), F.struct(F.lit(-1).alias("sign"), before.alias("row"))))


def _age() -> Column:
    """The negative time of the running micro-batch, which is the same for all its rows and when it is run again."""
    return -F.unix_micros(F.current_timestamp())


def corrections_stream(tables: Tables, revisions: DataFrame, result: str, checkpoint: str, *, once: bool = True) -> StreamingQuery:
    """Keep the totals in folder ``result`` current.

    ``revisions`` is a stream of ``delivery_orders`` rows with a ``revision``
    number. An order's highest revision counts whole, its NULLs included.
    """
    done = delivered()
    money = [F.when(done, F.col(name) * 100).cast("bigint").alias(name) for name in MONEY]
    rows = revisions.select("order_id", F.struct(
        "revision", _age().alias("age"), "store_id", period_start(F.col("order_date"), Grain.WEEK).alias("week"),
        F.coalesce(done, F.lit(False)).alias("delivered"), F.coalesce(undelivered(), F.lit(False)).alias("failed"), *money).alias("row"))
    orders = rows.groupBy("order_id").agg(F.collect_list("row").alias("received"))
    counts = {"placed": F.lit(1), "delivered": F.col("row.delivered").cast("int"), "failed": F.col("row.failed").cast("int"),
              **{name: F.coalesce(f"row.{name}", F.lit(0)) for name in MONEY},
              **{f"{name}_known": F.col(f"row.{name}").isNotNull().cast("int") for name in MONEY}}
    changes = orders.select(F.explode(_changes(F.col("received"))).alias("change")).select("change.*").where("row.week is not null").select(
        "row.store_id", "row.week", *[(F.col("sign") * counts[name]).cast("bigint").alias(name) for name in COUNTS])
    conf = tables.spark.conf
    before = {name: conf.get(name, None) for name in STATE_STORE}
    for name, value in STATE_STORE.items():
        conf.set(name, value)
    try:
        return streams.start_sums(changes, lambda batch: streams.added_up(batch, KEYS), result, checkpoint, once, KEYS, "update")
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)


def read_corrections(tables: Tables, result: str) -> DataFrame:
    """Each partner's weekly orders and sales by every order's latest revision."""
    like = tables.spark.createDataFrame([], CHANGES)
    totals = streams.added_up(streams.stored_sums(tables, result, like), KEYS)
    stores = tables.stores.where(has_partner()).select("store_id", "country", "partner")
    own = join_small(totals, stores, "store_id")
    weeks = streams.added_up(own.drop("store_id"), ["country", "partner", "week"])
    return weeks.where("placed > 0").select(
        "country", "partner", period_label(F.col("week"), Grain.WEEK).alias("period"), F.col("placed").alias("total_placed"),
        "delivered", F.col("failed").alias("failed_total"),
        *[F.when(F.col(f"{name}_known") > 0, F.col(name) / 100).alias(name) for name in MONEY])
