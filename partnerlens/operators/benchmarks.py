"""Where each partner stands among the partners of its country."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partnerlens.functions.calendar import Grain
from partnerlens.operators import kpis, rollup
from partnerlens.plans.scope import Scope
from partnerlens.sources.tables import Tables

MEASURES = ("aov_local", "refund_rate_pct", "late_delivery_rate", "bad_order_rate", "avg_delivery_minutes", "failed_rate_pct",
            "acceptance_rate", "availability_rate", "avg_rating")


def partner_benchmarks(tables: Tables, scope: Scope, grain: Grain = Grain.MONTH) -> DataFrame:
    """Each measure of each partner and period, with its peers' number and median and its own position.

    Peers are all partners of the country with a value, the partner itself
    included, whatever their size. Position 1 has the greatest value, and
    equal values share a position. ``scope`` covers several partners.
    """
    columns = [*kpis.financial_columns(grain), *kpis.operational_columns(), kpis.failed_orders_columns(grain)[-1]]
    orders = rollup.order_measures(tables, scope, grain).select(*scope.keys, *columns)
    quality = kpis.quality(tables, scope, grain)

    def values(found: DataFrame) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in MEASURES if m in found.columns])
        return found.select("country", "partner", "period", F.inline(pairs)).where(F.col("value").isNotNull())

    peers = ["country", "period", "measure"]
    found = values(orders).unionByName(values(quality))
    return found.select(
        "country", "partner", "period", "measure", "value",
        F.count(F.lit(1)).over(Window.partitionBy(*peers)).alias("peers"),
        F.median("value").over(Window.partitionBy(*peers)).alias("peer_median"),
        F.rank().over(Window.partitionBy(*peers).orderBy(F.desc("value"))).cast("bigint").alias("position"))
