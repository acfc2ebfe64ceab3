"""Delivery-time percentiles from mergeable quantile sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerlens.functions.calendar import DEFAULT_SPAN, Grain, Span, period_label
from partnerlens.operators.kpis import delivered_orders
from partnerlens.plans.scope import PERIOD, Scope
from partnerlens.sources.tables import Tables

#: Size of a sketch; ranks are then off by about 0.2% of the rows, and groups of fewer values are exact.
SKETCH_K = 2000
MEASURES = ("delivery_minutes", "courier_minutes")
PERCENTILES = (("median", 0.5), ("p95", 0.95))


def time_sketches(rows: DataFrame, keys: Sequence[str | Column], k: int = SKETCH_K) -> DataFrame:
    """Per group its number of rows and one sketch per duration, NULL where no duration is known.

    Tasks send one sketch a group, however many orders it has. Sketches of
    other groups can be united with ``kll_merge_agg_double``, for example
    stored weeks into a quarter, without reading orders again.
    """
    def known(name: str) -> Column:
        return F.when(~F.isnan(name), F.col(name))

    sketches = [F.when(F.count(known(name)) > 0, F.kll_sketch_agg_double(known(name), F.lit(k))).alias(f"{name}_sketch")
                for name in MEASURES]
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("delivered_orders"), *sketches)


def delivery_times(tables: Tables, scope: Scope, grain: Grain = Grain.WEEK, span: Span | None = None) -> DataFrame:
    """Median and 95th-percentile delivery and courier minutes of delivered orders per period.

    A percentile is one of the group's values; NULL and NaN durations are left
    out, but their orders count.
    """
    rows = delivered_orders(tables, scope, grain, span or DEFAULT_SPAN[grain])
    found = time_sketches(rows, [*scope.keys, PERIOD])
    return scope.output(found, [
        period_label(F.col(PERIOD), grain).alias("period"),
        "delivered_orders",
        *[F.kll_sketch_get_quantile_double(f"{name}_sketch", F.lit(rank)).alias(f"{label}_{name}")
          for name in MEASURES for label, rank in PERCENTILES],
    ], order=["period"])
