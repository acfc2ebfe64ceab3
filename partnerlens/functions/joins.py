"""Joins against small sides whose size is checked before broadcasting.

A side is broadcast only after a count proves it holds at most ``max_rows``
rows. Every task counts its own rows, so only counts meet. A larger side falls back to a shuffle join, where
adaptive execution may still pick a broadcast from runtime sizes and splits
skewed partitions.

The row bound can be set per session with ``partnerlens.broadcast.maxRows``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_ROWS = 1_000_000
MAX_ROWS_CONF = "partnerlens.broadcast.maxRows"


def broadcast_limit(df: DataFrame) -> int:
    value = df.sparkSession.conf.get(MAX_ROWS_CONF, None)
    return int(value) if value else DEFAULT_MAX_ROWS


def at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows."""
    return df.count() <= max_rows


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    small_is_bounded: bool | None = None,
) -> DataFrame:
    """``big.join(small, on, how)``, broadcasting ``small`` when proven small.

    ``small_is_bounded`` passes in a size proof the caller already holds;
    without one the row count of ``small`` is checked.
    """
    bounded = (
        small_is_bounded
        if small_is_bounded is not None
        else at_most(small, broadcast_limit(small))
    )
    return big.join(F.broadcast(small) if bounded else small, on, how)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    columns: Sequence[str],
) -> DataFrame:
    """Left-join ``columns`` of ``table`` (unique on ``key``) onto ``rows``.

    ``table`` may be far larger than ``rows`` (every order ever placed against
    a few weeks of reviews). When the distinct keys of ``rows`` are proven
    few, they are broadcast into a semi-join that trims ``table`` during its
    scan, so only matching rows are shuffled; otherwise both sides shuffle on
    ``key``. Rows without a key match nothing and are spread over all tasks.
    """
    keys = rows.select(key).where(F.col(key).isNotNull()).distinct()
    wanted = table.select(key, *columns)
    if at_most(keys, broadcast_limit(rows)):
        wanted = wanted.join(F.broadcast(keys), key, "left_semi")
    spread = F.when(F.col(key).isNull(), F.xxhash64(*rows.columns)).otherwise(0)
    return rows.withColumn("_spread", spread).join(
        wanted.withColumn("_spread", F.lit(0).cast("bigint")), [key, "_spread"], "left").drop("_spread")
