"""Exact first-k rows per group without sorting a whole group in one task.

For one group, ``orderBy().limit(k)`` already keeps k rows per task before
merging. For many groups a plain window would sort each group in one task,
however large; instead rows are first cut to k per (group, salt bucket),
which splits a hot group across ``buckets`` tasks, and the second window
sees at most ``k x buckets`` rows per group. Both cuts keep every row that
can be among a group's first k, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 32


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    k: int | None,
    *,
    rank_col: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
    ties: bool = False,
) -> DataFrame:
    """First ``k`` rows of each ``keys`` group in ``order`` (all rows if k is None).

    ``rank_col`` adds the 1-based position in that order. ``order`` should be
    total over the output columns, so ties cannot make the cut arbitrary. With
    ``ties``, rows equal to the last one kept in ``order`` stay too.
    """
    if k is None:
        if rank_col is None:
            return df
        return df.withColumn(
            rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
    place = F.rank() if ties else F.row_number()
    if not keys and not ties:
        out = df.orderBy(*order).limit(k)
        if rank_col is not None:
            out = out.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
        return out
    salt = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), F.lit(buckets))
    first = (
        df.withColumn("_salt", salt)
        .withColumn(
            "_cut", place.over(Window.partitionBy(*keys, "_salt").orderBy(*order))
        )
        .where(F.col("_cut") <= k)
        .drop("_cut", "_salt")
    )
    ranked = first.withColumn(
        "_rank", place.over(Window.partitionBy(*keys).orderBy(*order))
    ).where(F.col("_rank") <= k)
    if rank_col is None:
        return ranked.drop("_rank")
    return ranked.withColumnRenamed("_rank", rank_col)
