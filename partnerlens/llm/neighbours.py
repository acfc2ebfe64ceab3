"""Nearest neighbours by inner product, found by counting hash collisions.

Every vector is projected on many directions and each projection is kept as a
sorted array. A query opens a window around its own projection in each array;
a vector collides where it falls into the window. Vectors that collide often
enough are compared exactly. Windows start narrow and widen step by step (the
same arrays serve every width) until they are wide enough for every vector as
near as the last one wanted to have collided. Vectors of equal length that
are near by inner product are near by distance too; other lengths are evened
out by one more component.
"""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NEIGHBOURS = 20
#: Least number of directions, which are whole orthonormal bases of the vectors' space.
DIRECTIONS = 128
#: Share of the directions in which a vector must collide.
COLLIDING = 0.8
#: Share in which a vector as near as the last one wanted is expected to collide before windows stop widening.
EXPECTED = 0.815
#: Half width of the first window, in standard deviations, and the factor between widths.
FIRST_WIDTH, WIDER = 0.1, 1.05
SHARD_ROWS = 16384
QUERY_ROWS = 4096


class Shard:
    """Sorted projections of some vectors."""

    def __init__(self, vectors: np.ndarray, longest: float, seed: int = 7):
        self.vectors, self.longest = vectors, longest
        rest = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(axis=1), 0))
        width = vectors.shape[1] + 1
        random = np.random.default_rng(seed)
        self.directions = np.concatenate(
            [np.linalg.qr(random.standard_normal((width, width)))[0] for _ in range(-(-DIRECTIONS // width))])
        places = self.directions @ np.column_stack([vectors, rest]).T
        self.order = np.argsort(places, axis=1, kind="stable").astype(np.int32)
        self.sorted = np.take_along_axis(places, self.order, axis=1)
        self.spread = float(places.std()) or 1.0
        self.level = 0

    def collisions(self, places: np.ndarray, level: int) -> np.ndarray:
        """How many windows of one width each vector falls into."""
        half = FIRST_WIDTH * WIDER ** level * self.spread
        inside, outside = [], []
        for row, order, place in zip(self.sorted, self.order, places):
            first, last = np.searchsorted(row, (place - half, place + half))
            inside.append(order[first:last])
            outside += order[:first], order[last:]
        n = len(self.vectors)
        # Whichever side holds fewer vectors is counted.
        if 2 * sum(map(len, inside)) <= n * len(places):
            return np.bincount(np.concatenate(inside), minlength=n)
        return len(places) - np.bincount(np.concatenate(outside), minlength=n)

    def candidates(self, query: np.ndarray, wanted: int) -> np.ndarray:
        """Vectors that collide often in the narrowest windows that are sure to hold the ``wanted`` nearest."""
        # Its length does not change which vectors are nearest.
        query = query * (self.longest / np.sqrt(query @ query))
        places = self.directions[:, :-1] @ query
        wanted = min(wanted, len(self.vectors))
        first = FIRST_WIDTH * self.spread
        reach = first * np.sqrt(self.directions.shape[1]) / NormalDist().inv_cdf((1 + EXPECTED) / 2)

        def level_of(width: float, narrowest: float) -> int:
            return max(0, int(np.ceil(np.log(max(width, narrowest) / narrowest) / np.log(WIDER))))

        # Wider windows never lose a vector, so ever fewer widths are left: all up to ``low`` are too narrow, ``high`` is not.
        low, high = -1, level_of(2 * self.longest, first) + 1
        level, kept = min(self.level, high), None
        while kept is None or high - low > 1:
            found = np.nonzero(self.collisions(places, level) >= COLLIDING * len(places))[0]
            needed = high
            if len(found) >= wanted:
                last = np.partition(self.vectors[found] @ query, -wanted)[-wanted]
                needed = level_of(np.sqrt(max(0.0, 2 * self.longest ** 2 - 2 * last)), reach)
            if level >= min(needed, high):
                low, high, kept = max(low, min(needed, level) - 1), level, found
                level = low + 1
            else:
                low = level
                if needed < high:
                    high, kept = needed, None
                level = (low + high + 1) // 2
        self.level = high
        return kept


def usable(vector: str) -> Column:
    """Whether a vector has components, all finite and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(queries: DataFrame, vectors: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors nearest to each query, nearest first.

    Both frames have ``vec_id`` and ``embedding`` (an array of one length);
    a query's own ``vec_id`` is no candidate. ``score`` is the inner product
    in double precision and ties go to the smaller ``vec_id``. Vectors that
    are NULL, zero or not finite take no part. Every shard of the vectors
    serves every block of queries; a shard returns at most ``k`` rows a query.
    """
    columns = ["vec_id", F.col("embedding").cast("array<double>").alias("embedding")]
    vectors, queries = (frame.where(usable("embedding")).select(*columns) for frame in (vectors, queries))
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    n, longest = vectors.agg(F.count("*"), F.max(norm)).first()
    shards, blocks = max(1, -(-n // SHARD_ROWS)), max(1, -(-queries.count() // QUERY_ROWS))
    longest = longest or 0.0

    def search(asked: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(stored):
            stored = stored.sort_values("vec_id")
            ids, shard = stored["vec_id"].to_numpy(), Shard(np.stack(stored["embedding"]), longest)
            for query_id, query in zip(asked["vec_id"], asked["embedding"]):
                near = shard.candidates(query, k + 1)
                near = near[ids[near] != query_id]
                scores = (shard.vectors[near] * query).sum(axis=1)
                best = np.lexsort((ids[near], -scores))[:k]
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near[best]], "score": scores[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    def dealt(frame: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return frame.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))))

    found = (
        dealt(queries, "block", blocks, "shard", shards).groupBy("block", "shard")
        .cogroup(dealt(vectors, "shard", shards, "block", blocks).groupBy("block", "shard"))
        .applyInPandas(search, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
