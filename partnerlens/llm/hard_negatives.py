"""Hard negatives for contrastive training, found by scanning vectors one dimension at a time.

An anchor's positives are its nearest vectors of the same label. A negative
has another label and comes close to a positive's score without passing it.
Vectors are stored by dimension. An anchor reads the dimensions in which it is
largest first; what the others can still add to a score lies between bounds
taken from each dimension's smallest and largest value. Candidates whose
bounds rule them out leave the bitmap, until few enough remain to be scored
exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POSITIVES = 5
NEGATIVES = 5
#: Least share of the positive's score that a negative reaches, in percent.
LEAST_PERCENT = 80
#: Dimensions read between two looks at the bounds.
STEP = 8
SHARD_ROWS = 8192
ANCHOR_ROWS = 2048


class Columns:
    """Integer vectors by dimension, with the range of each."""

    def __init__(self, vectors: list[np.ndarray], width: int):
        self.values = np.zeros((width, len(vectors)), np.int64)
        for k, vector in enumerate(vectors):
            self.values[:len(vector), k] = vector
        self.low, self.high = self.values.min(axis=1), self.values.max(axis=1)

    def scan(self, anchor: np.ndarray, alive: np.ndarray, prune) -> tuple[np.ndarray, np.ndarray]:
        """Candidates of the bitmap ``alive`` that ``prune`` leaves, with their scores.

        ``prune(lower, upper)`` gets bounds of the candidates' scores and
        returns which of them to keep.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort(anchor[order] * np.stack([self.low, self.high])[:, order], axis=0)
        # What the dimensions from each place on can add, at least and at most.
        least, most = np.append(ends[:, ::-1].cumsum(axis=1)[:, ::-1], [[0], [0]], axis=1)
        left = np.nonzero(alive)[0]
        scores = np.zeros(len(left), np.int64)
        for at in range(0, len(order), STEP):
            if not len(left):
                break
            read = order[at:at + STEP]
            scores += anchor[read] @ self.values[np.ix_(read, left)]
            done = min(at + STEP, len(order))
            kept = prune(scores + least[done], scores + most[done])
            left, scores = left[kept], scores[kept]
        return left, scores


def _largest(values: np.ndarray, k: int) -> int | None:
    """The ``k``-th largest value, if there are so many."""
    return np.partition(values, len(values) - k)[len(values) - k] if len(values) >= k else None


def best(columns: Columns, anchor: np.ndarray, alive: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Candidates among which are the ``k`` of highest score, ties included."""
    def prune(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
        sure = _largest(lower, k)
        return np.ones(len(lower), bool) if sure is None else upper >= sure

    return columns.scan(anchor, alive, prune)


def below(columns: Columns, anchor: np.ndarray, alive: np.ndarray, tops: list[int], k: int,
          percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Candidates among which are, for every score in ``tops``, the ``k`` of highest score in its window."""
    def prune(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
        kept = np.zeros(len(lower), bool)
        for top in tops:
            possible = (lower <= top) & (100 * upper >= percent * top)
            sure = _largest(lower[(upper <= top) & (100 * lower >= percent * top)], k)
            kept |= possible if sure is None else possible & (upper >= sure)
        return kept

    return columns.scan(anchor, alive, prune)


def _first(found: DataFrame, keys: list[str], score: str, own_id: str, k: int) -> DataFrame:
    """The ``k`` rows of highest score per ``keys``, ties by smaller id, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), own_id)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def usable(label: str, vector: str) -> Column:
    """Whether a row has a label and a vector without NULL components."""
    return F.col(label).isNotNull() & F.coalesce(F.forall(vector, lambda x: x.isNotNull()), F.lit(False))


def mine(anchors: DataFrame, vectors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
         percent: int = LEAST_PERCENT) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Both frames have ``vec_id``, ``label`` and ``embedding``, an array of
    integers. Scores are inner products and must fit 64 bits with ``percent``
    and 100 multiplied in; a shorter vector counts as filled up with zeros. An
    anchor's positives are its ``positives`` best rows of equal label but
    other ``vec_id``; each has as negatives the ``negatives`` best rows of
    other labels that score at least ``percent`` of it and no more than it.
    Ties go to the smaller ``vec_id``. Rows without a label or with a NULL in
    their vector take no part; a positive without negatives has no row.

    Vectors are dealt into shards and anchors into blocks, and every shard
    meets every block in a task of its own, which returns few rows an anchor.
    """
    columns = ["vec_id", "label", "embedding"]
    vectors, anchors = (frame.where(usable("label", "embedding")).select(*columns).toDF(*columns)
                        for frame in (vectors, anchors))
    n, width = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    width = max(width or 0, anchors.agg(F.max(F.size("embedding"))).first()[0] or 0)
    shards, blocks = max(1, -(-n // SHARD_ROWS)), max(1, -(-anchors.count() // ANCHOR_ROWS))

    def dealt(frame: DataFrame, own: str, parts: int, other: str, copies: int):
        return frame.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long")))).groupBy("block", "shard")

    def searched(asked: DataFrame, search, schema: str) -> DataFrame:
        """``search`` of every anchor in every shard, its rows headed by the anchor's id."""
        def task(block: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
            found = []
            if len(block) and len(stored):
                shard = Columns(list(stored["embedding"]), width)
                ids, labels = stored["vec_id"].to_numpy(), stored["label"].to_numpy()
                for row in block.itertuples():
                    anchor = np.zeros(width, np.int64)
                    anchor[:len(row.embedding)] = row.embedding
                    found += [(row.vec_id, *values) for values in search(shard, anchor, row, ids, labels)]
            return pd.DataFrame(found, columns=names)

        names = [field.split()[0] for field in schema.split(", ")]
        return dealt(asked, "block", blocks, "shard", shards).cogroup(
            dealt(vectors, "shard", shards, "block", blocks)).applyInPandas(task, schema)

    def top(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
        return np.lexsort((ids, -scores))[:k]

    def near(shard, anchor, row, ids, labels):
        left, scores = best(shard, anchor, (labels == row.label) & (ids != row.vec_id), positives)
        for k in top(ids[left], scores, positives):
            yield ids[left[k]], scores[k]

    def hard(shard, anchor, row, ids, labels):
        left, scores = below(shard, anchor, labels != row.label, list(row.tops), negatives, percent)
        for limit in row.tops:
            fits = np.nonzero((scores <= limit) & (100 * scores >= percent * limit))[0]
            for k in fits[top(ids[left[fits]], scores[fits], negatives)]:
                yield limit, ids[left[k]], scores[k]

    pairs = _first(searched(anchors, near, "anchor_id long, positive_id long, positive_score long"),
                   ["anchor_id"], "positive_score", "positive_id", positives).drop("rank")
    tops = pairs.groupBy("anchor_id").agg(F.collect_set("positive_score").alias("tops"))
    asked = anchors.join(tops.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
    found = _first(searched(asked, hard, "anchor_id long, positive_score long, negative_id long, negative_score long"),
                   ["anchor_id", "positive_score"], "negative_score", "negative_id", negatives)
    return pairs.join(found, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
