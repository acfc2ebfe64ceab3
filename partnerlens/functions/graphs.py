"""Connected components of a graph given as links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partnerlens.session import checkpointed


def _to_smallest(links: DataFrame) -> DataFrame:
    """Each link's far end ``b`` with the smallest node that its near end ``a`` reaches."""
    smallest = links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return links.join(smallest, "a")


def _state(links: DataFrame) -> tuple:
    """A fingerprint of a set of links, to tell when it no longer changes."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")),
                           F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """``a, b`` for every linked node ``a`` but its component's smallest, ``b``.

    ``links`` has two columns ``a`` and ``b`` of one type; direction, repeated
    links and links of a node to itself don't matter, and links with a NULL
    are left out. Every round points each node's larger neighbours and then
    its smaller ones to the smallest, which needs few rounds even for long
    chains. Rounds only group, join and checkpoint.
    """
    stars = checkpointed(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .where("a > b and a is not null and b is not null").distinct())
    state = _state(stars)
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        near = _to_smallest(large)
        small = near.select("b", "low").union(near.select("a", "low")).toDF("a", "b").where("a > b").distinct()
        stars = checkpointed(small)
        before, state = state, _state(stars)
        if state == before:
            return stars
