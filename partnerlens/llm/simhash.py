"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

A fingerprint is the majority of the 64-bit hashes of a text's word shingles.
Distinct fingerprints are sorted into classes by how many bits are set in
each half. Two fingerprints within ``radius`` bits have classes at most
``radius`` apart, so only tiles of near classes meet; within such a pair of
tiles, numpy compares every fingerprint with every other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partnerlens.functions.graphs import components
from partnerlens.llm.rows import map_rows
from partnerlens.session import checkpointed

SHINGLE_WORDS = 3
RADIUS = 3
TILE = 8192
SEED = 42
_LOWER = bytes(byte + 32 if 65 <= byte <= 90 else byte for byte in range(256))
_HASHES = 1 << 16


def shingles(text: str, words: int = SHINGLE_WORDS) -> list[bytes]:
    """Runs of ``words`` words, space-joined, A-Z in lower case; a shorter text is one run, an empty one none."""
    found = text.encode().translate(_LOWER).split()
    if len(found) < words:
        return [b" ".join(found)] if found else []
    return list(map(b" ".join, zip(*(found[k:] for k in range(words)))))


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash: a bit is set if over half the shingles' hashes have it; 0 without words."""
    runs = shingles(text, words)
    ones = np.zeros(64, np.int64)
    for first in range(0, len(runs), _HASHES):
        hashes = np.array([xxhash.xxh64_intdigest(run, SEED) for run in runs[first:first + _HASHES]], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(runs), bitorder="little").view("<i8")[0])


def joined(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest linked node of each node after linking nodes ``a`` with nodes ``b``."""
    while True:
        x, y = roots[a], roots[b]
        apart = x != y
        if not apart.any():
            return roots
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(roots, np.maximum(x, y), np.minimum(x, y))
        while (roots[roots] != roots).any():
            roots = roots[roots]


def near_links(left: np.ndarray, right: np.ndarray, radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of two tiles that lie within ``radius`` bits, at most one a fingerprint."""
    nodes = np.concatenate([left, right])
    roots = np.arange(len(nodes))
    for first in range(0, len(left), 128):
        differing = left[first:first + 128, None] ^ right[None, :]
        near = np.bitwise_count(differing.view(np.uint64)) <= radius
        if near.any():
            a, b = np.nonzero(near)
            roots = joined(roots, a + first, b + len(left))
    linked = np.nonzero(nodes != nodes[roots])[0]
    return nodes[linked], nodes[roots[linked]]


def _links(distinct: DataFrame, radius: int, tile: int) -> DataFrame:
    """Links ``a, b`` that connect distinct fingerprints ``bits`` within ``radius``."""
    classes = distinct.select(
        "bits", F.bit_count(F.shiftrightunsigned("bits", 32)).alias("high"),
        F.bit_count(F.col("bits").bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"))
    # At most 33 x 33 rows.
    sizes = checkpointed(classes.groupBy("high", "low").agg(F.ceil(F.count("*") / tile).alias("tiles")))
    tiles = checkpointed(
        classes.join(F.broadcast(sizes), ["high", "low"])
        .groupBy("high", "low", "tiles", F.pmod(F.xxhash64("bits"), "tiles").alias("tile"))
        .agg(F.collect_list("bits").alias("bits")))
    steps = [(a, b) for a in range(radius + 1) for b in range(-radius, radius + 1)
             if a + abs(b) <= radius and (a, b) >= (0, 0)]
    near = F.explode(F.array(*[F.struct(F.lit(a).alias("high"), F.lit(b).alias("low")) for a, b in steps]))
    others = sizes.toDF("other_high", "other_low", "other_tiles")
    pairs = (
        tiles.withColumn("step", near)
        .withColumn("other_high", F.col("high") + F.col("step.high")).withColumn("other_low", F.col("low") + F.col("step.low"))
        .join(F.broadcast(others), ["other_high", "other_low"])
        .withColumn("same", (F.col("other_high") == F.col("high")) & (F.col("other_low") == F.col("low")))
        .withColumn("other_tile", F.explode(F.sequence(F.when(F.col("same"), F.col("tile")).otherwise(F.lit(0)),
                                                       F.col("other_tiles") - 1)))
        .join(tiles.select(F.col("high").alias("other_high"), F.col("low").alias("other_low"),
                           F.col("tile").alias("other_tile"), F.col("bits").alias("other_bits")),
              ["other_high", "other_low", "other_tile"])
        .select("bits", "other_bits"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(*batch.columns):
                a, b = near_links(left.values.to_numpy(), right.values.to_numpy(), radius)
                yield pa.record_batch({"a": a, "b": b})

    return pairs.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    ``fingerprint`` has 16 lower-case hex digits. Documents whose fingerprints
    differ in at most ``radius`` bits are linked, and ``component_id`` is the
    smallest ``doc_id`` that a document reaches over links, itself included.
    Texts without words, NULL included, have fingerprint zero and are linked
    like any other. Only distinct fingerprints are compared, so copies cost
    nothing; no pair within the radius is missed.
    """

    def bits(rows: Iterator[tuple]) -> Iterable[tuple]:
        for doc_id, text in rows:
            yield doc_id, fingerprint(text or "", words)

    marked = checkpointed(map_rows(docs.select("doc_id", "text"), bits, {"doc_id": "long", "bits": "long"}))
    distinct = checkpointed(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    stars = components(_links(distinct, radius, tile))
    rooted = stars.unionByName(stars.select(F.col("b").alias("a"), "b").distinct()).toDF("bits", "root")
    smallest = rooted.join(distinct, "bits").groupBy("root").agg(F.min("first_id").alias("component_id"))
    linked = rooted.join(smallest, "root").select("bits", "component_id")
    named = distinct.join(linked, "bits", "left").select(
        "bits", F.coalesce("component_id", "first_id").alias("component_id"))
    return marked.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_each(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, that of the smallest ``doc_id``; rows without an id come last.

    Rows are told apart by a number of their own, so ids may repeat or be NULL, and other columns may have any names.
    """
    numbered = checkpointed(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")))
    groups = near_duplicates(numbered.select(F.col("row").alias("doc_id"), "doc.text"), words, radius)
    first = F.min(F.struct(F.col("id").isNull(), "id", "row"))
    kept = groups.select(F.col("doc_id").alias("row"), "component_id").join(
        numbered.select("row", F.col("doc.doc_id").alias("id")), "row").groupBy("component_id").agg(first.alias("first"))
    return numbered.join(kept.select("first.row"), "row", "left_semi").select("doc.*")
