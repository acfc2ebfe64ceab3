"""Token-id files: documents' ids in patched frame-of-reference blocks.

Ids are stored in document order, in segments of whole documents. A segment
is one binary value: blocks of 128 ids, each holding its ids' distances from
the block's smallest id, packed at the bit width that nine tenths of them
need. The high bits of the others stand in an exception list. An index of
block starts lets a reader unpack any block alone. Spark's own writer stores
the segments, so a lost task leaves no partial file.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partnerlens.llm.rows import map_rows
from partnerlens.llm.tokens import ID_TYPE, lower_word, word_ids

BLOCK = 128
#: Share of a block's ids that fit the packed width.
FITTING = 0.9
SEGMENT_IDS = 1 << 18
END_ID = 1
_HEADER = struct.Struct("<QQQ")


def _alike(widths: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each width above zero with the blocks that have it, a bounded number at a time."""
    for width in np.unique(widths[widths > 0]):
        own = np.nonzero(widths == width)[0]
        for first in range(0, len(own), 1024):
            yield int(width), own[first:first + 1024]


def packed(ids: np.ndarray) -> bytes:
    """Unsigned 32-bit ids as one segment.

    Layout, little-endian: counts of ids, packed bytes and exceptions (three
    u64), then per block its smallest id (u32), width (u8), packed start and
    exception start (u64 each), then the packed bytes, the exceptions' places
    in their blocks (u8) and their high bits (u32).
    """
    blocks = -(-len(ids) // BLOCK)
    if not blocks:
        return _HEADER.pack(0, 0, 0)
    values = np.pad(ids.astype(np.int64), (0, blocks * BLOCK - len(ids)), mode="edge").reshape(blocks, BLOCK)
    low = values.min(axis=1)
    away = values - low[:, None]
    fitting = np.partition(away, int(BLOCK * FITTING) - 1, axis=1)[:, int(BLOCK * FITTING) - 1]
    widths = np.frexp(fitting.astype(np.float64))[1].astype(np.uint8)
    block, place = np.nonzero(away >> widths[:, None].astype(np.int64))
    high = (away[block, place] >> widths[block].astype(np.int64)).astype("<u4")
    sizes = widths.astype(np.int64) * (BLOCK // 8)
    starts = np.cumsum(sizes) - sizes
    data = np.zeros(int(sizes.sum()), np.uint8)
    for width, own in _alike(widths):
        bits = (away[own, :, None] >> np.arange(width)) & 1
        rows = np.packbits(bits.astype(np.uint8).reshape(len(own), -1), axis=1, bitorder="little")
        data[starts[own, None] + np.arange(rows.shape[1])] = rows
    exceptions = np.searchsorted(block, np.arange(blocks))
    return b"".join([
        _HEADER.pack(len(ids), len(data), len(place)), low.astype("<u4").tobytes(), widths.tobytes(),
        starts.astype("<u8").tobytes(), exceptions.astype("<u8").tobytes(), data.tobytes(),
        place.astype(np.uint8).tobytes(), high.tobytes(),
    ])


def unpacked(segment: bytes) -> np.ndarray:
    """The ids of a segment written by ``packed``."""
    count, size, patched = _HEADER.unpack_from(segment)
    blocks, at = -(-count // BLOCK), _HEADER.size

    def part(kind: str, n: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(segment, kind, n, at)
        at += found.nbytes
        return found

    low, widths, starts, exceptions = part("<u4", blocks), part("u1", blocks), part("<u8", blocks), part("<u8", blocks)
    data, place, high = part("u1", size), part("u1", patched), part("<u4", patched)
    away = np.zeros((blocks, BLOCK), np.int64)
    for width, own in _alike(widths):
        rows = data[starts[own, None].astype(np.int64) + np.arange(width * (BLOCK // 8))]
        bits = np.unpackbits(rows, axis=1, bitorder="little").reshape(len(own), BLOCK, width)
        away[own] = bits @ (1 << np.arange(width, dtype=np.int64))
    block = np.repeat(np.arange(blocks), np.diff(np.append(exceptions.astype(np.int64), patched)))
    away[block, place] += high.astype(np.int64) << widths[block].astype(np.int64)
    return (away + low[:, None]).reshape(-1)[:count].astype(ID_TYPE)


def write(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Write the ids of ``docs`` (``doc_id``, ``text``) to a new ``folder``, in ascending ``doc_id`` order.

    ``tokenizer`` is the path of a lower-case, word-end ``tokenizers`` file,
    readable by every executor. Every document ends with ``end_id``; a NULL
    or empty text has that id only. Rows of equal ``doc_id`` are kept, in
    order of their texts. A NULL ``doc_id`` comes first.
    """
    end = end_id.to_bytes(ID_TYPE.itemsize, "little")

    def segments(rows: Iterator[tuple]) -> Iterable[tuple]:
        ids_of = word_ids(tokenizer, lower_word).of
        part, before, n = TaskContext.get().partitionId(), 0, 0
        names: list = []
        counts: list[int] = []
        held: list[bytes] = []

        def segment() -> tuple:
            return part, before, n, names, counts, packed(np.frombuffer(b"".join(held), ID_TYPE))

        for doc_id, text in rows:
            ids = ids_of(text or "") + end
            names.append(doc_id)
            counts.append(len(ids) // ID_TYPE.itemsize)
            held.append(ids)
            n += counts[-1]
            if n >= SEGMENT_IDS:
                yield segment()
                before, n = before + n, 0
                names, counts, held = [], [], []
        if names:
            yield segment()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    map_rows(ordered, segments, {
        "part": "int", "before": "long", "n": "long", "doc_ids": "array<long>", "counts": "array<long>", "data": "binary",
    }).write.parquet(folder)


def read(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder written by ``write``: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before. ``ids`` holds
    little-endian unsigned 32-bit integers.
    """
    stored = spark.read.parquet(folder)
    totals = stored.groupBy("part").agg(F.sum("n").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = totals.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    placed = stored.join(F.broadcast(first), "part").select(
        (F.col("first") + F.col("before")).alias("start"), "doc_ids", "counts", "data")

    def documents(rows: Iterator[tuple]) -> Iterable[tuple]:
        for start, doc_ids, counts, data in rows:
            ids, at = unpacked(data), 0
            for doc_id, count in zip(doc_ids, counts):
                yield doc_id, start + at, count, ids[at:at + count].tobytes()
                at += count

    return map_rows(placed, documents, {"doc_id": "long", "start": "long", "n_tokens": "long", "ids": "binary"})
