"""Packing documents into training sequences without padding or mixing documents.

Each document's ids (with its end id) are cut into pieces whose lengths are
powers of two: as many full windows as fit, then the binary digits of the
rest, longest first. A piece is a sequence of its own, so no sequence crosses
documents and none needs padding. Sequences of one length form a bucket, from
which a trainer draws batches of equal shape.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partnerlens.llm.rows import map_rows
from partnerlens.llm.tokens import ID_TYPE, spaced_word, word_ids

WINDOW = 2048
END_ID = 1
#: Bits of a sequence id below its bucket.
BUCKET_SHIFT = 58


def piece_lengths(n: int, window: int = WINDOW) -> list[int]:
    """Lengths of the pieces of ``n`` ids: full windows, then the set bits of the rest, longest first."""
    full, rest = divmod(n, window)
    return [window] * full + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def pack(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """One row per sequence: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    ``tokenizer`` is the path of a byte-level ``tokenizers`` file, readable by
    every executor; ``window`` a power of two. ``ids`` holds little-endian
    unsigned 32-bit integers, ``start`` counts the document's ids before the
    piece. ``sequence_id`` has log2 of the length in its top bits, so a
    bucket is one range of ids. An empty or NULL text gives one sequence, the
    end id. Equal rows are packed separately. No rows are shuffled.
    """
    if window < 1 or window & (window - 1):
        raise ValueError("window must be a power of two")
    end = end_id.to_bytes(ID_TYPE.itemsize, "little")

    def pieces(rows: Iterator[tuple]) -> Iterable[tuple]:
        ids_of = word_ids(tokenizer, spaced_word).of
        for doc_id, text in rows:
            ids = ids_of(text or "") + end
            total, start = len(ids) // ID_TYPE.itemsize, 0
            for length in piece_lengths(total, window):
                held = ids[start * ID_TYPE.itemsize:(start + length) * ID_TYPE.itemsize]
                yield doc_id, start, length, held, total
                start += length

    found = map_rows(docs.select("doc_id", "text"), pieces,
                     {"doc_id": "long", "start": "long", "length": "long", "ids": "binary", "doc_tokens": "long"})
    bucket = F.log2("length").cast("long")
    return found.select(
        "*",
        (F.shiftleft(bucket, BUCKET_SHIFT) + F.monotonically_increasing_id()).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )
