"""Running a generator over the rows of a frame, in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<long>": pa.list_(pa.int64()),
}
BATCH_ROWS = 4096
BATCH_BYTES = 8 << 20


def map_rows(frame: DataFrame, convert: Callable[[Iterator[tuple]], Iterable[tuple]], schema: dict[str, str]) -> DataFrame:
    """The rows that ``convert`` yields for each partition's rows.

    ``convert`` gets an iterator of row tuples in the frame's column order and
    yields tuples in the order of ``schema`` (column name to Spark type).
    Values are taken from Arrow one row at a time and results leave in batches
    of at most ``BATCH_ROWS`` rows or about ``BATCH_BYTES`` bytes, so a task's
    memory follows its longest row, not its partition.
    """
    arrow = pa.schema([(name, ARROW_TYPES[kind]) for name, kind in schema.items()])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (tuple(value.as_py() for value in row) for batch in batches for row in zip(*batch.columns))
        held: list[tuple] = []
        size = 0
        for row in convert(rows):
            held.append(row)
            size += sum(len(value) for value in row if isinstance(value, (str, bytes)))
            if len(held) >= BATCH_ROWS or size >= BATCH_BYTES:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), arrow.types)], schema=arrow)
                held, size = [], 0
        if held:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), arrow.types)], schema=arrow)

    return frame.mapInArrow(task, ", ".join(f"`{name}` {kind}" for name, kind in schema.items()))
