"""Removing passages that occur more than once in a corpus, by suffix trees dealt out by prefix.

A suffix starts at every word, and one whose first ``WINDOW`` words also start
elsewhere begins a repeated passage. The tree of all suffixes is cut into
subtrees small enough for a task. A suffix belongs to the subtree of a prefix
of variable length: its words up to the end of the run of ``GRAM`` words, among
its first ``WINDOW``, whose hash is lowest. Neighbouring suffixes mostly share
that run, so they travel together. A subtree is kept as its sorted suffixes;
its internal nodes at a depth of ``WINDOW`` words are those that two or more
of them reach, and the passages that such nodes start join up to the corpus's
maximal repeats.

Every task first does the same with the suffixes it holds and passes on one of
each, so a passage copied into any number of documents brings one suffix a
task to its subtree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partnerlens.llm.rows import map_rows

WINDOW = 35
GRAM = 12
#: Words whose suffixes a task compares before it passes them on.
BUFFER_WORDS = 1 << 20
#: Bytes that tell suffixes of one subtree apart; its 8-byte key does the rest.
LABEL_BYTES = 6
#: Parts into which the copies of one text are dealt when its passages are removed.
SPREAD = 8
SUFFIXES = pa.schema([("subtree", pa.int64()), ("text_id", pa.int64()), ("start", pa.int32()), ("suffixes", pa.int32()),
                      ("repeated", pa.bool_()), ("labels", pa.binary())])
STRETCHES = pa.schema([("text_id", pa.int64()), ("start", pa.int32()), ("suffixes", pa.int32())])


def _widened(values: np.ndarray, size: int, wanted: int, join: Callable) -> np.ndarray:
    """Values of every ``wanted`` neighbours from those of every ``size``, joined two overlapping ones at a time."""
    while size < wanted:
        step = min(size, wanted - size)
        values, size = join(values[:-step], values[step:]), size + step
    return values


def _hashed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = (left * np.uint64(0x9E3779B97F4A7C15) + right) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ mixed >> np.uint64(32)


def _breaks(*columns: np.ndarray) -> np.ndarray:
    """Places where a run of neighbours ends: any column changes; the first row starts a run."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = False
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.nonzero(changed)[0]


def _lengths(starts: np.ndarray, n: int) -> np.ndarray:
    return np.diff(starts, append=n)


def local_suffixes(texts: dict[int, list[bytes]], copied: set[int], window: int = WINDOW) -> pa.RecordBatch:
    """The suffixes of some texts, one of each that repeats among them, and where the repeats start.

    Rows hold neighbouring suffixes of one subtree. A row without labels only
    reports repeats. All suffixes of ``copied`` texts repeat.
    """
    gram = min(GRAM, window)
    sizes = np.array([len(words) for words in texts.values()])
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(word) for words in texts.values() for word in words), np.uint64, sizes.sum())
    text = np.repeat(np.arange(len(sizes)), sizes)
    grams = _widened(hashes, 1, gram, _hashed)
    whole = _widened(grams, gram, window, _hashed)

    def lower(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.where(grams[right] < grams[left], right, left)

    lowest = _widened(np.arange(len(grams)), 1, window - gram + 1, lower)
    place = np.nonzero(text[:len(whole)] == text[window - 1:])[0]
    whole, lowest, text = whole[place], lowest[place], text[place]

    order = np.argsort(whole, kind="stable")
    nodes = _breaks(whole[order])
    many = np.repeat(_lengths(nodes, len(order)) > 1, _lengths(nodes, len(order)))
    first, repeated = np.zeros(len(order), bool), np.empty(len(order), bool)
    first[order[nodes]] = True
    repeated[order] = many
    repeated |= np.isin(np.array([*texts]), [*copied])[text]

    starts = _breaks(place - np.arange(len(place)), lowest, repeated, first)
    lengths = _lengths(starts, len(place))
    kept = np.repeat(first[starts], lengths)
    labels = whole[kept].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :LABEL_BYTES]
    ends = np.append(0, np.cumsum(np.where(first[starts], lengths, 0) * LABEL_BYTES)).astype(np.int32)
    begins = np.append(0, np.cumsum(sizes))[text[starts]]
    ids = np.array([*texts], np.int64)[text[starts]]
    # Mere reports go anywhere, not all to the subtree of a common passage.
    subtree = np.where(first[starts], grams[lowest[starts]], _hashed(ids.view(np.uint64), place[starts].astype(np.uint64)))
    return pa.record_batch([
        pa.array(subtree.view(np.int64)), pa.array(ids),
        pa.array((place[starts] - begins).astype(np.int32)), pa.array(lengths.astype(np.int32)),
        pa.array(repeated[starts]),
        pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(labels.tobytes())]),
    ], schema=SUFFIXES)


def _stretches(text: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
    """Runs of neighbouring suffixes."""
    order = np.lexsort((place, text))
    text, place = text[order], place[order]
    starts = _breaks(text, place - np.arange(len(place)))
    return pa.record_batch([pa.array(text[starts]), pa.array(place[starts].astype(np.int32)),
                            pa.array(_lengths(starts, len(place)).astype(np.int32))], schema=STRETCHES)


def deep_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where repeated suffixes start, from suffixes sorted by subtree.

    Of a subtree that goes on in the next batch, one suffix of each node is
    kept until then.
    """
    held = [np.empty(0, kind) for kind in (np.int64, np.uint64, np.int64, np.int64, bool, bool)]
    for batch in batches:
        subtree, text, start, suffixes, repeated = (batch.column(k).to_numpy(zero_copy_only=False) for k in range(5))
        data = b"".join(batch.column(5).to_pylist())
        only_told = np.array([not size for size in pa.compute.binary_length(batch.column(5)).to_pylist()], bool)
        if only_told.any():
            yield pa.record_batch([batch.column(k).filter(pa.array(only_told)) for k in (1, 2, 3)], schema=STRETCHES)
        subtree, text, start, suffixes, repeated = (x[~only_told] for x in (subtree, text, start, suffixes, repeated))
        if not len(subtree):
            continue
        labels = np.zeros((len(data) // LABEL_BYTES, 8), np.uint8)
        labels[:, :LABEL_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, LABEL_BYTES)
        within = np.arange(len(labels)) - np.repeat(np.cumsum(suffixes) - suffixes, suffixes)
        new = [np.repeat(subtree, suffixes), labels.view("<u8")[:, 0], np.repeat(text, suffixes),
               np.repeat(start, suffixes) + within, np.repeat(repeated, suffixes), np.zeros(len(labels), bool)]
        tree, label, text, place, repeated, told = (np.concatenate(pair) for pair in zip(held, new))
        order = np.lexsort((label, tree))
        tree, label, text, place, repeated, told = (x[order] for x in (tree, label, text, place, repeated, told))
        nodes = _breaks(tree, label)
        sizes = _lengths(nodes, len(tree))
        deep = np.repeat((sizes > 1) | np.logical_or.reduceat(repeated, nodes), sizes)
        tell = deep & ~told
        if tell.any():
            yield _stretches(text[tell], place[tell])
        last = nodes[tree[nodes] == subtree[-1]]
        held = [tree[last], label[last], text[last], place[last], deep[last], deep[last]]


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_removed, text`` for every row of ``docs`` (``doc_id``, ``text``).

    Every word goes that lies in a passage of ``window`` words which also
    starts anywhere else, in the same document or another, also where the two
    overlap. ``text`` has the other words, joined by one space. Words are
    separated by ASCII white space and compared exactly. Passages are judged
    on the texts as given, so all copies go, the first one too. A NULL text
    counts as empty; an empty or short text stays as it is but for its spaces.

    Passages are told apart by 14 bytes of hashes and texts by 8.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_id", F.xxhash64("text"))

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[bytes]] = {}
        copied: set[int] = set()
        size = 0
        for batch in batches:
            for text_id, text in zip(*batch.columns):
                text_id, words = text_id.as_py(), text.as_py().encode().split()
                if text_id in held:
                    copied.add(text_id)
                elif len(words) >= window:
                    held[text_id] = words
                    size += len(words)
                    if size >= BUFFER_WORDS:
                        yield local_suffixes(held, copied, window)
                        held, copied, size = {}, set(), 0
        if held:
            yield local_suffixes(held, copied, window)

    subtrees = texts.select("text_id", "text").mapInArrow(
        suffixes, "subtree long, text_id long, start int, suffixes int, repeated boolean, labels binary")
    found = subtrees.repartition("subtree").sortWithinPartitions("subtree").mapInArrow(
        deep_nodes, "text_id long, start int, suffixes int")
    starts = found.groupBy("text_id").agg(F.collect_set(F.struct("start", "suffixes")).alias("found"))

    def joined(rows: Iterator[tuple]) -> Iterable[tuple]:
        for text_id, stretches in rows:
            ends: list[list[int]] = []
            for start, suffixes in sorted(tuple(stretch.values()) for stretch in stretches):
                end = start + suffixes + window - 1
                if ends and start <= ends[-1][1]:
                    ends[-1][1] = max(end, ends[-1][1])
                else:
                    ends.append([start, end])
            yield text_id, [place for passage in ends for place in passage]

    passages = map_rows(starts, joined, {"text_id": "long", "passages": "array<long>"})
    parts = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))
    marked = texts.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).cast("int")).join(
        passages.withColumn("part", parts), ["text_id", "part"], "left")

    def remaining(rows: Iterator[tuple]) -> Iterable[tuple]:
        for doc_id, text, places in rows:
            words = text.encode().split()
            left, at = [], 0
            for start, end in zip(places[::2], places[1::2]) if places else ():
                left += words[at:start]
                at = end
            left += words[at:]
            yield doc_id, len(words), len(words) - len(left), b" ".join(left).decode()

    return map_rows(marked.select("doc_id", "text", "passages"), remaining,
                    {"doc_id": "long", "n_words": "long", "n_removed": "long", "text": "string"})
