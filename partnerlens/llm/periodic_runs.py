"""Periodic runs of words within documents, such as a phrase or page repeated back to back.

A run is a stretch whose words recur every ``period`` words, at least twice
over. A run of period ``q`` agrees with itself, shifted by ``q``, over at
least ``max(q, LEAST_WORDS - q)`` words, so it holds a whole block of half
that length from a fixed grid. Such blocks are looked up among the document's
k-grams, each later occurrence gives a lag, and the agreement is extended
along that lag's diagonal in both directions. A table of how far each lag is
covered keeps a diagonal from being extended twice.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame

from partnerlens.llm.rows import map_rows

LEAST_WORDS = 12
#: Length of the shortest blocks; any run agrees with itself over at least 6 words, which hold one of them.
LEAST_BLOCK = 3


def _named(grams: Iterable) -> tuple[list[int], dict[int, list[int]]]:
    """A number for each gram, equal for equal ones, and the places of each number."""
    known: dict = {}
    names = [known.setdefault(gram, len(known)) for gram in grams]
    places: dict[int, list[int]] = {}
    for place, name in enumerate(names):
        places.setdefault(name, []).append(place)
    return names, places


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of at least ``LEAST_WORDS`` words, by start, then period.

    ``period`` is a run's smallest, the run spans at least two of them and no
    neighbouring word continues it. Blocks double in length with the lags they
    are searched for, and where a block lies in a known run of shorter period,
    its occurrences within that run are skipped.
    """
    n = len(words)
    grams = zip(*(words[k:] for k in range(2 * LEAST_BLOCK)))
    if n < LEAST_WORDS or len(set(grams)) == n - 2 * LEAST_BLOCK + 1:
        return []
    ids, _ = _named(words)
    names, places = _named(zip(*(ids[k:] for k in range(LEAST_BLOCK))))
    block, lags = LEAST_BLOCK, (1, 4 * LEAST_BLOCK)
    covered: dict[int, int] = {}
    found: dict[tuple[int, int], int] = {}
    while lags[0] <= n // 2:
        # Ends of the known runs that hold a whole block and at least two periods within it.
        ends: dict[int, int] = {}
        for (start, end), period in found.items():
            if 2 * period <= block:
                ends.update(dict.fromkeys(range(-(-start // block) * block, end - block + 1, block), end))
        for i in range(0, n - block + 1, block):
            same = places[names[i]]
            if len(same) == 1:
                continue
            inside = ends.get(i, 0) - block
            for at in range(bisect_left(same, max(i + lags[0], inside + 1)), len(same)):
                lag = same[at] - i
                if lag >= lags[1]:
                    break
                if i < covered.get(lag, 0):
                    continue
                start, stop = i, i + block
                while start and ids[start - 1] == ids[start - 1 + lag]:
                    start -= 1
                while stop + lag < n and ids[stop] == ids[stop + lag]:
                    stop += 1
                covered[lag] = stop
                if stop - start >= lag and stop - start + lag >= LEAST_WORDS:
                    span = start, stop + lag
                    found[span] = min(lag, found.get(span, lag))
        if len(places) == len(names):
            break
        names, places = _named(zip(names, names[block:]))
        block *= 2
        lags = 2 * block, 4 * block
    return sorted(((start, end - start, period) for (start, end), period in found.items()),
                  key=lambda run: (run[0], run[2]))


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words without any that repeat an earlier period of a run, joined by one space."""
    if not runs:
        return b" ".join(words)
    kept = bytearray(b"\1") * len(words)
    for start, length, period in runs:
        kept[start + period:start + length] = bytes(length - period)
    return b" ".join([word for word, keep in zip(words, kept) if keep])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, starts, lengths, periods, collapsed`` for every row of ``docs`` (``doc_id``, ``text``).

    The three arrays describe the document's runs, counted in words from 0 and
    sorted by start, then period; ``collapsed`` is the text with every run cut
    to its first period, its words joined by one space. Words are separated by
    ASCII white space and compared exactly. A NULL or empty text has no runs
    and collapses to an empty text. Equal rows each give a row.
    """

    def convert(rows: Iterator[tuple]) -> Iterable[tuple]:
        for doc_id, text in rows:
            words = (text or "").encode().split()
            runs = find_runs(words)
            yield doc_id, *([run[k] for run in runs] for k in range(3)), collapsed(words, runs).decode()

    return map_rows(docs.select("doc_id", "text"), convert, {
        "doc_id": "long", "starts": "array<long>", "lengths": "array<long>", "periods": "array<long>",
        "collapsed": "string"})
