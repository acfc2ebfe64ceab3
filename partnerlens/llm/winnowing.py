"""Document fingerprints by winnowing word runs, in built-in Spark functions only.

Every run of five words is hashed. Of every sixteen neighbouring hashes the
smallest is kept, the rightmost of equal ones, with its position. Any passage
of twenty words that two texts share leaves the same hash in both.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN_WORDS = 5
#: A square, so that a window's minimum is that of four smaller minima.
WINDOW = 16
_STEP = 4
#: Low bits of a mark that hold its position, counted down so that the rightmost of equal hashes is smallest.
POSITION_BITS = 26
_POSITIONS = (1 << POSITION_BITS) - 1


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _smallest_of_four(values: Column, apart: int) -> Column:
    """Minimum of each value and the next three at distance ``apart``; of all values if there are fewer."""
    last = F.size(values) - 3 * apart
    return F.when(last < 1, F.array(F.array_min(values))).otherwise(
        F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(1)) - 1),
                    lambda i: F.least(*(values[i + apart * k] for k in range(_STEP)))))


def marks(text: Column) -> Column:
    """The kept hashes of a text in order, each with its position in its low bits.

    Words are separated by white space. A text of fewer than five words is
    one run; one without words, or NULL, has no marks.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda word: word != "")

    def hashes(words: Column) -> Column:
        runs = F.size(words) - RUN_WORDS + 1
        return F.when(runs < 1, F.transform(F.array(words), lambda all_words, i: _mark(F.xxhash64(all_words), i))).otherwise(
            F.transform(F.sequence(F.lit(0), F.greatest(runs, F.lit(1)) - 1),
                        lambda i: _mark(F.xxhash64(*(words[i + k] for k in range(RUN_WORDS))), i)))

    def kept(hashed: Column) -> Column:
        short = F.size(hashed) < WINDOW
        return F.when(short, F.array(F.array_min(hashed))).otherwise(
            bound(_smallest_of_four(hashed, 1), lambda fours: F.array_distinct(_smallest_of_four(fours, _STEP))))

    return bound(words, lambda found: F.when(F.size(found) == 0, F.array().cast("array<bigint>")).otherwise(
        bound(hashes(found), kept)))


def _mark(hashed: Column, position: Column) -> Column:
    high = F.shiftleft(F.shiftright(hashed, POSITION_BITS), POSITION_BITS)
    return high + (F.lit(_POSITIONS) - position.cast("long") % (_POSITIONS + 1))


def hashes(found: Column) -> Column:
    """The distinct hashes of marks, without positions."""
    return F.array_distinct(F.transform(found, lambda mark: F.shiftright(mark, POSITION_BITS)))


def positions(found: Column) -> Column:
    """The word at which each mark's run starts, counted from 0."""
    return F.transform(found, lambda mark: F.lit(_POSITIONS) - mark.bitwiseAND(F.lit(_POSITIONS)))


def as_text(found: Column) -> Column:
    """Marks as ``hash@position`` in hexadecimal and decimal, space-joined."""
    return F.array_join(F.transform(found, lambda mark: F.concat(
        F.lower(F.hex(F.shiftrightunsigned(mark, POSITION_BITS))), F.lit("@"),
        (F.lit(_POSITIONS) - mark.bitwiseAND(F.lit(_POSITIONS))).cast("string"))), " ")


def likeness(a: Column, b: Column) -> Column:
    """Shared part of two arrays of distinct hashes, 0 to 1; two empty ones are alike."""
    shared = F.size(F.array_intersect(a, b))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), F.lit(1.0)).otherwise(shared / (F.size(a) + F.size(b) - shared))


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, marks`` for every row of ``docs`` (``doc_id``, ``text``)."""
    return docs.select("doc_id", marks(F.col("text")).alias("marks"))
