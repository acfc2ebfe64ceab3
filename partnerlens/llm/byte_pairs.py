"""Byte-level byte-pair encoding and decoding as recursive queries.

Each task holds the vocabulary's merge table in an in-process DuckDB. A word
starts as one row per byte; the recursion joins neighbouring tokens with the
merge table and contracts the leftmost pair of lowest rank until no pair is
left. Decoding joins ids with the vocabulary and aggregates the bytes in
order. Spark partitions the documents; a task encodes each distinct word of
its texts once.

Ids are a word's encoding exactly if every two neighbours among them are the
encoding of their own bytes. So a long word, as scripts without spaces have
them, is encoded in windows, and each seam between two is encoded again from
some tokens before it to some after it, until the outermost tokens come out as
they were.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from partnerlens.llm.rows import map_rows
from partnerlens.llm.tokens import CACHED_WORDS, ID_TYPE, cut_words
from partnerlens.llm.vocabulary import WORDS, read_ranks

#: Bytes of text whose new words are encoded together.
GROUP_BYTES = 4 << 20
#: Ids that one decoding query joins.
DECODED_IDS = 1 << 19
#: Bytes of a longer word that are encoded at a time.
WINDOW = 128
#: Tokens on each side of a seam that are encoded again at first.
SEAM_TOKENS = 4
#: Above every id and, in MERGES, every position.
ID_LIMIT = 1 << 20

MERGES = f"""
with recursive step(word, ids) using key (word) as (
    select word, ids from bytes
    union
    select word, ids[:best % {ID_LIMIT} - 1] || [(best // {ID_LIMIT})::int] || ids[best % {ID_LIMIT} + 2:]
    from step
    join (
        select pairs.word, min(merged * {ID_LIMIT} + pairs.place) as best
        from (
            select word, unnest(ids[:-2]) as first, unnest(ids[2:]) as second,
                   generate_subscripts(ids[2:], 1) as place
            from step
        ) pairs
        join merges on merges.pair = pairs.first::bigint * {ID_LIMIT} + pairs.second
        group by pairs.word
    ) lowest using (word)
)
select word, ids from step order by word
"""

# For words that repeat themselves so closely that windows never fall into step: such words have few different pairs, so
# every occurrence of the lowest one is contracted in one step, from the left. A pair that overlaps the one before it, as
# in a run of one letter, waits for the next step.
REPEATED_MERGES = f"""
with recursive step(word, place, id) using key (word, place) as (
    select word, generate_subscripts(ids, 1), unnest(ids) from bytes
    union all
    select word, place, case when joined then merged when coalesce(lag(joined) over along, false) then null else id end
    from (
        select *, merged = best
                  and (nth - coalesce(max(case when merged is distinct from best then nth end) over along, 0)) % 2 = 1
                  as joined
        from (
            select left_token.*, merged, min(merged) over (partition by word) as best,
                   row_number() over (partition by word order by place) as nth
            from (
                select word, place, id, lead(id) over (partition by word order by place) as next_id
                from step where id is not null
            ) left_token
            left join merges on merges.pair = left_token.id::bigint * {ID_LIMIT} + left_token.next_id
        )
        window along as (partition by word order by place)
    )
    where best is not null
    window along as (partition by word order by place)
)
select word, list(id order by place) as ids from step where id is not null group by word order by word
"""

DECODING = """
select part, unhex(string_agg(bytes, '' order by place)) as bytes
from ids join tokens using (id)
group by part order by part
"""


class BytePairs:
    """Encoder and decoder for one vocabulary, with the words it has met."""

    def __init__(self, path: str):
        ranks = read_ranks(path)
        self.byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.words = regex.compile(WORDS)
        self.known: dict[str, bytes] = {}
        splits = [(ranks[token[:k]] * ID_LIMIT + ranks[token[k:]], rank)
                  for token, rank in ranks.items() for k in range(1, len(token))
                  if token[:k] in ranks and token[k:] in ranks]
        self.database = duckdb.connect(config={"threads": 1, "memory_limit": "300MB", "temp_directory": ""})
        self._store("merges", pair=pa.array([pair for pair, _ in splits], pa.int64()),
                    merged=pa.array([rank for _, rank in splits], pa.int64()))
        self._store("tokens", id=pa.array(ranks.values(), pa.int32()), bytes=pa.array([t.hex() for t in ranks]))

    def _store(self, name: str, **columns: pa.Array) -> None:
        self.database.register("given", pa.table(columns))
        self.database.execute(f"create table {name} as select * from given")
        self.database.unregister("given")

    def _query(self, sql: str, name: str, **columns: pa.Array) -> pa.Table:
        self.database.register(name, pa.table(columns))
        try:
            return self.database.sql(sql).to_arrow_table()
        finally:
            self.database.unregister(name)

    def _merged(self, words: list[bytes], sql: str = MERGES) -> list[np.ndarray]:
        """Ids of each word."""
        if not words:
            return []
        starts = np.cumsum([0, *map(len, words)]).astype(np.int32)
        bytes_ids = pa.array(self.byte_ids[np.frombuffer(b"".join(words), np.uint8)])
        found = self._query(sql, "bytes", word=pa.array(np.arange(len(words), dtype=np.int32)),
                            ids=pa.ListArray.from_arrays(pa.array(starts), bytes_ids))
        ids = found["ids"].combine_chunks()
        return np.split(ids.flatten().to_numpy(), ids.offsets.to_numpy()[1:-1])

    def _encoded(self, words: list[bytes]) -> Iterator[np.ndarray]:
        """Ids of each word, long ones from windows."""
        windows = [[word[at:at + WINDOW] for at in range(0, len(word), WINDOW)] for word in words]
        parts = iter(self._merged([window for own in windows for window in own]))
        encoded = [[next(parts) for _ in own] for own in windows]
        # Per seam: tokens taken from the window before it, their new ids with those after it, tokens taken from that window.
        seams: dict[tuple[int, int], tuple[int, np.ndarray, int]] = {}
        wanted = [(k, i) for k, own in enumerate(encoded) for i in range(len(own) - 1)]
        reach, whole = SEAM_TOKENS, set()
        while wanted:
            sides = []
            for k, i in wanted:
                left, right = encoded[k][i], encoded[k][i + 1]
                first, last = i == 0, i + 2 == len(encoded[k])
                # A window between two seams gives each at most half of its tokens.
                if not first and 2 * reach > len(left) or not last and 2 * reach > len(right):
                    whole.add(k)
                sides.append((left[-reach:], right[:reach], first and reach >= len(left), last and reach >= len(right)))
            again = self._merged([b"".join(self.tokens[t] for side in pair[:2] for t in side) for pair in sides])
            failed = []
            for place, (left, right, starts, ends), ids in zip(wanted, sides, again):
                if (starts or ids[0] == left[0]) and (ends or ids[-1] == right[-1]):
                    seams[place] = len(left), ids, len(right)
                elif place[0] not in whole:
                    failed.append(place)
                else:
                    seams.pop(place, None)
            wanted = [place for place in failed if place[0] not in whole]
            reach *= 2
        for k, own in enumerate(encoded):
            if k in whole:
                yield self._merged([words[k]], REPEATED_MERGES)[0]
                continue
            ids, used = [], 0
            for i, part in enumerate(own):
                before, seam, after = seams.get((k, i), (0, part[:0], 0))
                ids += part[used:len(part) - before], seam
                used = after
            yield np.concatenate(ids) if ids else np.empty(0, np.int32)

    def _learn(self, pieces: set[str]) -> None:
        split = {piece: self.words.findall(piece) for piece in pieces}
        new = [*{word for words in split.values() for word in words} - self.known.keys()]
        self.known.update(zip(new, (ids.astype(ID_TYPE).tobytes() for ids in self._encoded([word.encode() for word in new]))))
        for piece, words in split.items():
            self.known[piece] = b"".join(map(self.known.__getitem__, words))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; names of special tokens are ordinary text."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        cut = [cut_words(text) for text in texts]
        self._learn({piece for pieces in cut for piece in pieces} - self.known.keys())
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]

    def decode(self, encoded: list[bytes]) -> list[bytes]:
        """The bytes of each text's ids."""
        texts: list[list[bytes]] = [[] for _ in encoded]
        step = DECODED_IDS * ID_TYPE.itemsize
        parts = [(k, ids[at:at + step]) for k, ids in enumerate(encoded) for at in range(0, len(ids), step)]
        while parts:
            held, size = [], 0
            while parts and size < step:
                held.append(parts.pop())
                size += len(held[-1][1])
            flat = np.frombuffer(b"".join(ids for _, ids in held), ID_TYPE).astype(np.int32)
            sizes = [len(ids) // ID_TYPE.itemsize for _, ids in held]
            found = self._query(DECODING, "ids", part=pa.array(np.repeat(np.arange(len(held), dtype=np.int32), sizes)),
                                place=pa.array(np.arange(len(flat), dtype=np.int32)), id=pa.array(flat))
            for (k, _), value in zip(held, found["bytes"]):
                texts[k].append(value.as_py())
        return [b"".join(reversed(found)) for found in texts]


@functools.lru_cache(maxsize=1)
def byte_pairs(path: str) -> BytePairs:
    """The worker's encoder for one vocabulary, kept between tasks."""
    return BytePairs(path)


def round_trip(docs: DataFrame, ranks: str) -> DataFrame:
    """``doc_id, ids, decoded`` for every row of ``docs`` (``doc_id``, ``text``).

    ``ranks`` is the path of a rank file, readable by every executor. ``ids``
    holds little-endian unsigned 32-bit integers and ``decoded`` the UTF-8
    bytes decoded from them. A NULL or empty text has neither ids nor bytes.
    """

    def convert(rows: Iterator[tuple]) -> Iterable[tuple]:
        pairs = byte_pairs(ranks)

        def finished(held: list[tuple]) -> Iterable[tuple]:
            ids = pairs.encode([text for _, text in held])
            return zip((doc_id for doc_id, _ in held), ids, pairs.decode(ids))

        held, size = [], 0
        for doc_id, text in rows:
            held.append((doc_id, text or ""))
            size += len(held[-1][1])
            if size >= GROUP_BYTES:
                yield from finished(held)
                held, size = [], 0
        yield from finished(held)

    return map_rows(docs.select("doc_id", "text"), convert, {"doc_id": "long", "ids": "binary", "decoded": "binary"})
