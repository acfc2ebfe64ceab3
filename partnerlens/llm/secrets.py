"""Secrets in texts: known credential shapes, and random strings found by token efficiency.

A byte-pair vocabulary writes language in few tokens and random strings in
many. A long unbroken string with few characters per token is therefore
random, unless it is a known kind of digest or identifier. Readable words joined
to a random string by separators do not hide it: its own pieces are judged too.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable, Iterator

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partnerlens.llm.rows import map_rows
from partnerlens.llm.vocabulary import WORDS, read_ranks

KINDS = ("assign", "access", "hex", "random")
ASSIGNED = re.compile(
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Digests of 128 to 512 bits, and UUIDs.
IDENTIFIER = re.compile(
    r"(?<![A-Za-z0-9])(?:[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
    r"|[0-9a-fA-F]{128}|[0-9a-fA-F]{96}|[0-9a-fA-F]{64}|[0-9a-fA-F]{56}|[0-9a-fA-F]{40}|[0-9a-fA-F]{32})(?![A-Za-z0-9])")
#: A name or number. Letters as long as a random string are none: their tokens decide.
PLAIN = re.compile(r"[A-Z]?[a-z]{1,19}|[A-Z]{1,19}|[0-9]+")
PIECE = re.compile(r"[A-Za-z0-9]+")
RANDOM_LENGTH = 20
ASSIGNED_LENGTH = 6
ACCESS_LENGTH = 20
#: Random letters and digits have about 1.5 characters a token, language over 2.5.
CHARACTERS_PER_TOKEN = 2.0
MASK = "[secret]"


@functools.lru_cache(maxsize=2)
def _encoding(ranks: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=read_ranks(ranks), special_tokens={})


def _tokens(text: str, encoding: tiktoken.Encoding) -> int:
    """Tokens of a string; capitals alone count as lower case, in which language is as short as elsewhere."""
    return len(encoding.encode_ordinary(text.lower() if text.isupper() and text.isalpha() else text))


def random_parts(text: str, start: int, end: int, encoding: tiktoken.Encoding, ratio: float) -> list[tuple[int, int]]:
    """Start and end of each random string in ``text[start:end]``, a run of pieces joined by separators.

    The whole run is random if it has few characters a token. Otherwise it is
    cut into the stretches of pieces with the most tokens beyond what language
    needs, which leaves readable words out, and each long stretch is judged.
    """
    if end - start < RANDOM_LENGTH:
        return []
    pieces = [(m.start(), m.end(), bool(PLAIN.fullmatch(m[0]))) for m in PIECE.finditer(text, start, end)]
    if all(plain for _, _, plain in pieces):
        return []
    if end - start < ratio * _tokens(text[start:end], encoding):
        return [(start, end)]
    done: list[tuple[int, int]] = []
    # Excess before and after each open stretch, its start and its end.
    held: list[tuple[float, float, int, int]] = []
    after = 0.0
    for first, last, plain in pieces:
        excess = ratio * _tokens(text[first:last], encoding) - (last - first)
        before, after = after, after + (min(excess, 0.0) if plain else excess)
        if after <= before:
            continue
        while True:
            lower = next((k for k in range(len(held) - 1, -1, -1) if held[k][0] < before), None)
            if lower is None:
                done += [(a, b) for _, _, a, b in held]
                held = []
            elif held[lower][1] < after:
                before, first = held[lower][0], held[lower][2]
                del held[lower:]
                continue
            held.append((before, after, first, last))
            break
    return [(a, b) for a, b in done + [(a, b) for _, _, a, b in held]
            if b - a >= RANDOM_LENGTH and b - a < ratio * _tokens(text[a:b], encoding)]


def secret_spans(text: str, encoding: tiktoken.Encoding, ratio: float = CHARACTERS_PER_TOKEN) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of each secret, sorted; ``kind`` indexes ``KINDS``.

    Assigned values, access keys and hex strings are found on their own, so
    they may overlap. Random strings are looked for in what they leave.
    """
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= ASSIGNED_LENGTH]
    found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= ACCESS_LENGTH]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known = sorted(found)
    at = reach = 0
    for m in CANDIDATE.finditer(text):
        taken = [(i.start(), i.end()) for i in IDENTIFIER.finditer(text, m.start(), m.end())]
        while at < len(known) and known[at][0] < m.end():
            taken.append((known[at][0], known[at][2]))
            at += 1
        start = max(m.start(), reach)
        for a, b in [*sorted(taken), (m.end(), m.end())]:
            found += [(x, 3, y) for x, y in random_parts(text, start, min(a, m.end()), encoding, ratio)]
            start = max(start, b)
        reach = max(reach, start)
    return sorted(found)


def find_secrets(docs: DataFrame, ranks: str, ratio: float = CHARACTERS_PER_TOKEN) -> DataFrame:
    """``doc_id, n_assign, n_access, n_hex, n_random, base_spans, spans`` for every row of ``docs``.

    Spans are ``kind:start:end`` in code points, end exclusive, joined by
    commas in order of start, then kind; ``base_spans`` leaves out random
    strings. ``ranks`` is the path of a rank file, readable by every
    executor. A NULL or empty text has no spans.
    """

    def scan(rows: Iterator[tuple]) -> Iterable[tuple]:
        encoding = _encoding(ranks)
        for doc_id, text in rows:
            spans = secret_spans(text or "", encoding, ratio)
            kinds = [kind for _, kind, _ in spans]
            named = [f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans]
            yield (doc_id, *(kinds.count(kind) for kind in range(len(KINDS))),
                   ",".join(name for name, kind in zip(named, kinds) if kind < 3), ",".join(named))

    return map_rows(docs.select("doc_id", "text"), scan, {
        "doc_id": "long", "n_assign": "long", "n_access": "long", "n_hex": "long", "n_random": "long",
        "base_spans": "string", "spans": "string"})


def masked(text: str, spans: list[tuple[int, int, int]]) -> str:
    """``text`` with every span, or run of overlapping spans, replaced by ``MASK``."""
    kept, at = [], 0
    for start, _, end in spans:
        if start >= at:
            kept += [text[at:start], MASK]
        at = max(at, end)
    return "".join([*kept, text[at:]])


def mask_secrets(docs: DataFrame, ranks: str, ratio: float = CHARACTERS_PER_TOKEN) -> DataFrame:
    """``docs`` with the secrets in ``text`` masked; other columns and a NULL text stay."""

    @F.pandas_udf("string")
    def mask(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = _encoding(ranks)
        for texts in batches:
            yield texts.map(lambda text: masked(text, secret_spans(text, encoding, ratio)), na_action="ignore")

    return docs.withColumn("text", mask("text"))
