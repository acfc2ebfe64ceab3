"""Rank files of byte-level byte-pair vocabularies: a token in base64 and its rank on each line."""

from __future__ import annotations

import base64

#: Splits a text into the words that are encoded separately.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def read_ranks(path: str) -> dict[bytes, int]:
    """Rank, and so id, of each token."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
