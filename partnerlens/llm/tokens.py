"""Token ids of whole texts by a file of the ``tokenizers`` library.

A text is cut where its tokenizer always starts a new word, such as before a
space that follows a letter. Words recur, so each worker keeps the ids of the words it has met, and the library
encodes new words only. The ids equal those of encoding the whole text.
"""

from __future__ import annotations

import functools
import re
import struct
from collections.abc import Callable

import numpy as np
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")
CACHED_WORDS = 1_000_000
# A word before a space or ASCII punctuation; the end of a line; else all up to a space that follows a non-space.
# The lower case of İ ends with a mark that joins punctuation behind it, so no cut follows it.
_PIECE = re.compile(
    r" ?[^\W\d_İ]+(?=[ !-&(-/:-@\[-`{-~])|[!-&(-/:-@]+\n(?=\S)| *[^ ]*(?:(?<=\s) +[^ ]*)*")
_COMPOSED = re.compile(r"[\x00-ɏ]+")


def cut_words(text: str) -> list[str]:
    """Pieces of a text that encode as they do within it."""
    return _PIECE.findall(text)


def byte_characters() -> dict[int, int]:
    """Code point that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others follow from
    U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (byte for byte in range(256) if byte not in printable)
    return {byte: byte for byte in printable} | {byte: 256 + k for k, byte in enumerate(others)}


_BYTE_CHARACTERS = byte_characters()


def _as_bytes(text: str) -> str:
    return text.encode().decode("latin-1").translate(_BYTE_CHARACTERS)


def spaced_word(piece: str) -> str | None:
    """A piece as one entry of a byte-level vocabulary that keeps spaces; None unless it is a plain word."""
    return _as_bytes(piece) if piece.removeprefix(" ").isalpha() else None


def lower_word(piece: str) -> str | None:
    """A piece as one entry of a lower-case vocabulary without spaces; None unless it is a plain word."""
    word = piece.removeprefix(" ").lower()
    return _as_bytes(word) if word.isalpha() and _COMPOSED.fullmatch(word) else None


class WordIds(dict):
    """Ids of pieces of text, as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str, plain: Callable[[str], str | None]):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.plain = plain

    def __missing__(self, piece: str) -> bytes:
        word = self.plain(piece)
        if word is None:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        else:
            ids = [token.id for token in self.model.tokenize(word)]
        if len(self) >= CACHED_WORDS:
            self.clear()
        found = self[piece] = struct.pack(f"<{len(ids)}I", *ids)
        return found

    def of(self, text: str) -> bytes:
        """Ids of a whole text, without special tokens; their names in a text are ordinary text."""
        return b"".join(map(self.__getitem__, cut_words(text)))


@functools.lru_cache(maxsize=2)
def word_ids(path: str, plain: Callable[[str], str | None]) -> WordIds:
    """The worker's ids for one tokenizer file, kept between tasks."""
    return WordIds(path, plain)
