"""Encoding whole texts word by word, with each distinct word encoded once.

Byte-level tokenizers first split a text into words, symbols and white space, and never
merge across such a split.  So a text's ids are the ids of its words in order, and a
worker needs to encode a word only the first time it meets it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
import regex

# The usual split of byte-level vocabularies: contractions, letters, digits, symbols, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space as Unicode and the tokenizers define it; Python's \s has four control characters more.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECES = regex.compile(SPLIT_PATTERN.replace(r"[^\s", f"[^{_SPACE}").replace(r"\s", f"[{_SPACE}]").replace(r"\S", f"[^{_SPACE}]"))
_WORDS = regex.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")

# Words that a worker remembers at most.  Beyond it, it keeps the first ones only: common words come early.
REMEMBERED_WORDS, KEPT_WORDS = 700_000, 550_000
# Characters that are split and looked up at a time.
PORTION = 5_000_000


def _single_spaced(text: str) -> bool:
    """Whether the only white space is single spaces and line ends between words."""
    return (
        text.replace("\n", "").isprintable()
        and not any(x in text for x in ("  ", "\n\n", " \n", "\n "))
        and text[0] not in " \n"
        and text[-1] not in " \n"
    )


class WordEncoder:
    """Encodes texts through ``encode_words``, which gets new words and returns their ids,
    each as packed little-endian 32-bit integers."""

    def __init__(self, encode_words: Callable[[list[str]], list[bytes]]) -> None:
        self._encode_words = encode_words
        self._exact: dict[str, bytes] = {}
        # By word, for words that follow a space; a word on a new line has that line end before it.
        self._spaced: dict[str, bytes] = {}

    def forget(self) -> None:
        """Free the remembered words; Spark's Python workers live on and do other work."""
        self._exact.clear()
        self._spaced.clear()
        pa.default_memory_pool().release_unused()

    def remembered(self, piece: str) -> bytes | None:
        """The ids of a piece that was a whole word before, such as one that now has a comma after it."""
        if piece[0] == " " and not piece[1:2].isspace():
            return self._spaced.get(piece[1:])
        return self._exact.get(piece)

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text, packed like those of a word."""
        portion, size = [], 0
        for text in texts:
            portion.append(text)
            size += len(text)
            if size >= PORTION:
                yield from self._encode(portion)
                portion, size = [], 0
        yield from self._encode(portion)

    def _encode(self, texts: list[str]) -> list[bytes]:
        split = []
        for text in texts:
            if text and _single_spaced(text):
                first, *rest = text.replace("\n", " \n").split(" ")
                split.append(([first], rest))
            else:
                split.append((_WORDS.findall(text), []))
        for known in (self._exact, self._spaced):
            if len(known) > REMEMBERED_WORDS:
                kept = dict(islice(known.items(), KEPT_WORDS))
                known.clear()
                known.update(kept)
        exact = list({w for words, _ in split for w in words if w not in self._exact})
        spaced = list(set().union(*(rest for _, rest in split)).difference(self._spaced))
        ids = self._encode_words(exact + [w if w[0] == "\n" else " " + w for w in spaced])
        self._exact.update(zip(exact, ids))
        self._spaced.update(zip(spaced, ids[len(exact) :]))
        return [
            b"".join([*map(self._exact.__getitem__, words), *map(self._spaced.__getitem__, rest)]) for words, rest in split
        ]
