"""Packing tokenized documents into training sequences under several limits at once.

Each sequence has room for a number of tokens, of segments (pieces of documents) and of
tokens that bear loss.  Pieces are vectors of those three amounts.  An open sequence takes
the piece whose vector has the largest dot product with the room that is left, both
measured in parts of the limits: what is plentiful is used first, so that no limit is
reached long before the others.

Documents may be cut.  Pieces of full length are sequences of their own.  When no piece fits
any more, the largest one is cut to fill the gap.  A sequence that still isn't full is
shortened to a power of two, which needs no padding, and the rest goes to later ones.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.tokens import SPLIT_PATTERN, WordEncoder

SEQUENCE_TOKENS = 2048
SEQUENCE_SEGMENTS = 512
END_ID = 1
# The faster library fails on runs of about a million characters without a break; these go to the slower one.
LONG_WORD = 100_000
# Pieces among which a task chooses; bounds its memory and the work for each choice.
POOL_PIECES = 512

_PIECE = "doc_id long, start long, length long, loss_tokens long, ids binary, doc_tokens long, sequence_id long, offset long"


def byte_values() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary file: printable Latin-1
    characters stand for themselves, the other bytes in order for the characters from 256 on."""
    plain = [b for b in range(256) if chr(b).isprintable() and chr(b) != " "]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


@lru_cache(maxsize=2)
def _encoder(tokenizer_file: str) -> WordEncoder:
    """An encoder for a byte-level BPE file in the ``tokenizers`` format whose ids follow the order of its merges."""
    with open(tokenizer_file, encoding="utf-8") as file:
        saved = json.load(file)
    special = {t["content"] for t in saved["added_tokens"]}
    values = byte_values()
    ranks = {bytes(values[c] for c in token): k for token, k in saved["model"]["vocab"].items() if token not in special}
    merged = [saved["model"]["vocab"]["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in saved["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"{tokenizer_file}: ids don't follow the order of the merges")
    encoding = tiktoken.Encoding("file", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def ids(word: str) -> list[int]:
        if len(word) < LONG_WORD:
            return encoding.encode_ordinary(word)
        slow = Tokenizer.from_file(tokenizer_file)
        slow.encode_special_tokens = True
        return slow.encode(word, add_special_tokens=False).ids

    return WordEncoder(lambda words: [array("I", ids(w)).tobytes() for w in words])


class Packer:
    """Places pieces (document, start, length, tokens at its start without loss) into sequences."""

    def __init__(self, tokens: int, segments: int, loss_tokens: int) -> None:
        self._limits = np.array([tokens, segments, loss_tokens], float)
        self._tokens = tokens
        self._pieces: list[tuple] = []
        self._sizes = np.empty((0, 3))

    def add(self, doc: object, length: int, without_loss: int = 0) -> Iterator[list[tuple]]:
        """Take a document; yields sequences that are complete, each a list of (doc, start, length, loss tokens)."""
        start = 0
        while (whole := self._longest(start, without_loss)) <= length - start:
            piece = self._piece(doc, start, whole, without_loss)
            if whole == self._tokens:
                yield [piece]
            else:
                self._put(piece)
            start += whole
        if length > start:
            self._put(self._piece(doc, start, length - start, without_loss))
        while len(self._pieces) >= POOL_PIECES:
            yield self._sequence()

    def rest(self) -> Iterator[list[tuple]]:
        """The sequences of all remaining pieces."""
        while self._pieces:
            yield self._sequence()

    def _longest(self, start: int, without_loss: int) -> int:
        """The length from ``start`` on at which a piece reaches the limit of tokens or of loss-bearing tokens."""
        return int(min(self._limits[0], max(0, without_loss - start) + self._limits[2]))

    @staticmethod
    def _piece(doc: object, start: int, length: int, without_loss: int) -> tuple:
        return doc, start, length, length - min(length, max(0, without_loss - start))

    def _put(self, piece: tuple) -> None:
        self._pieces.append(piece)
        self._sizes = np.vstack([self._sizes, [piece[2], 1, piece[3]]])

    def _take(self, k: int) -> tuple:
        last = len(self._pieces) - 1
        piece, self._pieces[k] = self._pieces[k], self._pieces[last]
        self._sizes[k] = self._sizes[last]
        self._pieces.pop()
        self._sizes = self._sizes[:last]
        return piece

    def _cut(self, piece: tuple, length: int) -> tuple:
        """The first ``length`` tokens of a piece; the others become a piece of their own."""
        doc, start, whole, loss = piece
        without = whole - loss
        self._put((doc, start + length, whole - length, whole - length - max(0, without - length)))
        return doc, start, length, length - min(length, without)

    def _sequence(self) -> list[tuple]:
        placed: list[tuple] = []
        room = self._limits.copy()
        while self._pieces and room.min() >= 1:
            fits = (self._sizes <= room).all(axis=1)
            if fits.any():
                gain = (self._sizes / self._limits) @ (room / self._limits)
                piece = self._take(int(np.where(fits, gain, -1).argmax()))
            else:
                largest = int(self._sizes[:, 0].argmax())
                piece = self._take(largest)
                piece = self._cut(piece, int(min(room[0], piece[2] - piece[3] + room[2])))
            placed.append(piece)
            room -= (piece[2], 1, piece[3])
        total = sum(p[2] for p in placed)
        excess = 0 if total == self._tokens else total - (1 << (total.bit_length() - 1))
        while excess:
            piece = placed.pop()
            if piece[2] <= excess:
                self._put(piece)
            else:
                placed.append(self._cut(piece, piece[2] - excess))
            excess -= min(excess, piece[2])
        return placed


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    prompt_tokens: str | None = None,
    tokens: int = SEQUENCE_TOKENS,
    segments: int = SEQUENCE_SEGMENTS,
    loss_tokens: int | None = None,
) -> DataFrame:
    """One row per piece of a document: where it starts in the document, its length, its tokens that
    bear loss, its ids (packed little-endian 32-bit integers), the document's tokens, and its
    sequence and offset there.

    A document's ids are those of its text (null: empty) and ``END_ID``.  ``prompt_tokens`` names a
    column with the number of leading tokens that bear no loss (null: none); without it all do.
    ``tokenizer_file`` is a path that every executor can open.  Each task fills its own sequences.
    """
    columns = [F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")]
    columns.append((F.col(prompt_tokens) if prompt_tokens else F.lit(0)).cast("long").alias("prompt"))
    names = [x.split()[0] for x in _PIECE.split(", ")]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        packer = Packer(tokens, segments, loss_tokens or tokens)
        sequence = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []

        def placed(sequences: Iterator[list[tuple]]) -> None:
            nonlocal sequence
            for pieces in sequences:
                offset = 0
                for (doc_id, ids), start, length, loss in pieces:
                    rows.append((doc_id, start, length, loss, ids[4 * start : 4 * (start + length)], len(ids) // 4, sequence, offset))
                    offset += length
                sequence += 1

        def flushed() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * len(names)
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, columns)], names)

        for batch in batches:
            encoded = encoder.encode(t.as_py() or "" for t in batch["text"])
            for doc_id, prompt, ids in zip(batch["doc_id"].to_pylist(), batch["prompt"].to_pylist(), encoded):
                ids += END_ID.to_bytes(4, "little")
                placed(packer.add((doc_id, ids), len(ids) // 4, prompt or 0))
                if len(rows) >= 5000:
                    yield flushed()
        encoder.forget()
        placed(packer.rest())
        yield flushed()

    return docs.select(*columns).mapInArrow(packed, _PIECE)
