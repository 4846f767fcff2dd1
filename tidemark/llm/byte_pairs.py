"""Byte-level BPE encoding and decoding with DuckDB inside each Spark task.

The vocabulary is a rank file: each line has a token's bytes in base64 and its rank, which
is also its id.  A new word starts as one row for each byte.  A recursive query joins
neighbouring rows with the merge table, contracts the leftmost pair of the lowest rank in
each word, and ends when no word has a pair left.  Decoding joins the distinct
ids with the vocabulary and concatenates the tokens' bytes in order.

Long words are contracted at all places of their lowest pair at once, a few steps per query, so that
memory follows a word's length.  That gives the same tokens, since a pair with a new token never ranks below
the pair just contracted as long as each token of the vocabulary encodes to itself.
"""

from __future__ import annotations

import base64
from bisect import bisect_right
from functools import lru_cache
from itertools import accumulate, chain, groupby

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.llm.tokens import PIECES, WordEncoder

# Pieces that one recursive query contracts; bounds its memory.
QUERY_PIECES = 20_000
# Words of more bytes than this are contracted apart, by several steps at a time over about so many bytes.
LONG_BYTES, LONG_QUERY_BYTES, LONG_QUERY_STEPS = 100, 500_000, 4
# Ids that one query decodes.
QUERY_IDS = 1_000_000

# start has a row for each byte: piece, pos, next (the position after it) and token.  Positions are
# unique in a query, with a gap between pieces.  merges has, by a pair's number, the token made of it,
# that token's length and room for a position in one number, so that the smallest such number of a
# piece is its leftmost pair of the lowest rank.
CONTRACT_SQL = """
WITH RECURSIVE state(step, piece, pos, next, token) AS (
    SELECT 0, piece, pos, pos + 1, token FROM start
    UNION ALL
    (WITH best AS (
        SELECT piece, made & 4294967295 AS place, (made >> 32) & 4095 AS size, made >> 44 AS made_token
        FROM (
            SELECT a.piece, min(m.made + a.pos) AS made
            FROM state a
            JOIN state b ON a.next = b.pos
            JOIN merges m ON m.pair = a.token::BIGINT * 4294967296 + b.token
            GROUP BY a.piece
        )
    )
    SELECT
        step + 1, piece, pos,
        CASE WHEN pos = place THEN (pos + size)::INT ELSE next END,
        CASE WHEN pos = place THEN made_token::INT ELSE token END
    FROM state JOIN best USING (piece)
    WHERE pos <= place OR pos >= place + size)
)
SELECT piece, token
FROM state JOIN (SELECT piece, max(step) AS step FROM state GROUP BY piece) USING (piece, step)
ORDER BY pos
"""

# As above, but a step contracts every place of a piece's lowest pair.  Where equal tokens follow each other, places
# overlap, and every other one of such a row is taken from the left on.
CONTRACT_LONG_SQL = """
WITH RECURSIVE state(step, piece, pos, next, token) AS (
    SELECT 0, piece, pos, next, token FROM start
    UNION ALL
    (WITH pairs AS (
        SELECT a.step, a.piece, a.pos, b.pos AS second, b.next, m.made, b.pos - a.pos AS size, a.token = b.token AS equal
        FROM state a
        JOIN state b ON a.next = b.pos
        JOIN merges m ON m.pair = a.token::BIGINT * 4294967296 + b.token
        WHERE a.step < $steps
    ), lowest AS (
        SELECT *, pos - size * row_number() OVER (PARTITION BY piece ORDER BY pos) AS run
        FROM pairs JOIN (SELECT piece, min(made) AS made FROM pairs GROUP BY piece) USING (piece, made)
    ), places AS (
        SELECT *
        FROM (SELECT *, row_number() OVER (PARTITION BY piece, run ORDER BY pos) AS place FROM lowest)
        WHERE NOT equal OR place % 2 = 1
    )
    SELECT s.step + 1, s.piece, s.pos, coalesce(p.next, s.next), coalesce((p.made >> 44)::INT, s.token)
    FROM state s
    SEMI JOIN lowest l ON s.piece = l.piece
    LEFT JOIN places p ON s.pos = p.pos
    ANTI JOIN places q ON s.pos = q.second)
)
SELECT piece, pos, next, token, step
FROM state JOIN (SELECT piece, max(step) AS step FROM state GROUP BY piece) USING (piece, step)
ORDER BY pos
"""

DECODE_SQL = "SELECT id, bytes FROM ids JOIN vocabulary USING (id)"


class BytePairs:
    """A vocabulary with its merge table in an in-memory database of one thread."""

    def __init__(self, rank_file: str) -> None:
        with open(rank_file, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._bytes = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        merges = [
            (self.ranks[token[:k]] << 32 | self.ranks[token[k:]], rank << 44 | len(token) << 32)
            for token, rank in self.ranks.items()
            for k in range(1, len(token))
            if token[:k] in self.ranks and token[k:] in self.ranks
        ]
        self._db = duckdb.connect(config={"threads": 1})
        self._load("merges", dict(zip(("pair", "made"), np.array(merges, np.int64).reshape(-1, 2).T)))
        self._load("vocabulary", {"id": np.array([*self.ranks.values()], np.int32), "bytes": pa.array(self.ranks, pa.binary())})
        self.words = WordEncoder(self.encode_words)

    def _load(self, name: str, columns: dict) -> None:
        self._db.register("loaded", pa.table(columns))
        self._db.execute(f"CREATE TABLE {name} AS SELECT * FROM loaded")
        self._db.unregister("loaded")

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The packed ids of each word; words are split further where the pattern says so."""
        split = list(map(PIECES.findall, words))
        ids = {p: self.words.remembered(p) for p in set(chain.from_iterable(split))}
        new = {p.encode(): p for p, known in ids.items() if known is None}
        ids.update((p, self.ranks[b].to_bytes(4, "little")) for b, p in new.items() if b in self.ranks)
        unknown = sorted((b for b in new if b not in self.ranks), key=len)
        short = bisect_right(unknown, LONG_BYTES, key=len)
        for k in range(0, short, QUERY_PIECES):
            ids.update((new[b], found) for b, found in self._contract(unknown[k : min(short, k + QUERY_PIECES)]).items())
        for _, few in groupby(zip(accumulate(map(len, unknown[short:])), unknown[short:]), lambda x: x[0] // LONG_QUERY_BYTES):
            ids.update((new[b], found) for b, found in self._contract([b for _, b in few], long=True).items())
        return [b"".join(map(ids.__getitem__, parts)) for parts in split]

    def _contract(self, pieces: list[bytes], long: bool = False) -> dict[bytes, bytes]:
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        flat = np.frombuffer(b"".join(pieces), np.uint8)
        piece = np.repeat(np.arange(len(pieces)), lengths)
        pos = np.arange(len(flat)) + piece
        start = pa.table({"piece": piece.astype(np.int32), "pos": pos.astype(np.int32), "token": self._bytes[flat]})
        if long:
            found = self._contract_long(start)
        else:
            self._db.register("start", start)
            found = self._db.sql(CONTRACT_SQL).to_arrow_table()
        tokens = found["token"].to_numpy().astype("<u4").tobytes()
        ends = 4 * np.cumsum(np.bincount(found["piece"].to_numpy(), minlength=len(pieces)))
        return {p: tokens[a:b] for p, a, b in zip(pieces, [0, *ends.tolist()], ends.tolist())}

    def _contract_long(self, start: pa.Table) -> pa.Table:
        """The tokens of long pieces in order; pieces that used up their steps go on in the next query."""
        waiting = start.append_column("next", pc.add(start["pos"], 1))
        done = []
        while len(waiting):
            self._db.register("start", waiting)
            found = self._db.sql(CONTRACT_LONG_SQL, params={"steps": LONG_QUERY_STEPS}).to_arrow_table()
            used_up = pc.equal(found["step"], LONG_QUERY_STEPS)
            done.append(found.filter(pc.invert(used_up)).select(["piece", "pos", "token"]))
            waiting = found.filter(used_up).drop_columns("step")
        return pa.concat_tables(done).sort_by("pos")

    def decode(self, packed: list[bytes]) -> list[bytes]:
        """The bytes of each text whose packed ids are given."""
        decoded = []
        begin = 0
        while begin < len(packed):
            end, size = begin, 0
            while end < len(packed) and (end == begin or size + len(packed[end]) <= 4 * QUERY_IDS):
                size += len(packed[end])
                end += 1
            texts = [np.frombuffer(p, "<u4") for p in packed[begin:end]]
            self._db.register("ids", pa.table({"id": np.unique(np.concatenate(texts))}))
            found = self._db.sql(DECODE_SQL).to_arrow_table()
            tokens = dict(zip(found["id"].to_pylist(), found["bytes"].to_pylist()))
            decoded += [b"".join([tokens.get(i, b"") for i in ids.tolist()]) for ids in texts]
            begin = end
        return decoded


@lru_cache(maxsize=2)
def _loaded(rank_file: str) -> BytePairs:
    return BytePairs(rank_file)


def encode(text: Column | str, rank_file: str) -> Column:
    """The ids of a text (null: empty) as little-endian unsigned 32-bit integers in a binary value.

    ``rank_file`` is a path that every executor can open.  Special tokens are not recognised.
    """

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        return pa.array(_loaded(rank_file).words.encode(t.as_py() or "" for t in texts), pa.binary())

    return ids(text)


def decode(ids: Column | str, rank_file: str) -> Column:
    """The UTF-8 bytes that the packed ids stand for (null: empty)."""

    @F.arrow_udf("binary")
    def decoded(packed: pa.Array) -> pa.Array:
        return pa.array(_loaded(rank_file).decode([p.as_py() or b"" for p in packed]), pa.binary())

    return decoded(ids)


def round_trip(text: Column | str, rank_file: str) -> Column:
    """A struct of a text's ids, as ``encode`` gives them, and the bytes that they decode to.

    To check a vocabulary on whole tables, this takes one pass; ``decode`` of an ``encode`` column would
    encode every text twice, because Spark runs chained functions anew for each column.
    """

    @F.arrow_udf("ids binary, decoded binary")
    def both(texts: pa.Array) -> pa.Array:
        pairs = _loaded(rank_file)
        ids = list(pairs.words.encode(t.as_py() or "" for t in texts))
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(pairs.decode(ids), pa.binary())], ["ids", "decoded"])

    return both(text)
