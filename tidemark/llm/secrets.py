"""Secrets in texts: keywords first, anchored patterns near them, then embedded checksums.

One Aho-Corasick pass over the lower-cased text finds keywords.  Only there, a pattern is
matched from the keyword's start.  Token formats that carry a checksum are reported only if
it is right, which leaves out examples and look-alikes.  The kinds are

* ``assign``: a value of 8 or more characters given to a password, secret, token or API key;
* ``access``: ``AKIA`` and further capitals and digits, 16 or more characters;
* ``hex``: 32 or more lower-case hexadecimal digits.  They have no keyword, so every 32nd
  character is looked at, which no such run can escape;
* ``token``: tokens of code hosts and package registries that end in six characters with the
  CRC-32 of the others;
* ``wallet``: extended private keys in Base58 with a double SHA-256 checksum.

Spans count characters (code points) and their ends are exclusive.  Spans of one kind do not
overlap; a match that fails its validation is passed over as a whole.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "token", "wallet")
SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_TOKEN = re.compile(r"(?:gh[opsur]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
_WALLET = re.compile(r"xprv[1-9A-HJ-NP-Za-km-z]{107}(?![1-9A-HJ-NP-Za-km-z])")
_HEX = re.compile(r"[0-9a-f]+")
_HEX_LENGTH = 32

KEYWORDS = {
    **dict.fromkeys(("password", "passwd", "secret", "token", "apikey", "api_key"), "assign"),
    "akia": "access",
    **dict.fromkeys(("gho_", "ghp_", "ghr_", "ghs_", "ghu_", "npm_"), "token"),
    "xprv": "wallet",
}
_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"


@lru_cache(maxsize=1)
def _keywords() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def crc_matches(value: str, check: str) -> bool:
    """Whether ``check`` is the CRC-32 of ``value`` in base 62."""
    number = 0
    for c in check:
        number = 62 * number + _BASE62.index(c)
    return number == zlib.crc32(value.encode())


def base58_matches(value: str) -> bool:
    """Whether the last four bytes of a Base58 value are the double SHA-256 of the others."""
    number = 0
    for c in value:
        number = 58 * number + _BASE58.index(c)
    data = number.to_bytes(82, "big")
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


_PATTERNS = {
    "assign": (_ASSIGN, lambda m: len(m[2]) >= 8),
    "access": (_ACCESS, lambda m: len(m[0]) >= 16),
    "token": (_TOKEN, lambda m: crc_matches(m[1], m[2])),
    "wallet": (_WALLET, lambda m: base58_matches(m[0])),
}


def _hex_runs(text: str) -> list[tuple[str, int, int]]:
    found, done = [], 0
    for m in _HEX.finditer(text[_HEX_LENGTH - 1 :: _HEX_LENGTH]):
        for k in range(*m.span()):
            at = (k + 1) * _HEX_LENGTH - 1
            if at < done:
                continue
            start = at
            while start > done and text[start - 1] in "0123456789abcdef":
                start -= 1
            done = _HEX.match(text, at).end()
            if done - start >= _HEX_LENGTH:
                found.append(("hex", start, done))
    return found


def find(text: str) -> list[tuple[str, int, int]]:
    """The spans (kind, start, end) of a text, by start and then in the order of ``KINDS``."""
    # This letter alone becomes two characters in lower case, which would shift what follows.
    lower = text.replace("İ", " ").lower()
    passed = dict.fromkeys(KINDS, 0)
    spans = _hex_runs(text)
    for last, (kind, length) in _keywords().iter(lower):
        pattern, valid = _PATTERNS[kind]
        at = last - length + 1
        if at >= passed[kind] and (m := pattern.match(text, at)):
            passed[kind] = m.end()
            if valid(m):
                spans.append((kind, *m.span()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def secrets(text: Column | str) -> Column:
    """The spans of secrets in a text: an array of (kind, start, end), empty for a null text."""

    @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint>>")
    def spans(texts: pa.Array) -> pa.Array:
        found = [[dict(zip(("kind", "start", "end"), s)) for s in find(t.as_py() or "")] for t in texts]
        return pa.array(found, pa.list_(SPAN))

    return spans(text)
