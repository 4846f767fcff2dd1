"""Personal data in texts, found from anchors that are expanded by small parsers.

One Aho-Corasick pass over a text finds at-signs, digits, plus signs, address schemes and
words that announce an account.  At each anchor a parser expands and validates the value
around it, so that text without anchors costs one pass only.  The kinds are

* ``email``, ``ip`` (parts up to 255), ``card`` (13 to 19 digits with a valid Luhn digit)
  and ``phone`` (``+`` and 9 to 15 digits);
* ``login``: user name and password in an address such as ``scheme://user:password@host``;
* ``account``: an IBAN with valid check digits, or the number after an announcing word.

Spans count characters (code points) and their ends are exclusive.  Spans of one kind do not
overlap; a candidate that fails its validation is passed over as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "login", "account")
SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"://([^\s/?#@:]+:[^\s/?#@]+)@[A-Za-z0-9]")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
_NUMBER = re.compile(r"(?: (?:number|no\.?|nr\.?))?[:#]? {0,2}([0-9][0-9 -]{4,22}[0-9])(?![0-9])", re.IGNORECASE)

# Words that announce an account number; each is also found capitalised and in capitals.
ACCOUNT_WORDS = ("account", "acct", "konto", "compte", "cuenta")


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for digit in "0123456789":
        found.add_word(digit, ("digit", 1))
    for word, kind in (("@", "at"), ("+", "plus"), ("://", "scheme")):
        found.add_word(word, (kind, len(word)))
    for word in ("IBAN", *ACCOUNT_WORDS):
        for spelled in (word, word.capitalize(), word.upper()):
            found.add_word(spelled, ("iban" if word == "IBAN" else "account", len(word)))
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    return sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def iban(value: str) -> bool:
    """Whether the two check digits of an IBAN are right."""
    value = value.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1


def _address(value: str) -> bool:
    parts = [p.lstrip("0") or "0" for p in value.split(".")]
    return all(len(p) <= 3 and int(p) <= 255 for p in parts)


def _digits(value: str) -> str:
    return "".join(c for c in value if c in "0123456789")


def find(text: str) -> list[tuple[str, int, int]]:
    """The spans (kind, start, end) of a text, by kind in the order of ``KINDS`` and then by start."""
    spans: dict[str, list[tuple[str, int, int]]] = {kind: [] for kind in KINDS}
    passed = dict.fromkeys(KINDS, 0)  # by kind, where the search goes on

    def expand(kind: str, pattern: re.Pattern, at: int, valid: Callable[[str], bool], group: int = 0) -> None:
        if at >= passed[kind] and (m := pattern.match(text, at)):
            passed[kind] = m.end()
            if valid(m[group]):
                spans[kind].append((kind, *m.span(group)))

    for last, (anchor, length) in _anchors().iter(text):
        at = last - length + 1
        if anchor == "digit":
            if at == 0 or text[at - 1] not in "0123456789":
                expand("ip", _IP, at, _address)
            expand("card", _CARD, at, lambda v: 13 <= len(d := _digits(v)) <= 19 and luhn(d))
        elif anchor == "at":
            start = at
            while start > passed["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at)):
                passed["email"] = m.end()
                spans["email"].append(("email", start, m.end()))
        elif anchor == "plus":
            expand("phone", _PHONE, at, lambda v: 9 <= len(_digits(v)) <= 15)
        elif anchor == "scheme":
            expand("login", _LOGIN, at, lambda v: True, 1)
        elif anchor == "iban":
            start = next((k for k in range(last + 1, min(last + 4, len(text))) if text[k] not in ": "), last + 1)
            if start >= passed["account"] and (m := _IBAN.match(text, start)):
                # The value may run on into a following word in capitals.
                ends = [e for e in range(m.end(), start + 14, -1) if text[e - 1] != " " and iban(text[start:e])]
                if ends:
                    passed["account"] = ends[0]
                    spans["account"].append(("account", start, ends[0]))
        else:
            expand("account", _NUMBER, last + 1, lambda v: len(_digits(v)) >= 6, 1)
    return [span for kind in KINDS for span in spans[kind]]


def redacted(text: str) -> str:
    """The text with each span replaced by its kind in capitals, such as ``<EMAIL>``; overlapping spans are replaced together."""
    parts, done = [], 0
    for kind, start, end in sorted(find(text), key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def personal_data(text: Column | str) -> Column:
    """The spans of personal data in a text: an array of (kind, start, end), empty for a null text."""

    @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint>>")
    def spans(texts: pa.Array) -> pa.Array:
        found = [[dict(zip(("kind", "start", "end"), s)) for s in find(t.as_py() or "")] for t in texts]
        return pa.array(found, pa.list_(SPAN))

    return spans(text)


def without_personal_data(text: Column | str) -> Column:
    """The text with personal data replaced by placeholders; null stays null."""

    @F.arrow_udf("string")
    def cleaned(texts: pa.Array) -> pa.Array:
        return pa.array([None if (t := x.as_py()) is None else redacted(t) for x in texts], pa.string())

    return cleaned(text)
