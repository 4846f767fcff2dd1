"""Scanners of single texts against plain patterns and hand-made cases."""

from __future__ import annotations

import random
import re
import zlib

import numpy as np

from tidemark.llm import packing, page_text, personal_data, quality_rules, secrets
from tidemark.llm.words import windows, word_numbers

DIGITS = "0123456789"
# Made-up fragments that together give valid, broken and overlapping values.
FRAGMENTS = [
    "1", "55", "256", ".", "-", " ", "+", "@", "a", "b.c", "(", ")", "4111111111111111", "token", "=", '"', "AKIA", "ABCDEFGHIJ12",
    "f" * 17, "0af", "Password", ":", "api_key", "\n", "İ", "é",
]


def _fuzz(n: int) -> list[str]:
    pick = random.Random(5)
    return ["", *("".join(pick.choices(FRAGMENTS, k=40)) for _ in range(n))]


def _digits(value: str) -> int:
    return sum(c in DIGITS for c in value)


def test_personal_data_equals_plain_patterns():
    def plain(text):
        mail = re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)
        ip = (m for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if all(int(p) <= 255 for p in m[0].split(".")))
        card = (m for m in re.finditer(r"[0-9]([ -]?[0-9])+", text) if 13 <= _digits(m[0]) <= 19 and personal_data.luhn(re.sub("[ -]", "", m[0])))
        phone = (m for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 9 <= _digits(m[0]) <= 15)
        return [(k, *m.span()) for k, found in (("email", mail), ("ip", ip), ("card", card), ("phone", phone)) for m in found]

    for text in _fuzz(3000):
        assert [s for s in personal_data.find(text) if s[0] not in ("login", "account")] == plain(text)


def test_accounts_and_logins():
    # Made-up values; the IBAN has valid check digits.
    text = "IBAN: GB82 WEST 1234 5698 7654 32, see ftp://ann:pw@host.example and account no. 12345678."
    found = {k: text[a:b] for k, a, b in personal_data.find(text)}
    assert found["account"] in ("GB82 WEST 1234 5698 7654 32", "12345678") and found["login"] == "ann:pw"
    assert not [s for s in personal_data.find("IBAN GB83WEST12345698765432") if s[0] == "account"]
    assert personal_data.redacted("write to a.b@c.example now") == "write to <EMAIL> now"
    assert personal_data.redacted("nothing here") == "nothing here"


def test_secrets_equal_plain_patterns():
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)

    def plain(text):
        found = [("assign", *m.span()) for m in assign.finditer(text) if len(m[2]) >= 8]
        found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        return sorted(found, key=lambda s: (s[1], secrets.KINDS.index(s[0])))

    for text in _fuzz(3000):
        assert [s for s in secrets.find(text) if s[0] in ("assign", "access", "hex")] == plain(text)


def test_only_tokens_with_a_right_checksum_count():
    # A made-up token with its checksum, and the same with a wrong one.
    value, number, check = "a1B2c3D4e5" * 3, zlib.crc32(("a1B2c3D4e5" * 3).encode()), ""
    for _ in range(6):
        number, digit = divmod(number, 62)
        check = secrets._BASE62[digit] + check
    text = f"ghp_{value}{check} ghp_{value}{'0' * 6}"
    assert [s for s in secrets.find(text) if s[0] == "token"] == [("token", 0, 40)]


def test_signals_equal_plain_counts():
    pick = random.Random(7)
    texts = ["", " \n ", "one", "é # é", "a b c a b c", *(" ".join(pick.choices(["a", "b", "ü$", "D\n", "e\ne", "\t"], k=60)) for _ in range(200))]
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        threes = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, t in enumerate(threes) if threes.count(t) > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))
        assert quality_rules.text_signals(text.encode())[:5] == want


def test_cutoffs_need_enough_evidence():
    good, bad = np.zeros(51, int), np.zeros(51, int)
    bad[:11], good[0] = 100, 5000
    assert quality_rules.certified_cutoff(good, bad, 0.004, 0.003) == 0.18
    good[0] = 100
    assert quality_rules.certified_cutoff(good, bad, 0.004, 0.003) is None
    assert abs(quality_rules.binomial_tail(1, 3, 0.5) - 0.5) < 1e-12


def test_page_text_without_boilerplate():
    html = """<html><head><title>t</title><style>p{}</style></head><body><nav><a href=x>Menu</a></nav>
    <div class="cookie-notice">We use cookies</div><article><h1>Head &amp; line</h1><p>One<br>two  <b>three</b><p>Four
    <script>var t="</p>";</script></article><div id="comments"><p>First!</p></div><footer>(c)</footer>"""
    page = page_text.parse(html)
    assert page_text.main_text(page, []) == ("Head & line\nOne two three\nFour", "/html/body/article")
    assert page_text.main_text(page_text.parse(""), ["/html/body"]) == ("", None)
    assert page_text.main_text(page_text.parse("<p>cut <b"), [])[0] == "cut"


def test_sequences_hold_every_token_once_within_all_limits():
    pick = random.Random(3)
    packer = packing.Packer(64, 5, 40)
    docs = {i: (pick.choice([1, 2, 7, 30, 64, 200]), pick.choice([0, 0, 10])) for i in range(800)}
    sequences = [s for i, (n, free) in docs.items() for s in packer.add(i, n, free)] + list(packer.rest())
    seen = {i: [0] * n for i, (n, _) in docs.items()}
    for pieces in sequences:
        total = sum(p[2] for p in pieces)
        assert total <= 64 and total & (total - 1) == 0 and len(pieces) <= 5 and sum(p[3] for p in pieces) <= 40
        for doc, start, length, loss in pieces:
            assert loss == sum(k >= docs[doc][1] for k in range(start, start + length))
            for k in range(start, start + length):
                seen[doc][k] += 1
    assert all(set(s) == {1} for s in seen.values())


def test_windows_tell_sequences_apart():
    numbers = word_numbers(b"a b c a b c d".split())
    found = windows(numbers, 3)
    assert len(found) == 5 and found[0] == found[3] and len(set(found.tolist())) == 4
    assert len(windows(numbers[:2], 3)) == 1 and len(windows(numbers[:0], 3)) == 0
