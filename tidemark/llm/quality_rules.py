"""Rule-based quality filter whose cutoffs come with a guarantee.

Fixed limits reject texts that are too short or repeat themselves.  Further rules reject a
document when a rate (symbols, capitals, repeated lines, ...) is above a cutoff.  The cutoffs
aren't set by hand: labelled documents show how many good ones each cutoff would reject, and a
cutoff may be used only if an exact binomial test rules out, at the chosen confidence, that more
than the allowed share of all good documents falls to it.

* Each stratum (a language) has its own cutoffs, so that none pays for another.
* The rules are tested together: all have the same cutoff, which falls from the most lenient one
  on until too many good documents may be rejected by any of them.  Stopping at the first failure
  needs no further correction, so a few hundred good labels are enough.  Each rule may then use
  any cutoff down to the last certified one.
* With many labels, rules with low rates can do more on their own.  So each rule is also tested
  alone, with its part of the allowed share.  Both ways have half of a stratum's error, and the one
  that rejects the most bad documents for the fewest good ones is used.
* A rule without a useful cutoff rejects nothing, as with few labels.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import stored
from tidemark.llm.words import windows, word_numbers

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
# At most this share of a stratum's good documents is rejected by the learned rules, at this confidence.
FALSE_REJECTIONS, CONFIDENCE = 0.02, 0.95

SYMBOLS = b"#*$%&|<>"
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SPACES = b" \t\n\v\f\r"
# The bytes of a UTF-8 character after its first.
_CONTINUATION = bytes(range(0x80, 0xC0))
SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")

# Rates of a document, from its signals; the higher, the worse.
RULES = {
    "symbols": "n_symbols / greatest(n_words, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "repeated lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated words": "n_repeat_words / greatest(n_words, 1)",
    "long words": "word_chars / greatest(n_words, 1) / 100",
}
CUTOFFS = tuple(round(0.02 * k, 2) for k in range(50))


def text_signals(data: bytes) -> tuple[int, ...]:
    """The signals of a UTF-8 text, in the order of ``SIGNALS``."""
    words = data.split()
    following = len(data) - len(data.translate(None, _CONTINUATION))
    lines = [line for line in data.split(b"\n") if line.strip()]
    windows_of_three = windows(word_numbers(words), 3) if len(words) >= 3 else np.empty(0, np.uint64)
    _, number, times = np.unique(windows_of_three, return_inverse=True, return_counts=True)
    repeated = times[number] > 1
    covered = np.zeros(len(words), bool)
    for k in range(3 if len(words) >= 3 else 0):
        covered[k : len(words) - 2 + k] |= repeated
    return (
        len(words),
        len(data.translate(None, _SPACES)) - following,
        len(data) - len(data.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        int(covered.sum()),
        len(lines),
        len(data) - len(data.translate(None, _CAPITALS)),
    )


def signals(text: Column | str) -> Column:
    """Counts about a text (null: empty) as a struct with the fields ``SIGNALS``."""

    @F.arrow_udf(", ".join(f"{s} long" for s in SIGNALS))
    def counted(texts: pa.Array) -> pa.Array:
        rows = np.array([text_signals(t.as_py() or b"") for t in texts.cast(pa.binary())], np.int64).reshape(-1, len(SIGNALS))
        return pa.StructArray.from_arrays([pa.array(c) for c in rows.T], SIGNALS)

    return counted(text)


def base_failed(signal: str = "signals") -> Column:
    """Whether a document is too short or mostly repeats itself."""
    s = F.col(signal)
    return (s["n_words"] < LEAST_WORDS) | (100 * s["n_repeat_words"] > MOST_REPEATED_PERCENT * s["n_words"])


def rates(signal: str = "signals") -> Column:
    """The rates of all rules, in the order of ``RULES``."""
    text = ", ".join(RULES.values())
    for name in SIGNALS:
        text = text.replace(name, f"{signal}.{name}")
    return F.expr(f"array({text})")


def binomial_tail(most: int, n: int, share: float) -> float:
    """The probability of at most ``most`` hits in ``n`` independent trials of probability ``share``."""
    k = np.arange(most + 1)
    logs = np.concatenate([[0.0], np.cumsum(np.log(n - k[:-1]) - np.log(k[1:]))])
    return float(min(1.0, np.exp(logs + k * math.log(share) + (n - k) * math.log1p(-share)).sum()))


def certified(good: np.ndarray, share: float, error: float) -> int:
    """The place in ``CUTOFFS`` of the lowest cutoff that passes its test after all higher ones did (their number: none)."""
    k = len(CUTOFFS)
    while k and binomial_tail(int(good[k]), int(good[0]), share) <= error:
        k -= 1
    return k


def best_cutoff(good: np.ndarray, bad: np.ndarray, lowest: int) -> float | None:
    """The cutoff of one rule, from place ``lowest`` on, that rejects the most bad documents for the fewest good ones, or None."""
    best, most = None, 0.0
    for k in range(len(CUTOFFS) - 1, lowest - 1, -1):
        gain = bad[k + 1] - 2 * good[k + 1]
        if gain > most:
            best, most = CUTOFFS[k], gain
    return best


def certified_cutoff(good: np.ndarray, bad: np.ndarray, share: float, error: float) -> float | None:
    """The cutoff of one rule in one stratum, tested alone, or None.

    ``good`` and ``bad`` count the labelled documents with a rate above each of ``CUTOFFS``, after a
    first entry with all of them.
    """
    return best_cutoff(good, bad, certified(good, share, error))


def _rejected(cutoffs: str) -> Column:
    """Whether a rate of a document is above its rule's cutoff."""
    pairs = F.arrays_zip(rates().alias("rate"), F.col(cutoffs).alias("cutoff"))
    return F.coalesce(F.exists(pairs, lambda x: F.coalesce(x["rate"] > x["cutoff"], F.lit(False))), F.lit(False))


def learned_cutoffs(labelled: DataFrame) -> DataFrame:
    """One row per stratum with ``cutoffs``, an array in the order of ``RULES`` (null: no such rule).

    ``labelled`` has stratum, good (boolean) and signals.  Documents that fail the fixed limits don't count.
    """
    usable = labelled.where(~base_failed() & F.col("good").isNotNull())
    reached = F.transform(rates(), lambda rate: F.size(F.filter(F.array(*map(F.lit, CUTOFFS)), lambda c: rate > c)))
    # After the rules' own counts comes that of documents which any rule rejects at a common cutoff.
    counts = stored(
        usable.select("stratum", "good", reached.alias("each"))
        .select("stratum", "good", F.posexplode(F.concat("each", F.array(F.array_max("each")))).alias("rule", "reached"))
        .groupBy("stratum", "good", "rule", "reached")
        .count()
    )
    error = (1 - CONFIDENCE) / max(1, counts.select("stratum").distinct().count()) / 2

    def choose(table: pa.Table) -> pa.Table:
        exact = np.zeros((2, len(RULES) + 1, len(CUTOFFS) + 1), np.int64)
        np.add.at(exact, tuple(table[c].to_numpy().astype(int) for c in ("good", "rule", "reached")), table["count"].to_numpy())
        bad, good = exact[:, :, ::-1].cumsum(axis=2)[:, :, ::-1]
        lowest = certified(good[-1], FALSE_REJECTIONS, error)
        together = [best_cutoff(good[r], bad[r], lowest) for r in range(len(RULES))]
        alone = [certified_cutoff(good[r], bad[r], FALSE_REJECTIONS / len(RULES), error / len(RULES)) for r in range(len(RULES))]
        stratum = table["stratum"][0].as_py()
        return pa.table({"stratum": [stratum] * 2, "together": [True, False], "cutoffs": pa.array([together, alone], pa.list_(pa.float64()))})

    found = stored(counts.groupBy("stratum").applyInArrow(choose, "stratum string, together boolean, cutoffs array<double>"))
    gain = F.when(_rejected("cutoffs"), F.when(F.col("good"), -2).otherwise(1)).otherwise(0)
    gains = usable.join(F.broadcast(found), "stratum").groupBy("stratum", "together", "cutoffs").agg(F.sum(gain).alias("gain"))
    return stored(gains.groupBy("stratum").agg(F.max_by("cutoffs", F.struct("gain", "together")).alias("cutoffs")))


def judged(docs: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """``docs``, which have signals, with base_failed and kept: whether neither a fixed limit nor a cutoff rejects them."""
    limits = cutoffs.select(F.col("stratum").alias("_stratum"), F.col("cutoffs").alias("_cutoffs"))
    return (
        docs.join(limits, F.coalesce(F.col(stratum), F.lit("")) == F.col("_stratum"), "left")
        .withColumn("base_failed", base_failed())
        .withColumn("kept", ~F.col("base_failed") & ~_rejected("_cutoffs"))
        .drop("_stratum", "_cutoffs")
    )


def labelled_signals(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """Signals of the labelled documents; a document labelled more than once is good if all its labels are."""
    good = labels.groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    return measured.join(good, "doc_id").select(F.coalesce("lang", F.lit("")).alias("stratum"), "good", "signals")
