"""Audit of how quality filters interact: which one removes what, in every order.

Five filters judge each document.  A subset of the filters lets a document through when none of
them fails it, so five yes-or-no answers decide for all 32 subsets at once.  They are kept as one
32-bit word for each document, with bit s set when the subset numbered s lets the document through.
Counting how often each bit is set, over all documents and over the labelled good and toxic ones,
gives the survivors of every subset, and from these follow the figures of every order of the
filters without running any of them.

The bits are counted by carry-save addition: three words become a word of sums and one of carries,
for all 32 positions together, until only a few words of each weight are left.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import stored

# Filter k fails a document with bit k of its answers:
# A short text, B few distinct words, C many capitals, D symbols, E a copy of a document with a smaller id.
FILTERS = "ABCDE"
LEAST_WORDS = 100
LEAST_DISTINCT_PERCENT = 80
MOST_CAPITALS_PERCENT = 10
SYMBOLS = b"#$%&*|"
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"

_SUBSETS = 1 << len(FILTERS)
# For each combination of failed filters, the word of the subsets that let such a document through.
_WORDS = np.array([sum(1 << s for s in range(_SUBSETS) if not s & failed) for failed in range(_SUBSETS)], np.uint32)


def failed_filters(text: bytes, characters: int) -> int:
    """The answers of filters A to D for a UTF-8 text of so many characters, as bits."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    answers = (
        len(words) < LEAST_WORDS,
        100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words),
        100 * capitals > MOST_CAPITALS_PERCENT * characters,
        len(text.translate(None, SYMBOLS)) < len(text),
    )
    return sum(failed << k for k, failed in enumerate(answers))


def bit_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set, by carry-save addition."""
    counts = np.zeros(32, np.int64)
    weight = 1
    while len(words):
        carries = [words[:0]]
        while len(words) >= 3:
            third = len(words) // 3
            a, b, c = words[:third], words[third : 2 * third], words[2 * third : 3 * third]
            carries.append((a & b) | ((a ^ b) & c))
            words = np.concatenate([a ^ b ^ c, words[3 * third :]])
        for word in words:
            counts += weight * ((int(word) >> np.arange(32)) & 1)
        words = np.concatenate(carries)
        weight *= 2
    return counts


def _answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t or b"" for t in batch["text"].cast(pa.binary()).to_pylist()]
        lengths = pc.fill_null(pc.utf8_length(batch["text"]), 0).to_pylist()
        failed = [failed_filters(t, n) for t, n in zip(texts, lengths, strict=True)]
        digests = [hashlib.blake2b(t, digest_size=16).digest() for t in texts]
        columns = [batch["doc_id"], batch["part"], pa.array(failed, pa.int32()), pa.array(digests, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "failed", "digest"])


def _survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each part of a batch, the survivors of all subsets among all, good and toxic documents."""
    for batch in batches:
        words = _WORDS[batch["failed"].to_numpy()]
        good, toxic = (batch[c].to_numpy(zero_copy_only=False) for c in ("good", "toxic"))
        parts = batch["part"].dictionary_encode()
        numbers = parts.indices.to_numpy()
        for number, part in enumerate(parts.dictionary.to_pylist()):
            own = numbers == number
            counts = [bit_counts(words[own & chosen]) for chosen in (np.ones(len(words), bool), good, toxic)]
            names = ["part", "subset", "docs", "good", "toxic"]
            yield pa.RecordBatch.from_arrays(
                [pa.array([part] * _SUBSETS, pa.string()), pa.array(np.arange(_SUBSETS, dtype=np.int32)), *map(pa.array, counts)], names
            )


def subset_survivors(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How many documents each subset of the filters lets through: part, subset (its filters as bits),
    docs, and of these good and toxic.

    ``docs`` needs doc_id, lang (the part; null counts as empty) and text (null counts as empty).
    ``labels`` needs doc_id, quality and toxic; where it repeats an id, one label of 1 is enough.
    Rows of one id count each, and none of them is a copy of another.  Ids must not be null.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")).alias("part"), "text")
    answers = stored(texts.mapInArrow(_answers, "doc_id long, part string, failed int, digest binary"))
    copied = answers.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    labelled = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    is_copy = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False)).cast("int")
    judged = (
        answers.join(copied.select("digest", "first"), "digest", "left")
        .join(labelled, "doc_id", "left")
        .select(
            "part",
            (F.col("failed") + is_copy * (1 << FILTERS.index("E"))).alias("failed"),
            F.coalesce("good", F.lit(False)).alias("good"),
            F.coalesce("toxic", F.lit(False)).alias("toxic"),
        )
    )
    counted = judged.mapInArrow(_survivors, "part string, subset int, docs long, good long, toxic long")
    return counted.groupBy("part", "subset").agg(*(F.sum(c).alias(c) for c in ("docs", "good", "toxic")))


def _steps() -> str:
    """Every step of every order of the filters: the filter's bit and those of the filters before it."""
    steps = []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, k in enumerate(order, 1):
            steps.append({"filter_order": "".join(FILTERS[i] for i in order), "step": step, "own": 1 << k, "before": before})
            before |= 1 << k
    return json.dumps(steps)


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of each order, for each part of the documents.

    Columns: part, filter_order, step; kept after the step; removed by it; redundant: failing the
    filter but removed before; unique_fails: failing this filter only; good_lost and toxic_lost among
    the removed; shapley: the filter's removed documents summed over all orders.  The input is as for
    ``subset_survivors``; without documents there are no rows.
    """
    figures = F.map_from_entries(F.collect_list(F.struct("subset", F.struct("docs", "good", "toxic"))))
    parts = subset_survivors(docs, labels).groupBy("part").agg(figures.alias("left"))
    steps = F.from_json(F.lit(_steps()), "array<struct<filter_order: string, step: int, own: int, before: int>>")
    everything = _SUBSETS - 1
    return parts.select("part", "left", F.inline(steps)).selectExpr(
        "part",
        "filter_order",
        "step",
        "left[before | own].docs AS kept",
        "left[before].docs - left[before | own].docs AS removed",
        "(left[0].docs - left[own].docs) - (left[before].docs - left[before | own].docs) AS redundant",
        f"left[{everything} - own].docs - left[{everything}].docs AS unique_fails",
        "left[before].good - left[before | own].good AS good_lost",
        "left[before].toxic - left[before | own].toxic AS toxic_lost",
        "own",
    ).withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own"))).drop("own")
