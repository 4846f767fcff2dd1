"""Quality classifier trained on two views of a document that teach each other.

One classifier sees only the text: how often each kind of character follows each other kind,
how far the text can be compressed, and its length.  The other sees only what is known about the
document: language, source and size.  Both start from the labelled documents.  In each round, a
classifier labels the unlabelled documents that it is confident about, and the other one is
trained on those too.  In the end both are calibrated together on labelled documents that no
training has seen, and the calibrated combination scores every document.

All training runs over all documents as Spark ML jobs on short feature vectors.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import stored

ROUNDS = 2
CONFIDENT = 0.98
# Share of a confident guess in training, compared with a label.
GUESS_WEIGHT = 0.3
# One in so many labelled documents is kept for the calibration.
HELD_OUT = 4
# With fewer examples of a class, in training or calibration, there is no classifier and every document is kept.
LEAST_EXAMPLES = 10
KEPT_FROM = 0.5
SOURCE_BUCKETS = 64
LANGUAGE_BUCKETS = 16

# Kinds of bytes; every other byte is of kind 0.
_KINDS = np.zeros(256, np.int64)
for _kind, _bytes in enumerate(
    (
        b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".,;:", b"!?",
        b"'\"()[]", b"#*$%&|<>@^~=+\\/{}", b"-_", bytes(range(128, 256)),
    ),
    start=1,
):
    _KINDS[list(_bytes)] = _kind
_N_KINDS = int(_KINDS.max()) + 1


def text_view(text: Column | str) -> Column:
    """Features of a text (null: empty) as an array of floats."""

    def features(data: bytes) -> np.ndarray:
        kinds = _KINDS[np.frombuffer(data, np.uint8)]
        pairs = np.bincount(kinds[:-1] * _N_KINDS + kinds[1:], minlength=_N_KINDS**2)
        extra = (len(zlib.compress(data, 1)) / (len(data) + 20), np.log1p(len(data)) / 10)
        return np.concatenate([np.sqrt(pairs / max(1, len(data))), extra]).astype(np.float32)

    @F.arrow_udf("array<float>")
    def seen(texts: pa.Array) -> pa.Array:
        rows = [features(t.as_py() or b"") for t in texts.cast(pa.binary())]
        size = _N_KINDS**2 + 2
        return pa.ListArray.from_arrays(
            pa.array(np.arange(len(rows) + 1, dtype=np.int32) * size), pa.array(np.concatenate(rows) if rows else np.empty(0, np.float32))
        )

    return seen(text)


def metadata_view(source: Column, language: Column, length: Column) -> Column:
    """Features of a document's source, language and length as an array of floats."""

    def one_hot(value: Column, buckets: int) -> Column:
        own = F.pmod(F.xxhash64(F.coalesce(value.cast("string"), F.lit(""))), F.lit(buckets))
        return F.transform(F.sequence(F.lit(0), F.lit(buckets - 1)), lambda k: (own == k).cast("float"))

    size = F.array((F.log1p(F.greatest(F.coalesce(length, F.lit(0)), F.lit(0))) / 10).cast("float"))
    return F.concat(one_hot(source, SOURCE_BUCKETS), one_hot(language, LANGUAGE_BUCKETS), size)


def _fitted(rows: DataFrame, view: str) -> LogisticRegressionModel:
    """A classifier of the rows' features; expects label and weight."""
    model = LogisticRegression(featuresCol="features", weightCol="weight", regParam=0.001, maxIter=25)
    return model.fit(rows.select(F.col("label").cast("double"), "weight", array_to_vector(F.col(view).cast("array<double>")).alias("features")))


def _scored(rows: DataFrame, model: LogisticRegressionModel, view: str, name: str) -> DataFrame:
    """``rows`` with the model's log-odds of a good document."""
    given = rows.withColumn("features", array_to_vector(F.col(view).cast("array<double>")))
    raw = model.setRawPredictionCol("raw").setProbabilityCol("").setPredictionCol("").transform(given)
    return raw.withColumn(name, vector_to_array("raw")[1]).drop("features", "raw")


def _probability(log_odds: str) -> Column:
    return 1 / (1 + F.exp(-F.col(log_odds)))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, text_score, metadata_score and quality (probabilities of being good) and kept.

    ``docs`` has doc_id, text, lang, source and n_chars, any of which but doc_id can be null; ``labels`` has doc_id
    and quality (1: good).  A document with several labels is good if all are.  Without enough labels of both
    classes, the scores are null and every document is kept.
    """
    known = labels.groupBy("doc_id").agg(F.min("quality").alias("label")).where("label in (0, 1)")
    views = docs.select(
        "doc_id",
        text_view("text").alias("text"),
        metadata_view(F.col("source"), F.col("lang"), F.col("n_chars")).alias("metadata"),
    )
    rows = stored(
        views.join(known, "doc_id", "left").withColumn("held_out", F.expr(f"label is not null and pmod(xxhash64(doc_id), {HELD_OUT}) = 0"))
    )
    examples = {(r.held_out, r.label): r["count"] for r in rows.where("label is not null").groupBy("held_out", "label").count().collect()}
    if min(examples.get((held, label), 0) for held in (True, False) for label in (0, 1)) < LEAST_EXAMPLES:
        unknown = [F.lit(None).cast("double").alias(n) for n in ("text_score", "metadata_score", "quality")]
        return rows.select("doc_id", *unknown, F.lit(True).alias("kept"))

    taught = rows.where("label is not null and not held_out").withColumn("weight", F.lit(1.0))
    unlabelled = rows.where("label is null")
    models = {view: _fitted(taught, view) for view in ("text", "metadata")}
    for _ in range(ROUNDS):
        guesses = {}
        for view, other in (("text", "metadata"), ("metadata", "text")):
            sure = _scored(unlabelled, models[view], view, "log_odds").withColumn("p", _probability("log_odds"))
            sure = sure.where((F.col("p") >= CONFIDENT) | (F.col("p") <= 1 - CONFIDENT))
            guesses[other] = sure.withColumn("label", (F.col("p") > 0.5).cast("int")).withColumn("weight", F.lit(GUESS_WEIGHT))
        models = {view: _fitted(taught.unionByName(guesses[view].drop("p", "log_odds")), view) for view in models}

    scored = rows
    for view, model in models.items():
        scored = _scored(scored, model, view, f"{view}_odds")
    scored = scored.withColumn("views", F.array("text_odds", "metadata_odds"))
    combined = _fitted(scored.where("held_out").withColumn("weight", F.lit(1.0)), "views")
    return (
        _scored(scored, combined, "views", "odds")
        .select(
            "doc_id",
            _probability("text_odds").alias("text_score"),
            _probability("metadata_odds").alias("metadata_score"),
            _probability("odds").alias("quality"),
        )
        .withColumn("kept", F.col("quality") >= KEPT_FROM)
    )
