"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each is a function of (spark, docs, data_dir): it gets the
documents that its predecessor kept and returns those that it keeps, with the same columns.  The
last one returns the packed pieces.  ``run`` writes each step's result as Parquet and reads it
back for the next one, so that a failure costs one step only.

Documents need a doc_id; any other column can be null, and a null text counts as an empty one.  Further
columns stay as they are, whatever their names.  Repeated rows of an id are judged alike, and only one row
of each id is left after near copies have gone.  Without documents, every step returns none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import near_duplicates, packing, personal_data, quality_classifier, quality_rules
from tidemark.llm.common import read_table, stored, with_small_side
from tidemark.llm.jobs import PACKING_VOCABULARY, _vocabulary


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without those that ``ids`` names; few ids are sent to the documents, which then stay where they are."""
    ids = stored(ids)
    return docs.join(with_small_side(ids, ids.count()), "doc_id", "left_anti").select(docs.columns)


def drop_by_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that neither a fixed limit nor a learned cutoff rejects.  Empty texts are too short and go."""
    measured = stored(docs.select("doc_id", "lang", quality_rules.signals("text").alias("signals")))
    labelled = quality_rules.labelled_signals(measured, read_table(spark, data_dir, "labels"))
    verdicts = quality_rules.judged(measured, quality_rules.learned_cutoffs(labelled))
    return _without(docs, verdicts.where("not kept").select("doc_id"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones among them, finds good; all if there are few labels."""
    scores = quality_classifier.quality_scores(docs, read_table(spark, data_dir, "labels"))
    return _without(docs, scores.where("not kept").select("doc_id"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id, in one row.  Empty texts are no copies."""
    found = stored(near_duplicates.near_duplicates(docs).select("doc_id", "kept"))
    kept = _without(docs, found.where("not kept").select("doc_id"))
    repeated = found.where("kept").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])
    return _without(kept, repeated).unionByName(once)


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with placeholders for personal data.  A null text stays null."""
    cleaned = docs.withColumn("text", personal_data.without_personal_data("text"))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' pieces in training sequences; an empty text is packed as its end mark."""
    return packing.pack(docs, _vocabulary(PACKING_VOCABULARY, None))


STAGES = [
    ("quality rules", drop_by_rules),
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_copies),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
