"""Jobs over the tables documents, pages, labels and embeddings, one for each operator of this package.

Each is a function of ``(spark, data_dir)`` that applies its operator to a whole table.  Where a result
would be as large as the texts, such as ids or spans, the job returns counts and digests of it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    byte_pairs,
    filter_audit,
    nearest,
    packing,
    page_text,
    personal_data,
    quality_classifier,
    quality_rules,
    similarity_join,
)
from tidemark.llm import near_duplicates as near
from tidemark.llm import secrets as secret_scan
from tidemark.llm.common import read_table, stored

# Files of the public vocabularies, in the folder that TOKENIZER_DIR names.
PACKING_VOCABULARY = "byte_bpe_50k.json"
ENCODING_VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def _vocabulary(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _span_report(docs: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts of the given kinds of spans, a digest of their places, and all spans."""

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    basic = F.filter("found", lambda s: s["kind"].isin(*kinds))
    return docs.select("doc_id", *map(count, kinds), F.sha2(_listed(basic), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, with its length."""
    return page_text.extract(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", personal_data.personal_data("text").alias("found"))
    return _span_report(docs, ("email", "ip", "card", "phone"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds secrets."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", secret_scan.secrets("text").alias("found"))
    return _span_report(docs, ("assign", "access", "hex"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, as learned from the labelled ones."""
    return quality_classifier.quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    return nearest.neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def packed_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the training sequences."""
    pieces = packing.pack(read_table(spark, data_dir, "documents"), _vocabulary(PACKING_VOCABULARY, tokenizers))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def encoded_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's ids and of the text that they decode to."""
    ranks = _vocabulary(ENCODING_VOCABULARY, tokenizers)
    encoded = read_table(spark, data_dir, "documents").select("doc_id", byte_pairs.round_trip("text", ranks).alias("trip"))
    return encoded.select(
        "doc_id",
        (F.octet_length("trip.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("trip.ids", 256).alias("ids_sha256"),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signals of every document and whether the quality rules keep it."""
    docs = read_table(spark, data_dir, "documents")
    measured = stored(docs.select("doc_id", "lang", quality_rules.signals("text").alias("signals")))
    labelled = quality_rules.labelled_signals(measured, read_table(spark, data_dir, "labels"))
    judged = quality_rules.judged(measured, quality_rules.learned_cutoffs(labelled))
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *(f"signals.{c}" for c in columns), "base_failed", "kept")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near.near_duplicates(read_table(spark, data_dir, "documents"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each quality filter removes from every language, in every order of the filters."""
    return filter_audit.audit(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def similar_document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of similar documents that every document belongs to, by exact comparison."""
    return similarity_join.similar_documents(read_table(spark, data_dir, "documents"))
