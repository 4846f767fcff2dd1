"""Links between similar documents inside rough groups, with work that follows a group's size.

A rough group holds documents that may be similar; every pair of similar documents must lie in one
group.  Only connectivity counts, so the links returned join each set of connected documents with
as few links as possible, and never the pairs of a group.

* Small groups are compared whole, several of them in one task.
* A larger group is dealt to blocks of bounded size, and some of its documents go to all blocks, which
  connects the blocks of a group of copies.
* After that, only documents outside the group's largest component can have a link to another
  component.  These, usually few, are compared with the whole group, again block by block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import stored, with_small_side
from tidemark.llm.words import windows, word_numbers

SHINGLE_WORDS = 5
# The shingles of one block of documents; each is a 64-bit number.
BLOCK_SHINGLES = 200_000
# So many documents of a larger group go to all of its blocks, at most.
_SHARED_DOCUMENTS = 32

# (ids, sets, component of each, whether it asks for links) -> links (id, id).
Comparison = Callable[[np.ndarray, list[np.ndarray], np.ndarray, np.ndarray], list[tuple[int, int]]]


def shingles(text: bytes | None) -> np.ndarray:
    """The sorted distinct five-word shingles of a UTF-8 text as 64-bit numbers; A-Z are lower-cased."""
    return np.unique(windows(word_numbers((text or b"").lower().split()), SHINGLE_WORDS))


def connected(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b): columns node and component, its smallest node.

    Each turn gives every node the smallest label among its neighbours and then that
    label's own label, so the number of turns grows with the logarithm of the longest chain.
    """
    ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stored(links.select(F.inline(ways)).distinct())
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m")).select("node", F.least("node", "m").alias("component")))
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("near"))
        nearer = labels.join(near, labels.node == near.a).select("node", F.col("component").alias("old"), F.least("component", "near").alias("new"))
        jump = labels.select(F.col("node").alias("new"), F.col("component").alias("next"))
        turned = stored(nearer.join(jump, "new").select("node", "old", F.least("new", "next").alias("component")))
        labels = turned.select("node", "component")
        if turned.where("old <> component").isEmpty():
            return labels


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = pa.array([shingles(t.as_py()).tobytes() for t in batch["text"].cast(pa.binary())], pa.binary())
        names = [n for n in batch.schema.names if n != "text"]
        yield pa.RecordBatch.from_arrays([*(batch[n] for n in names), values], [*names, "shingles"])


def _compared(comparison: Comparison) -> Callable[[tuple, pa.Table], pa.Table]:
    """The comparison applied to every group of one piece of work."""

    def links(keys: tuple, table: pa.Table) -> pa.Table:
        found: list[tuple[int, int]] = []
        groups = table["group"].to_numpy()
        order = np.argsort(groups, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(groups[order])) + 1):
            part = table.take(pa.array(rows))
            sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in part["shingles"]]
            ids, component, asks = (part[c].to_numpy() for c in ("doc_id", "component", "asks"))
            found += comparison(ids, sets, component, asks)
        a, b = zip(*found, strict=True) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return links


def group_links(texts: DataFrame, members: DataFrame, comparison: Comparison) -> DataFrame:
    """Links (a, b) that connect the similar documents of each group.

    ``texts`` has doc_id and text, ``members`` doc_id, group and n_shingles (not 0).
    """
    sizes = members.groupBy("group").agg(
        F.count("*").alias("n_docs"), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks")
    )
    placed = stored(members.join(sizes, "group").select("doc_id", "group", "n_shingles", "n_docs", "blocks"))
    rows, total = placed.agg(F.count("*"), F.coalesce(F.sum("n_shingles"), F.lit(0))).first()
    bins = total // (2 * BLOCK_SHINGLES) + 1
    sets = stored(
        texts.join(with_small_side(placed.drop("n_shingles"), rows), "doc_id")
        .select("doc_id", "group", "n_docs", "blocks", "text")
        .mapInArrow(_sets, "doc_id long, group long, n_docs long, blocks int, shingles binary")
    )
    links = _compared(comparison)
    own_block = F.expr("cast(pmod(xxhash64(doc_id), blocks) as int)")
    every = F.greatest(F.ceil(F.col("n_docs") / _SHARED_DOCUMENTS), 4 * F.col("blocks"))
    is_shared = F.expr("pmod(xxhash64(doc_id, 1), every)") == 0
    first = (
        sets.withColumn("every", every)
        .withColumn("x", F.explode(F.when(is_shared, F.expr("sequence(0, blocks - 1)")).otherwise(F.array(own_block))))
        .select(
            "doc_id", "group", "shingles", "x", F.col("doc_id").alias("component"), F.lit(True).alias("asks"),
            F.when(F.col("blocks") == 1, F.expr(f"-1 - pmod(xxhash64(group), {bins})")).otherwise(F.col("group")).alias("piece"),
        )
        .groupBy("piece", "x")
        .applyInArrow(links, "a long, b long")
    )
    large = placed.where("blocks > 1")
    if large.isEmpty():
        return first

    first = stored(first)
    labelled = stored(
        large.join(connected(first).withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    )
    counted = labelled.groupBy("group", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"))
    largest = counted.groupBy("group").agg(
        F.max(F.struct("n", "component")).alias("largest"), F.sum("shingles").alias("all"), F.max_by("shingles", F.struct("n", "component")).alias("in_largest")
    )
    # A group that is one component is done.
    parts = largest.where("all > in_largest").select(
        "group", F.col("largest.component").alias("largest"), F.ceil((F.col("all") - F.col("in_largest")) / BLOCK_SHINGLES).cast("int").alias("parts")
    )
    asks = F.col("component") != F.col("largest")
    as_member = F.expr("transform(sequence(0, parts - 1), y -> struct(cast(pmod(xxhash64(doc_id), blocks) as int) as x, y as y, false as asks))")
    as_asking = F.expr("transform(sequence(0, blocks - 1), x -> struct(x as x, cast(pmod(xxhash64(doc_id), parts) as int) as y, true as asks))")
    pieces = labelled.join(parts, "group").select(
        "doc_id", "component", F.when(asks, F.concat(as_member, as_asking)).otherwise(as_member).alias("pieces")
    )
    second = (
        sets.where("blocks > 1").select("doc_id", "group", "shingles").join(pieces, "doc_id")
        .select("doc_id", "group", "shingles", "component", F.inline("pieces"))
        .groupBy("group", "x", "y")
        .applyInArrow(links, "a long, b long")
    )
    return first.unionByName(second)
