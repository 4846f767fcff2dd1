"""Prefix tree of conversations: which beginnings they share, and what sharing them saves.

A node of depth d stands for one sequence of d first turns; its members are the conversations that
begin with it.  The root has depth 0 and every conversation as a member.

1. Each turn gets a digest of its conversation up to there, so conversations have equal digests
   exactly as far as their beginnings are equal.
2. The turns are cut into blocks of fixed length, and conversations are first compared by the digests
   at the ends of their blocks.  A block in which all members go on alike stays one row for each
   of them.  Only where they part inside a block is that block taken apart into its turns.
3. Sums over a subtree need no walk through the tree: each node's own value is charged to its smallest
   member, each conversation adds up what it was charged from a turn to its end, and a node's total
   is the sum over its members.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import stored

BLOCK_TURNS = 4
# Lists of member ids are put together from chunks of so many consecutive ids.
_CHUNK_IDS = 4096


def _digest(*bits: str) -> Column:
    """Two 64-bit numbers as one short string."""
    return F.concat_ws(".", *bits)


def _turns(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Every turn with its depth, bytes and the digests before (start) and after it (end); the root is a turn of depth 0."""
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    content = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", *(c.alias(n) for c, n in zip(content, ("role", "text"), strict=True))
    )
    numbered = rows.select("conv_id", F.row_number().over(order).alias("depth"), "role", "text").select(
        "conv_id",
        "depth",
        F.octet_length("text").cast("long").alias("bytes"),
        *(F.xxhash64(F.lit(seed), "depth", "role", "text").alias(name) for seed, name in ((1, "a"), (2, "b"))),
    )
    ids = rows.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id IS NOT NULL"))
    roots = ids.distinct().selectExpr("conv_id", "0 AS depth", "0L AS bytes", "xxhash64(1) AS a", "xxhash64(2) AS b")
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    return (
        numbered.unionByName(roots)
        .select("*", F.bit_xor("a").over(so_far).alias("x"), F.bit_xor("b").over(so_far).alias("y"))
        .select("conv_id", "depth", "bytes", _digest(F.col("x").bitwiseXOR(F.col("a")), F.col("y").bitwiseXOR(F.col("b"))).alias("start"), _digest("x", "y").alias("end"))
    )


def _segments(turns: DataFrame, block_turns: int) -> DataFrame:
    """Each conversation as segments (conv_id, start, end, turns): whole blocks where all members of
    the block's beginning go on alike, and single turns elsewhere."""
    turn = F.struct("depth", "bytes", "start", "end")
    blocks = stored(
        turns.groupBy("conv_id", F.floor(F.col("depth") / block_turns).alias("block"))
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select("conv_id", "turns", F.col("turns")[0]["start"].alias("start"), F.element_at("turns", -1)["end"].alias("end"))
    )
    forks = blocks.groupBy("start").agg((F.min("end") < F.max("end")).alias("forks")).where("forks")
    whole = F.array(F.struct("start", "end", "turns"))
    single = F.transform("turns", lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"), F.array(t).alias("turns")))
    return blocks.join(forks, "start", "left").select("conv_id", F.inline(F.when(F.col("forks"), single).otherwise(whole)))


def _id_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 digest of each node's comma-joined ids, from its chunks in order."""
    current, digest = None, None
    for batch in batches:
        done: list[tuple[str, str]] = []
        for node, ids in zip(batch["end"].to_pylist(), batch["ids"].to_pylist(), strict=True):
            if node == current:
                digest.update(b",")
            else:
                if current is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = node, hashlib.sha256()
            digest.update(ids.encode())
        yield _digest_rows(done)
    if current is not None:
        yield _digest_rows([(current, digest.hexdigest())])


def _digest_rows(done: list[tuple[str, str]]) -> pa.RecordBatch:
    nodes, digests = zip(*done, strict=True) if done else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(nodes, pa.string()), pa.array(digests, pa.string())], ["end", "ends_sha256"])


def _ends(segments: DataFrame) -> DataFrame:
    """For each node at which conversations end, the digest of their ids."""
    last = segments.groupBy("conv_id").agg(F.max_by("end", F.element_at("turns", -1)["depth"]).alias("end"))
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    chunks = last.groupBy("end", F.floor(F.col("conv_id") / _CHUNK_IDS).alias("chunk")).agg(ids.alias("ids"))
    return chunks.repartition("end").sortWithinPartitions("end", "chunk").select("end", "ids").mapInArrow(_id_digests, "end string, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row per node, all figures long.

    conv_id (smallest member), depth, parent_conv_id (null for the root), n_convs (members), n_children,
    n_leaves (nodes without children in the subtree), saved_tokens (over the subtree, the bytes of each
    node's last text times its members less one), and ends_sha256 (SHA-256 of the ids of the
    members that end there, ascending and comma-joined).

    ``turns`` has conv_id, turn, role and text.  Turns are taken by number, null first, and equal numbers by
    role and text; a null role or text counts as empty, rows without conv_id are left out, and repeated
    rows are turns of their own.  ``conversations`` may name further conversations without turns.  Without any
    conversation there are no nodes.
    """
    segments = stored(_segments(_turns(turns, conversations), block_turns))
    nodes = stored(segments.groupBy("end").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("start").alias("start")))
    children = nodes.groupBy(F.col("start").alias("end")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "end", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))

    owned = nodes.select("conv_id", "end", F.lit(True).alias("owned"), (F.col("n_children") == 0).alias("leaf"))
    length = F.aggregate("turns", F.lit(0).cast("long"), lambda total, t: total + t["bytes"])
    charged = segments.join(owned, ["conv_id", "end"], "left").select(
        "conv_id", "end", "turns",
        F.when(F.col("owned"), 0).otherwise(length).alias("saved"),
        F.when(F.col("leaf"), 1).otherwise(0).alias("leaves"),
    )
    to_the_end = Window.partitionBy("conv_id").orderBy(F.col("turns")[0]["depth"].desc()).rowsBetween(Window.unboundedPreceding, 0)
    totals = (
        charged.select("end", "turns", F.sum("saved").over(to_the_end).alias("saved"), F.sum("leaves").over(to_the_end).alias("leaves"))
        .groupBy("end")
        .agg(F.sum("saved").alias("saved"), F.sum("leaves").alias("n_leaves"), F.any_value("turns").alias("turns"))
    )
    # A parent with one member has the same smallest member as its only child.
    parents = nodes.where("n_convs > 1").select(F.col("end").alias("start"), F.col("conv_id").alias("parent"))
    full = nodes.join(totals, "end").join(parents, "start", "left").join(_ends(segments), "end", "left")
    before = F.aggregate(F.slice("turns", 1, F.col("place")), F.lit(0).cast("long"), lambda total, t: total + t["bytes"])
    last = F.col("place") == F.size("turns") - 1
    return full.select("*", F.posexplode("turns").alias("place", "turn")).select(
        "conv_id",
        F.col("turn.depth").cast("long").alias("depth"),
        F.when((F.col("place") == 0) & (F.col("turn.depth") > 0), F.coalesce("parent", "conv_id"))
        .when(F.col("turn.depth") > 0, F.col("conv_id"))
        .alias("parent_conv_id"),
        "n_convs",
        F.when(last, F.col("n_children")).otherwise(1).alias("n_children"),
        "n_leaves",
        (F.col("saved") - (F.col("n_convs") - 1) * before).alias("saved_tokens"),
        F.coalesce(F.when(last, F.col("ends_sha256")), F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
