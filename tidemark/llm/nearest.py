"""Approximate nearest neighbours with cross-polytope hashing.

A hash of a vector is the coordinate axis, with its sign, that the vector is nearest to after a
pseudo-random rotation: three rounds of random signs and a fast Hadamard transform.  Near vectors
often share an axis.  A table joins as many hashes as give it about as many buckets as the square
root of the number of vectors; its last hash uses some of the axes only.  A query looks not only
into its own bucket, but into the nearest ones, in several tables.  All vectors found there are
compared exactly.

The larger the vectors' number, the nearer are the nearest ones, and the smaller is the share of
buckets that a query needs.  So ten times the vectors and queries take about sixty times the
comparisons rather than a hundred times, with the same recall.

Vectors and queries meet in Spark by table, bucket and block.  Large buckets are cut into blocks of
vectors and of queries, so that a group of like vectors doesn't end in one task.  Of equal vectors
only those with the smallest ids can be among the nearest, so the others are not searched.  Each
piece of work returns only the nearest few of each query.

A query whose buckets hold too few vectors, as in small tables or far from a tight cluster, is
compared with all vectors instead.

Recall depends on the data.  The defaults find over nine tenths of the ten nearest even among vectors
that are spread evenly over 64 dimensions, the hardest case.  For vectors with nearer neighbours, less
``effort`` does.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import stored

TABLES = 6
# A query looks into the share EFFORT * n ** -DECLINE of each table's buckets, for n vectors.  Fitted to evenly
# spread vectors, from 2,000 to 500,000 of them.
EFFORT, DECLINE = 3.0, 0.33
BLOCK_VECTORS = BLOCK_QUERIES = 2000

_BUCKET = ["size", "table", "bucket"]
_KEYS = [*_BUCKET, "block", "part"]


def rotated(vectors: np.ndarray, table: int, turn: int) -> np.ndarray:
    """The vectors, padded to a power of two, after a pseudo-random rotation (unscaled)."""
    n, size = vectors.shape
    width = _width(size)
    out = np.zeros((n, width))
    out[:, :size] = vectors
    signs = np.random.default_rng([table, turn, width]).choice([-1.0, 1.0], (3, width))
    for flips in signs:
        out *= flips
        half = 1
        while half < width:
            pairs = out.reshape(n, -1, 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
            half *= 2
    return out


def _width(size: int) -> int:
    return 1 << max(0, size - 1).bit_length()


def hash_axes(count: int, size: int) -> list[int]:
    """The number of axes of each hash that a table joins, for ``count`` vectors of length ``size``."""
    axes, buckets = [], math.sqrt(count)
    while buckets >= 2:
        axes.append(min(_width(size), int(buckets / 2)))
        buckets /= 2 * axes[-1]
    return axes


def probes(count: int, size: int, effort: float) -> int:
    """How many buckets of each table a query looks into."""
    buckets = math.prod(2 * a for a in hash_axes(count, size))
    return math.ceil(buckets * min(1.0, effort * count**-DECLINE))


def nearest_buckets(vectors: np.ndarray, table: int, axes: list[int], count: int) -> np.ndarray:
    """For each vector the table's ``count`` nearest buckets: those with the largest sum of coordinates along their axes."""
    buckets, sums = np.zeros((len(vectors), 1), np.int64), np.zeros((len(vectors), 1))
    for turn, some in enumerate(axes):
        turned = rotated(vectors, table, turn)[:, :some]
        signed = np.concatenate([turned, -turned], axis=1)
        sums = (sums[:, :, None] + signed[:, None]).reshape(len(vectors), -1)
        buckets = (buckets[:, :, None] * (2 * some) + np.arange(2 * some)).reshape(len(vectors), -1)
        best = np.argsort(-sums, axis=1, kind="stable")[:, :count]
        sums, buckets = np.take_along_axis(sums, best, axis=1), np.take_along_axis(buckets, best, axis=1)
    return buckets


def buckets(vector: Column | str, count: Column | str, tables: int, effort: float | None = None) -> Column:
    """For each table an array of the vector's nearest buckets: one, or with ``effort`` as many as a query looks into.

    ``count`` is the number of vectors of the same length.
    """

    @F.arrow_udf("array<array<long>>")
    def hashed(vectors: pa.Array, counts: pa.Array) -> pa.Array:
        sizes, counts = vectors.value_lengths().to_numpy(zero_copy_only=False), counts.to_numpy()
        found = np.empty(len(vectors), object)
        for size in np.unique(sizes).tolist():
            rows = np.flatnonzero(sizes == size)
            total = int(counts[rows[0]])
            axes, wanted = hash_axes(total, size), 1 if effort is None else probes(total, size, effort)
            step = max(1, 2_000_000 // (wanted * 2 * _width(size)))
            for some in np.split(rows, range(step, len(rows), step)):
                flat = vectors.take(pa.array(some)).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(some), size)
                flat /= np.abs(flat).max(axis=1, keepdims=True)
                each = np.stack([nearest_buckets(flat, t, axes, wanted) for t in range(tables)], axis=1)
                for row, near in zip(some, each):
                    found[row] = near.tolist()
        return pa.array(found.tolist(), pa.list_(pa.list_(pa.int64())))

    return hashed(vector, count)


def nearest_in(vectors: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The ``k`` vectors nearest to each query, ties to the smaller id; a query's own row doesn't count."""
    if not (len(vectors) and len(queries)):
        return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
    vectors = vectors.sort_by("vec_id")
    ids, query_ids = vectors["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
    points, asked = (
        np.asarray(t["vector"].combine_chunks().flatten()).astype(float).reshape(len(t), -1) for t in (vectors, queries)
    )
    found = []
    step = max(1, 2_000_000 // points.size)
    for i in range(0, len(asked), step):
        own = query_ids[i : i + step, None]
        distance = np.sqrt(((asked[i : i + step, None] - points) ** 2).sum(axis=2))
        distance[own == ids] = np.inf
        order = np.argsort(distance, axis=1, kind="stable")[:, :k]
        score = np.take_along_axis(distance, order, axis=1)
        there = own != ids[order]
        found.append((np.broadcast_to(own, order.shape)[there], ids[order][there], score[there]))
    return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))


def _nearest_of_buckets(placed: DataFrame, probing: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest vectors in the probed buckets for each query: query_id and found, an array of (score, vec_id).

    ``placed`` has vectors and ``probing`` queries, both with vec_id, vector, size, table and bucket.
    """

    def pieces(rows: DataFrame, size: int, name: str) -> DataFrame:
        return rows.groupBy(*_BUCKET).agg(F.ceil(F.count("*") / size).cast("int").alias(name))

    # One row for each bucket, and a table has about as many as the square root of the number of vectors.
    cuts = F.broadcast(stored(pieces(placed, BLOCK_VECTORS, "blocks").join(pieces(probing, BLOCK_QUERIES, "parts"), _BUCKET)))
    own, every = "cast(pmod(xxhash64(vec_id), {0}) as int)", "explode(sequence(0, {0} - 1))"
    index = placed.join(cuts, _BUCKET).withColumn("block", F.expr(own.format("blocks"))).withColumn("part", F.expr(every.format("parts")))
    asked = probing.join(cuts, _BUCKET).withColumn("part", F.expr(own.format("parts"))).withColumn("block", F.expr(every.format("blocks")))
    columns = [*_KEYS, "vec_id", "vector"]
    found = (
        index.select(*columns).groupBy(*_KEYS)
        .cogroup(asked.select(*columns).groupBy(*_KEYS))
        .applyInArrow(lambda v, q: nearest_in(v, q, k), "query_id long, vec_id long, score double")
    )
    return found.groupBy("query_id").agg(F.slice(F.sort_array(F.collect_set(F.struct("score", "vec_id"))), 1, k).alias("found"))


def neighbours(
    vectors: DataFrame, is_query: Column, id_column: str = "vec_id", vector_column: str = "embedding",
    k: int = 10, tables: int = TABLES, effort: float = EFFORT,
) -> DataFrame:
    """The ``k`` nearest vectors found for each row that ``is_query`` marks: query_id, rank (from 1), vec_id and
    score, the Euclidean distance in double precision.  Nearest first, ties to the smaller id.

    Vectors that are null, zero or hold null or non-finite components take no part.  Vectors are compared with those
    of the same length only.  Repeated rows count once.  Ids must not be null; other columns are ignored.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).alias("vector"), is_query.alias("asked")).where(usable)
    columns = ["vec_id", "vector", F.size("vector").alias("size")]
    queries = rows.where("asked").select(*columns).distinct()
    # One more than k, since a query doesn't find itself.
    smallest = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    index = stored(rows.select(*columns).distinct().withColumn("place", smallest).where(F.col("place") <= k + 1).drop("place"))
    # At most one row for each length.
    counts = F.broadcast(index.groupBy("size").count())

    def in_buckets(some: DataFrame, effort: float | None) -> DataFrame:
        hashed = stored(some.join(counts, "size").withColumn("tables", buckets("vector", "count", tables, effort)))
        return hashed.select("vec_id", "vector", "size", F.posexplode("tables").alias("table", "near")).withColumn("bucket", F.explode("near"))

    ranked = stored(_nearest_of_buckets(in_buckets(index, None), in_buckets(queries, effort), k)).where(F.size("found") == k)
    short = stored(queries.join(ranked.select(F.col("query_id").alias("vec_id")), "vec_id", "left_anti"))
    if not short.isEmpty():
        one_bucket = {"table": F.lit(0), "bucket": F.lit(0)}
        everything = index.join(F.broadcast(short.select("size").distinct()), "size", "left_semi")
        ranked = ranked.unionByName(_nearest_of_buckets(everything.withColumns(one_bucket), short.withColumns(one_bucket), k))
    return ranked.select("query_id", F.posexplode("found").alias("pos", "near")).select(
        "query_id", (F.col("pos") + 1).alias("rank"), "near.vec_id", "near.score"
    )
