"""Exact similarity join of documents on their five-word shingles, by signature trees.

Two documents are linked when their shingle sets have a Jaccard similarity of at least 0.8.
Nothing is estimated: each step only leaves out what cannot be part of a link.

1. Documents with equal sets are represented by their smallest id.
2. Linked sets differ in at most a fifth of their shingles.  So a document with more shingles than
   that which occur nowhere else has no link.  A fixed quarter of all shingles is enough to find most of them.
3. The others sort their shingles from rare to common.  Linked documents share one of their first
   shingles (a fifth of the set, and one more), so the documents that share such a shingle form a group.
4. The documents of a group are the leaves of a signature tree.  Each node holds the combined token bitmap and
   the range of set sizes of the documents below it.  Going down the tree from pairs of nodes, a pair
   is left out when the largest possible overlap of its documents is too small for a link, or when
   they are all connected already.  Only pairs of documents that remain are compared on their sets.
   ``group_links`` deals large groups to several tasks.
5. The links' connected components are the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import stored, with_small_side
from tidemark.llm.group_links import connected, group_links, shingles
from tidemark.llm.words import mixed

SIMILARITY_PERCENT = 80
# One of so many shingles is looked up in all other documents first; it must be below 100 / (100 - SIMILARITY_PERCENT).
SAMPLED_SHARE = 4
BITMAP_BITS = 1024
NODE_CHILDREN = 8
# Pairs of nodes looked at together, which bounds the memory of a walk.
_PAIRS_AT_ONCE = 20_000


class SignatureTree:
    """Token bitmaps and size ranges over documents, combined level by level; level 0 holds the documents."""

    def __init__(self, sets: list[np.ndarray]):
        sizes = np.array([len(s) for s in sets])
        bits = np.zeros((len(sets), BITMAP_BITS), bool)
        bits[np.repeat(np.arange(len(sets)), sizes), (np.concatenate(sets) % np.uint64(BITMAP_BITS)).astype(np.int64)] = True
        # A bit can stand for several tokens of one document; so many more may be common than bits are.
        spare = sizes - bits.sum(axis=1)
        self.levels = [(np.packbits(bits, axis=1).view(np.uint64), sizes, sizes, spare)]
        while len(self.levels[-1][1]) > NODE_CHILDREN:
            bitmaps, low, high, spare = self.levels[-1]
            firsts = np.arange(0, len(low), NODE_CHILDREN)
            self.levels.append((
                np.bitwise_or.reduceat(bitmaps, firsts), np.minimum.reduceat(low, firsts),
                np.maximum.reduceat(high, firsts), np.maximum.reduceat(spare, firsts),
            ))

    def can_link(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether documents below the nodes a and b can be similar, by their largest possible overlap."""
        bitmaps, low, high, spare = self.levels[level]
        common = np.bitwise_count(bitmaps[a] & bitmaps[b]).sum(axis=1).astype(np.int64) + np.minimum(spare[a], spare[b])
        common = np.minimum(common, np.minimum(high[a], high[b]))
        return 100 * common >= SIMILARITY_PERCENT * (np.maximum(low[a], common) + np.maximum(low[b], common) - common)

    def uniform(self, values: np.ndarray) -> list[np.ndarray]:
        """For each level, the value that all documents below a node have, or -1."""
        found = [values]
        for _ in self.levels[1:]:
            firsts = np.arange(0, len(found[-1]), NODE_CHILDREN)
            low, high = np.minimum.reduceat(found[-1], firsts), np.maximum.reduceat(found[-1], firsts)
            found.append(np.where(low == high, low, -1))
        return found


def tree_links(ids: np.ndarray, sets: list[np.ndarray], component: np.ndarray, asks: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect the documents with similar sets, given the components they are in.

    Pairs of which neither document asks are not looked at.
    """
    # The smallest shingle is a random sample, so similar sets mostly lie side by side.
    order = np.lexsort((ids, [len(s) for s in sets], [s[0] for s in sets]))
    ids, asks, sets = ids[order], asks[order], [sets[k] for k in order]
    component = np.unique(component, return_inverse=True)[1][order]
    tree = SignatureTree(sets)
    sizes = tree.levels[0][1]
    starts = np.concatenate([[0], np.cumsum(sizes)])[:-1]
    _, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(numbers.max() + 1, np.int64)
    links: list[tuple[int, int]] = []

    def compare(i: int, others: np.ndarray) -> None:
        """Link document i with those of the others that have similar sets and are not connected with it."""
        others = others[component[others] != component[i]]
        if not len(others):
            return
        own = numbers[starts[i] : starts[i] + sizes[i]]
        marked[own] = 1
        if 4 * len(others) > len(ids):
            common = np.add.reduceat(marked[numbers], starts)[others]
        else:
            common = np.array([marked[numbers[starts[j] : starts[j] + sizes[j]]].sum() for j in others])
        marked[own] = 0
        similar = others[100 * common >= SIMILARITY_PERCENT * (sizes[i] + sizes[others] - common)]
        joined, firsts = np.unique(component[similar], return_index=True)
        links.extend((int(ids[i]), int(ids[similar[k]])) for k in firsts)
        if len(joined):
            component[np.isin(component, joined)] = component[i]

    for i in range(1, len(ids)):
        if asks[i] or asks[i - 1]:
            compare(i, np.array([i - 1]))

    top = len(tree.levels) - 1
    a, b = np.triu_indices(len(tree.levels[top][1]))
    waiting = [(top, a, b)]
    silent = tree.uniform(asks.astype(np.int64))
    connections = tree.uniform(component)
    while waiting:
        level, a, b = waiting.pop()
        if len(a) > _PAIRS_AT_ONCE:
            waiting += [(level, a[_PAIRS_AT_ONCE:], b[_PAIRS_AT_ONCE:]), (level, a[:_PAIRS_AT_ONCE], b[:_PAIRS_AT_ONCE])]
            continue
        same = connections[level]
        open_pair = ((same[a] != same[b]) | (same[a] < 0)) & ((silent[level][a] != 0) | (silent[level][b] != 0))
        a, b = a[open_pair], b[open_pair]
        possible = tree.can_link(level, a, b)
        a, b = a[possible], b[possible]
        if level == 0:
            before = len(links)
            by_document = np.argsort(a, kind="stable")
            for rows in np.split(by_document, np.flatnonzero(np.diff(a[by_document])) + 1):
                if len(rows):
                    compare(a[rows[0]], b[rows])
            if len(links) > before:
                connections = tree.uniform(component)
        elif len(a):
            below = len(tree.levels[level - 1][1])
            step = np.arange(NODE_CHILDREN)
            shape = (len(a), NODE_CHILDREN, NODE_CHILDREN)
            x = np.broadcast_to((a[:, None] * NODE_CHILDREN + step)[:, :, None], shape).ravel()
            y = np.broadcast_to((b[:, None] * NODE_CHILDREN + step)[:, None, :], shape).ravel()
            inside = (x <= y) & (y < below)
            waiting.append((level - 1, x[inside], y[inside]))
    return links


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each document: the size of its set, two digests of it, and its sampled shingles."""
    for batch in batches:
        sets = [shingles(t.as_py()) for t in batch["text"].cast(pa.binary())]
        orders = [np.arange(len(s), dtype=np.uint64) for s in sets]
        columns = [
            batch["doc_id"],
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array([int(s.sum().view(np.int64)) for s in sets], pa.int64()),
            pa.array([int(np.bitwise_xor.reduce(mixed(s + o)).view(np.int64)) for s, o in zip(sets, orders, strict=True)], pa.int64()),
            pa.array([s[s % np.uint64(SAMPLED_SHARE) == 0].view(np.int64) for s in sets], pa.list_(pa.int64())),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_a", "set_b", "sampled"])


def _shingle_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = pa.array([shingles(t.as_py()).view(np.int64) for t in batch["text"].cast(pa.binary())], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], lists], ["doc_id", "shingles"])


def _groups(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Groups (doc_id, group, n_shingles) of documents that share one of their rarest shingles."""
    rows = candidates.count()
    lists = texts.join(with_small_side(candidates.select("doc_id"), rows), "doc_id", "left_semi").mapInArrow(
        _shingle_lists, "doc_id long, shingles array<long>"
    )
    single = stored(lists).select("doc_id", F.explode("shingles").alias("shingle"))
    common = single.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    # Shingles of one document only come first in its order, but can't be shared.
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy("n", "shingle"))
    shared = single.join(common, "shingle").select("doc_id", "shingle", place.alias("place"), F.count("*").over(Window.partitionBy("doc_id")).alias("n_shared"))
    first_places = F.expr(f"n_shingles - ceil(n_shingles * {SIMILARITY_PERCENT} / 100) + 1 - (n_shingles - n_shared)")
    rare = stored(
        shared.join(with_small_side(candidates, rows), "doc_id").where(F.col("place") <= first_places).select("doc_id", "shingle")
    )
    firsts = rare.groupBy("shingle").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).where("b < last")
    links = rare.join(firsts, "shingle").where("doc_id <> b").select(F.col("doc_id").alias("a"), "b").distinct()
    return connected(links).select(F.col("node").alias("doc_id"), F.col("component").alias("group")).join(candidates, "doc_id")


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest id it is connected with, itself included.

    Texts that are null, empty or blank have no shingles and no links.  A text of fewer than five
    words has one shingle, all of it.  Repeated rows of an id keep their rows and belong together.  Other
    columns are ignored; ids must not be null.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    signatures = stored(texts.mapInArrow(_signatures, "doc_id long, n_shingles long, set_a long, set_b long, sampled array<long>"))
    equal = ["set_a", "set_b", "n_shingles"]
    classes = stored(signatures.where("n_shingles > 0").groupBy(*equal).agg(F.min("doc_id").alias("first_id")))

    owners = signatures.select("set_a", F.explode("sampled").alias("shingle")).groupBy("shingle").agg(
        F.min("set_a").alias("set_a"), F.max("set_a").alias("last")
    )
    lonely = owners.where("set_a = last").groupBy("set_a").agg(F.count("*").alias("n_lonely"))
    most_lonely = f"100 * coalesce(n_lonely, 0) <= {100 - SIMILARITY_PERCENT} * n_shingles"
    candidates = stored(classes.join(lonely, "set_a", "left").where(most_lonely).select(F.col("first_id").alias("doc_id"), "n_shingles"))
    components = connected(group_links(texts, _groups(texts, candidates), tree_links))

    found = classes.join(components, classes.first_id == components.node, "left").select(
        *equal, F.coalesce("component", "first_id").alias("component_id")
    )
    return (
        signatures.select("doc_id", *equal)
        .join(found, equal, "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )
