"""Near-duplicate documents: banded MinHash candidates, odd sketches, exact confirmation.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of at least 0.75.  Linked documents form components.

1. Every document gets MinHash samples of its shingle set, band keys made from
   groups of samples, and an odd sketch: a bitmap in which each sample flips one
   bit.  The bits in which two sketches differ estimate how many samples differ,
   precisely so for similar documents.
2. Documents with equal sets are represented by their smallest id from here on.
3. In each band, documents with equal keys and like lengths are compared with the
   smallest of them by odd sketch.  The pairs that are not clearly dissimilar form
   rough groups.  The lengths keep near copies that are mostly a common passage from
   meeting only longer documents with that passage.
4. The documents of a rough group are compared on their full shingle sets, as
   ``group_links`` describes.
5. The links' connected components are the result.

No step emits the pairs of a group, and no document is left out of a comparison
because its group is large.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import stored
from tidemark.llm.group_links import connected, group_links, shingles
from tidemark.llm.words import mixed

SIMILARITY_PERCENT = 75
# With 40 bands of 5 samples, a pair of similarity 0.75 shares a key with probability 0.99998.
BANDS, BAND_SAMPLES = 40, 5
SKETCH_BITS = 512
# Estimates below it (at least 7 standard deviations under 0.75) mean a key shared by chance.
ROUGH_SIMILARITY = 0.45

_random = np.random.default_rng(20)
_SAMPLES = BANDS * BAND_SAMPLES
_FLIPS = _random.integers(0, 2**32, (_SAMPLES, 1), dtype=np.uint32)
_FACTORS = _random.integers(0, 2**31, (_SAMPLES, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_PLACES = _random.integers(0, 2**63, _SAMPLES, dtype=np.uint64)

_SIGNATURE = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, sketch array<long>"


def min_hashes(values: np.ndarray) -> np.ndarray:
    """The smallest value of a non-empty set under each of the sampling permutations."""
    short = (values >> np.uint64(32)).astype(np.uint32)
    parts = [((short[i : i + 2048] ^ _FLIPS) * _FACTORS).min(axis=1) for i in range(0, len(short), 2048)]
    return reduce(np.minimum, parts)


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """A bitmap (64-bit words) in which each sample has flipped one bit."""
    places = mixed(samples.astype(np.uint64) ^ _PLACES) % np.uint64(SKETCH_BITS)
    bits = (np.bincount(places.astype(np.int64), minlength=SKETCH_BITS) & 1).astype(np.uint8)
    return np.packbits(bits).view(np.int64)


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One key for each band, made of the band's samples and its number."""
    groups = samples.astype(np.uint64).reshape(BANDS, BAND_SAMPLES)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(BAND_SAMPLES):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + groups[:, k])
    return keys.view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in _SIGNATURE.split(", ")]
    for batch in batches:
        rows: list[tuple] = []
        for doc_id, text in zip(batch[0].to_pylist(), batch[1].cast(pa.binary()), strict=True):
            values = shingles(text.as_py())
            if not len(values):
                rows.append((doc_id, 0, None, None, None, None))
                continue
            samples = min_hashes(values)
            order = np.arange(len(values), dtype=np.uint64)
            set_a, set_b = int(values.sum().view(np.int64)), int(np.bitwise_xor.reduce(mixed(values + order)).view(np.int64))
            rows.append((doc_id, len(values), set_a, set_b, band_keys(samples), odd_sketch(samples)))
        kinds = [pa.int64()] * 4 + [pa.list_(pa.int64())] * 2
        columns = list(zip(*rows, strict=True)) or [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def linked(ids: np.ndarray, sets: list[np.ndarray], component: np.ndarray, asks: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect the documents with similar sets, given the components they are in.

    A document's set is compared with all others at once.  If all documents ask for their links, only
    those outside the largest component need it, since every link between two components has an
    end there.  Another component can become the largest, so documents that were passed over are
    looked at again until all those outside of the final one have been compared.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)])[:-1]
    _, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    _, component = np.unique(component, return_inverse=True)
    marked = np.zeros(numbers.max() + 1, np.int64)
    links: list[tuple[int, int]] = []
    passing, largest = bool(asks.all()), -1
    compared = ~asks
    while len(waiting := np.flatnonzero(~compared & (component != largest))):
        for i in waiting:
            if component[i] == largest:
                continue
            compared[i] = True
            own = numbers[starts[i] : starts[i] + sizes[i]]
            marked[own] = 1
            common = np.add.reduceat(marked[numbers], starts)
            marked[own] = 0
            similar = np.flatnonzero(100 * common >= SIMILARITY_PERCENT * (sizes[i] + sizes - common))
            joined, firsts = np.unique(component[similar], return_index=True)
            new = joined != component[i]
            if new.any():
                links += [(int(ids[i]), int(ids[similar[k]])) for k in firsts[new]]
                component[np.isin(component, joined)] = component[i]
                if passing:
                    largest = np.bincount(component).argmax()
    return links


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (the smallest id it is
    connected with, itself included) and kept (true for that smallest id).

    Texts that are null, empty or blank have no shingles and no links.  Repeated rows of
    an id keep their rows and belong together.  Other columns are ignored; ids must not be null.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    signatures = stored(texts.mapInArrow(_signatures, _SIGNATURE))
    equal = ["set_a", "set_b", "n_shingles"]
    classes = signatures.where("n_shingles > 0").groupBy(*equal).agg(F.min("doc_id").alias("first_id"))
    classes = stored(classes)
    firsts = classes.select(F.col("first_id").alias("doc_id"))
    distinct = stored(signatures.select("doc_id", "n_shingles", "bands", "sketch").join(firsts, "doc_id", "left_semi"))

    # Similar sets differ in size by a factor of 4/3 at most, so they share one of their two length classes.
    length = F.floor(F.log("n_shingles") / float(np.log(100 / SIMILARITY_PERCENT)))
    classes_of_length = F.array(length, length + 1)
    keyed = distinct.select("doc_id", F.explode(classes_of_length).alias("length"), "bands").select(
        "doc_id", F.explode(F.transform("bands", lambda band: band.bitwiseXOR(F.col("length")))).alias("band")
    )
    shared = keyed.groupBy("band").agg(F.min("doc_id").alias("center"), F.max("doc_id").alias("last")).where("center < last")
    pairs = keyed.join(shared.select("band", "center"), "band").where("doc_id <> center").select("doc_id", "center").distinct()
    sketches = distinct.select("doc_id", "sketch")
    differing = F.aggregate(
        F.zip_with("sketch", "center_sketch", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda x, y: x + y
    )
    # Two sketches of _SAMPLES samples differ in 2 * _SAMPLES * (1 - similarity) flips on average.
    most_flips = 2 * _SAMPLES * (1 - ROUGH_SIMILARITY)
    most_bits = SKETCH_BITS / 2 * (1 - np.exp(-2 * most_flips / SKETCH_BITS))
    rough = (
        pairs.join(sketches, "doc_id")
        .join(sketches.select(F.col("doc_id").alias("center"), F.col("sketch").alias("center_sketch")), "center")
        .where(differing <= float(most_bits))
        .select(F.col("doc_id").alias("a"), F.col("center").alias("b"))
    )
    groups = connected(rough)
    members = groups.withColumnRenamed("node", "doc_id").join(distinct.select("doc_id", "n_shingles"), "doc_id")
    components = connected(group_links(texts, members.withColumnRenamed("component", "group"), linked))

    found = classes.join(components, classes.first_id == components.node, "left").select(
        *equal, F.coalesce("component", "first_id").alias("component_id")
    )
    return (
        signatures.select("doc_id", *equal)
        .join(found, equal, "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.expr("doc_id = component_id"))
    )
