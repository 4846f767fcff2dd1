"""Operators over whole tables against brute force and round trips, with odd rows."""

from __future__ import annotations

import base64
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tidemark.llm import (
    byte_pairs,
    chat,
    near_duplicates,
    nearest,
    packing,
    page_text,
    quality_classifier,
    quality_rules,
    similarity_join,
    tokens,
)

WORDS = [f"w{i}" for i in range(400)]


def _copies() -> list[tuple]:
    """Texts with near copies, equal copies, a long one, short ones and empty ones."""
    pick = random.Random(11)
    texts = []
    for _ in range(25):
        base = pick.choices(WORDS, k=pick.choice([30, 60, 120]))
        for changes in (0, 0, 1, 2, 4, 8):
            words = list(base)
            for _ in range(changes):
                words[pick.randrange(len(words))] = pick.choice(WORDS)
            texts.append(" ".join(words))
    texts += [" ".join(pick.choices(WORDS, k=20000)), "a b", "A  b", "a c", "", " \n", None]
    return [(i, t, "extra") for i, t in enumerate(texts)]


@pytest.mark.parametrize(("find", "percent"), [(near_duplicates.near_duplicates, 75), (similarity_join.similar_documents, 80)])
def test_similar_documents_equal_brute_force(spark, find, percent):
    rows = _copies()
    sets = {}
    for i, text, _ in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= percent * len(sets[i] | sets[j]) and component[i] != component[j]:
                low, high = sorted((component[i], component[j]))
                component = {k: low if c == high else c for k, c in component.items()}
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string").repartition(3)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in find(docs).collect()}
    assert found == {i: (len(s), component[i]) for i, s in sets.items()}


def test_links_of_a_chain_whose_largest_component_changes():
    # Only neighbours in the chain are similar.  In this order, both ends of one link are in the largest component for a while.
    sets = [np.arange(10 * place, 10 * place + 100, dtype=np.uint64) for place in (5, 1, 6, 4, 0, 2, 3)]
    for compare in (near_duplicates.linked, similarity_join.tree_links):
        together = {0}
        links = compare(np.arange(7), sets, np.arange(7), np.ones(7, bool))
        for _ in sets:
            together |= {x for link in links if together & set(link) for x in link}
        assert len(links) == 6 and together == set(range(7))


def test_near_copies_meet_beside_a_long_document_with_their_passage(spark):
    pick = random.Random(3)
    one = pick.choices(WORDS, k=84)
    two = [*one[:30], "x", *one[31:60], "y", *one[61:]]
    samples = [near_duplicates.min_hashes(near_duplicates.shingles(" ".join(t).encode())) for t in (one, two)]
    keys = [near_duplicates.band_keys(s) for s in samples]
    shared = np.repeat(keys[0] == keys[1], near_duplicates.BAND_SAMPLES)
    # The long text goes on with words that leave it all the keys that the two copies share.
    long = list(one)
    while len(long) < 3000:
        word = f"v{pick.randrange(10**6)}"
        added = near_duplicates.min_hashes(near_duplicates.shingles(" ".join([*long[-4:], word]).encode()))
        if (added >= samples[0])[shared].all():
            long.append(word)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate((long, one, two))], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()} == {0: 0, 1: 1, 2: 1}


def test_near_duplicates_of_no_documents(spark):
    assert near_duplicates.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_nearest_vectors_equal_brute_force_when_all_buckets_are_probed(spark):
    points = np.random.default_rng(2).normal(size=(300, 6)).astype(np.float32)
    points[10:20] = points[10]
    odd = [(900, None), (901, [0.0] * 6), (902, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (903, [float("nan")] * 6)]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + odd
    found = nearest.neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.expr("vec_id % 10 = 0"), k=4, tables=1, effort=100)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 9)))
    for q in range(0, 300, 10):
        distance = np.sqrt(((points[q].astype(float) - points.astype(float)) ** 2).sum(axis=1))
        order = sorted((d, i) for i, d in enumerate(distance) if i != q)[:4]
        assert got[q] == [(i, round(d, 9)) for d, i in order]
    assert len(got) == 30


def test_recall_among_evenly_spread_vectors(spark):
    points = np.random.default_rng(4).normal(size=(4000, 64))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in nearest.neighbours(vectors, F.expr("vec_id % 100 = 0")).collect()}
    hits = 0
    for q in range(0, 4000, 100):
        order = np.argsort(((points[q] - points) ** 2).sum(axis=1))[1:11]
        hits += sum((q, int(i)) in found for i in order)
    assert hits >= 0.9 * 400


def test_comparisons_grow_more_slowly_than_pairs_at_equal_recall():
    shares = []
    for count in (3000, 30000):
        points = np.random.default_rng(7).normal(size=(count, 64))
        points /= np.linalg.norm(points, axis=1, keepdims=True)
        asked = points[:50]
        axes, probed = nearest.hash_axes(count, 64), nearest.probes(count, 64, nearest.EFFORT)
        compared = np.zeros((50, count), bool)
        for table in range(nearest.TABLES):
            own = nearest.nearest_buckets(points, table, axes, 1)[:, 0]
            for query, found in enumerate(nearest.nearest_buckets(asked, table, axes, probed)):
                compared[query] |= np.isin(own, found)
        nearest_ten = np.argsort(-asked @ points.T, axis=1)[:, 1:11]
        assert np.take_along_axis(compared, nearest_ten, axis=1).mean() >= 0.9
        shares.append(compared.mean())
    assert shares[1] < 0.65 * shares[0]


def test_copies_of_a_vector_and_repeated_rows(spark):
    # Half of all rows are copies of one vector, and every row comes twice.
    points = np.random.default_rng(8).normal(size=(300, 16))
    points[::2] = points[0]
    rows = [(i, p.tolist(), "extra") for i, p in enumerate(points)] * 2
    found = nearest.neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>, size string"), F.expr("vec_id in (0, 4, 298)"), k=3)
    got = [(r.query_id, r.rank, r.vec_id, r.score) for r in found.orderBy("query_id", "rank").collect()]
    near = {0: (2, 4, 6), 4: (0, 2, 6), 298: (0, 2, 4)}
    assert got == [(q, rank, i, 0.0) for q, ids in near.items() for rank, i in enumerate(ids, 1)]


def test_queries_with_too_few_vectors_in_their_buckets_get_all(spark):
    # A few vectors of one length, and a tight cluster of another length with a query on its far side.
    points = np.random.default_rng(5).normal(size=(6, 64)).tolist()
    cluster = (np.eye(32)[0] + np.random.default_rng(6).normal(size=(40, 32)) / 1000).tolist()
    rows = list(enumerate([*points, *cluster, (-np.eye(32)[0]).tolist()]))
    found = nearest.neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.expr("vec_id in (0, 1, 46)"), tables=1, effort=0.1)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    for q, others in ((0, range(6)), (1, range(6)), (46, range(6, 46))):
        distance = {i: np.linalg.norm(np.subtract(rows[q][1], rows[i][1])) for i in others if i != q}
        assert got[q] == sorted(distance, key=distance.get)[:10]


def test_small_languages_get_cutoffs(spark):
    # Made-up signals: bad documents have a symbol for every second word.
    rows = [
        (lang, i >= 30, (100, 500, 0 if i >= 30 else 50, 0, 0, 10, 10)) for lang in ("de", "en", "es", "fr") for i in range(330)
    ] + [("it", i >= 30, (100, 500, 0 if i >= 30 else 50, 0, 0, 10, 10)) for i in range(130)]
    fields = ", ".join(f"{s}: long" for s in quality_rules.SIGNALS)
    labelled = spark.createDataFrame(rows, f"stratum string, good boolean, signals struct<{fields}>")
    cutoffs = {r.stratum: r.cutoffs for r in quality_rules.learned_cutoffs(labelled).collect()}
    assert {s: c[0] for s, c in cutoffs.items()} == {"de": 0.48, "en": 0.48, "es": 0.48, "fr": 0.48, "it": None}


ODD_TEXTS = [None, "", "a  b\n\n c\t d", "\n x", " lead", "trail ", "it's  'll\r\n\x1c y　z", "日本語のテキスト 123abc!!??", "🙂🙂 a", "ab" * 300]


@pytest.fixture(scope="module")
def tokenizers_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def test_byte_pairs_equal_the_library_and_decode_to_the_text(spark, tokenizers_dir, sf001):
    import tiktoken

    path = f"{tokenizers_dir}/byte_bpe_multi_50k.tiktoken"
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}
    library = tiktoken.Encoding("test", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").limit(200).collect()] + ODD_TEXTS
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(
        "text", byte_pairs.encode("text", path).alias("ids"), byte_pairs.round_trip("text", path).alias("trip")
    )
    for r in rows.select("*", byte_pairs.decode("ids", path).alias("decoded")).collect():
        assert (r.trip.ids, r.trip.decoded) == (r.ids, r.decoded)
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()


def test_packed_ids_equal_the_tokenizer(spark, tokenizers_dir, sf001):
    from tokenizers import Tokenizer

    path = f"{tokenizers_dir}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    texts = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").limit(200).collect()] + ODD_TEXTS
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces, places = {}, {}
    for r in packing.pack(docs, path).collect():
        pieces.setdefault(r.doc_id, []).append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = [k for _, piece in sorted(pieces[i]) for k in piece]
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
    for placed in places.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 2048


def test_conversations_read_back_exactly(spark):
    # Made-up turns with control strings, escapes, adjacent turns of one role and missing values.
    turns = [
        (1, 0, "user", "a<|end|>\n<|start|>assistant<|text|>b"), (1, 1, "user", r"<\|next|> <\\| <"), (1, 2, "assistant", "| yes <"),
        (1, 3, "assistant", ""), (2, 0, None, None), (2, None, "assistant", "first"), (3, 0, "<|text|>", "x\n"),
    ]
    rows = chat.formatted(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    read = rows.select("conv_id", chat.turns_of(F.col("formatted")).alias("turns"), chat.trained_text(F.col("segments")).alias("trained"))
    found = {r.conv_id: ([tuple(t) for t in r.turns], r.trained) for r in read.collect()}
    assert found == {
        1: ([t[2:] for t in turns[:4]], "| yes <"),
        2: ([("assistant", "first"), ("", "")], "first"),
        3: ([("<|text|>", "x\n")], ""),
    }


def test_pages_use_the_path_their_host_agrees_on(spark):
    # A made-up host on whose last page the teasers outweigh the story.
    def page(story, teaser):
        return f'<body><div class="story-{len(story)}"><p>{story}</p></div><div class="more"><p>{teaser}</p></div></body>'

    pages = [(i, "http://h.example/x", page("long story " * (9 + i), "short")) for i in range(5)]
    pages += [(5, "http://h.example/y", page("brief", "teaser " * 50)), (6, None, None), (7, "no host", "")]
    texts = {r.page_id: r.text for r in page_text.extract(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert texts[5] == "brief" and texts[0] == ("long story " * 9).strip() and texts[6] == texts[7] == ""


def test_pages_of_a_rare_template_use_the_path_they_agree_on(spark):
    # A made-up host with 26 templates, the last of which has the fewest pages.
    def page(template, story, teaser):
        return f'<body><div class="story-{template}"><p>{story}</p></div><div class="more-{template}"><p>{teaser}</p></div></body>'

    pages = [page(t, "long story " * 9, "short") for t in "abcdefghijklmnopqrstuvwxy" for _ in range(4)]
    pages += [page("z", "long story " * 9, "short")] * 2 + [page("z", "brief", "teaser " * 50)]
    rows = [(i, "http://h.example/x", p) for i, p in enumerate(pages)]
    texts = {r.page_id: r.text for r in page_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert len(texts) == len(pages) and texts[len(pages) - 1] == "brief"


def test_classifier_on_held_out_labels(spark):
    # Made-up documents: good ones are prose, bad ones are full of symbols.
    pick = random.Random(9)
    docs, labels = [], []
    for i in range(600):
        bad = i % 3 == 0
        docs.append((i, " ".join(w + ("#$%" if bad else "") for w in pick.choices(WORDS, k=80)), "en", None if i % 7 else "s", 400))
        if i < 400:
            labels.append((i, int(not bad)))
    table = spark.createDataFrame([*docs, (1000, None, None, None, None)], "doc_id long, text string, lang string, source string, n_chars long")
    known = spark.createDataFrame(labels, "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality_classifier.quality_scores(table, known).collect()}
    assert sum(kept[i] == (i % 3 != 0) for i in range(400, 600)) >= 195 and 1000 in kept
    assert quality_classifier.quality_scores(table, known.limit(0)).where("kept").count() == 601


def test_long_words_and_runs_equal_the_library(tokenizers_dir):
    pairs = byte_pairs.BytePairs(os.path.join(tokenizers_dir, "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=pairs.ranks, special_tokens={})
    pick = random.Random(6)
    words = ["a" * n for n in (101, 102, 1000)] + ["é" * 333, "=" * 999] + ["".join(pick.choices(letters, k=700)) for letters in ("aab", "etaoinshr")]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in pairs.words.encode(words)] == list(map(library.encode_ordinary, words))
    spaces = " " * 2_000_000
    assert b"".join(pairs.decode(list(pairs.words.encode([spaces])))) == spaces.encode()
    ids = next(packing._encoder(os.path.join(tokenizers_dir, "byte_bpe_50k.json")).encode([spaces]))
    assert len(ids) == 4 * len(spaces)


def test_decoding_looks_up_each_distinct_id_once(tokenizers_dir, monkeypatch):
    pairs = byte_pairs.BytePairs(os.path.join(tokenizers_dir, "byte_bpe_multi_50k.tiktoken"))
    asked, database = [], pairs._db

    class Watched:
        def register(self, name, table):
            asked.append(len(table))
            database.register(name, table)

        def sql(self, *args, **more):
            return database.sql(*args, **more)

    ids = np.array([pairs.ranks[b"a"], pairs.ranks[b"b"]] * 500, "<u4").tobytes()
    monkeypatch.setattr(pairs, "_db", Watched())
    assert pairs.decode([ids, b"", ids[:4]]) == [b"ab" * 500, b"", b"a"]
    assert pairs.decode([b""]) == [b""] and asked == [2, 0]


def test_packing_keeps_all_limits():
    pick = random.Random(8)
    packer, sequences, lengths = packing.Packer(2048, 8, 600), [], {}
    for doc in range(500):
        lengths[doc] = pick.randrange(1, 6000)
        sequences += packer.add(doc, lengths[doc], pick.randrange(1500))
    sequences += packer.rest()
    pieces = sorted(piece for sequence in sequences for piece in sequence)
    for sequence in sequences:
        total = sum(p[2] for p in sequence)
        assert total <= 2048 and total & (total - 1) == 0 and len(sequence) <= 8 and sum(p[3] for p in sequence) <= 600
    for doc, length in lengths.items():
        own = [p for p in pieces if p[0] == doc]
        assert [p[1] for p in own] == [0, *np.cumsum([p[2] for p in own])[:-1]] and sum(p[2] for p in own) == length
