"""Filter audit, prefix tree, large groups of copies, pages and the whole pipeline, on small rows that the tests build."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm import filter_audit, group_links, near_duplicates, page_text, similarity_join
from tidemark.llm.prefix_tree import prefix_tree

WORDS = [f"w{i}" for i in range(3000)]


def test_bits_are_counted_like_one_by_one():
    words = np.random.default_rng(1).integers(0, 2**32, 1001, dtype=np.uint32)
    for part in (words, words[:2], words[:0]):
        assert filter_audit.bit_counts(part).tolist() == [int((part >> np.uint32(k) & np.uint32(1)).sum()) for k in range(32)]


def test_audit_equals_running_the_filters_in_every_order(spark):
    pick = random.Random(4)
    texts = [" ".join(pick.choices(WORDS[: pick.choice([40, 3000])], k=pick.choice([5, 120, 200]))) for _ in range(60)]
    texts = [t.upper() if pick.random() < 0.3 else t + " #" * (pick.random() < 0.3) for t in texts] + [None, "", texts[0], texts[1], texts[1]]
    rows = [(i, t, pick.choice(["en", None]), "x") for i, t in enumerate(texts)]
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(0, 60, 2)] + [(1, 1, None), (1, 0, 1), (999, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, part string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")

    failed = {}
    for i, text, lang, _ in rows:
        text = text or ""
        words = text.split()
        answers = (len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text),
                   any(c in "#$%&*|" for c in text), text in [t or "" for t in texts[:i]])
        failed[i] = (lang or "", {name for name, bad in zip("ABCDE", answers) if bad})
    expected, total = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for part in {p for p, _ in failed.values()}:
            left = {i for i, (p, _) in failed.items() if p == part}
            for step, name in enumerate(order, 1):
                removed = {i for i in left if name in failed[i][1]}
                all_failing = {i for i, (p, f) in failed.items() if p == part and name in f}
                left -= removed
                total[part, name] += len(removed)
                expected[part, order, step] = (
                    len(left), len(removed), len(all_failing) - len(removed), sum(failed[i][1] == {name} for i in all_failing),
                    len(removed & {i for i, q, _ in labels if q == 1}), len(removed & {i for i, _, t in labels if t == 1}),
                )
    found = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.audit(docs, marks).collect()}
    assert found == {k: (*v, total[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}
    assert filter_audit.audit(docs.limit(0), marks).count() == 0


def test_prefix_tree_equals_a_tree_built_by_hand(spark):
    pick = random.Random(9)
    # Conversations made up for the test: few different turns, so that many beginnings are shared.
    talks = {c: [("user", pick.choice("ab")) for _ in range(pick.randrange(12))] for c in range(60)}
    talks |= {c: talks[7] * 1 + [("user", "é" * 3)] * 9 for c in (100, 5000, 9000)} | {101: [("", "")]}
    rows = [(c, k or None, r, t, 1) for c, turns in talks.items() for k, (r, t) in enumerate(turns)]
    rows = [(c, k, None if r == "" else r, None if t == "" else t, x) for c, k, r, t, x in rows]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int").repartition(5)
    members = defaultdict(list)
    for c, talk in sorted(talks.items()):
        for d in range(len(talk) + 1):
            members[tuple(talk[:d])].append(c)
    children = Counter(k[:-1] for k in members if k)
    leaves, saved = Counter(), Counter()
    for node, ids in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(ids) - 1) * len(node[-1][1].encode()) if node else 0
    expected = {
        (ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), children[node], leaves[node], saved[node],
         hashlib.sha256(",".join(str(c) for c in ids if len(talks[c]) == len(node)).encode()).hexdigest())
        for node, ids in members.items()
    }
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    for block in (1, 4, 5):
        found = prefix_tree(turns, ids, block).collect()
        assert len(found) == len(expected) and set(map(tuple, found)) == expected
    assert prefix_tree(turns.limit(0)).count() == 0


@pytest.mark.parametrize(("compare", "percent"), [(near_duplicates.linked, 75), (similarity_join.tree_links, 80)])
def test_links_of_a_large_group_follow_its_size(spark, monkeypatch, compare, percent):
    monkeypatch.setattr(group_links, "BLOCK_SHINGLES", 3000)
    pick = random.Random(5)
    base = pick.sample(WORDS, 100)
    texts = []
    for i in range(300):  # one group in ten blocks; some of its documents are too different from all others
        words = list(base)
        for place in pick.sample(range(100), 30 if i % 50 == 0 else 1):
            words[place] = pick.choice(WORDS)
        texts.append((i, " ".join(words)))
    sets = [set(group_links.shingles(t.encode()).tolist()) for _, t in texts]
    component = list(range(300))
    for i in range(300):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) and component[i] != component[j]:
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    members = docs.select("doc_id", F.lit(0).cast("long").alias("group"), F.lit(96).cast("long").alias("n_shingles"))
    links = group_links.group_links(docs, members, compare).cache()
    found = {r.node: r.component for r in group_links.connected(links).collect()}
    assert [found.get(i, i) for i in range(300)] == component
    assert links.count() < 2 * 300


def test_pages_with_layout_classes_inline_adverts_and_deep_nesting():
    def text(html: str) -> str:
        return page_text.main_text(page_text.parse(html))[0]

    article = "<h1>Title</h1><p>" + "word " * 50 + "</p>"
    for name in ("layout has-sidebar", "post comments-open", "entry share-enabled"):
        assert text(f'<body><div class="{name}">{article}</div></body>').startswith("Title\nword")
    assert text('<div class="main-wrap"><header>Site</header><article><p>Some <span class="advert">buy <span>now</span></span>text</p></article></div>') == "Some text"
    assert text("<body>" + "<div>" * 50_000 + "deep") == "deep"


def _documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    # Odd rows: repeated ones, nulls, and columns with names that the stages use themselves.
    odd = docs.limit(1).select(F.lit(-1).cast("long").alias("doc_id"), *(F.lit(None).cast(t).alias(c) for c, t in docs.dtypes[1:]))
    return docs.unionByName(docs).unionByName(odd).withColumns({"kept": F.lit("k"), "signals": F.lit(1), "component_id": F.lit(2)})


def test_pipeline_stages_keep_columns_and_one_row_of_each_document(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = _documents(spark, data_root)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.dtypes == docs.dtypes, name
        assert stage(spark, docs.limit(0), folder).count() == 0, name
        if name == "near duplicates":
            ids = [r.doc_id for r in kept.select("doc_id").collect()]
            assert len(ids) == len(set(ids)) and set(ids) <= {r.doc_id for r in docs.select("doc_id").collect()}
    rejected = corpus_pipeline.drop_by_rules(spark, docs, folder)
    assert rejected.where("text is null or length(text) < 50").count() == 0
