"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from oeekit.llm import ranked_search as r

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def by_hand(items, docs, count):
    terms = lambda text: re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    held = [(doc, Counter(terms(text))) for doc, text in docs]
    held = [(doc, found, found.total()) for doc, found in held if found]
    n_docs, length = len(held), sum(n for _, _, n in held)
    df = Counter(term for _, found, _ in held for term in found)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in df.items()}
    out = []
    for item, text in items:
        scores = []
        for doc, found, n in held:
            m = 25 + 75 * n * n_docs // length
            score = sum(weight[t] * (10**9 * found[t] // (1000 * found[t] + 8 * m)) for t in terms(text) if t in found)
            if score > 0:
                scores.append((-score, doc is None, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores, key=lambda s: s[:2] + (s[2] or 0,))[:count], 1)]
    return out


@pytest.fixture(scope="module")
def items(prose):
    """Made-up questions, among them repeated, empty and null ones, and one with all ids repeated."""
    texts = [prose(30, i) for i in range(6)] + [prose(5, 3) * 3, "One TWO two漢字 É", None, "", "?!", "zzzz nowhere"]
    return [(i, t) for i, t in enumerate(texts)] + [(2, texts[2]), (None, texts[1])]


@pytest.mark.parametrize("block, bundle, count", [(4096, 256, 10), (3, 2, 4), (1, 1, 500)])
def test_scores_match_every_pair(spark, odd_docs, items, monkeypatch, block, bundle, count):
    monkeypatch.setattr(r, "BLOCK", block)
    monkeypatch.setattr(r, "BUNDLE", bundle)
    monkeypatch.setattr(r, "OWNERS", (0.1, 0.5, float("inf")))
    docs = odd_docs.where("doc_id IS NULL OR doc_id <> 28").withColumnRenamed("size", "score")
    asked = spark.createDataFrame(items, "item_id long, text string").repartition(2)
    found = r.ranked_search(asked, docs, count).collect()
    expected = by_hand(items, [(d.doc_id, d.text) for d in docs.collect()], count)
    key = lambda row: [(x is None, x or 0) for x in row]
    assert sorted(map(tuple, found), key=key) == sorted(expected, key=key) and found


def test_benchmark_items_over_the_documents_table(spark, small_tables):
    read = lambda name, *columns: [tuple(row) for row in spark.read.parquet(f"{small_tables}/{name}.parquet").select(*columns).collect()]
    found = r.benchmark_documents(spark, small_tables).collect()
    assert sorted(map(tuple, found)) == sorted(by_hand(read("benchmark", "item_id", "text"), read("documents", "doc_id", "text"), 10))


def test_very_long_text_counts_whole(spark, monkeypatch):
    monkeypatch.setattr(r, "COUNTED_BYTES", 1)
    docs = [(1, "red blue " * 400_000), (2, "red"), (3, "green " * 5)]
    items = [(7, "red red blue")]
    found = r.ranked_search(spark.createDataFrame(items, "item_id long, text string"), spark.createDataFrame(docs, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect())) == by_hand(items, docs, 10)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "red")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "red")], "item_id long, text string")
    assert r.ranked_search(items.limit(0), docs).count() == r.ranked_search(items, docs.limit(0)).count() == 0
