"""Ranked lexical search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from area_analytics.llm import ranked_search
from area_analytics.llm.ranked_search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]+", lambda m: m.group().lower(), t) for t in TERM.findall(text or "")]


def brute_force(items, documents, k):
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in documents]
    counted = [(doc_id, c, c.total()) for doc_id, c in counted if c]
    total, length = len(counted), sum(n for _, _, n in counted)
    df = Counter(term for _, c, _ in counted for term in c)
    wanted = {}
    for item_id, text in items:
        wanted.setdefault(item_id, set()).update(terms(text))
    found = []
    for item_id, own in wanted.items():
        scored = []
        for doc_id, c, n in counted:
            m = 50 + (50 * n * total) // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 20 * m)) for t in own if c[t])
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0))
        found += [(item_id, rank, None if no_id else doc_id, -s) for rank, (s, no_id, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(found, key=str)


def items_of(spark, rows):
    return spark.createDataFrame(rows, "item_id bigint, text string")


def test_odd_documents_equal_full_scoring(spark, documents, monkeypatch):
    monkeypatch.setattr(ranked_search, "DOCUMENTS_IN_BLOCK", 7)
    monkeypatch.setattr(ranked_search, "SCORED_TOGETHER", 2)
    monkeypatch.setattr(ranked_search, "ITEMS_IN_BLOCK", 4)
    rows = [(row.doc_id, row.text) for row in documents.collect()]
    rng = random.Random(1)
    long_text = rows[8][1] if rows[8][1] else "a"
    items = [(i, " ".join(rng.sample(long_text.split(), min(90, len(long_text.split()))))) for i in range(3)]
    items += [(10, rows[4][1]), (10, "IT's Été 12"), (11, None), (12, ""), (13, "zzzzzzzz"), (14, "日本語 σίσυφος Σίσυφος"), (15, "12"), (15, "12")]
    found = best_documents(items_of(spark, items), documents, 5)
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(items, rows, 5)


def test_common_terms_rare_terms_and_ties(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(rng.choices(words, weights=[1 / (j + 1) for j in range(60)], k=rng.randint(1, 30)))) for i in range(800)]
    rows += [(1000 + i, rows[5][1]) for i in range(60)]
    items = [(i, " ".join(rng.sample(words, 12))) for i in range(12)] + [(50, rows[5][1])]
    found = best_documents(items_of(spark, items), spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5), 50)
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(items, rows, 50)


@pytest.mark.parametrize("texts", [[], [(1, None), (2, " .,")]])
def test_nothing_to_find(spark, texts):
    documents = spark.createDataFrame(texts, "doc_id bigint, text string")
    assert best_documents(items_of(spark, [(1, "a b")]), documents, 5).count() == 0
    assert best_documents(items_of(spark, []), documents, 5).count() == 0
