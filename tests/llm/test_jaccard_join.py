"""Similar documents against comparing the shingle sets of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from area_analytics.llm import jaccard_join
from area_analytics.llm.jaccard_join import SizeBands, signatures, similar_documents

SCHEMA = "doc_id bigint, text string"


def shingle_set(text, words):
    own = (text or "").encode().lower().split()
    if not own:
        return frozenset()
    return frozenset(tuple(own[i : i + words]) for i in range(max(1, len(own) - words + 1)))


def brute_force(rows, words, percent):
    sets = [shingle_set(text, words) for _, text in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            root[find(a)] = find(b)
    groups = {}
    for i in range(len(rows)):
        groups.setdefault(find(i), []).append(rows[i][0])
    ids = {g: min((i for i in members if i is not None), default=None) for g, members in groups.items()}
    return sorted(((doc_id, len(s), ids[find(i)]) for i, ((doc_id, _), s) in enumerate(zip(rows, sets, strict=True))), key=str)


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"x{rng.random()}"
    return words


def made_up_texts(seed):
    """Families of edited copies with changes around the limit; all share a passage."""
    rng = random.Random(seed)
    passage = [f"p{i}" for i in range(50)]
    texts = []
    for size in [1, 3, 4, 7, 9, 12, 20, 30, 50, 80, 130, 200, 320, 500]:
        base = [f"w{rng.randrange(10**6)}" for _ in range(size)] + (passage if size > 40 else [])
        for _ in range(12):
            base = edited(rng, base, rng.randint(0, max(1, len(base) // 45)))
            texts.append(" ".join(base))
    return [(i, text) for i, text in enumerate(texts)]


@pytest.mark.parametrize(("words", "percent", "dense"), [(4, 85, 100), (5, 80, 3), (1, 85, 2)])
def test_equals_comparing_all_pairs(spark, monkeypatch, words, percent, dense):
    monkeypatch.setattr(jaccard_join, "DENSE_SIGNATURE", dense)
    rows = made_up_texts(words)
    found = similar_documents(spark.createDataFrame(rows, SCHEMA).repartition(4), words, percent)
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(rows, words, percent)


def test_only_texts_to_compare_are_shuffled(spark, monkeypatch):
    """Sets that have just a passage in common share signatures, but are told apart without their texts."""
    moved = []

    def few_texts(texts, wanted, pick=jaccard_join._few_texts):
        moved.append(sorted(row.text for row in pick(texts, wanted).collect()))
        return pick(texts, wanted)

    monkeypatch.setattr(jaccard_join, "_few_texts", few_texts)
    passage = " ".join(f"p{i}" for i in range(60))
    texts = [f"{passage} " + " ".join(f"w{i}-{j}" for j in range(60)) for i in range(200)]
    alike = [texts[7], texts[7] + " more"]
    rows = list(enumerate([*texts, alike[1], *texts[:20]]))
    found = {row.doc_id: row.component_id for row in similar_documents(spark.createDataFrame(rows, SCHEMA), 4, 85).collect()}
    assert found == {i: 7 if i == 200 else i if i < 200 else i - 201 for i in range(221)}
    assert moved[0] == alike


def test_picked_texts_come_once(spark):
    texts = spark.range(6000).select(F.concat(F.lit("text "), F.col("id") % 3000).alias("text"))
    wanted = texts.where("text LIKE '%77'").select(F.xxhash64("text").alias("text_id")).distinct()
    picked = [row.text for row in jaccard_join._few_texts(texts, wanted).collect()]
    assert len(picked) == len(set(picked)) < 60
    assert {f"text {i}" for i in range(77, 3000, 100)} <= set(picked)


def test_odd_documents(documents):
    rows = [(row.doc_id, row.text) for row in documents.collect()]
    found = similar_documents(documents, 4, 85)
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(rows, 4, 85)


def test_no_documents(no_documents):
    assert similar_documents(no_documents).count() == 0


@pytest.mark.parametrize("size", [1, 2, 6, 7, 8, 13, 40, 150, 1000])
def test_sets_at_the_limit_share_signatures(size):
    rng, bands = np.random.default_rng(size), SizeBands(85)
    for _ in range(30):
        one = rng.integers(0, 2**63, size, dtype=np.uint64)
        drop = int(rng.integers(0, size + 1))
        while 100 * (size - drop) < 85 * (size + drop):
            drop -= 1
        other = np.concatenate([one[drop:], rng.integers(0, 2**63, drop, dtype=np.uint64)])
        (a, more_a), (b, more_b) = signatures(one, bands), signatures(other, bands)
        assert set(a) & set(b)
        for i, (x, y) in enumerate(zip(more_a, more_b, strict=True), 2):
            assert len({*a, *x} & {*b, *y}) >= i or len(one) < 7
