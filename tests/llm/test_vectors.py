"""Searches over embeddings against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from area_analytics.llm import tiles
from area_analytics.llm.exact_topk import exact_top_k
from area_analytics.llm.hash_forest import nearest_by_forest
from area_analytics.llm.vectors import is_query, usable_vectors


@pytest.fixture(scope="module")
def embeddings(spark):
    """Random vectors, a third of them equal, with unusable, huge and repeated rows."""
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(900, 12)).round(3)
    vectors[::3] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, None), (920, [None] * 12), (940, [float("nan")] * 12), (960, [float("inf")] * 12), (980, [1.0, 2.0]), rows[7], (None, rows[1][1])]
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")


def brute_force(vectors, k, score):
    found = {}
    for query in vectors:
        if query.vec_id % 20 == 0:
            others = [(-score(query.vector, v.vector), v.vec_id) for v in vectors if v.vec_id != query.vec_id and len(v.vector) == len(query.vector)]
            found[query.vec_id] = [(vec_id, -s) for s, vec_id in sorted(others)[:k]]
    return found


def by_query(rows):
    found = {}
    for row in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert len(found[row.query_id]) == row.rank
    return found


def test_exact_search_over_many_tiles(embeddings, monkeypatch):
    monkeypatch.setattr(tiles, "CANDIDATES_IN_BLOCK", 150)
    monkeypatch.setattr(tiles, "QUERIES_IN_BLOCK", 20)
    monkeypatch.setattr(tiles, "MERGED_TOGETHER", 2)
    vectors = usable_vectors(embeddings)
    found = exact_top_k(vectors.where(is_query(F.col("vec_id"))), vectors, 20).collect()
    floors = lambda v: np.floor(64 * np.array(v)).astype(int)
    expected = brute_force(vectors.collect(), 20, lambda a, b: int(floors(a) @ floors(b)))
    assert by_query(found) == {query: rows for query, rows in expected.items() if rows}


def test_huge_components_stay_exact(spark):
    rows = [(0, [2.0**40, 1.0]), (1, [2.0**10, 3.0]), (2, [2.0**10, 4.0]), (3, [2.0**60, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, vector array<double>")
    found = by_query(exact_top_k(vectors.where("vec_id = 0"), vectors, 5).collect())
    assert found == {0: [(3, 2**63 - 1), (2, 2**62 + 4 * 2**12), (1, 2**62 + 3 * 2**12)]}


def test_forest_finds_most_neighbours(embeddings):
    vectors = usable_vectors(embeddings)
    found = by_query(nearest_by_forest(vectors.where(is_query(F.col("vec_id"))), vectors, 20).collect())
    expected = {q: rows for q, rows in brute_force(vectors.collect(), 20, np.dot).items() if rows}
    assert found.keys() == expected.keys()
    hits = [len({v for v, _ in found[q]} & {v for v, _ in expected[q]}) / len(expected[q]) for q in expected]
    assert np.mean(hits) >= 0.9


def test_searches_of_empty_tables(embeddings):
    none = usable_vectors(embeddings).limit(0)
    assert exact_top_k(none, none, 20).count() == 0 and nearest_by_forest(none, none, 20).count() == 0
