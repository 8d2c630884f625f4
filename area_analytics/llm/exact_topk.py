"""Exact top-k search by tiled products of integer matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from area_analytics.llm.tiles import Found, highest, search_tiles

SCALE = 64
#: Products up to here are exact in double precision.
_EXACT = float(1 << 53)
_LONG = (1 << 63) - 1


def exact_top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The ``k`` candidates with the highest integer inner product for each query.

    Both tables hold ``vec_id`` and ``vector`` (doubles without nulls), whose components x
    count as floor(64 * x). Returns ``query_id, rank, vec_id, score``, ties going to the
    smaller ``vec_id``; a query never finds its own id, and has fewer rows if there are
    fewer candidates. A product that a long integer can't hold becomes the nearest one
    that it can.
    """
    return search_tiles(queries, candidates, k, _search_tile, "bigint")


def _search_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[Found]:
    for query_id, scores in zip(query_ids, integer_products(queries, vectors), strict=True):
        others = np.flatnonzero(ids != query_id)
        others = others[highest(scores[others], k)]
        found = np.array([max(-_LONG - 1, min(_LONG, int(score))) for score in scores[others]], dtype=np.int64)
        yield np.full(len(others), query_id), ids[others], found


def integer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of floor(64 * x), exact whatever the size of the components."""
    left, right = np.floor(SCALE * left), np.floor(SCALE * right)
    if not left.shape[1]:
        return np.zeros((len(left), len(right)))
    if np.abs(left).max() * np.abs(right).max() * left.shape[1] < _EXACT:
        return left @ right.T
    whole = np.vectorize(int, otypes=[object])
    return whole(left) @ whole(right).T
