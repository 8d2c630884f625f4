"""Approximate nearest neighbours by a forest of hash prefixes.

Every tree gives each vector a long hash string, one bit for each of its random
hyperplanes, and keeps the strings as a sorted array. A query descends by binary search to
the strings that share its longest prefix, in each tree as deep as that goes. Then it
ascends in all trees at once, one bit at a time, and takes in the vectors under ever
shorter prefixes until it has enough candidates. Only these are compared exactly.

The forest is built for each block of rows, next to the rows themselves, so a vector is
stored once and not once for each tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from area_analytics.llm.tiles import Found, highest, search_tiles

TREES = 24
BITS = 32
#: Part of a block's rows that a query compares itself with, at least. Vectors without any
#: structure, the hardest case, need this much for nine of ten neighbours.
LEAST_SHARE = 0.6


def nearest_by_forest(queries: DataFrame, candidates: DataFrame, k: int, least_share: float = LEAST_SHARE) -> DataFrame:
    """``query_id, rank, vec_id, score``: candidates with large inner products for each query.

    Both tables hold ``vec_id`` and ``vector`` (doubles without nulls). Scores are exact,
    in double precision; a true neighbour may be missing, less often the larger
    ``least_share`` is. A query never finds its own id; ties go to the smaller ``vec_id``.
    """

    def search(query_ids: np.ndarray, wanted: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[Found]:
        forest = HashForest(vectors)
        for query_id, query, near in zip(query_ids, wanted, forest.candidates(wanted, max(k + 1, least_share * len(ids))), strict=True):
            near = near[ids[near] != query_id]
            scores = vectors[near] @ query
            best = highest(scores, k)
            yield np.full(len(best), query_id), ids[near[best]], scores[best]

    return search_tiles(queries, candidates, k, search, "double")


class HashForest:
    """Sorted hash strings of ``vectors`` in each tree, and the rows they belong to."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, seed: int = 1):
        # One more component brings all vectors to one length, so that the angle to a query
        # orders them as the inner product does.
        norms = np.einsum("ij,ij->i", vectors, vectors)
        self.longest = norms.max(initial=0.0)
        self.planes = np.random.default_rng(seed).normal(size=(trees, vectors.shape[1] + 1, BITS))
        hashes = self._hash(np.column_stack([vectors, np.sqrt(np.maximum(self.longest - norms, 0))]))
        self.rows = np.argsort(hashes, axis=1, kind="stable")
        self.hashes = np.take_along_axis(hashes, self.rows, axis=1)

    def _hash(self, vectors: np.ndarray) -> np.ndarray:
        """One number for each tree and vector; its highest bit is the string's first."""
        bits = np.stack([vectors @ planes > 0 for planes in self.planes])
        return np.packbits(bits, axis=2).view(">u4")[:, :, 0].astype(np.int64)

    def candidates(self, queries: np.ndarray, enough: float) -> Iterator[np.ndarray]:
        """For each query, the rows (ascending) under the longest prefixes that give ``enough``."""
        own = self._hash(np.column_stack([queries, np.zeros(len(queries))]))
        starts = np.empty((BITS + 1, *own.shape), dtype=np.int64)
        ends = np.empty_like(starts)
        for length in range(BITS + 1):
            first = own >> (BITS - length) << (BITS - length)
            for tree, sorted_hashes in enumerate(self.hashes):
                starts[length, tree] = np.searchsorted(sorted_hashes, first[tree])
                ends[length, tree] = np.searchsorted(sorted_hashes, first[tree] + (1 << (BITS - length)))
        under = (ends - starts).sum(axis=1)
        for i in range(len(queries)):
            # Trees overlap, so prefixes with fewer entries than needed can be passed over.
            length = int(np.flatnonzero((under[:, i] >= enough) | (np.arange(BITS + 1) == 0)).max())
            taken = np.zeros(self.rows.shape[1], dtype=bool)
            while True:
                for tree, rows in enumerate(self.rows):
                    taken[rows[starts[length, tree, i] : ends[length, tree, i]]] = True
                if length == 0 or np.count_nonzero(taken) >= enough:
                    break
                length -= 1
            yield np.flatnonzero(taken)
