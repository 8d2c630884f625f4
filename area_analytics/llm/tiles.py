"""Searches of a set of queries against all rows, block by block.

Queries and candidates are dealt into blocks of bounded size. Each pair of blocks is
searched in one task, which hands on only the best ``k`` rows of each query. These lists
are merged in a tree: a few blocks' lists at a time, until one is left for each query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors in a block, on average.
QUERIES_IN_BLOCK, CANDIDATES_IN_BLOCK = 2_000, 10_000
#: Blocks of candidates whose lists are merged at once.
MERGED_TOGETHER = 16

Found = tuple[np.ndarray, np.ndarray, np.ndarray]
#: Gets query ids, query vectors, candidate ids in ascending order, candidate vectors, and k.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], Iterator[Found]]


def search_tiles(queries: DataFrame, candidates: DataFrame, k: int, search: Search, score_type: str) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest scores that ``search`` finds.

    Both tables hold ``vec_id`` and ``vector`` (doubles without nulls). ``search`` yields
    query ids, candidate ids and scores for one pair of blocks. Ties go to the smaller
    ``vec_id``. Vectors of different lengths never meet.
    """
    shards = -(-candidates.count() // CANDIDATES_IN_BLOCK) or 1
    blocks = -(-queries.count() // QUERIES_IN_BLOCK) or 1
    number = F.xxhash64("vec_id", "vector")
    left = queries.select(
        F.pmod(number, F.lit(blocks)).cast("int").alias("query_block"),
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
        F.col("vec_id").alias("query_id"),
        F.col("vector").alias("query"),
    )
    right = candidates.select(
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("for_block"),
        F.pmod(number, F.lit(shards)).cast("int").alias("own_shard"),
        F.col("vec_id").alias("candidate_id"),
        F.col("vector").alias("candidate"),
    )
    columns = ["query_block", "shard", "query_id", "vec_id", "score"]
    lists = f"query_block int, shard int, query_id bigint, vec_id bigint, score {score_type}"

    def tile(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame(columns=columns)
        right = right.sort_values("candidate_id", kind="stable")
        parts = dict(iter(right.groupby(right["candidate"].map(len))))
        found = []
        for length, own in left.groupby(left["query"].map(len)):
            if length in parts:
                other = parts[length]
                arrays = [own["query_id"].to_numpy(), np.stack(own["query"].tolist())]
                arrays += [other["candidate_id"].to_numpy(), np.stack(other["candidate"].tolist())]
                found += list(search(*arrays, k))
        if not found:
            return pd.DataFrame(columns=columns)
        rows = [np.concatenate(part) for part in zip(*found, strict=True)]
        shard = int(left["shard"].iloc[0]) // MERGED_TOGETHER
        return pd.DataFrame(dict(zip(columns, [int(left["query_block"].iloc[0]), shard, *rows], strict=True)))

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        kept = _best(rows, k)
        return kept.assign(shard=kept["shard"] // MERGED_TOGETHER)

    def finish(rows: pd.DataFrame) -> pd.DataFrame:
        kept = _best(rows, k)
        return kept.assign(rank=kept.groupby("query_id").cumcount() + 1)[["query_id", "rank", "vec_id", "score"]]

    found = left.groupBy("query_block", "shard").cogroup(right.groupBy("for_block", "own_shard")).applyInPandas(tile, lists)
    while shards > MERGED_TOGETHER:
        found = found.groupBy("query_block", "shard").applyInPandas(merge, lists)
        shards = -(-shards // MERGED_TOGETHER)
    schema = f"query_id bigint, rank int, vec_id bigint, score {score_type}"
    return found.groupBy("query_block", "shard").applyInPandas(finish, schema)


def _best(rows: pd.DataFrame, k: int) -> pd.DataFrame:
    ordered = rows.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True], kind="stable")
    return ordered[ordered.groupby("query_id").cumcount() < k]


def highest(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, earlier ones first among equals."""
    places = np.arange(len(scores))
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    return places[np.argsort(-scores[places], kind="stable")][:k]
