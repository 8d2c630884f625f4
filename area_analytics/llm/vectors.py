"""Embedding tables as plain rows for searches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUERY_STEP = 20


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id, vector`` (doubles) of the rows that can take part in a search.

    Vectors that are null or hold a null or non-finite component are left out, and a row
    that is repeated as a whole counts once.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.where("vec_id is not null").select("vec_id", vector.alias("vector")).where(finite).distinct()


def is_query(vec_id: Column) -> Column:
    """Whether a row is searched for: one in ``QUERY_STEP``, by its id."""
    return vec_id % QUERY_STEP == 0
