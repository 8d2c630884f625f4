"""Bounded samples of labelled rows for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 30


def bounded_sample(rows: DataFrame, key: str, max_rows: int, seed: int) -> DataFrame:
    """About ``max_rows`` of ``rows``, or all if there are fewer.

    Rows are chosen by a hash of ``key``, so every run takes the same ones, and the share
    taken follows from one count of the rows.
    """
    total = rows.count()
    if total <= max_rows:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(_STEPS)) < int(_STEPS * max_rows / total))
