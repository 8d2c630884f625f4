"""Duplicate removal.

Both forms are hash aggregations with a map-side partial aggregate, so a hot key (one ZIP
holding a large share of rows) is reduced to one row per map task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedup_with_count(df: DataFrame, cols: Sequence[str] | None = None, count_as: str = "copies") -> DataFrame:
    """One row per distinct ``cols`` tuple with its multiplicity in ``count_as``."""
    cols = list(cols or df.columns)
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_as))


def dedup_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Whole-row (or ``cols``) distinct."""
    return df.distinct() if cols is None else df.select(*cols).distinct()
