"""Row filters and projections that are more than one Spark call."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_header_rows(df: DataFrame, header: Mapping[str, str]) -> DataFrame:
    """Drop every row whose columns all equal the header's values (null-safe).

    The header values are an argument rather than the first row, so the filter is a
    plain predicate that runs in every task and catches headers repeated mid-file.
    """
    is_header = None
    for col, value in header.items():
        eq = F.col(col).eqNullSafe(F.lit(value))
        is_header = eq if is_header is None else is_header & eq
    return df.filter(~is_header)


def select_as(df: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """Select and rename columns, in the mapping's order."""
    return df.select(*[F.col(old).alias(new) for old, new in names.items()])


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``cols``."""
    return df.na.drop(subset=list(cols))


def lookup(df: DataFrame, key: str, value) -> DataFrame:
    """All rows whose ``key`` equals ``value``."""
    return df.filter(F.col(key) == F.lit(value))
