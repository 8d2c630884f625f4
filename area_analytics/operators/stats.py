"""Statistics over per-area tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pearson_r(x: str, y: str) -> Column:
    """Aggregate: Pearson r over rows where both are non-null.

    Written with the regression sums so that a constant column or fewer than two rows
    give null instead of a division error.
    """
    sxy = F.regr_sxy(F.col(y), F.col(x))
    sxx = F.regr_sxx(F.col(y), F.col(x))
    syy = F.regr_syy(F.col(y), F.col(x))
    denom = F.when((sxx > 0) & (syy > 0), F.sqrt(sxx * syy))
    return F.try_divide(sxy, denom).cast("double")


def pearson(df: DataFrame, x: str, ys: Sequence[str]) -> DataFrame:
    """Pearson r of ``x`` with each of ``ys``, one aggregation pass: rows ``y, r``."""
    cast = df.select(*[F.col(c).cast("double").alias(c) for c in [x, *ys]])
    wide = cast.agg(*[pearson_r(x, y).alias(f"r{i}") for i, y in enumerate(ys)])
    pairs = ", ".join(f"'{y}', r{i}" for i, y in enumerate(ys))
    return wide.select(F.expr(f"stack({len(ys)}, {pairs}) as (y, r)"))


def join_on_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """One-to-one inner equi-join on ``key``; null and unmatched keys drop."""
    return left.join(right, on=key, how="inner")
