"""Validation predicates and recodings of single columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from area_analytics.functions.columns import as_column
from area_analytics.functions.rounding import round_half_up


def in_domain(c, values: Sequence[str], allow_blank: bool = True) -> Column:
    """Exact, case-sensitive membership; the empty string passes when ``allow_blank``."""
    allowed = list(values) + ([""] if allow_blank else [])
    return as_column(c).isin(*allowed)


def only_digits(c, allow_blank: bool = True) -> Column:
    """All ASCII digits, any length, no sign; the empty string passes when ``allow_blank``."""
    pattern = r"\A[0-9]*\z" if allow_blank else r"\A[0-9]+\z"
    return as_column(c).rlike(pattern)


def substring_of(c, codes: str) -> Column:
    """True when the value is a contiguous substring of ``codes`` (the empty string is)."""
    return F.lit(codes).contains(as_column(c))


def recode(c, values: Sequence[str], to: str) -> Column:
    """Map each of ``values`` to ``to``; other values pass unchanged."""
    c = as_column(c)
    return F.when(c.isin(*values), F.lit(to)).otherwise(c)


def flag_above(c, threshold: int) -> Column:
    """1 when the integer value exceeds ``threshold``, 0 when not, null when not an integer."""
    return (as_column(c).try_cast("int") > threshold).cast("int")


def bucket(c, bounds: Sequence[float], labels: Sequence) -> Column:
    """Label by the first bound the value is below; the last label takes the rest.

    ``len(labels) == len(bounds) + 1``; a null value gives null.
    """
    if len(labels) != len(bounds) + 1:
        raise ValueError("need one more label than bounds")
    c = as_column(c)
    expr = None
    for bound, label in zip(bounds, labels):
        expr = F.when(c < bound, F.lit(label)) if expr is None else expr.when(c < bound, F.lit(label))
    last = F.lit(labels[-1])
    expr = last if expr is None else expr.otherwise(last)
    return F.when(c.isNull(), F.lit(None)).otherwise(expr)


def percent_where(cond: Column, scale: int = 2) -> Column:
    """Aggregate: 100 x (rows where ``cond``) / (all rows), rounded half-up to ``scale``.

    Rows where ``cond`` is null count in the denominator only.
    """
    return round_half_up(F.count_if(F.coalesce(cond, F.lit(False))) * 100, F.count(F.lit(1)), scale)


def rounded_mean(c, scale: int = 2) -> Column:
    """Aggregate: mean of the non-null integer values, rounded half-up to ``scale``."""
    c = as_column(c)
    return round_half_up(F.sum(c), F.count(c), scale)
