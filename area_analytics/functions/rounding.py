"""Exact half-up rounding of a ratio of two integers.

Rounding the double ``a / b`` can go the wrong way on ties that doubles cannot represent
exactly, and engines disagree about it. For non-negative integers the half-up result at
``scale`` decimals is ``floor((2 * 10^scale * a + b) / (2 * b)) / 10^scale``, computed here
with 64-bit integer arithmetic, so the answer is exact and identical everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from area_analytics.functions.columns import as_column


def round_half_up(numerator, denominator, scale: int = 2) -> Column:
    """Half-up rounded ``numerator / denominator`` as a double; null when the denominator is 0
    or null. Both inputs must be non-negative integers (counts and sums of counts)."""
    a = as_column(numerator).cast("bigint")
    b = as_column(denominator).cast("bigint")
    factor = 10**scale
    n = F.lit(2 * factor) * a + b
    d = F.when(b > 0, F.lit(2) * b)  # null, not a division by zero, for empty groups
    # n - (n mod d) is an exact multiple of d, so the quotient is a whole number that
    # a double holds exactly; round() only removes conversion noise.
    whole = F.round((n - F.pmod(n, d)) / d)
    return (whole / F.lit(float(factor))).cast("double")
