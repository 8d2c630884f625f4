"""Ordinary least squares with standard errors, from sums that Spark adds up.

The rows are read twice: once for the means, once for the products of what remains after
subtracting them, which keeps large columns from drowning small differences. Only these
few sums reach the driver, where a system as small as the number of columns is solved.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns that explain each other but for this share of their variance count as dependent.
_DEPENDENT = 1e-10
INTERCEPT = "intercept"


def least_squares(rows: DataFrame, y: str, xs: Sequence[str]) -> DataFrame:
    """Explains ``y`` by an intercept and ``xs``: ``term, coefficient, std_error, t_value``.

    Standard errors are the classical ones. All values are null if there are no more rows
    than terms, or if the terms are linearly dependent (a constant column, say). Rows with a
    null in any of the columns are left out. ``rows`` is read three times, so store it first.
    """
    names = [y, *xs]
    rows = rows.select(*[F.col(name).cast("double").alias(name) for name in names]).dropna()
    found = rows.agg(F.count("*").alias("_n"), *[F.avg(name).alias(name) for name in names]).first()
    terms = [INTERCEPT, *xs]
    if found["_n"] <= len(terms):
        return _table(rows, terms, None)
    means = {name: found[name] for name in names}
    centred = [F.col(name) - means[name] for name in names]
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    sums = rows.agg(*[F.sum(centred[i] * centred[j]).alias(f"s{i}_{j}") for i, j in pairs]).first()
    products = np.zeros((len(names), len(names)))
    for i, j in pairs:
        products[i, j] = products[j, i] = sums[f"s{i}_{j}"]
    spread = np.sqrt(np.diag(products))[1:]
    largest = np.array([abs(means[name]) for name in xs]) * np.sqrt(found["_n"])
    if np.any(spread <= 1e-12 * largest) or np.any(spread == 0):
        return _table(rows, terms, None)
    scaled = products[1:, 1:] / np.outer(spread, spread)
    if np.linalg.eigvalsh(scaled)[0] < _DEPENDENT:
        return _table(rows, terms, None)
    inverse = np.linalg.inv(scaled) / np.outer(spread, spread)
    slopes = inverse @ products[1:, 0]
    centre = np.array([means[name] for name in xs])
    intercept = means[y] - centre @ slopes
    rest = centred[0] - sum((float(b) * x for b, x in zip(slopes, centred[1:], strict=True)), F.lit(0.0))
    unexplained = rows.agg(F.sum(rest * rest)).first()[0]
    # What rounding leaves of an exact fit is no error.
    if unexplained <= 1e-24 * (products[0, 0] + found["_n"] * means[y] ** 2):
        unexplained = 0.0
    variance = unexplained / (found["_n"] - len(terms))
    errors = np.sqrt(variance * np.append(1 / found["_n"] + centre @ inverse @ centre, np.diag(inverse)))
    return _table(rows, terms, list(zip([intercept, *slopes], errors, strict=True)))


def _table(rows: DataFrame, terms: Sequence[str], fitted: list[tuple[float, float]] | None) -> DataFrame:
    values = [(None, None, None)] * len(terms) if fitted is None else [(float(b), float(e), float(b / e) if e > 0 else None) for b, e in fitted]
    return rows.sparkSession.createDataFrame(
        [(term, *value) for term, value in zip(terms, values, strict=True)], "term string, coefficient double, std_error double, t_value double"
    )
