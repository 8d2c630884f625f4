"""Profiles of any table: value counts, several at once, and line-width histograms.

All are hash aggregations with map-side partial counts, so one value holding a large
share of the rows costs one partial row per task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from area_analytics.functions.tokens import token_count


def value_counts(df: DataFrame, col: str, name: str = "n") -> DataFrame:
    """Rows per distinct value of ``col`` (exact text; empty string and null are groups)."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(name))


def profile_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Value counts of several columns and the row count in one aggregation pass.

    Rows: ``profile`` (the column name, or ``""`` for the overall count), the columns
    (the profiled one set, the others null) and ``n``.
    """
    sets = df.groupingSets([[c] for c in cols] + [[]], *cols).agg(
        F.count(F.lit(1)).alias("n"), F.grouping_id().alias("gid")
    )
    width = len(cols)
    # grouping_id sets a bit for every column left out of a set, first column highest.
    names = F.create_map(
        *[x for i, c in enumerate(cols) for x in (F.lit((1 << width) - 1 - (1 << (width - 1 - i))), F.lit(c))],
        F.lit((1 << width) - 1),
        F.lit(""),
    )
    return sets.select(names[F.col("gid")].alias("profile"), *cols, "n")


def line_widths(lines: DataFrame, value: str = "value", sep: str = ",") -> DataFrame:
    """Histogram of quote-blind token counts over every line, headers and blanks included."""
    return lines.groupBy(token_count(value, sep).alias("tokens")).agg(F.count(F.lit(1)).alias("lines"))
