"""Complaint counts kept current while export lines keep arriving.

Lines are cleaned row by row exactly as in the batch cleaning; equal five-field tuples
are merged by streaming dedup state, so a tuple seen again in a later batch, however much
later, counts once. Copies within a batch are first combined map-side (see
:mod:`area_analytics.streaming.combine`), so a much-repeated line does not pile onto one
task. Event time is the complaint's own creation text, never the arrival:
no watermark drops late lines, since a line created months before it arrives still
belongs to its creation month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from area_analytics.functions import typing as ty
from area_analytics.plans.complaints import COMPLAINT_FIELDS, kept_complaint_lines
from area_analytics.streaming.combine import combine_copies


def distinct_complaints(lines: DataFrame) -> DataFrame:
    """Streaming clean complaint tuples, each emitted once (``copies`` is not tracked)."""
    return combine_copies(kept_complaint_lines(lines)).dropDuplicates(list(COMPLAINT_FIELDS))


def complaint_counts_by_zip(lines: DataFrame) -> DataFrame:
    """Streaming aggregate ``zip, row_count`` over distinct clean complaints."""
    return distinct_complaints(lines).groupBy(ty.to_zip("zip").alias("zip")).agg(F.count(F.lit(1)).alias("row_count"))


def monthly_complaint_counts(lines: DataFrame) -> DataFrame:
    """Streaming aggregate ``zip, month, n`` by creation month."""
    month = F.trunc(F.to_date(ty.to_timestamp("created")), "month")
    return (
        distinct_complaints(lines)
        .select(ty.to_zip("zip").alias("zip"), month.alias("month"))
        .filter(F.col("month").isNotNull())
        .groupBy("zip", "month")
        .agg(F.count(F.lit(1)).alias("n"))
    )
