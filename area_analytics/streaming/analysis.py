"""The ZIP analysis maintained while both exports stream in.

Streaming engines cannot join two running aggregates, so both exports feed one stream:
each side's rows are tagged, deduplicated in one state keyed by (side, fields), and
aggregated per ZIP with side-conditional sums. Keeping ZIPs present on both sides with a
score is then exactly the inner join of complaint counts and the scorecard, and it is
re-evaluated after every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from area_analytics.functions import typing as ty
from area_analytics.functions.recode import bucket
from area_analytics.functions.rounding import round_half_up
from area_analytics.plans.analysis import CRITICAL, GRADE_BOUNDS, NUMERIC_GRADES
from area_analytics.plans.complaints import COMPLAINT_FIELDS, kept_complaint_lines
from area_analytics.plans.inspections import CLEAN_COLUMNS, enrich, valid_inspection_lines
from area_analytics.streaming.combine import combine_copies

COMPLAINT_SIDE, INSPECTION_SIDE = "c", "i"
_KEYS = [f"k{i}" for i in range(len(CLEAN_COLUMNS))]


def _tagged(side: str, df: DataFrame, cols: list[str], zip_col) -> DataFrame:
    padded = [F.col(c) for c in cols] + [F.lit("") for _ in range(len(_KEYS) - len(cols))]
    extra = {
        "zip_int": zip_col,
        "score_int": ty.to_int("score") if side == INSPECTION_SIDE else F.lit(None).cast("int"),
        "is_critical": (F.col("critical") == CRITICAL) if side == INSPECTION_SIDE else F.lit(False),
    }
    return df.select(
        F.lit(side).alias("side"),
        *[c.alias(k) for c, k in zip(padded, _KEYS)],
        *[v.alias(k) for k, v in extra.items()],
    )


def zip_analysis_totals(complaint_lines: DataFrame, inspection_lines: DataFrame) -> DataFrame:
    """Streaming per-ZIP totals of both sides (complaints, scored rows, critical rows)."""
    complaints = _tagged(
        COMPLAINT_SIDE, kept_complaint_lines(complaint_lines), list(COMPLAINT_FIELDS), ty.to_zip("zip")
    )
    enriched = enrich(valid_inspection_lines(inspection_lines))
    inspections = _tagged(INSPECTION_SIDE, enriched, CLEAN_COLUMNS, ty.to_zip("zip", strip=False))
    rows = combine_copies(complaints.unionByName(inspections)).dropDuplicates(["side", *_KEYS])
    is_c, is_i = F.col("side") == COMPLAINT_SIDE, F.col("side") == INSPECTION_SIDE
    return (
        rows.filter(F.col("zip_int").isNotNull())
        .groupBy(F.col("zip_int").alias("zip"))
        .agg(
            F.count_if(is_c).alias("row_count"),
            F.sum(F.when(is_i, F.col("score_int"))).alias("score_sum"),
            F.count(F.when(is_i, F.col("score_int"))).alias("score_n"),
            F.count_if(is_i & F.col("is_critical")).alias("critical_n"),
            F.count_if(is_i).alias("inspection_n"),
        )
    )


def zip_analysis_from_totals(totals: DataFrame) -> DataFrame:
    """The ZIP analysis from per-ZIP totals: ZIPs with complaints and at least one score."""
    average = round_half_up(F.col("score_sum"), F.col("score_n"))
    return totals.filter((F.col("row_count") > 0) & (F.col("score_n") > 0)).select(
        "zip",
        "row_count",
        average.alias("average_score"),
        bucket(average, GRADE_BOUNDS, NUMERIC_GRADES).cast("double").alias("zip_grade"),
        round_half_up(F.col("critical_n") * 100, F.col("inspection_n")).alias("critical_percentage"),
    )
