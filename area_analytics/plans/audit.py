"""Cleaning audit: how many rows survive each stage of both cleanings.

Each dataset is scanned once and shuffled once. Every line is grouped by its cleaned
tuple, or, for a line the cleaning drops, into a single group of dropped lines (a map-side
partial count keeps that group from landing on one task). Per group the aggregation keeps
the line count; every stage count then follows from one small final aggregate.

For inspections the grouping key is the recoded (pass-2) tuple. Recoding only merges the
ungraded codes N, Z and blank, so a pass-2 group holds as many distinct pass-1 rows as it
saw distinct ungraded codes, and exactly one otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from area_analytics.functions.recode import recode
from area_analytics.functions.tokens import pick_fields, token_count
from area_analytics.plans.complaints import COMPLAINT_FIELDS, COMPLAINT_WIDTH, is_data_line
from area_analytics.plans.inspections import CLEAN_COLUMNS, MIN_WIDTH, UNGRADED, all_checks_pass, inspection_fields

STAGES = [
    "complaint_raw",
    "complaint_kept",
    "complaint_clean",
    "inspection_raw",
    "inspection_valid",
    "inspection_clean",
    "inspection_enriched",
]


def _rows(counts: DataFrame, stages: list[str]) -> DataFrame:
    pairs = ", ".join(f"'{s}', {s}" for s in stages)
    return counts.select(F.expr(f"stack({len(stages)}, {pairs}) as (stage, n)")).select(
        "stage", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def complaint_stage_counts(lines: DataFrame) -> DataFrame:
    """``complaint_raw``, ``complaint_kept`` and ``complaint_clean`` from one shuffle."""
    kept = is_data_line() & (token_count("value") == COMPLAINT_WIDTH)
    fields = [F.when(F.col("kept"), F.col(c)).alias(c) for c in COMPLAINT_FIELDS]
    per_tuple = (
        lines.select(kept.alias("kept"), *pick_fields("value", COMPLAINT_FIELDS))
        .select("kept", *fields)
        .groupBy("kept", *COMPLAINT_FIELDS)
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    counts = per_tuple.agg(
        F.sum("lines").alias("complaint_raw"),
        F.sum(F.when(F.col("kept"), F.col("lines"))).alias("complaint_kept"),
        F.count_if(F.col("kept")).alias("complaint_clean"),
    )
    return _rows(counts, STAGES[:3])


def inspection_stage_counts(lines: DataFrame) -> DataFrame:
    """``inspection_raw``, ``_valid``, ``_clean`` and ``_enriched`` from one shuffle."""
    fields = inspection_fields(lines)
    valid = F.coalesce((F.col("tokens") >= MIN_WIDTH) & all_checks_pass(), F.lit(False))
    recoded = recode(F.col("grade"), UNGRADED, UNGRADED[0])
    keyed = fields.select(
        valid.alias("valid"),
        F.col("grade").alias("original_grade"),
        *[F.when(valid, recoded if c == "grade" else F.col(c)).alias(c) for c in CLEAN_COLUMNS],
    )
    ungraded_seen = [
        F.max(F.col("original_grade") == F.lit(code)).cast("int").alias(f"seen_{i}") for i, code in enumerate(UNGRADED)
    ]
    per_group = keyed.groupBy("valid", *CLEAN_COLUMNS).agg(F.count(F.lit(1)).alias("lines"), *ungraded_seen)
    merged = sum((F.col(f"seen_{i}") for i in range(1, len(UNGRADED))), F.col("seen_0"))
    pass_one_rows = F.when(F.col("grade") == UNGRADED[0], merged).otherwise(F.lit(1))
    counts = per_group.agg(
        F.sum("lines").alias("inspection_raw"),
        F.sum(F.when(F.col("valid"), F.col("lines"))).alias("inspection_valid"),
        F.sum(F.when(F.col("valid"), pass_one_rows)).alias("inspection_clean"),
        F.count_if(F.col("valid")).alias("inspection_enriched"),
    )
    return _rows(counts, STAGES[3:])


def cleaning_stage_counts(complaint_lines: DataFrame, inspection_lines: DataFrame) -> DataFrame:
    """Seven rows ``stage, n``, each count never above the one before it in its dataset."""
    return complaint_stage_counts(complaint_lines).unionByName(inspection_stage_counts(inspection_lines))
