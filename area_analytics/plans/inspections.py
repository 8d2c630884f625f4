"""Restaurant inspections: two cleaning passes over raw export lines, then profiles.

Pass 1 picks eight fields, three counted from the front of the line and five from the
back, so extra commas inside quoted descriptions (between the two ends) do no harm. It
validates borough, ZIP, critical flag, score and grade and keeps distinct valid rows.
Pass 2 normalises the grade (N, Z and blank all mean "not graded"), adds a high-score flag
and removes rows that the normalisation made equal.

Both passes are row-wise before their dedup, and pass 2's recoding maps equal rows to equal
rows, so the enriched table is one distinct over recoded valid lines: one shuffle instead
of two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from area_analytics.functions import typing as ty
from area_analytics.functions.recode import flag_above, in_domain, only_digits, recode, substring_of
from area_analytics.functions.tokens import split_once

# Token positions of the kept fields; negative positions count from the end of the line.
INSPECTION_FIELDS = {
    "borough": 2,
    "zip": 5,
    "inspected": 8,
    "critical": -14,
    "score": -13,
    "grade": -12,
    "latitude": -8,
    "longitude": -7,
}
CLEAN_COLUMNS = list(INSPECTION_FIELDS)
ENRICHED_COLUMNS = CLEAN_COLUMNS + ["high_score"]
# Lines with fewer tokens cannot hold all eight fields.
MIN_WIDTH = 14
# Accepted borough names and critical flags (the empty string is accepted too).
BOROUGHS = ["Manhattan", "Brooklyn", "Bronx", "Queens", "Staten Island"]
CRITICAL_FLAGS = ["Critical", "Not Critical", "Not Applicable"]
# Valid grade text is any contiguous piece of this code string.
GRADE_CODES = "ABCPNZ"
# Grades that all mean "not graded" and become the first of them.
UNGRADED = ["N", "Z", ""]
# A score above this is a high score.
HIGH_SCORE_ABOVE = 17
# Label that the line count of the enriched output is reported under.
LINE_COUNT_LABEL = "Total Unique Zipcodes:"



def checks() -> list[tuple[str, Column]]:
    """Pass-1 checks, in the order a rejected line reports the first one it fails."""
    return [
        ("borough", in_domain(F.col("borough"), BOROUGHS)),
        ("zip", only_digits(F.col("zip"))),
        ("critical", in_domain(F.col("critical"), CRITICAL_FLAGS)),
        ("score", only_digits(F.col("score"))),
        ("grade", substring_of(F.col("grade"), GRADE_CODES)),
    ]


def inspection_fields(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns, ``tokens`` and the eight text fields of every line (split once)."""
    return split_once(lines, "value", INSPECTION_FIELDS, keep)


def all_checks_pass() -> Column:
    cond = None
    for _, check in checks():
        cond = check if cond is None else cond & check
    return cond


def valid_inspection_lines(lines: DataFrame) -> DataFrame:
    """Pass-1 fields of every line that passes all checks, one row per line."""
    wide = F.col("tokens") >= MIN_WIDTH
    return inspection_fields(lines).filter(wide & all_checks_pass()).select(*CLEAN_COLUMNS)


def clean_inspections(lines: DataFrame) -> DataFrame:
    """Pass 1: distinct valid eight-field rows."""
    return valid_inspection_lines(lines).distinct()


def enrich(rows: DataFrame) -> DataFrame:
    """Pass-2 recoding of pass-1 rows: grade normalised, ``high_score`` added (row-wise)."""
    return rows.select(
        "borough",
        "zip",
        "inspected",
        "critical",
        "score",
        recode(F.col("grade"), UNGRADED, UNGRADED[0]).alias("grade"),
        "latitude",
        "longitude",
        flag_above(F.col("score"), HIGH_SCORE_ABOVE).alias("high_score"),
    )


def enrich_inspections(lines: DataFrame) -> DataFrame:
    """Pass 2 over pass 1: distinct recoded rows, nine columns."""
    return enrich(valid_inspection_lines(lines)).distinct()


def typed_scores(enriched: DataFrame) -> DataFrame:
    """Integer ZIP and score beside the text columns the scorecards need."""
    return enriched.select(
        ty.to_zip("zip", strip=False).alias("zip"),
        ty.to_int("score").alias("score"),
        "critical",
        "borough",
        "high_score",
    )


def inspection_rejects(lines: DataFrame, with_value: bool = False) -> DataFrame:
    """Every line failing pass 1, with the first failed check (short, borough, ..., grade)."""
    fields = inspection_fields(lines, keep=("line_id", "value"))
    reason = F.when(F.col("tokens") < MIN_WIDTH, F.lit("short"))
    for name, check in checks():
        reason = reason.when(~check, F.lit(name))
    cols = ["line_id", "reason"] + (["value"] if with_value else [])
    return fields.select("line_id", "value", reason.alias("reason")).filter(F.col("reason").isNotNull()).select(*cols)


def inspection_line_count(enriched: DataFrame, label: str = LINE_COUNT_LABEL) -> DataFrame:
    """Rows of the enriched output, under the label the line-count profile reports it with."""
    return enriched.agg(F.count(F.lit(1)).alias("n")).select(F.lit(label).alias("label"), "n")


def inspection_distinct_zips(lines: DataFrame) -> DataFrame:
    """Distinct typed ZIPs of the enriched rows; null counts as one value.

    Merging equal rows never changes which ZIPs occur, so the count reads the valid
    lines directly: one small distinct with partial aggregation, no record dedup.
    """
    zips = valid_inspection_lines(lines).select(ty.to_zip("zip", strip=False).alias("zip"))
    return zips.distinct().agg(F.count(F.lit(1)).alias("n"))


def inspections_for_zip(enriched: DataFrame, zip_code: int = 10001) -> DataFrame:
    """All enriched rows of one ZIP, as the spot check reads them; blank ZIP never matches."""
    return enriched.filter(ty.to_zip("zip", strip=False) == F.lit(zip_code))


def high_score_counts_by_zip(enriched: DataFrame) -> DataFrame:
    """Per typed ZIP: rows, rows with a flag, rows flagged high and the high share."""
    return (
        enriched.groupBy(ty.to_zip("zip", strip=False).alias("zip"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("high_score").alias("flagged"),
            F.count_if(F.col("high_score") == 1).alias("high"),
        )
        .withColumn("high_share", F.try_divide(F.col("high"), F.col("flagged")).cast("double"))
    )
