"""Per-area analysis: inspection scorecards, complaint counts beside them, and checks.

Both sides are aggregated to one row per ZIP before they meet, so every join here is
between two per-ZIP tables that are already hash-partitioned on the ZIP by their own
aggregation; the join adds no shuffle. No broadcast is forced: the number of ZIPs is
a property of the data, and adaptive execution turns a join into a broadcast only after
it has measured the side. The fixed ZIP lookup is a small Parquet file whose size the
planner checks against the broadcast threshold itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from area_analytics.functions import typing as ty
from area_analytics.functions.recode import bucket, percent_where, rounded_mean
from area_analytics.operators.stats import pearson
from area_analytics.plans.inspections import typed_scores

# Grade bounds on the rounded mean score: below 14, below 28, the rest.
GRADE_BOUNDS = [14, 28]
NUMERIC_GRADES = [1.0, 2.0, 3.0]
LETTER_GRADES = ["A", "B", "C"]
# Critical flag counted in the percent-critical measure.
CRITICAL = "Critical"
# Boroughs left out of the borough comparison besides the empty text.
UNSPECIFIED_BOROUGH = "unspecified"
# Measures the complaint count is correlated with, in report order.
CORRELATED = ["critical_percentage", "average_score", "zip_grade"]


def zip_score_groups(enriched: DataFrame) -> DataFrame:
    """Per typed ZIP (null a group): rounded mean score, percent critical and row count."""
    return (
        typed_scores(enriched)
        .groupBy("zip")
        .agg(
            rounded_mean("score").alias("average_score"),
            percent_where(F.col("critical") == CRITICAL).alias("critical_percentage"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def zip_scorecard(enriched: DataFrame) -> DataFrame:
    """Scored ZIPs: ``zip, average_score, zip_grade, critical_percentage``, ZIP order."""
    return (
        zip_score_groups(enriched)
        .filter(F.col("average_score").isNotNull())
        .select(
            "zip",
            "average_score",
            bucket(F.col("average_score"), GRADE_BOUNDS, NUMERIC_GRADES).cast("double").alias("zip_grade"),
            "critical_percentage",
        )
        .orderBy(F.asc_nulls_first("zip"))
    )


def zip_letter_grades(enriched: DataFrame) -> DataFrame:
    """Every typed ZIP, scored or not, with a letter grade A/B/C (null without scores)."""
    return zip_score_groups(enriched).select(
        "zip",
        "average_score",
        bucket(F.col("average_score"), GRADE_BOUNDS, LETTER_GRADES).alias("letter_grade"),
        "critical_percentage",
    )


def zip_analysis(counts: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Complaint counts beside the scorecard for ZIPs on both sides; null ZIPs never match."""
    return counts.join(scorecard, on="zip", how="inner").select(
        "zip", "row_count", "average_score", "zip_grade", "critical_percentage"
    )


def zip_observations(analysis: DataFrame, typed: DataFrame) -> DataFrame:
    """The analysis with ``restaurants``, the number of distinct restaurants in each ZIP.

    ``typed`` is the typed inspection table; a ZIP counts only if it is all ASCII digits.
    """
    zip_code = F.when(F.col("zipcode").rlike("^[0-9]+$"), F.col("zipcode").try_cast("int"))
    placed = typed.select(zip_code.alias("zip"), "restaurant_id").dropna().distinct()
    counts = placed.groupBy("zip").agg(F.count(F.lit(1)).alias("restaurants"))
    return analysis.join(counts, "zip", "left").withColumn("restaurants", F.coalesce("restaurants", F.lit(0)))


def zip_analysis_preview(analysis: DataFrame, n: int = 30) -> DataFrame:
    """The ``n`` rows with the smallest ZIP, in ZIP order."""
    return analysis.orderBy("zip").limit(n)


def zip_correlations(analysis: DataFrame, x: str = "row_count", ys=tuple(CORRELATED)) -> DataFrame:
    """Pearson r of ``x`` with each of ``ys`` across ZIPs: rows ``y, r``."""
    return pearson(analysis, x, list(ys))


def zip_grade_counts(analysis: DataFrame) -> DataFrame:
    """Analysed ZIPs per numeric grade."""
    return analysis.groupBy("zip_grade").agg(F.count(F.lit(1)).alias("zips"))


def zip_coverage_gaps(counts: DataFrame, enriched: DataFrame) -> DataFrame:
    """ZIPs with complaints but no scores, and ZIPs with scores but no complaints.

    ``n`` is the complaint count on the first side and the inspection row count on the
    other. Non-null ZIPs only.
    """
    scored = (
        zip_score_groups(enriched)
        .filter(F.col("average_score").isNotNull() & F.col("zip").isNotNull())
        .select("zip", "rows")
    )
    both = counts.filter(F.col("zip").isNotNull()).join(scored, on="zip", how="full_outer")
    return both.filter(F.col("row_count").isNull() | F.col("rows").isNull()).select(
        "zip",
        F.when(F.col("rows").isNull(), F.lit("complaints_only")).otherwise(F.lit("inspections_only")).alias("side"),
        F.coalesce(F.col("row_count"), F.col("rows")).alias("n"),
    )


def borough_analysis(clean_complaints: DataFrame, enriched: DataFrame) -> DataFrame:
    """Complaint counts beside mean score and percent critical per borough, any case."""
    c_key = F.lower(F.col("borough"))
    complaints = (
        clean_complaints.select(c_key.alias("borough"))
        .filter(~F.col("borough").isin("", UNSPECIFIED_BOROUGH))
        .groupBy("borough")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    inspections = (
        typed_scores(enriched)
        .select(F.lower(F.col("borough")).alias("borough"), "score", "critical")
        .filter(F.col("borough") != "")
        .groupBy("borough")
        .agg(
            rounded_mean("score").alias("average_score"),
            percent_where(F.col("critical") == CRITICAL).alias("critical_percentage"),
        )
        .filter(F.col("average_score").isNotNull())
    )
    return complaints.join(inspections, on="borough", how="inner").select(
        "borough", "row_count", "average_score", "critical_percentage"
    )


def unknown_zips(clean_complaints: DataFrame, enriched: DataFrame, zip_areas: DataFrame) -> DataFrame:
    """Typed ZIPs of either dataset that the lookup does not know, with their row counts."""
    known = zip_areas.select("zip")
    complaints = clean_complaints.select(F.lit("complaints").alias("side"), ty.to_zip("zip").alias("zip"))
    inspections = enriched.select(F.lit("inspections").alias("side"), ty.to_zip("zip", strip=False).alias("zip"))
    rows = (
        complaints.unionByName(inspections)
        .filter(F.col("zip").isNotNull())
        .groupBy("side", "zip")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return rows.join(known, on="zip", how="left_anti").select("side", "zip", "rows")


def zip_borough_conflicts(enriched: DataFrame, zip_areas: DataFrame) -> DataFrame:
    """ZIPs whose inspection rows name a borough other than the lookup's, with counts.

    Rows are counted by ZIP and borough before the lookup is joined, so a ZIP with many
    rows meets it as a few counts.
    """
    lookup = zip_areas.select("zip", F.col("borough").alias("expected"))
    rows = enriched.select(ty.to_zip("zip", strip=False).alias("zip"), "borough").filter(F.col("borough") != "")
    counted = rows.groupBy("zip", "borough").agg(F.count(F.lit(1)).alias("n"))
    mismatched = counted.join(lookup, on="zip", how="inner").filter(F.col("borough") != F.col("expected"))
    return mismatched.groupBy("zip", "expected").agg(
        F.sum("n").alias("mismatched"),
        F.array_sort(F.collect_set("borough")).alias("found"),
    )
