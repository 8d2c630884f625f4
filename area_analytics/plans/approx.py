"""Cheap approximate versions of the complaint and score profiles for very large inputs.

The exact complaint counts need a shuffle of every distinct five-field tuple. The
approximations below avoid it: they aggregate mergeable sketches on the map side
(distinct counts and quantile summaries), so skewed ZIPs never concentrate in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from area_analytics.functions import typing as ty
from area_analytics.plans.complaints import COMPLAINT_FIELDS, kept_complaint_lines
from area_analytics.plans.inspections import typed_scores

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Registers (as a power of two) of the sketch that counts a ZIP's distinct complaints: a
# standard error of about 0.2 percent.
TOP_SKETCH_BITS = 17
# Rank accuracy of the quantile summaries: rank error at most size / accuracy.
QUANTILE_ACCURACY = 10000


def approx_complaint_distinct_zips(lines: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct non-null typed ZIPs among the clean complaints.

    Merging equal tuples never changes the set of ZIPs, so the estimate reads the kept
    lines directly and needs no dedup.
    """
    zips = kept_complaint_lines(lines).select(ty.to_zip("zip").alias("zip"))
    return zips.agg(F.approx_count_distinct("zip", rsd).cast("bigint").alias("n_estimate"))


def approx_top_complaint_zips(lines: DataFrame, k: int = 10) -> DataFrame:
    """Approximate top ``k`` ZIPs by distinct clean complaints: ``rank, zip, est_count``.

    One sketch per ZIP counts the distinct hashes of the five fields. Tasks merge their
    sketches, so neither lines nor tuples are shuffled, whatever the size of the input.
    """
    tuples = kept_complaint_lines(lines).select(ty.to_zip("zip").alias("zip"), F.xxhash64(*COMPLAINT_FIELDS).alias("h"))
    sketches = tuples.filter(F.col("zip").isNotNull()).groupBy("zip").agg(F.hll_sketch_agg("h", TOP_SKETCH_BITS).alias("s"))
    per_zip = sketches.select("zip", F.hll_sketch_estimate("s").cast("bigint").alias("est_count"))
    order = [F.desc("est_count"), F.asc("zip")]
    top = per_zip.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "zip", "est_count")


def approx_median_score_by_zip(enriched: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median integer score per typed ZIP (null a group), scored rows only."""
    return (
        typed_scores(enriched)
        .filter(F.col("score").isNotNull())
        .groupBy("zip")
        .agg(F.percentile_approx("score", 0.5, accuracy).cast("int").alias("median_score"))
    )
