"""Follow-up analyses on the typed tables: how fast complaints close, how scores move.

The resolution times and score trends start from the typed ingestion (quote-aware
parse), since they need fields the cleaning drops (closing time, restaurant). The monthly
analysis stays on the cleaned tables, like the ZIP analysis it refines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from area_analytics.functions import typing as ty
from area_analytics.functions.recode import percent_where, rounded_mean
from area_analytics.functions.rounding import round_half_up
from area_analytics.plans.complaints import monthly_complaint_counts

# Inspection date of restaurants not yet inspected.
NOT_INSPECTED = "1900-01-01"
SECONDS_PER_DAY = 86400
# Rank accuracy of the median's quantile summary.
MEDIAN_ACCURACY = 10000


def complaint_resolution_days(current: DataFrame) -> DataFrame:
    """Per typed incident ZIP: closed complaints, mean and approximate median days to close.

    ``current`` holds one current version per complaint key. Complaints still open, or
    closed before they were created, are left out. The mean is rounded half-up to two
    decimals on whole seconds; the median is a quantile summary, merged across tasks. Days
    are those of the calendar and clock, whatever the session's time zone does between.
    """
    of_day = {name: F.hour(name) * 3600 + F.minute(name) * 60 + F.second(name) for name in ("closed_at", "created_at")}
    days = F.datediff("closed_at", "created_at").cast("bigint")
    seconds = days * SECONDS_PER_DAY + of_day["closed_at"] - of_day["created_at"]
    closed = current.filter(F.col("closed_at").isNotNull() & F.col("created_at").isNotNull() & (seconds >= 0))
    return (
        closed.select(ty.to_zip("incident_zip").alias("zip"), seconds.alias("seconds"))
        .groupBy("zip")
        .agg(
            F.count(F.lit(1)).alias("closed"),
            round_half_up(F.sum("seconds"), F.count(F.lit(1)) * SECONDS_PER_DAY).alias("mean_days"),
            (F.percentile_approx("seconds", 0.5, MEDIAN_ACCURACY) / SECONDS_PER_DAY).alias("median_days"),
        )
    )


def restaurant_score_trend(typed: DataFrame) -> DataFrame:
    """Per restaurant and inspection date: the score, the previous one and the change.

    Inspection lines repeat per violation, so they are first reduced to one score per
    (restaurant, date) with a partial aggregate; the window then sees one row per
    inspection, which keeps each restaurant's partition small however many lines it has.
    """
    inspected = typed.filter(
        F.col("restaurant_id").isNotNull()
        & F.col("inspection_date").isNotNull()
        & (F.col("inspection_date") != F.lit(NOT_INSPECTED).cast("date"))
        & F.col("score").isNotNull()
    )
    per_inspection = inspected.groupBy("restaurant_id", "inspection_date").agg(F.max("score").alias("score"))
    by_date = Window.partitionBy("restaurant_id").orderBy("inspection_date")
    previous = F.lag("score").over(by_date)
    return per_inspection.select(
        "restaurant_id",
        "inspection_date",
        "score",
        previous.alias("previous_score"),
        (F.col("score") - previous).alias("score_change"),
    )


def zip_monthly_analysis(clean_complaints: DataFrame, enriched: DataFrame) -> DataFrame:
    """Per ZIP and calendar month: complaints created beside that month's inspections.

    Complaints are distinct clean tuples by creation month; inspections are enriched rows
    by inspection month (restaurants not yet inspected left out), with the mean score
    rounded half-up and the percent of critical rows. Both sides are aggregated per
    (ZIP, month) before the inner join, so the join meets two co-partitioned tables.
    """
    complaints = monthly_complaint_counts(clean_complaints).filter(F.col("zip").isNotNull())
    inspected = ty.to_date(F.col("inspected"))
    scores = enriched.select("*", F.trunc(inspected, "month").alias("month")).filter(
        F.col("month").isNotNull() & (inspected != F.lit(NOT_INSPECTED).cast("date"))
    )
    per_month = (
        scores.select(
            ty.to_zip("zip", strip=False).alias("zip"),
            "month",
            ty.to_int("score").alias("score"),
            "critical",
        )
        .filter(F.col("zip").isNotNull())
        .groupBy("zip", "month")
        .agg(
            rounded_mean("score").alias("average_score"),
            percent_where(F.col("critical") == "Critical").alias("critical_percentage"),
        )
        .filter(F.col("average_score").isNotNull())
    )
    return complaints.withColumnRenamed("n", "complaints").join(per_month, on=["zip", "month"], how="inner").select(
        "zip", "month", "complaints", "average_score", "critical_percentage"
    )
