"""Reports per restaurant, from the typed inspection table.

An inspection is one restaurant on one date. The export repeats it on a line for each
violation, so every report first reduces the lines to one row per inspection, with a
partial aggregate in each task. A restaurant has at most one inspection a day, so what a
window or a list gathers for one restaurant stays small however many lines it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from area_analytics.functions.recode import bucket
from area_analytics.plans.analysis import GRADE_BOUNDS, NUMERIC_GRADES
from area_analytics.plans.followups import NOT_INSPECTED
from area_analytics.plans.inspections import HIGH_SCORE_ABOVE

# Grades that are posted at a restaurant's door; all other codes leave the old one there.
POSTED_GRADES = ["A", "B", "C"]


def took_place(inspection_date="inspection_date") -> Column:
    """Whether the line belongs to an inspection, not to a restaurant still waiting for one."""
    date = F.col(inspection_date)
    return F.coalesce(date != F.lit(NOT_INSPECTED).cast("date"), F.lit(False))


def scored_inspections(typed: DataFrame) -> DataFrame:
    """``restaurant_id, inspection_date, score``: the greatest score of each scored inspection."""
    scored = typed.where(F.col("restaurant_id").isNotNull() & F.col("inspection_date").isNotNull() & (F.col("score") >= 0))
    return scored.groupBy("restaurant_id", "inspection_date").agg(F.max("score").alias("score"))


def restaurant_register(typed: DataFrame) -> DataFrame:
    """Every restaurant with its latest inspection, the violations found there and its posted grade.

    Name, borough, ZIP and cuisine come from the restaurant's latest record. The posted
    grade is the latest A, B or C, which pending and missing grades never replace.
    """
    known = typed.where(F.col("restaurant_id").isNotNull())
    described = ["name", "boro", "zipcode", "cuisine"]
    latest = F.max(F.struct("record_date", "line_id", *described)).alias("latest")
    grade = F.when(F.col("grade").isin(POSTED_GRADES), F.col("grade"))
    by_date = known.groupBy("restaurant_id", F.when(took_place(), F.col("inspection_date")).alias("date")).agg(
        latest,
        F.max(F.when(F.col("score") >= 0, F.col("score"))).alias("score"),
        F.sort_array(F.collect_set("violation_code")).alias("violations"),
        F.max(grade).alias("grade"),
    )
    held = F.col("date").isNotNull()
    register = by_date.groupBy("restaurant_id").agg(
        F.max("latest").alias("latest"),
        F.max(F.when(held, F.struct("date", "score", "violations"))).alias("last"),
        F.max(F.when(held & F.col("grade").isNotNull(), F.struct("date", "grade"))).alias("posted"),
    )
    return register.select(
        "restaurant_id",
        *[F.col(f"latest.{name}").alias(name) for name in described],
        F.col("last.date").alias("last_inspected"),
        F.col("last.score").alias("score"),
        F.coalesce("last.violations", F.array().cast("array<string>")).alias("violations"),
        F.col("posted.grade").alias("grade"),
        F.col("posted.date").alias("graded_on"),
    )


def violation_recurrence(typed: DataFrame) -> DataFrame:
    """Per violation code: inspections that cite it, and how often the next one cites it again.

    The next inspection may have no violation at all; it then counts as one without the code.
    """
    held = typed.where(F.col("restaurant_id").isNotNull() & took_place())
    inspections = held.groupBy("restaurant_id", "inspection_date").agg(F.collect_set("violation_code").alias("codes"))
    following = F.lead("codes").over(Window.partitionBy("restaurant_id").orderBy("inspection_date"))
    cited = inspections.select("codes", following.alias("next")).select(F.explode("codes").alias("violation_code"), "next")
    again = F.array_contains("next", F.col("violation_code"))
    counts = cited.groupBy("violation_code").agg(
        F.count("*").alias("cited"), F.count("next").alias("followed"), F.count(F.when(again, 1)).alias("repeated")
    )
    return counts.withColumn("repeat_share", F.expr("try_divide(repeated, followed)"))


def time_to_high_score(typed: DataFrame) -> DataFrame:
    """Per starting grade and length in days: the share of restaurants still without a high score.

    Every inspection starts a follow-up, which ends at the restaurant's next high score or,
    without one, at its last inspection (the product-limit estimate of survival).
    """
    later = Window.partitionBy("restaurant_id").orderBy("inspection_date").rowsBetween(1, Window.unboundedFollowing)
    high = F.min(F.when(F.col("score") > HIGH_SCORE_ABOVE, F.col("inspection_date"))).over(later)
    last = F.coalesce(F.max("inspection_date").over(later), "inspection_date")
    starts = scored_inspections(typed).select("inspection_date", "score", high.alias("high"), last.alias("last"))
    ended = starts.groupBy(
        bucket(F.col("score"), GRADE_BOUNDS, NUMERIC_GRADES).alias("grade"),
        F.datediff(F.coalesce("high", "last"), "inspection_date").alias("days"),
    ).agg(F.count("*").alias("ended"), F.count("high").alias("events"))
    # One row for each grade and length in days, so each grade's window is short.
    by_days = Window.partitionBy("grade").orderBy("days")
    at_risk = F.sum("ended").over(by_days.rowsBetween(0, Window.unboundedFollowing))
    rows = ended.select("grade", "days", at_risk.alias("at_risk"), "events").where("events > 0")
    # If all that are left have their event, nothing is left to follow.
    kept = F.when(F.col("events") < F.col("at_risk"), F.log(1 - F.col("events") / F.col("at_risk")))
    surviving = F.when(F.col("events") == F.col("at_risk"), 0.0).otherwise(F.exp(F.sum(kept).over(by_days)))
    return rows.select("grade", "days", "at_risk", "events", surviving.alias("surviving"))
