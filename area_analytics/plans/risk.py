"""Which inspections will end with a high score, predicted from what was known before.

Each inspection is described by the restaurant's earlier inspections and by complaints in
its ZIP before that day. A window that ends the day before keeps an inspection's own
outcome, and all later ones, out of its description. The split goes by time as well: the
model learns from earlier inspections than those it is tested on.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from area_analytics.functions import typing as ty
from area_analytics.plans.inspections import HIGH_SCORE_ABOVE
from area_analytics.workspace import stored

TEST_DAYS = 365
# Days before an inspection over which complaints in its ZIP are counted.
COMPLAINT_DAYS = (90, 365)
FEATURES = [
    "inspected_before", "times", "last_score", "mean_score", "greatest_score", "high_share", "critical_share",
    "years_since", "zip_mean_score", "complaints_90", "complaints_365",
]


def inspection_features(typed: DataFrame, complaints: DataFrame) -> DataFrame:
    """``restaurant_id, inspection_date, label`` and the :data:`FEATURES` of each scored inspection.

    The restaurant's ZIP is that of its last earlier inspection, so a first inspection has
    none. What isn't known is 0, with ``inspected_before`` telling it apart.
    """
    scored = typed.where(F.col("restaurant_id").isNotNull() & F.col("inspection_date").isNotNull() & (F.col("score") >= 0))
    inspections = scored.groupBy("restaurant_id", "inspection_date").agg(
        F.max("score").alias("score"),
        F.avg((F.col("critical_flag") == "Critical").cast("double")).alias("critical"),
        F.max(ty.to_zip("zipcode")).alias("own_zip"),
    )
    past = Window.partitionBy("restaurant_id").orderBy("inspection_date").rowsBetween(Window.unboundedPreceding, -1)
    high = (F.col("score") > HIGH_SCORE_ABOVE).cast("double")
    described = inspections.select(
        "restaurant_id",
        "inspection_date",
        "score",
        high.alias("label"),
        F.last("own_zip", ignorenulls=True).over(past).alias("zip"),
        F.count("score").over(past).cast("double").alias("times"),
        F.last("score").over(past).cast("double").alias("last_score"),
        F.avg("score").over(past).alias("mean_score"),
        F.max("score").over(past).cast("double").alias("greatest_score"),
        F.avg(high).over(past).alias("high_share"),
        F.avg("critical").over(past).alias("critical_share"),
        (F.datediff("inspection_date", F.last("inspection_date").over(past)) / 365.25).alias("years_since"),
    ).withColumn("inspected_before", (F.col("times") > 0).cast("double"))
    known = _known_by_zip(inspections, complaints, described.select("zip", F.col("inspection_date").alias("day")))
    joined = described.join(known.withColumnRenamed("day", "inspection_date"), ["zip", "inspection_date"], "left")
    return joined.select("restaurant_id", "inspection_date", "label", *[F.coalesce(name, F.lit(0.0)).alias(name) for name in FEATURES])


def _known_by_zip(inspections: DataFrame, complaints: DataFrame, wanted: DataFrame) -> DataFrame:
    """For each wanted ZIP and day: complaints and scores of the days before.

    Everything is summed up by ZIP and day first, so a ZIP's window has a row for each day
    at most.
    """
    created = complaints.select(ty.to_zip("incident_zip").alias("zip"), F.to_date("created_at").alias("day"), F.lit(1).alias("n"))
    scores = inspections.select(F.col("own_zip").alias("zip"), F.col("inspection_date").alias("day"), "score")
    events = wanted.withColumn("wanted", F.lit(1)).unionByName(created, True).unionByName(scores, True)
    daily = events.where("zip IS NOT NULL AND day IS NOT NULL").groupBy("zip", "day").agg(
        F.max("wanted").alias("wanted"), F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.sum("score").alias("total"), F.count("score").alias("scores")
    )
    by_day = Window.partitionBy("zip").orderBy(F.unix_date("day"))
    before = by_day.rangeBetween(Window.unboundedPreceding, -1)
    counts = [F.log1p(F.coalesce(F.sum("n").over(by_day.rangeBetween(-days, -1)), F.lit(0))).alias(f"complaints_{days}") for days in COMPLAINT_DAYS]
    mean = F.try_divide(F.sum("total").over(before), F.sum("scores").over(before)).alias("zip_mean_score")
    return daily.select("zip", "day", "wanted", mean, *counts).where("wanted = 1").drop("wanted")


def inspection_risk_forecast(typed: DataFrame, complaints: DataFrame, model_path: str) -> DataFrame:
    """``restaurant_id, inspection_date, label, probability`` for the inspections of the last year.

    Fits a logistic regression on the earlier inspections and saves it under ``model_path``.
    If these all have the same outcome, there is nothing to learn: no model is saved, and
    that outcome's share (0.5 without any inspection) is the probability.
    """
    rows = stored(inspection_features(typed, complaints), "inspection-features")
    latest = rows.agg(F.max("inspection_date")).first()[0]
    tested = F.datediff(F.lit(latest), "inspection_date") < TEST_DAYS
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    train, test = assembled.where(~tested), assembled.where(tested)
    outcomes = train.agg(F.min("label"), F.max("label")).first()
    if outcomes[0] == outcomes[1]:
        chance = F.lit(0.5 if outcomes[0] is None else outcomes[0])
        return test.select("restaurant_id", "inspection_date", "label", chance.alias("probability"))
    model = LogisticRegression(maxIter=50, regParam=0.001).fit(train.select("label", "features"))
    model.save(model_path)
    predicted = model.transform(test)
    return predicted.select("restaurant_id", "inspection_date", "label", vector_to_array("probability")[1].alias("probability"))
