"""Watching complaint numbers over time: outbreak alerts and monthly forecasts per ZIP.

Both start from the current version of each complaint and count it when it was created,
however late it arrived. Counts per ZIP and week or month are made with a partial
aggregate, so each window sees one row per period and not the complaints themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from area_analytics.functions import typing as ty
from area_analytics.workspace import stored

BASELINE_WEEKS, LEAST_COMPLAINTS, DEVIATIONS = 8, 3, 3
FORECAST_MONTHS = 12


def _by_zip(complaints: DataFrame) -> DataFrame:
    typed = complaints.select(ty.to_zip("incident_zip").alias("zip"), F.to_date("created_at").alias("day"))
    return typed.where("zip IS NOT NULL AND day IS NOT NULL")


def outbreak_alerts(complaints: DataFrame) -> DataFrame:
    """Weeks in which a ZIP has far more complaints than in the eight weeks before: ``zip, week, n, baseline``.

    Complaints that come at random vary by about the square root of their number, so an
    alert needs three such deviations above the baseline, and three complaints at least.
    The window goes by calendar weeks: a week without complaints has no row and counts as 0.
    The first eight weeks of the input have no whole baseline and raise no alert.
    """
    number = F.expr("(unix_date(week) - 4) div 7")  # weeks since Monday, 5 January 1970
    weekly = _by_zip(complaints).groupBy("zip", F.trunc("day", "week").alias("week")).agg(F.count("*").alias("n"))
    weekly = weekly.withColumn("number", number.cast("bigint"))
    before = Window.partitionBy("zip").orderBy("number").rangeBetween(-BASELINE_WEEKS, -1)
    counted = weekly.withColumn("baseline", F.coalesce(F.sum("n").over(before), F.lit(0)) / BASELINE_WEEKS)
    high = (F.col("n") >= LEAST_COMPLAINTS) & (F.col("n") > F.col("baseline") + DEVIATIONS * F.sqrt("baseline"))
    # A single row with the first week.
    start = F.broadcast(weekly.agg(F.min("number").alias("start")))
    alerts = counted.where(high).join(start, F.col("number") >= F.col("start") + BASELINE_WEEKS)
    return alerts.select("zip", "week", "n", "baseline")


def complaint_forecast(complaints: DataFrame) -> DataFrame:
    """Expected complaints per ZIP for the last twelve months and the next one: ``zip, month, complaints, forecast``.

    The forecast is the ZIP's mean over the twelve months before (or since the first
    complaint anywhere, if that is less), moved halfway along with the whole city's change
    from these months to the last three. It only looks at earlier months.
    """
    monthly = _by_zip(complaints).groupBy("zip", F.expr("year(day) * 12 + month(day) - 1").alias("number")).agg(F.count("*").alias("n"))
    monthly = stored(monthly, "monthly-complaints")
    # One row for each month or a single row: small, however many complaints there are.
    span = F.broadcast(monthly.agg(F.min("number").alias("start"), F.max("number").alias("end")))
    months = span.select("start", "end", F.explode(F.expr(f"sequence(end - {FORECAST_MONTHS - 1}, end + 1)")).alias("number"))
    zips = monthly.groupBy("zip").agg(F.min("number").alias("since"))
    zips = zips.join(span, F.col("since") <= F.col("end") - FORECAST_MONTHS).select("zip")
    grid = zips.join(F.broadcast(months)).join(monthly, ["zip", "number"], "left")
    earlier = monthly.join(span, F.col("number") <= F.col("end") - FORECAST_MONTHS).select("zip", "number", "n")
    rows = grid.select("zip", "number", "n", F.lit(True).alias("wanted")).unionByName(earlier.withColumn("wanted", F.lit(False)))
    past = Window.partitionBy("zip").orderBy("number").rangeBetween(-FORECAST_MONTHS, -1)
    own = rows.withColumn("past", F.coalesce(F.sum("n").over(past), F.lit(0))).where("wanted")
    city = monthly.groupBy("number").agg(F.sum("n").alias("city")).select(F.col("number").alias("earlier"), "city")
    city = months.join(city, F.col("earlier").between(F.col("number") - FORECAST_MONTHS, F.col("number") - 1), "left")
    recent = F.when(F.col("earlier") >= F.col("number") - 3, F.col("city"))
    city = city.groupBy("number", "start", "end").agg(F.coalesce(F.sum("city"), F.lit(0)).alias("year"), F.coalesce(F.sum(recent), F.lit(0)).alias("quarter"))
    covered = F.greatest(F.least(F.col("number") - F.col("start"), F.lit(FORECAST_MONTHS)), F.lit(1))
    trend = F.when(F.col("year") > 0, (F.col("quarter") / F.least(covered, F.lit(3))) / (F.col("year") / covered)).otherwise(1.0)
    city = city.select("number", "end", covered.alias("covered"), trend.alias("trend"))
    counted = own.join(F.broadcast(city), "number")
    return counted.select(
        "zip",
        F.expr("make_date(number div 12, number % 12 + 1, 1)").alias("month"),
        F.when(F.col("number") <= F.col("end"), F.coalesce("n", F.lit(0))).alias("complaints"),
        (F.col("past") / F.col("covered") * (1 + F.col("trend")) / 2).alias("forecast"),
    )
