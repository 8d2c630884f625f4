"""Where and when complaints happen: leads to restaurants, clusters, and the effect of inspections.

Complaints come as current versions with their positions (``ingest.current_complaints``),
restaurants as the typed inspection table. Many complaints and restaurants share an
address, so positions are made distinct before any of them meet.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from area_analytics.functions.geo import cell, has_position, in_space, is_near, straight_m
from area_analytics.operators.components import connected_components
from area_analytics.operators.nearby import nearest, within_distance
from area_analytics.plans.inspections import HIGH_SCORE_ABOVE
from area_analytics.plans.restaurants import scored_inspections
from area_analytics.workspace import stored

SECONDS_PER_DAY = 86400
# Two complaints belong together within this distance and time.
LINKED_METRES, LINKED_HOURS = 200, 72
# A complaint is near a restaurant within this distance; weeks looked at around an inspection.
NEAR_METRES = 100
FIRST_WEEK, LAST_WEEK = -13, 12


def restaurant_positions(typed: DataFrame) -> DataFrame:
    """Distinct ``restaurant_id, near_latitude, near_longitude``; a restaurant may have several."""
    placed = typed.where(F.col("restaurant_id").isNotNull() & has_position())
    return placed.select("restaurant_id", F.col("latitude").alias("near_latitude"), F.col("longitude").alias("near_longitude")).distinct()


def trace_complaints(complaints: DataFrame, typed: DataFrame) -> DataFrame:
    """For each complaint with a position: the nearest restaurant and its last score before it.

    A restaurant has at most one scored inspection a day, so they fit a short list, in which
    each complaint looks up its own; no complaint is paired with every inspection.
    """
    placed = stored(complaints.where(has_position()).select("unique_key", "created_at", "latitude", "longitude"), "placed-complaints")
    places = restaurant_positions(typed).withColumnRenamed("restaurant_id", "place_id")
    found = nearest(placed.select("latitude", "longitude").distinct(), places).withColumnRenamed("place_id", "restaurant_id")
    history = scored_inspections(typed).groupBy("restaurant_id").agg(F.collect_list(F.struct("inspection_date", "score")).alias("history"))
    traced = placed.join(found, ["latitude", "longitude"]).join(history, "restaurant_id", "left")
    earlier = F.filter("history", lambda past: past["inspection_date"] <= F.to_date("created_at"))
    traced = traced.withColumn("last", F.array_max(earlier))
    return traced.select(
        "unique_key", "restaurant_id", "distance_m", F.col("last.inspection_date").alias("last_inspected"), F.col("last.score").alias("last_score")
    )


def clock_seconds(timestamp: str) -> Column:
    """Seconds on the calendar and clock, whatever the session's time zone does in between."""
    of_day = F.hour(timestamp) * 3600 + F.minute(timestamp) * 60 + F.second(timestamp)
    return F.unix_date(F.to_date(timestamp)).cast("bigint") * SECONDS_PER_DAY + of_day


def complaint_clusters(complaints: DataFrame, metres: float = LINKED_METRES, hours: int = LINKED_HOURS) -> DataFrame:
    """Groups of complaints linked by nearness in place and time: ``unique_key, cluster_id, complaints``.

    Time is cut into periods as long as the limit, and the globe into cells that are nowhere
    wider than the distance. Complaints of one cell and period are linked anyway and form a
    group. Two groups are linked if any of their complaints are near enough in place, and
    the periods are the same, or follow each other and the last complaint at the one address
    is near enough to the first at the other. Pairs of complaints become links of groups as
    soon as they meet, so dense places give no more links than they have cells and periods.
    """
    limit = hours * 3600
    placed = complaints.where(has_position() & F.col("created_at").isNotNull())
    placed = placed.select("unique_key", "latitude", "longitude", clock_seconds("created_at").alias("at"))
    # The longest way through a cube is the square root of 3 times its width.
    own_cell = cell("latitude", "longitude", straight_m(metres) * 0.999 / math.sqrt(3))
    placed = placed.select("*", F.floor(F.col("at") / limit).alias("period"), own_cell.alias("cell"))
    placed = stored(placed.select("unique_key", "latitude", "longitude", "at", "period", "cell.*"), "placed-complaints")
    group = ["x", "y", "z", "period"]
    groups = stored(placed.groupBy(group).agg(F.min("unique_key").alias("node")), "complaint-groups")
    addresses = placed.groupBy("latitude", "longitude", *group).agg(F.min("at").alias("first"), F.max("at").alias("last"))
    addresses = stored(addresses.join(groups, group).select("latitude", "longitude", "period", "first", "last", "node"), "complaint-addresses")
    later = addresses.select(
        F.explode(F.array("period", F.col("period") - 1)).alias("meeting"), F.col("period").alias("other_period"),
        "latitude", "longitude", F.col("node").alias("other"), F.col("first").alias("other_first"),
    )
    earlier = addresses.select(
        F.col("period").alias("meeting"), F.col("latitude").alias("near_latitude"), F.col("longitude").alias("near_longitude"), "node", "last"
    )
    # Groups of one period meet in both orders, and one of them is enough.
    linked = F.when(F.col("meeting") == F.col("other_period"), F.col("node") < F.col("other")).otherwise(F.col("other_first") - F.col("last") <= limit)
    pairs = within_distance(later, earlier, metres, on=("meeting",)).where(linked)
    links = pairs.select(F.col("node").alias("a"), F.col("other").alias("b")).distinct()
    clusters = groups.join(connected_components(links), "node", "left").select(*group, F.coalesce("component", "node").alias("cluster_id"))
    member = stored(placed.join(clusters, group).select("unique_key", "cluster_id"), "complaint-clusters")
    return member.join(member.groupBy("cluster_id").agg(F.count("*").alias("complaints")), "cluster_id").select("unique_key", "cluster_id", "complaints")


def inspection_effect(complaints: DataFrame, typed: DataFrame, metres: float = NEAR_METRES) -> DataFrame:
    """Complaints near a restaurant, week by week around its inspections, for high and other scores.

    Complaints are counted per address and day first. Only inspections whose weeks all lie
    between the first and the last complaint count. Inspections and complaints meet by
    place and by periods as long as those weeks, and are counted as soon as they meet.
    """
    dated = complaints.where(has_position() & F.col("created_at").isNotNull())
    daily = dated.groupBy("latitude", "longitude", F.to_date("created_at").alias("day")).agg(F.count("*").alias("n"))
    daily = stored(daily, "daily-complaints")
    position = F.struct(F.col("near_latitude").alias("latitude"), F.col("near_longitude").alias("longitude"))
    places = restaurant_positions(typed).groupBy("restaurant_id").agg(F.collect_list(position).alias("positions"))
    span = daily.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    whole = F.expr(f"date_add(inspection_date, {7 * FIRST_WEEK}) >= first_day AND date_add(inspection_date, {7 * LAST_WEEK + 6}) <= last_day")
    # One row with the first and last day goes to every task.
    inspections = scored_inspections(typed).join(places, "restaurant_id").join(F.broadcast(span), whole)
    inspections = inspections.select("inspection_date", (F.col("score") > HIGH_SCORE_ABOVE).cast("int").alias("high_score"), "positions")
    inspections = stored(inspections, "whole-inspections")

    def period(day: str, later: int = 0) -> Column:
        return F.floor((F.unix_date(day) + later) / (7 * (LAST_WEEK + 1 - FIRST_WEEK)))

    held = inspections.select("inspection_date", "high_score", "positions", F.posexplode("positions").alias("place", "position"))
    held = held.select(
        "inspection_date", "high_score", "position.*", F.when(F.col("place") > 0, F.slice("positions", 1, F.col("place"))).alias("counted_at"),
        F.explode(F.sequence(period("inspection_date", 7 * FIRST_WEEK), period("inspection_date", 7 * LAST_WEEK + 6))).alias("period"),
    )
    days = daily.select(F.col("latitude").alias("near_latitude"), F.col("longitude").alias("near_longitude"), "day", "n", period("day").alias("period"))
    week = F.floor(F.datediff("day", "inspection_date") / 7).cast("int")
    # A restaurant may have several positions, and a complaint near two of them counts once.
    complaint = in_space("near_latitude", "near_longitude")
    again = F.exists("counted_at", lambda at: is_near(in_space(at["latitude"], at["longitude"]), complaint, metres))
    counted = within_distance(held, days, metres, on=("period",)).where(week.between(FIRST_WEEK, LAST_WEEK))
    counted = counted.where(F.col("counted_at").isNull() | ~again)
    counted = counted.groupBy("high_score", week.alias("week")).agg(F.sum("n").alias("complaints"))
    every = inspections.groupBy("high_score").agg(F.count("*").alias("inspections"))
    every = every.select("*", F.explode(F.sequence(F.lit(FIRST_WEEK), F.lit(LAST_WEEK))).alias("week"))
    return every.join(counted, ["high_score", "week"], "left").select(
        "high_score", "week", "inspections", F.coalesce("complaints", F.lit(0)).alias("complaints"),
        (F.coalesce("complaints", F.lit(0)) / F.col("inspections")).alias("per_inspection"),
    )
