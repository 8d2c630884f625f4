"""Joins of positions by distance, without comparing all pairs."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from area_analytics.functions.geo import AXES, GLOBE_RADIUS, cell, distance_m, in_space, is_near, straight_m
from area_analytics.workspace import stored

# How far the nearest place is looked for at first, at most, and how much farther each next time.
FIRST_REACH_M, WIDENING = 300.0, 8.0
# Places in a cell as wide as the first look; where more lie together, it reaches less far.
PLACES_AT_FIRST = 8
# More than any two ids differ by.
ABOVE_ALL_IDS = Decimal(10**20)


def within_distance(left: DataFrame, right: DataFrame, metres: float, on: tuple[str, ...] = ()) -> DataFrame:
    """Pairs of rows at most ``metres`` apart, with the columns of both and ``distance_m``.

    ``left`` has ``latitude`` and ``longitude``, ``right`` has ``near_latitude`` and
    ``near_longitude``, all valid. Rows pair only if they agree in the columns ``on``; no
    other name may occur on both sides. Each row of ``right`` goes to the cells that lie
    within the distance, eight at most, so ``right`` should be the smaller table. Give each
    position once, not once for each row that has it.

    There may be far more pairs than rows: reduce them right away, by an aggregate that
    needs no sorting, and they are never shuffled or written.
    """
    # A little wider, so that rounding can't part two positions exactly this far apart.
    reach = straight_m(metres) * 1.001
    width = 2 * reach
    placed = left.select("*", *[value.alias(f"_{axis}") for axis, value in in_space("latitude", "longitude").items()])
    placed = placed.select("*", *[F.floor(F.col(f"_{axis}") / width).alias(f"_cell_{axis}") for axis in AXES])
    spread = right.select("*", *[value.alias(f"_near_{axis}") for axis, value in in_space("near_latitude", "near_longitude").items()])
    for axis in AXES:
        at = F.col(f"_near_{axis}")
        spread = spread.withColumn(f"_cell_{axis}", F.explode(F.sequence(F.floor((at - reach) / width), F.floor((at + reach) / width))))
    near = is_near({axis: F.col(f"_{axis}") for axis in AXES}, {axis: F.col(f"_near_{axis}") for axis in AXES}, metres)
    pairs = placed.join(spread, [*on, *[f"_cell_{axis}" for axis in AXES]]).where(near)
    pairs = pairs.drop(*[f"{name}_{axis}" for name in ("", "_near", "_cell") for axis in AXES])
    return pairs.withColumn("distance_m", distance_m("latitude", "longitude", "near_latitude", "near_longitude"))


def nearest(positions: DataFrame, places: DataFrame) -> DataFrame:
    """The nearest place of each position: ``latitude, longitude, place_id, distance_m``.

    ``positions`` holds distinct ``latitude, longitude``; ``places`` holds ``place_id,
    near_latitude, near_longitude``, with several rows for a place in several positions.
    Ties, to a micrometre, go to the smallest ``place_id``. Each position looks at the places
    within reach, and those that find none look again, farther away, until the reach covers
    the globe. The denser the places lie, the shorter is the first reach, so a position
    looks at about as many of them however many there are. Without places there are no rows.
    """
    places = stored(places.groupBy("near_latitude", "near_longitude").agg(F.min("place_id").alias("place_id")), "places")
    waiting, reach = positions, _first_reach(places)
    # One number orders by distance, then by id; unlike a struct, it is compared without sorting the pairs.
    micrometres = F.round(F.col("distance_m") * 1e6).cast("decimal(15,0)")
    order = micrometres * F.lit(ABOVE_ALL_IDS) + F.col("place_id")
    found = None
    while True:
        everywhere = reach >= math.pi * GLOBE_RADIUS
        best = within_distance(waiting, places, reach).groupBy("latitude", "longitude")
        best = best.agg(F.min_by("place_id", order).alias("place_id"), F.min_by("distance_m", order).alias("distance_m"))
        # A place just out of reach may be as near as one just within.
        best = stored(best if everywhere else best.where(F.col("distance_m") <= reach * 0.999), "nearest-places")
        found = best if found is None else found.unionByName(best)
        if everywhere:
            return found
        waiting = stored(waiting.join(best, ["latitude", "longitude"], "left_anti"), "still-looking")
        if waiting.isEmpty():
            return found
        reach *= WIDENING


def _first_reach(places: DataFrame) -> float:
    """A reach within which a place has few others around it, as far as they lie evenly."""
    cells = places.groupBy(cell("near_latitude", "near_longitude", FIRST_REACH_M)).agg(F.count("*").alias("n"))
    crowd = cells.agg(F.sum(F.col("n") * F.col("n")) / F.sum("n")).first()[0] or 1
    return FIRST_REACH_M * min(1.0, math.sqrt(PLACES_AT_FIRST / crowd))
