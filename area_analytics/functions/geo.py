"""Positions on the globe: validity, great-circle distance, and cells of equal size.

Cells are cubes in the space that the globe lies in, so they have the same size everywhere
and neither the poles nor the 180th meridian needs care.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from area_analytics.functions.columns import as_column

# Mean radius of the globe in metres.
GLOBE_RADIUS = 6371008.8
AXES = "xyz"


def has_position(latitude="latitude", longitude="longitude") -> Column:
    """Whether both coordinates are given, in range and not 0, which stands for a missing one."""
    latitude, longitude = as_column(latitude), as_column(longitude)
    within = (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)
    return F.coalesce(within & (latitude != 0) & (longitude != 0), F.lit(False))


def distance_m(latitude_a, longitude_a, latitude_b, longitude_b) -> Column:
    """Great-circle distance in metres (haversine formula)."""
    north_a, north_b = F.radians(as_column(latitude_a)), F.radians(as_column(latitude_b))
    up = F.pow(F.sin((north_b - north_a) / 2), 2)
    across = F.pow(F.sin((F.radians(as_column(longitude_b)) - F.radians(as_column(longitude_a))) / 2), 2)
    half_chord = F.sqrt(F.least(up + F.cos(north_a) * F.cos(north_b) * across, F.lit(1.0)))
    return 2 * GLOBE_RADIUS * F.asin(half_chord)


def straight_m(metres: float) -> float:
    """How far apart positions ``metres`` apart on the globe are straight through it."""
    return 2 * GLOBE_RADIUS * math.sin(min(metres / (2 * GLOBE_RADIUS), math.pi / 2))


def in_space(latitude, longitude) -> dict[str, Column]:
    """The position's ``x``, ``y`` and ``z`` in metres, measured from the centre of the globe."""
    north, east = F.radians(as_column(latitude)), F.radians(as_column(longitude))
    axes = {"x": F.cos(north) * F.cos(east), "y": F.cos(north) * F.sin(east), "z": F.sin(north)}
    return {axis: value * GLOBE_RADIUS for axis, value in axes.items()}


def is_near(a: dict[str, Column], b: dict[str, Column], metres: float) -> Column:
    """Whether two positions given by ``in_space`` are at most ``metres`` apart on the globe."""
    # Wider by less than a nanometre for each metre, so that rounding can't part opposite ends of the globe.
    limit = straight_m(metres) * (1 + 1e-12)
    return sum((a[axis] - b[axis]) * (a[axis] - b[axis]) for axis in AXES) <= limit * limit


def cell(latitude, longitude, width_m: float) -> Column:
    """The cube of ``width_m`` that holds a position, as a struct of three numbers."""
    return F.struct(*[F.floor(value / width_m).alias(axis) for axis, value in in_space(latitude, longitude).items()])
