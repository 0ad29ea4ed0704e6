"""Positions and distances on a spherical Earth."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_KM = 6371.0


def has_valid_coordinates() -> Column:
    """Check that ``latitude`` and ``longitude`` are in range. Returns false for null and NaN."""
    return expr("coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180, false)")


def position() -> Column:
    """Return Earth-centred Cartesian coordinates as a struct of x, y and z in km.

    A grid over these coordinates needs no special cases for the poles or the antimeridian.
    """
    return expr(
        f"""struct({EARTH_RADIUS_KM}D * cos(radians(latitude)) * cos(radians(longitude)) AS x,
                   {EARTH_RADIUS_KM}D * cos(radians(latitude)) * sin(radians(longitude)) AS y,
                   {EARTH_RADIUS_KM}D * sin(radians(latitude)) AS z)"""
    )


def distance_km(a: str, b: str) -> Column:
    """Return the great-circle distance between two ``position`` columns."""
    chord = (
        f"sqrt(pow({a}.x - {b}.x, 2) + pow({a}.y - {b}.y, 2) + pow({a}.z - {b}.z, 2))"
    )
    return expr(
        f"{2 * EARTH_RADIUS_KM}D * asin(least({chord} / {2 * EARTH_RADIUS_KM}D, 1D))"
    )


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the straight-line chord length through the Earth."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(arc_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )
