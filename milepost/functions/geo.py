"""Geospatial helpers: coordinate validation, grid indexing and ECEF conversion."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, cos, floor, radians, sin, sqrt

from milepost.functions.numbers import is_finite

# The WGS 84 ellipsoid: equatorial radius in metres, and first eccentricity squared.
WGS84_RADIUS = 6378137.0
WGS84_ECCENTRICITY_SQUARED = 0.0066943799901413165

# Radius in metres of the spherical Earth model used for distances between accidents.
MEAN_EARTH_RADIUS = 6_371_000.0

CELLS_PER_DEGREE = 64


def is_valid_coordinate(lat: Column, lng: Column) -> Column:
    """Check that latitude and longitude are in range. NaN is invalid."""
    return (F.abs(lat) <= 90) & (F.abs(lng) <= 180)


def has_valid_start_coordinates() -> Column:
    return is_valid_coordinate(col("start_lat"), col("start_lng"))


def has_finite_start_coordinates() -> Column:
    return is_finite("start_lat") & is_finite("start_lng")


def grid_index(degrees: Column) -> Column:
    """Return the grid row or column index for a coordinate. A cell is about 1.7 km high."""
    return floor(degrees * CELLS_PER_DEGREE).cast("int")


def to_ecef(
    lat: Column | str,
    lng: Column | str,
    radius: float = WGS84_RADIUS,
    eccentricity_squared: float = WGS84_ECCENTRICITY_SQUARED,
) -> list[Column]:
    """Return the ECEF x, y and z, in metres, of a point on the surface of an ellipsoid."""
    lat_rad, lng_rad = radians(lat), radians(lng)
    sin_lat = sin(lat_rad)
    prime_vertical_radius = radius / sqrt(1 - eccentricity_squared * sin_lat * sin_lat)
    axis_distance = prime_vertical_radius * cos(lat_rad)
    return [
        axis_distance * cos(lng_rad),
        axis_distance * sin(lng_rad),
        prime_vertical_radius * (1 - eccentricity_squared) * sin_lat,
    ]


def to_spherical_ecef(lat: Column | str, lng: Column | str) -> list[Column]:
    """Return spherical ECEF x, y and z, which avoid special cases at the poles and antimeridian."""
    return to_ecef(lat, lng, MEAN_EARTH_RADIUS, 0.0)


def chord_length(arc_metres: float) -> float:
    """Convert a great-circle distance to the straight-line distance between its endpoints."""
    return 2 * MEAN_EARTH_RADIUS * math.sin(arc_metres / (2 * MEAN_EARTH_RADIUS))
