"""Positions and distances on a spherical Earth, with coordinates in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0


def is_valid_position(latitude: Column, longitude: Column) -> Column:
    """Return whether latitude and longitude are both within their valid ranges."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance between two points in kilometres."""
    lat_term = F.pow(sin(radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(sin(radians(lon_b - lon_a) / 2), 2)
    haversine = lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lon_term
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def cartesian_km(latitude: Column, longitude: Column) -> tuple[Column, Column, Column]:
    """Convert to Earth-centred (x, y, z) coordinates, which are continuous at the poles and the date line."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    axis_distance = EARTH_RADIUS_KM * cos(lat_rad)
    return (
        axis_distance * cos(lon_rad),
        axis_distance * sin(lon_rad),
        EARTH_RADIUS_KM * sin(lat_rad),
    )
