"""Coordinate and distance functions using a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, least, lit, radians, sin, sqrt

from playmart.functions.values import ColumnOrName, as_column

EARTH_RADIUS_M = 6_371_000.0


def is_valid_coordinate(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Check that latitude and longitude are both non-null and in range."""
    return as_column(latitude).between(-90, 90) & as_column(longitude).between(
        -180, 180
    )


def cartesian_metres(
    latitude: ColumnOrName, longitude: ColumnOrName
) -> dict[str, Column]:
    """Return Earth-centred `x`, `y`, `z`, which are continuous across the poles and date line."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    return {
        "x": EARTH_RADIUS_M * cos(lat_rad) * cos(lon_rad),
        "y": EARTH_RADIUS_M * cos(lat_rad) * sin(lon_rad),
        "z": EARTH_RADIUS_M * sin(lat_rad),
    }


def great_circle_metres(
    latitude: ColumnOrName,
    longitude: ColumnOrName,
    other_latitude: ColumnOrName,
    other_longitude: ColumnOrName,
) -> Column:
    """Return the haversine distance in metres between two points given in degrees."""
    lat_rad = radians(latitude)
    other_lat_rad = radians(other_latitude)
    lat_term = sin((other_lat_rad - lat_rad) / 2)
    lon_term = sin((radians(other_longitude) - radians(longitude)) / 2)
    haversine = (
        lat_term * lat_term + cos(lat_rad) * cos(other_lat_rad) * lon_term * lon_term
    )
    return 2 * EARTH_RADIUS_M * asin(sqrt(least(haversine, lit(1.0))))
