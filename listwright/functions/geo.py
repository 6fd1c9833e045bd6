"""Coordinate validation and distance expressions. All coordinates are in degrees."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

from listwright.functions import values
from listwright.functions.columns import ColumnOrName, as_column, null_as_false

EARTH_RADIUS_KM = 6371.0


def has_valid_coordinates(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Check whether both coordinates are in range. Null and NaN are invalid."""
    return null_as_false(
        as_column(latitude).between(*values.LATITUDE_RANGE)
        & as_column(longitude).between(*values.LONGITUDE_RANGE)
    )


def is_origin(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Check whether the coordinates are (0, 0), which geocoders return when a lookup fails."""
    return (as_column(latitude) == 0) & (as_column(longitude) == 0)


def is_plausible_us_location(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Check whether the coordinates are valid, not south of the equator and not (0, 0). Never returns null."""
    return (
        has_valid_coordinates(latitude, longitude)
        & (as_column(latitude) >= 0)
        & ~is_origin(latitude, longitude)
    )


def distance_km(
    latitude: ColumnOrName,
    longitude: ColumnOrName,
    to_latitude: float,
    to_longitude: float,
) -> Column:
    """Compute the great-circle distance to a fixed point using the haversine formula."""
    sin_half_dlat = sin(radians(as_column(latitude) - to_latitude) / 2)
    sin_half_dlon = sin(radians(as_column(longitude) - to_longitude) / 2)
    cos_lat_product = cos(radians(latitude)) * math.cos(math.radians(to_latitude))
    half_chord = sqrt(
        sin_half_dlat * sin_half_dlat + cos_lat_product * sin_half_dlon * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_KM * asin(when(half_chord > 1, 1.0).otherwise(half_chord))
