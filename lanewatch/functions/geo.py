"""Geospatial expressions for coordinates in degrees, assuming a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def is_valid_position(lat: Column, lon: Column) -> Column:
    """Return whether the coordinates are in range and not (0, 0), which trackers send when they have no GPS fix."""
    return lat.between(-90, 90) & lon.between(-180, 180) & ((lat != 0) | (lon != 0))


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the haversine distance between two positions, in km."""
    sin_half_dlat = F.sin(F.radians(lat2 - lat1) / 2)
    sin_half_dlon = F.sin(F.radians(lon2 - lon1) / 2)
    a = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(lat1))
        * F.cos(F.radians(lat2))
        * sin_half_dlon
        * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_KM * F.atan2(F.sqrt(a), F.sqrt(F.abs(1 - a)))
