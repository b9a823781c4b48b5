"""Coordinates and distances on a spherical Earth. Angles are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, conv, cos, floor, least, lit, radians, sin, sqrt

EARTH_RADIUS_KM = 6371.0


def is_valid_position(latitude: Column, longitude: Column) -> Column:
    """Check that coordinates are in range, to filter out nulls and missing-value sentinels."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Return the great-circle distance using the haversine formula."""
    sin_half_dlat = sin(radians(lat_b - lat_a) / 2)
    sin_half_dlon = sin(radians(lon_b - lon_a) / 2)
    haversine = (
        sin_half_dlat**2 + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_half_dlon**2
    )
    return 2 * EARTH_RADIUS_KM * asin(least(sqrt(haversine), lit(1.0)))


def round_to_metres(kilometres: Column) -> Column:
    """Convert kilometres to the nearest whole metre, the precision used to rank distances."""
    return floor(kilometres * 1000 + 0.5)


def unit_vector(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Return ``x``, ``y`` and ``z`` on the unit sphere, avoiding the antimeridian discontinuity."""
    lat = radians(latitude)
    lon = radians(longitude)
    return {"x": cos(lat) * cos(lon), "y": cos(lat) * sin(lon), "z": sin(lat)}


def z_order_index(latitude: Column, longitude: Column) -> Column:
    """Return a position's Z-order (Morton) index. Close indices usually mean nearby positions."""

    def spread_bits(degrees: Column) -> Column:
        # Parsing binary digits as base 4 leaves every other bit zero, ready for interleaving.
        return conv(F.bin(floor(degrees * 2**16)), 4, 10).cast("long")

    return 2 * spread_bits(latitude + 90) + spread_bits(longitude + 180)
