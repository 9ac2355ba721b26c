"""Positions and distances on a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
CURVE_BITS = 20


def is_valid_position(lat: Column, lng: Column) -> Column:
    """Check that coordinates are in range and not the (0, 0) placeholder. Never returns null."""
    is_valid = (F.abs(lat) <= 90) & (F.abs(lng) <= 180) & ((lat != 0) | (lng != 0))
    return F.coalesce(is_valid, F.lit(False))


def distance_m(
    lat: Column, lng: Column, other_lat: Column, other_lng: Column
) -> Column:
    """Return the great-circle distance in metres, using the haversine formula."""
    lat_term = F.pow(F.sin(F.radians(other_lat - lat) / 2), 2)
    lng_term = F.pow(F.sin(F.radians(other_lng - lng) / 2), 2)
    haversine = (
        lat_term + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * lng_term
    )
    return (
        2
        * EARTH_RADIUS_M
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def cartesian_m(lat: Column, lng: Column) -> tuple[Column, Column, Column]:
    """Return Earth-centred (x, y, z) in metres, continuous across the antimeridian and poles."""
    axis_distance = EARTH_RADIUS_M * F.cos(F.radians(lat))
    return (
        axis_distance * F.cos(F.radians(lng)),
        axis_distance * F.sin(F.radians(lng)),
        EARTH_RADIUS_M * F.sin(F.radians(lat)),
    )


def hilbert_index(lat: Column, lng: Column) -> Column:
    """Return a position's Hilbert curve index, a sort key that preserves spatial locality.

    Grid cells are ``360 / 2 ** CURVE_BITS`` degrees wide, or about 40 metres.
    """
    grid_size = 1 << CURVE_BITS

    def encode_level(acc: Column, half_size: Column) -> Column:
        east = acc.x >= half_size
        north = acc.y >= half_size
        x, y = acc.x % half_size, acc.y % half_size
        quadrant = (
            F.when(north, F.when(east, 2).otherwise(1)).when(east, 3).otherwise(0)
        )
        return F.struct(
            F.when(north, x).when(east, half_size - 1 - y).otherwise(y).alias("x"),
            F.when(north, y).when(east, half_size - 1 - x).otherwise(x).alias("y"),
            (acc.index * 4 + quadrant).alias("index"),
        )

    initial_state = F.struct(
        (F.floor((lng + 180) / 360 * grid_size) % grid_size).alias("x"),
        F.floor((lat + 90) / 360 * grid_size).alias("y"),
        F.lit(0).cast("bigint").alias("index"),
    )
    half_sizes = F.array(
        *(F.lit(grid_size >> level) for level in range(1, CURVE_BITS + 1))
    )
    return F.aggregate(half_sizes, initial_state, encode_level, lambda acc: acc.index)
