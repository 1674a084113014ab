"""Geospatial expressions for coordinates and distances, assuming a spherical Earth."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    expr,
    floor,
    least,
    lit,
    radians,
    sin,
    sqrt,
)

EARTH_RADIUS_KM = 6371.0


def has_coordinates() -> Column:
    """Check that ``latitude`` and ``longitude`` are both non-null, without validating their range."""
    return expr("latitude IS NOT NULL AND longitude IS NOT NULL")


def has_valid_position() -> Column:
    """Check that the coordinates are in range and are not (0, 0), which unconfigured sensors send."""
    return expr(
        "abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude != 0 OR longitude != 0)"
    )


def distance_km(
    latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column
) -> Column:
    """Compute great-circle distance with the haversine formula, which stays accurate for nearby points."""
    sin_dlat = sin(radians(other_latitude - latitude) / 2)
    sin_dlon = sin(radians(other_longitude - longitude) / 2)
    cos_lats = cos(radians(latitude)) * cos(radians(other_latitude))
    return (
        2
        * EARTH_RADIUS_KM
        * asin(
            sqrt(least(sin_dlat * sin_dlat + cos_lats * sin_dlon * sin_dlon, lit(1.0)))
        )
    )


def cartesian_km() -> dict[str, Column]:
    """Convert coordinates to Earth-centred ``x``, ``y`` and ``z``, avoiding pole and antimeridian edge cases."""
    latitude = radians("latitude")
    longitude = radians("longitude")
    return {
        "x": EARTH_RADIUS_KM * cos(latitude) * cos(longitude),
        "y": EARTH_RADIUS_KM * cos(latitude) * sin(longitude),
        "z": EARTH_RADIUS_KM * sin(latitude),
    }


def grid_cell(cells_per_degree: Column | int) -> list[Column]:
    """Return ``cell_row`` and ``cell_col`` of the square grid cell that contains the coordinates."""
    return [
        floor(col("latitude") * cells_per_degree).cast("int").alias("cell_row"),
        floor(col("longitude") * cells_per_degree).cast("int").alias("cell_col"),
    ]
