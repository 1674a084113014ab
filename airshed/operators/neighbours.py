"""Exact k-nearest-neighbour search over stations that scales under spatial skew.

A single grid with cells as wide as the search radius would compare every pair of stations in a dense city.
Instead, space is indexed as an octree, halving the cube size at each depth. Each position selects its smallest
cube that contains enough other positions; that cube's diagonal bounds the distance to its neighbours and
becomes its search radius. Only a few positions in any cube can select that cube's depth, which keeps the
number of candidate pairs linear in the number of positions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)

from airshed.functions.geo import cartesian_km, distance_km, has_valid_position
from airshed.operators.geography import get_latest_positions
from airshed.operators.groups import get_top_n_per_group
from airshed.operators.joins import join_lookup
from airshed.schemas import CITY_KEYS, POSITION_COLUMNS, STATION_KEYS
from airshed.storage.scratch import materialise

_AXES = ("x", "y", "z")
_CUBE_KEYS = ("depth", "cube_x", "cube_y", "cube_z")
_NEIGHBOUR_KEYS = tuple(f"neighbour_{name}" for name in STATION_KEYS)
_SMALLEST_CUBE_KM = 1e-5


def find_nearest_stations(
    readings: DataFrame, k: int = 3, radius_km: float = 50.0
) -> DataFrame:
    """Find each station's ``k`` nearest stations at other positions within ``radius_km``, breaking ties by name."""
    valid_readings = readings.dropna(subset=[*CITY_KEYS, "observation_time"]).filter(
        has_valid_position()
    )
    stations = materialise(get_latest_positions(valid_readings))
    # Among co-located stations, only the first k by name can rank as another station's neighbours.
    positions = materialise(
        get_top_n_per_group(stations, POSITION_COLUMNS, STATION_KEYS, k)
        .groupBy(*POSITION_COLUMNS)
        .agg(collect_list(struct(*STATION_KEYS)).alias("names"))
        .withColumns(cartesian_km())
    )
    pairs = find_nearby_pairs(positions, k, radius_km)
    candidates = pairs.select(
        *POSITION_COLUMNS, "distance_km", inline("names").alias(*_NEIGHBOUR_KEYS)
    )
    nearest = materialise(
        get_top_n_per_group(
            candidates, POSITION_COLUMNS, ["distance_km", *_NEIGHBOUR_KEYS], k
        )
    )
    station_neighbours = join_lookup(
        stations, nearest, POSITION_COLUMNS, spread_by=["station"]
    )
    return station_neighbours.select(
        *STATION_KEYS, "ranking", *_NEIGHBOUR_KEYS, "distance_km"
    )


def find_nearby_pairs(positions: DataFrame, k: int, radius_km: float) -> DataFrame:
    """Pair each position with the ``names`` and ``distance_km`` of at least its ``k`` nearest within the radius."""
    depths = list(range(math.ceil(math.log2(radius_km / _SMALLEST_CUBE_KM)) + 1))
    cube_size = radius_km / F.pow(2.0, "depth")
    indexed_positions = positions.withColumn("depth", explode(lit(depths))).withColumns(
        {f"cube_{axis}": floor(col(axis) / cube_size) for axis in _AXES}
    )

    dense_cubes = materialise(
        indexed_positions.groupBy(*_CUBE_KEYS).count().filter(col("count") > k)
    )
    max_dense_depth = F.max(when(col("count").isNotNull(), col("depth")).otherwise(0))
    # Search one level coarser, so that only a few cubes are needed to cover the search radius.
    search_cubes = (
        indexed_positions.join(dense_cubes, list(_CUBE_KEYS), "left")
        .groupBy(*POSITION_COLUMNS, *_AXES)
        .agg(max_dense_depth.alias("depth"))
        .withColumn("reach", least(math.sqrt(3) * cube_size, lit(radius_km)) + 1e-9)
        .withColumn("depth", greatest(col("depth") - 1, lit(0)))
    )
    for axis in _AXES:
        search_cubes = search_cubes.withColumn(
            f"cube_{axis}",
            explode(_cube_indices_in_range(col(axis), col("reach"), cube_size)),
        )

    other_positions = indexed_positions.selectExpr(
        *_CUBE_KEYS,
        "names",
        "latitude AS other_latitude",
        "longitude AS other_longitude",
    )
    distance = distance_km(
        *map(col, (*POSITION_COLUMNS, "other_latitude", "other_longitude"))
    )
    return (
        search_cubes.join(other_positions.hint("merge"), list(_CUBE_KEYS))
        .filter("latitude != other_latitude OR longitude != other_longitude")
        .select(*POSITION_COLUMNS, "names", distance.alias("distance_km"))
        .filter(col("distance_km") <= radius_km)
    )


def _cube_indices_in_range(
    coordinate: Column, search_radius: Column, cube_size: Column
) -> Column:
    return sequence(
        floor((coordinate - search_radius) / cube_size),
        floor((coordinate + search_radius) / cube_size),
    )
