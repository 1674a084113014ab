"""Build map layers: grid tiles, an interpolated surface and hotspot regions."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    avg,
    col,
    cos,
    count,
    count_distinct,
    degrees,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    pmod,
    posexplode,
    radians,
    sequence,
    struct,
    when,
)

from airshed.functions.geo import (
    EARTH_RADIUS_KM,
    distance_km,
    grid_cell,
    has_valid_position,
)
from airshed.functions.levels import observation_date
from airshed.operators.components import connected_components
from airshed.operators.joins import join_lookup
from airshed.schemas import (
    HAZARD_THRESHOLD,
    POSITION_COLUMNS,
    SERIES_KEYS,
    STATION_KEYS,
)
from airshed.storage.scratch import materialise

_MAP_LAYER_KEYS = ("date", "pollutant_id")
_GRID_CELL_KEYS = ("cell_row", "cell_col")


def build_grid_tiles(
    readings: DataFrame, cells_per_degree: Sequence[int] = (1, 4, 16)
) -> DataFrame:
    """Aggregate daily levels and station counts per pollutant and grid cell, with one ``zoom`` level per cell size."""
    site_totals = (
        readings.filter(has_valid_position())
        .groupBy(*SERIES_KEYS, *POSITION_COLUMNS, observation_date())
        .agg(
            count("*").alias("readings"),
            F.sum("pollutant_avg").alias("level_sum"),
            F.max("pollutant_avg").alias("peak"),
        )
    )
    return (
        site_totals.select(
            "*", posexplode(lit(list(cells_per_degree))).alias("zoom", "scale")
        )
        .groupBy("zoom", *grid_cell(col("scale")), *_MAP_LAYER_KEYS)
        .agg(
            F.sum("readings").alias("reading_count"),
            (F.sum("level_sum") / F.sum("readings")).alias("avg_level"),
            F.max("peak").alias("max_level"),
            count_distinct(struct(*STATION_KEYS)).alias("station_count"),
        )
    )


def interpolated_surface(
    readings: DataFrame, points_per_degree: int = 8, radius_km: float = 25.0
) -> DataFrame:
    """Interpolate daily levels onto a grid by inverse distance weighting (power 2) of the sites within ``radius_km``.

    Each site is exploded into the few grid points in its radius, which avoids joining sites to the grid.
    Distances are clamped to at least 1 km so that a site on a grid point does not dominate the estimate.
    """
    sites = (
        readings.filter(has_valid_position())
        .groupBy(observation_date(), "pollutant_id", *POSITION_COLUMNS)
        .agg(avg("pollutant_avg").alias("level"))
    )
    weight = 1 / F.pow(greatest("distance", lit(1.0)), 2)
    return (
        _explode_grid_points_in_radius(sites, points_per_degree, radius_km)
        .groupBy(*_MAP_LAYER_KEYS, "grid_row", "grid_col")
        .agg(
            count("*").alias("site_count"),
            (F.sum(weight * col("level")) / F.sum(weight)).alias("estimate"),
        )
    )


def _explode_grid_points_in_radius(
    sites: DataFrame, points_per_degree: int, radius_km: float
) -> DataFrame:
    latitude, longitude = map(col, POSITION_COLUMNS)
    # Pad the radius slightly so that floating-point error cannot exclude a point on the boundary.
    angular_radius = radius_km / EARTH_RADIUS_KM * (1 + 1e-9)
    lat_delta = math.degrees(angular_radius)
    grid_rows = sequence(
        floor((latitude - lat_delta) * points_per_degree),
        floor((latitude + lat_delta) * points_per_degree),
    )

    # A circle that contains a pole spans every longitude.
    half_grid_width = 180 * points_per_degree
    sin_lon_delta = math.sin(angular_radius) / cos(radians(latitude))
    lon_delta = when(sin_lon_delta < 1, degrees(asin(sin_lon_delta))).otherwise(180.0)
    min_col = floor((longitude - lon_delta) * points_per_degree)
    grid_cols = sequence(
        min_col,
        least(
            floor((longitude + lon_delta) * points_per_degree),
            min_col + 2 * half_grid_width - 1,
        ),
    )

    distance = distance_km(
        latitude,
        longitude,
        col("grid_row") / points_per_degree,
        col("grid_col") / points_per_degree,
    )
    return (
        sites.withColumn("grid_row", explode(grid_rows.cast("array<int>")))
        .filter(F.abs("grid_row") <= 90 * points_per_degree)
        .withColumn("grid_col", explode(grid_cols.cast("array<int>")))
        .withColumn(
            "grid_col",
            pmod(col("grid_col") + half_grid_width, 2 * half_grid_width)
            - half_grid_width,
        )
        .withColumn("distance", distance)
        .filter(col("distance") <= radius_km)
    )


def find_hotspot_regions(
    readings: DataFrame, cells_per_degree: int = 8, threshold: float = HAZARD_THRESHOLD
) -> DataFrame:
    """Label each hazardous grid cell with its connected region of hazardous cells, per day and pollutant.

    A region is identified by its minimum (row, column) cell. Adjacent cells in a grid row are first merged into
    strips, so the connected components step only processes the edges between strips in adjacent rows.
    """
    row_window = Window.partitionBy(*_MAP_LAYER_KEYS, "cell_row").orderBy("cell_col")
    is_strip_start = ~lag("cell_col").over(row_window).eqNullSafe(col("cell_col") - 1)
    cells = materialise(
        readings.filter(has_valid_position() & (col("pollutant_avg") > threshold))
        .groupBy(observation_date(), "pollutant_id", *grid_cell(cells_per_degree))
        .agg(F.max("pollutant_avg").alias("peak_level"))
        .withColumn(
            "strip_col", F.max(when(is_strip_start, col("cell_col"))).over(row_window)
        )
        .withColumn("node", struct(*_MAP_LAYER_KEYS, "cell_row", "strip_col"))
    )

    cells_above = cells.selectExpr(
        *_MAP_LAYER_KEYS,
        "cell_row + 1 AS cell_row",
        "explode(sequence(cell_col - 1, cell_col + 1)) AS cell_col",
        "node AS other",
    )
    edges = (
        cells.join(cells_above, [*_MAP_LAYER_KEYS, *_GRID_CELL_KEYS])
        .select("node", "other")
        .distinct()
    )
    labelled_cells = materialise(
        cells.join(connected_components(edges), "node", "left").selectExpr(
            *_MAP_LAYER_KEYS,
            *_GRID_CELL_KEYS,
            "peak_level",
            "coalesce(component, node) AS component",
        )
    )
    regions = labelled_cells.groupBy("component").agg(
        F.min(struct(*_GRID_CELL_KEYS)).alias("first"), count("*").alias("region_cells")
    )
    return join_lookup(
        labelled_cells, materialise(regions), ["component"], spread_by=["cell_col"]
    ).selectExpr(
        *_MAP_LAYER_KEYS,
        *_GRID_CELL_KEYS,
        "peak_level",
        "first.cell_row AS region_row",
        "first.cell_col AS region_col",
        "region_cells",
    )
