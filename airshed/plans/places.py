"""Geospatial jobs: station coordinates, name matching, nearest neighbours and map layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.functions.levels import observation_date
from airshed.operators import geography, maps, neighbours, station_names
from airshed.operators.geography import STATION_POSITION_COLUMNS
from airshed.operators.readings import rebalance_by_month, union_readings, filter_usable
from airshed.plans.dataset import Dataset
from airshed.schemas import LOCATED_COLUMNS, POSITION_COLUMNS, STATION_KEYS
from airshed.storage.snapshots import refresh_facts, refresh_table


def geography_dimension(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Refresh the geography dimension with each station's latest complete coordinates from the live feed."""
    data = Dataset(spark, data_dir, store)
    return refresh_table(
        geography.get_latest_positions(data.live_readings(STATION_POSITION_COLUMNS)),
        data.path("geography"),
    )


def coordinate_backfill(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Refresh a fact table with missing coordinates backfilled from each station's live position."""
    data = Dataset(spark, data_dir, store)
    positions = geography_dimension(spark, data_dir, store)
    live = geography.backfill_coordinates(
        data.live_readings(LOCATED_COLUMNS), positions
    )
    archive = geography.geolocate_archive_readings(
        data.archive_rows(), data.registry(), positions
    )
    facts = union_readings(rebalance_by_month(live), archive, origin=True).select(
        *LOCATED_COLUMNS, "origin", "backfilled"
    )
    return refresh_facts(facts, data.path("backfilled_readings"), gathered=True)


def backfilled_heatmap(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Refresh daily levels per map location and pollutant, using backfilled coordinates for archive readings."""
    data = Dataset(spark, data_dir, store)
    totals = data.all_totals(observation_date(), columns=LOCATED_COLUMNS)
    heatmap = geography.backfilled_heatmap(
        totals, geography_dimension(spark, data_dir, store)
    )
    return refresh_table(heatmap, data.path("backfilled_heatmap"))


def station_position_history(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Refresh the versioned history of each station's coordinates."""
    data = Dataset(spark, data_dir, store)
    history = geography.build_position_history(
        data.live_readings(STATION_POSITION_COLUMNS)
    )
    return refresh_table(history, data.path("position_history"))


def station_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match registry station names to live station names to improve backfill coverage."""
    data = Dataset(spark, data_dir)
    return station_names.match_station_names(
        data.registry(), data.live_readings(STATION_KEYS)
    )


def registry_geography(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Refresh the coordinates of registry stations, including those spelt differently in the live feed."""
    data = Dataset(spark, data_dir, store)
    positions = geography_dimension(spark, data_dir, store)
    matches = station_names.match_station_names(data.registry(), positions)
    return refresh_table(
        geography.map_positions_to_registry(matches, positions),
        data.path("registry_geography"),
    )


def station_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each live station to a single identity across renames, spelling variants and relocations."""
    return station_names.resolve_identities(
        Dataset(spark, data_dir).live_readings([*STATION_KEYS, *POSITION_COLUMNS])
    )


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each live station's three nearest neighbours within 50 km, for cross-checks and as fallbacks."""
    return neighbours.find_nearest_stations(
        Dataset(spark, data_dir).live_readings(STATION_POSITION_COLUMNS)
    )


def grid_heatmap_tiles(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Refresh the daily heatmap grid cells at three zoom levels."""
    data = Dataset(spark, data_dir, store)
    return refresh_table(
        maps.build_grid_tiles(filter_usable(data.live_readings(LOCATED_COLUMNS))),
        data.path("heatmap_tiles"),
    )


def interpolated_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate daily levels between stations for a continuous heatmap."""
    return maps.interpolated_surface(_read_located_readings(spark, data_dir))


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent hazardous grid cells into daily connected regions of any size."""
    return maps.find_hotspot_regions(_read_located_readings(spark, data_dir))


def _read_located_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = [*POSITION_COLUMNS, "pollutant_id", "observation_time", "pollutant_avg"]
    return filter_usable(Dataset(spark, data_dir).live_readings(columns))
