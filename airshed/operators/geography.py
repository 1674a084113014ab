"""Track station positions and backfill missing coordinates in readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lead,
    lit,
    row_number,
    struct,
)

from airshed.functions.geo import has_coordinates, has_valid_position
from airshed.functions.levels import exact_mean, merge_exact_sums, round_level
from airshed.operators.groups import get_top_n_per_group
from airshed.operators.joins import join_null_safe, join_lookup
from airshed.operators.readings import archive_readings
from airshed.operators.runs import find_constant_runs
from airshed.operators.totals import merged
from airshed.schemas import CITY_KEYS, POSITION_COLUMNS, SERIES_KEYS, STATION_KEYS
from airshed.storage.scratch import materialise

# Live reading columns that identify a station's position at a point in time.
STATION_POSITION_COLUMNS = (*STATION_KEYS, *POSITION_COLUMNS, "observation_time")


def get_latest_positions(readings: DataFrame) -> DataFrame:
    """Return one row per station with its latest complete coordinate pair and ``observed_at`` timestamp.

    A plain ``distinct`` would return two rows for a station that moved, duplicating its readings in a
    join. Null timestamps sort as oldest; ties are broken by highest latitude, then highest longitude.
    """
    positions = (
        readings.filter(has_coordinates())
        .groupBy(*STATION_KEYS, *POSITION_COLUMNS)
        .agg(F.max("observation_time").alias("observed_at"))
    )
    latest_first = [desc(name) for name in ("observed_at", *POSITION_COLUMNS)]
    return get_top_n_per_group(positions, STATION_KEYS, latest_first, 1).drop("ranking")


def map_positions_to_registry(matches: DataFrame, geography: DataFrame) -> DataFrame:
    """Re-key the geography table by registry station name, using the registry-to-live name ``matches``.

    Backfilling with the result also covers archive stations that are spelled differently in the live feed.
    """
    live_positions = geography.selectExpr(
        *CITY_KEYS, "station AS live_station", *POSITION_COLUMNS
    )
    return matches.join(live_positions, [*CITY_KEYS, "live_station"]).selectExpr(
        *CITY_KEYS,
        "station_location AS station",
        *POSITION_COLUMNS,
        "live_station",
        "edit_distance",
    )


def backfill_coordinates(
    df: DataFrame,
    geography: DataFrame,
    spread_by: Sequence[str] = ("observation_time", "pollutant_avg"),
) -> DataFrame:
    """Fill in the station's position where both coordinates are null, and flag those rows as ``backfilled``.

    Rows with only one coordinate are unchanged, and the row count is preserved. Pass a materialised ``geography``
    table so that its actual size determines whether to broadcast it or shuffle with the ``spread_by`` columns as salt.
    """
    known_positions = geography.selectExpr(
        *STATION_KEYS, "latitude AS known_latitude", "longitude AS known_longitude"
    )
    return (
        join_lookup(df, known_positions, STATION_KEYS, spread_by, "left")
        .withColumn(
            "backfilled",
            expr(
                "latitude IS NULL AND longitude IS NULL AND known_latitude IS NOT NULL"
            ),
        )
        .withColumns(
            {
                name: expr(f"if(backfilled, known_{name}, {name})")
                for name in POSITION_COLUMNS
            }
        )
        .select(*df.columns, "backfilled")
    )


def geolocate_archive_readings(
    archive_rows: DataFrame, registry: DataFrame, geography: DataFrame
) -> DataFrame:
    """Return archive readings with backfilled coordinates, partitioned by month.

    The backfill is applied to the registry, so readings get their coordinates and station name in the same join.
    """
    entries = registry.withColumn("station", col("station_location"))
    unlocated_entries = entries.withColumns(
        {name: lit(None).cast("double") for name in POSITION_COLUMNS}
    )
    backfilled_entries = materialise(
        backfill_coordinates(unlocated_entries, geography, spread_by=["file_name"])
    )
    return archive_readings(
        archive_rows,
        backfilled_entries,
        carry=[*POSITION_COLUMNS, "backfilled"],
        by_month=True,
    )


def backfilled_heatmap(
    daily_totals: DataFrame, geography: DataFrame, by_day: bool = False
) -> DataFrame:
    """Backfill coordinates, then compute the mean and peak level per position, pollutant and ``date``.

    Set ``by_day`` if the totals are already at daily grain. Otherwise they are aggregated first to shrink the join input.
    """
    station_days = daily_totals.filter("date IS NOT NULL AND value_count > 0")
    if not by_day:
        station_days = station_days.groupBy(
            *SERIES_KEYS, *POSITION_COLUMNS, "date"
        ).agg(*merge_exact_sums(), *merged("finite_peak"))
    group_keys = (*POSITION_COLUMNS, "pollutant_id", "date")
    return (
        backfill_coordinates(station_days, geography, spread_by=["date"])
        .filter(has_coordinates())
        .groupBy(*group_keys)
        .agg(
            *merge_exact_sums(),
            *merged("finite_peak"),
            expr("sum(if(backfilled, value_count, 0)) AS backfilled_count"),
        )
        .select(
            *group_keys,
            round_level(exact_mean()).alias("daily_avg"),
            round_level("finite_peak").alias("daily_max"),
            col("value_count").alias("reading_count"),
            "backfilled_count",
        )
    )


def build_position_history(readings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each station's valid positions, with version numbers and validity intervals.

    ``valid_to`` is exclusive, and null for the current version. Returning to a previous position creates a new version.
    Coordinate jitter can create a version for every reading, so the numbering window is partitioned by month.
    """
    observations = readings.filter(
        col("observation_time").isNotNull() & has_valid_position()
    ).select(*STATION_POSITION_COLUMNS)
    deduped = get_top_n_per_group(
        observations,
        [*STATION_KEYS, "observation_time"],
        [desc(name) for name in POSITION_COLUMNS],
        1,
    )
    runs = find_constant_runs(
        deduped.withColumn("position", struct(*POSITION_COLUMNS)),
        STATION_KEYS,
        ["position"],
    )
    station_month_keys = [*STATION_KEYS, "month"]
    versions = runs.selectExpr(
        *STATION_KEYS,
        "value.*",
        "run_start AS valid_from",
        "trunc(run_start, 'month') AS month",
    )
    versions = materialise(versions)
    station_window = Window.partitionBy(*STATION_KEYS).orderBy("month")
    station_month_window = Window.partitionBy(*station_month_keys).orderBy("valid_from")
    month_offsets = (
        versions.groupBy(*station_month_keys)
        .agg(count("*").alias("count"), F.min("valid_from").alias("first"))
        .select(
            *station_month_keys,
            (F.sum("count").over(station_window) - col("count")).alias("earlier"),
            lead("first").over(station_window).alias("next_first"),
        )
    )
    return join_null_safe(versions, month_offsets, station_month_keys).select(
        *STATION_KEYS,
        (col("earlier") + row_number().over(station_month_window))
        .cast("int")
        .alias("version"),
        *POSITION_COLUMNS,
        "valid_from",
        coalesce(lead("valid_from").over(station_month_window), "next_first").alias(
            "valid_to"
        ),
    )
