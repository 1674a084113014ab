"""Jobs that build the silver and gold tables, individually or end to end."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from airshed.functions.levels import MONTH_COLUMN, observation_date, observation_year
from airshed.lakehouse import Lakehouse
from airshed.operators import summaries
from airshed.operators.readings import (
    LIVE_COLUMNS,
    add_processing_time,
    union_readings,
    filter_usable,
)
from airshed.operators.wide import archive_to_wide, harmonise_readings
from airshed.plans.dataset import Dataset
from airshed.schemas import CITY_KEYS, LOCATED_COLUMNS
from airshed.session import run_concurrently
from airshed.storage.scratch import materialise
from airshed.storage.snapshots import refresh_facts, refresh_table
from airshed.streaming.aggregates import apply_daily_loads
from airshed.streaming.cleaning import clean_archive, clean_live
from airshed.streaming.sinks import AppendTable, append_stream

_CITY_SUMMARY_COLUMNS = (
    *CITY_KEYS,
    "observation_time",
    "pollutant_avg",
    "pollutant_max",
)


def live_silver_stream(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Flatten, cast and validate new live documents, and append the readings to silver."""
    data = Dataset(spark, data_dir, store)
    silver = AppendTable(spark, data.path("live_readings"))
    clean_live(data.documents(streaming=True), silver)
    return silver.read()


def archive_silver_stream(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Join new archive rows to the station registry, unpivot them and append the readings to silver."""
    data = Dataset(spark, data_dir, store)
    silver = AppendTable(spark, data.path("archive_readings"))
    clean_archive(data.archive_rows(streaming=True), data.registry(), silver)
    return silver.read()


def critical_alerts_stream(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Append an alert for every new live reading above the hazard threshold."""
    data = Dataset(spark, data_dir, store)
    return append_stream(
        summaries.build_critical_alerts(data.live_readings(streaming=True)),
        data.path("critical_alerts"),
    )


def daily_city_summary(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Refresh each city's daily mean, peak and reading count from the live feed."""
    data = Dataset(spark, data_dir, store)
    summary = summaries.daily_city_summary(data.live_readings(_CITY_SUMMARY_COLUMNS))
    return refresh_table(summary, data.path("daily_city_summary"))


def incremental_daily_refresh(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Incrementally update the daily city summary, rewriting only the days affected by each load."""
    data = Dataset(spark, data_dir, store)
    readings = data.live_readings(
        [*_CITY_SUMMARY_COLUMNS, "bronze_ingested_at"], streaming=True
    )
    return apply_daily_loads(readings, data.path("city_day_totals"))


def state_ranking(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Refresh the ranking of states by mean live level and return it sorted by rank."""
    data = Dataset(spark, data_dir, store)
    ranking = summaries.state_ranking(data.live_readings(["state", "pollutant_avg"]))
    return refresh_table(ranking, data.path("state_ranking")).orderBy("ranking")


def unified_telemetry(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Refresh the unified fact table from the union of all live and archive readings."""
    data = Dataset(spark, data_dir, store)
    # Documents are stored in arrival order, so each task reads only a few months. An archive file spans many years.
    facts = union_readings(
        data.live_readings(LIVE_COLUMNS), data.archive_readings(by_month=True)
    )
    return refresh_facts(
        add_processing_time(facts), data.path("unified_telemetry"), gathered=True
    )


def daily_station_heatmap(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Refresh the heatmap table of daily mean and peak levels per station, position and pollutant."""
    data = Dataset(spark, data_dir, store)
    heatmap = summaries.daily_station_heatmap(
        data.all_totals(observation_date(), columns=LOCATED_COLUMNS)
    )
    return refresh_table(heatmap, data.path("daily_station_heatmap"))


def harmonised_readings(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Refresh a fact table with standardised pollutant labels and one row per observation."""
    data = Dataset(spark, data_dir, store)
    facts = harmonise_readings(
        filter_usable(data.live_readings()),
        archive_to_wide(data.archive_rows(), data.registry()),
    )
    return refresh_facts(facts, data.path("harmonised_readings"), gathered=True)


def place_rollup(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Refresh the rollup of yearly levels by network, state, city and station."""
    data = Dataset(spark, data_dir, store)
    return refresh_table(
        summaries.roll_up_by_location(data.usable_totals(observation_year())),
        data.path("place_rollup"),
    )


def all_layers_build(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Build and publish all ten tables from the raw files, and return their control totals."""
    data = Dataset(spark, data_dir, store)
    lakehouse = Lakehouse(spark, data.path("lakehouse"))
    lakehouse.run(*_unpack_raw_folders(data), _schema_prefix(data))
    return lakehouse.contents()


def all_layers_incremental_update(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Build the layers from the ingested tables, update incrementally from the raw files, and compare row counts."""
    data = Dataset(spark, data_dir, store)
    lakehouse = Lakehouse(spark, data.path("lakehouse"))
    lakehouse.import_bronze(data.documents(), data.archive_rows(), data.registry())
    lakehouse.refine()
    counts_before = materialise(
        lakehouse.contents().selectExpr("table_name", "row_count AS rows_before")
    )
    lakehouse.run(*_unpack_raw_folders(data), _schema_prefix(data))
    return counts_before.join(
        lakehouse.contents().selectExpr("table_name", "row_count AS rows_after"),
        "table_name",
    )


def all_layers_map_publish(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Update the layers twice, including geography, heatmap and rule counts, and return the published heatmap."""
    data = Dataset(spark, data_dir, store)
    lakehouse = Lakehouse(spark, data.path("lakehouse"))
    lakehouse.import_bronze(data.documents(), data.archive_rows(), data.registry())
    lakehouse.refine()
    lakehouse.refine_further()
    lakehouse.publish(_schema_prefix(data), lakehouse.tables)
    lakehouse.update(*_unpack_raw_folders(data), _schema_prefix(data))
    return lakehouse.read("backfilled_heatmap").drop(MONTH_COLUMN)


def _unpack_raw_folders(data: Dataset) -> list[str]:
    return run_concurrently(
        data.spark,
        lambda: data.unpack("landing_files"),
        lambda: data.unpack("archive_files"),
    )


def _schema_prefix(data: Dataset) -> str:
    """Return a store-specific schema prefix, since a catalog schema can have only one location."""
    return f"airshed_{hashlib.sha256(data.path('').encode()).hexdigest()[:8]}"
