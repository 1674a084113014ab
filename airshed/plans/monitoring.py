"""Stateful streaming jobs that monitor the live feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.operators.climatology import (
    detect_baseline_anomalies,
    compute_series_baselines,
)
from airshed.operators.readings import filter_usable
from airshed.plans.dataset import Dataset
from airshed.schemas import LEVEL_COLUMNS, OBSERVATION_KEYS
from airshed.storage.tables import Batch, VersionedTable
from airshed.streaming import aggregates, events, upserts
from airshed.streaming.sinks import append_stream


def live_readings_upsert(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Upsert live readings, keeping the latest version of each duplicated or revised observation."""
    data = Dataset(spark, data_dir, store)
    readings = data.live_readings(upserts.DELIVERY_COLUMNS, streaming=True)
    return upserts.upsert_readings(readings, data.path("latest_observations"))


def registry_upsert(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Upsert registry entries into a table with one current entry per file stem."""
    data = Dataset(spark, data_dir, store)
    return upserts.upsert_registry(
        data.registry(streaming=True), data.path("current_registry")
    )


def stream_alerts_once(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Emit one alert per hazardous observation, deduplicating across polls."""
    data = Dataset(spark, data_dir, store)
    return events.append_deduplicated_alerts(
        filter_usable(data.live_readings(streaming=True)), data.path("alerts_once")
    )


def stream_hourly_city_levels(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Incrementally update hourly city levels for a live dashboard."""
    data = Dataset(spark, data_dir, store)
    return aggregates.update_hourly_city_levels(
        filter_usable(data.live_readings(streaming=True)),
        data.path("hourly_city_levels"),
    )


def stream_sliding_8h_levels(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Detect sustained exposure above the threshold at each station using eight-hour sliding windows."""
    data = Dataset(spark, data_dir, store)
    return aggregates.update_sustained_exposure(
        filter_usable(data.live_readings(streaming=True)), data.path("exposure_windows")
    )


def stream_alert_episodes(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Sessionise each station's successive hazardous readings into pollution episodes."""
    data = Dataset(spark, data_dir, store)
    return events.update_alert_episodes(
        filter_usable(data.live_readings(streaming=True)), data.path("alert_episodes")
    )


def stream_current_conditions(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Upsert the latest and previous level per station and pollutant for the live map."""
    data = Dataset(spark, data_dir, store)
    readings = filter_usable(
        data.live_readings([*LEVEL_COLUMNS, "bronze_ingested_at"], streaming=True)
    )
    return upserts.upsert_current_conditions(readings, data.path("current_conditions"))


def stream_particulate_pairs(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Pair PM2.5 and PM10 readings to distinguish smoke from dust and detect physically impossible pairs."""
    data = Dataset(spark, data_dir, store)
    return events.append_particulate_pairs(
        filter_usable(data.live_readings(streaming=True)), data.path("particulates")
    )


def stream_station_outages(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Track each station's past reporting gaps and ongoing outages."""
    data = Dataset(spark, data_dir, store)
    return events.update_station_outages(
        data.documents(streaming=True), data.path("station_outages")
    )


def stream_baseline_anomalies(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Flag new live readings that are unusually high relative to their station's archive baseline.

    Baselines are recomputed whenever the archive or the registry has grown since the last run.
    """
    data = Dataset(spark, data_dir, store)
    baselines = VersionedTable(spark, data.path("baselines"))
    history_batch = Batch(
        "archive and registry rows",
        data.archive_rows().count() + data.registry().count(),
    )
    if not baselines.has_applied(history_batch):
        baselines.replace(
            compute_series_baselines(
                filter_usable(data.archive_readings(short_labels=True))
            ),
            history_batch,
        )
    anomalies = detect_baseline_anomalies(
        filter_usable(data.live_readings(streaming=True)), baselines.read()
    )
    return append_stream(anomalies, data.path("anomalies"))


def approx_repeat_rate(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Estimate the rate of duplicate observations in the live stream using bounded memory."""
    data = Dataset(spark, data_dir, store)
    return aggregates.update_duplicate_rate(
        data.live_readings(OBSERVATION_KEYS, streaming=True),
        data.path("repeat_sketches"),
    )
