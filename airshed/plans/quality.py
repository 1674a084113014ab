"""Data quality jobs: ingestion audits and sensor fault detection."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airshed.functions.levels import observation_date
from airshed.operators import audits, sensors, validation
from airshed.operators.polls import summarise_poll_outcomes
from airshed.operators.readings import ARCHIVE_COLUMNS, filter_usable
from airshed.operators.wide import archive_to_wide
from airshed.plans.dataset import Dataset
from airshed.schemas import LEVEL_COLUMNS, OBSERVATION_KEYS, SERIES_KEYS
from airshed.session import run_concurrently
from airshed.storage.scratch import materialise
from airshed.storage.snapshots import refresh_facts, refresh_table
from airshed.storage.tables import VersionedTable
from airshed.streaming.cleaning import (
    HoldingArea,
    clean_live,
    update_daily_rule_counts,
    quarantine_rejected_records,
)
from airshed.streaming.restatement import RestatedArchive
from airshed.streaming.sinks import AppendTable
from airshed.streaming.upserts import upsert_registry


def quality_rule_report(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Update daily pass and fail counts for each quality rule on the live stream."""
    data = Dataset(spark, data_dir, store)
    return update_daily_rule_counts(
        data.documents(streaming=True), data.path("rule_counts")
    )


def rejected_records_quarantine(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Route new live records to silver or quarantine and return the rejected records with their failed rules."""
    data = Dataset(spark, data_dir, store)
    documents = data.documents(streaming=True)
    silver = AppendTable(spark, data.path("live_readings"))
    _, rejected_records = run_concurrently(
        spark,
        lambda: clean_live(documents, silver),
        lambda: quarantine_rejected_records(documents, data.path("quarantine")),
    )
    return rejected_records.select(
        "source_file",
        "record_number",
        "bronze_ingested_at",
        "failed_rules",
        *SERIES_KEYS,
        "last_update",
        "avg_value",
    )


def late_registration_replay(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    first_run_at: datetime = datetime(2024, 2, 25, tzinfo=UTC),
) -> DataFrame:
    """Clean the archive with the registry as of ``first_run_at``, then return readings recovered by late-arriving entries."""
    data = Dataset(spark, data_dir, store)
    registry = data.registry()
    holding_area = HoldingArea(
        VersionedTable(spark, data.path("registered_readings")), data.path("on_hold")
    )
    holding_area.admit(
        data.archive_rows(streaming=True),
        registry.filter(col("listed_at") < first_run_at),
    )
    holding_area.replay(registry)
    return (
        holding_area.silver.read()
        .filter("recovered")
        .select("file_name", *ARCHIVE_COLUMNS, "listed_at")
    )


def archive_restatement(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    first_run_at: datetime = datetime(2024, 2, 25, tzinfo=UTC),
) -> DataFrame:
    """Restate the archive built at ``first_run_at`` using the current registry and return the changed values."""
    data = Dataset(spark, data_dir, store)
    archive = RestatedArchive(spark, data.path("restated_archive"))
    if not archive.daily.exists():
        archive.restate(
            data.archive_rows(), data.registry().filter(col("listed_at") < first_run_at)
        )
    archive.restate(
        data.archive_rows(),
        upsert_registry(data.registry(streaming=True), data.path("current_registry")),
    )
    return archive.changes.read()


def validated_daily_levels(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Publish readings that pass all validation checks, quarantine the rest, and report the impact on daily levels."""
    data = Dataset(spark, data_dir, store)
    archive = archive_to_wide(data.archive_rows(), data.registry(), usable_only=False)
    screened = materialise(validation.screen_readings(data.live_readings(), archive))
    screened_long = validation.unpivot_screened_readings(screened)
    *_, daily_levels = run_concurrently(
        spark,
        lambda: refresh_facts(
            validation.get_valid_readings(screened),
            data.path("valid_readings"),
            gathered=True,
        ),
        lambda: refresh_facts(
            screened_long.filter("screen IS NOT NULL"),
            data.path("screened_out_readings"),
        ),
        lambda: refresh_table(
            validation.summarise_daily_screening(screened_long),
            data.path("validated_daily_levels"),
        ),
    )
    return daily_levels


def poll_outcome_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise feed requests by day and outcome to show why data did not land."""
    return summarise_poll_outcomes(Dataset(spark, data_dir).table("api_polls"))


def parse_failure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values per field that permissive casting silently converts to null."""
    data = Dataset(spark, data_dir)
    return audits.count_parse_failures(data.documents(), data.archive_rows())


def archive_registry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archive files that the registry join would drop or duplicate, and registry entries with no data."""
    data = Dataset(spark, data_dir)
    return audits.audit_registry(data.archive_rows(), data.registry())


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile document, record, reading and alert counts per ingestion day to detect data loss between layers."""
    return audits.reconcile_layers(Dataset(spark, data_dir).documents())


def ingest_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag from live observation to first ingestion, per state and day."""
    return audits.compute_ingest_lag(
        Dataset(spark, data_dir).live_readings(
            [*OBSERVATION_KEYS, "bronze_ingested_at"]
        )
    )


def revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the feed revises a level and how many alerts were false or late as a result."""
    return audits.summarise_revisions(
        filter_usable(
            Dataset(spark, data_dir).live_readings(
                [*LEVEL_COLUMNS, "bronze_ingested_at"]
            )
        )
    )


def station_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report yearly data completeness and the longest gap per archive station and pollutant."""
    return sensors.compute_station_completeness(
        Dataset(spark, data_dir).usable_archive_totals(observation_date())
    )


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect runs of consecutive identical values from a sensor."""
    return sensors.detect_stuck_runs(Dataset(spark, data_dir).usable_side_by_side())


def spike_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes and sentinel values that are outliers within their own series."""
    return sensors.spike_outliers(Dataset(spark, data_dir).all_side_by_side())


def station_peer_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each live station with its city peers over the same hours to detect miscalibration."""
    return sensors.compute_peer_bias(
        filter_usable(Dataset(spark, data_dir).live_readings())
    )
