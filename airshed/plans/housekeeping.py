"""Storage maintenance jobs: inventories, schema inference, compaction and export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, year

from airshed.operators import dashboards, raw_files
from airshed.operators.readings import LIVE_COLUMNS, add_processing_time, filter_usable
from airshed.operators.time_series import to_archive_rows
from airshed.operators.wide import readings_to_wide
from airshed.plans.dataset import Dataset
from airshed.sources.files import is_landed_document, is_station_file
from airshed.sources.inventory import summarise_folders, list_files, profile_storage
from airshed.storage.exports import (
    compact_documents,
    read_archive_csv,
    write_archive_csv,
)
from airshed.storage.snapshots import refresh_table


def latest_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recently ingested documents as a feed freshness check."""
    return dashboards.get_latest_payloads(Dataset(spark, data_dir).documents())


def landing_inventory(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Report the file count and stored bytes per folder in the landing and archive areas."""
    data = Dataset(spark, data_dir, store)
    landing, archive = (
        summarise_folders(list_files(spark, data.unpack(f"{area}_files"))).select(
            lit(area).alias("area"), "*"
        )
        for area in ("landing", "archive")
    )
    return landing.unionByName(archive)


def table_storage_profile(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write the fact table partitioned by observation year and report rows, files and bytes per partition."""
    data = Dataset(spark, data_dir, store)
    facts = add_processing_time(data.all_readings(LIVE_COLUMNS)).withColumn(
        "observation_year", year("observation_time")
    )
    return profile_storage(
        refresh_table(facts, data.path("telemetry_by_year"), "observation_year"),
        "observation_year",
    )


def landing_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of the landed documents and report when each field first appeared."""
    return raw_files.profile_json_fields(
        Dataset(spark, data_dir).table("landing_files").filter(is_landed_document())
    )


def archive_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a merged schema for the station CSV files, whose headers differ."""
    return raw_files.profile_csv_columns(
        Dataset(spark, data_dir).table("archive_files").filter(is_station_file())
    )


def archive_all_measures_tall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot all measures in the station CSV files, not just the five pollutants, to long format."""
    return raw_files.extract_measures(
        Dataset(spark, data_dir).table("archive_files").filter(is_station_file())
    )


def landing_compaction(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Compact the small landed documents into a few line-delimited files per day."""
    data = Dataset(spark, data_dir, store)
    return compact_documents(
        data.table("landing_files").filter(is_landed_document()),
        data.new_path("compacted"),
    )


def live_to_archive_export(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Export live readings as hourly wide-format CSV with the archive's headers, to extend the archive."""
    data = Dataset(spark, data_dir, store)
    export_path = data.new_path("archive_export")
    write_archive_csv(
        to_archive_rows(readings_to_wide(filter_usable(data.live_readings()))),
        export_path,
    )
    return read_archive_csv(spark, export_path)
