"""Ingestion jobs: land feed responses and load raw files into bronze."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from airshed.lakehouse import Lakehouse
from airshed.operators.polls import landing_date, landing_files
from airshed.operators.readings import (
    parse_archive_lines,
    flatten_live_records,
    parse_registry_lines,
    add_processing_time,
)
from airshed.operators.summaries import build_critical_alerts
from airshed.plans.dataset import Dataset
from airshed.schemas import (
    ARCHIVE_POLLUTANTS,
    POSITION_COLUMNS,
    REGISTRY_FOLDER,
    STATION_KEYS,
)
from airshed.sources.documents import parse_documents, select_fields, infer_file_schemas
from airshed.sources.files import read_landed_documents
from airshed.sources.unlisted import read_whole, find_unlisted_documents
from airshed.storage.files import write_files
from airshed.storage.scratch import materialise
from airshed.streaming.cleaning import clean_live
from airshed.streaming.ingest import (
    ingest_archive,
    ingest_documents,
    ingest_registry,
    land_polls,
)
from airshed.streaming.sinks import (
    AppendTable,
    stream_appended_rows,
    await_fresh_trigger,
)

_ARRIVAL_DAYS = (datetime(2024, 3, 4, tzinfo=UTC), datetime(2024, 3, 5, tzinfo=UTC))


def land_poll_responses(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write each new, valid feed response as a JSON file in its UTC date folder and return the landed polls."""
    data = Dataset(spark, data_dir, store)
    polls = data.table("api_polls", streaming=True)
    return land_polls(polls, data.path("landing"), data.path("landed_polls")).drop(
        "file_path"
    )


def live_bronze_ingest(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Stream the landed documents into bronze and return each document's record count and corrupt flag."""
    data = Dataset(spark, data_dir, store)
    bronze = ingest_documents(
        spark, data.unpack("landing_files"), data.path("live_documents")
    )
    return select_fields(bronze.read()).selectExpr(
        "source_file",
        "title",
        "total",
        "count",
        "array_size(records) AS record_count",
        "corrupt",
        "bronze_ingested_at",
    )


def archive_bronze_ingest(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Stream station CSV files into bronze and return each row's timestamp and pollutant values, mapped by header."""
    data = Dataset(spark, data_dir, store)
    bronze = ingest_archive(
        spark, data.unpack("archive_files"), data.path("archive_lines")
    )
    pollutant_columns = [pollutant.column for pollutant in ARCHIVE_POLLUTANTS]
    return parse_archive_lines(bronze.read()).select(
        "file_name", "from_date", *pollutant_columns
    )


def registry_bronze_ingest(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Stream the registry CSV files into bronze and return all entries, including duplicates."""
    data = Dataset(spark, data_dir, store)
    archive_path = data.unpack(
        "archive_files", only=col("file_path").startswith(f"{REGISTRY_FOLDER}/")
    )
    bronze = ingest_registry(spark, archive_path, data.path("registry_lines"))
    return parse_registry_lines(bronze.read()).drop("listed_at")


def landing_batch_flatten(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Batch-read the landing folder and flatten it into typed records, without applying quality rules."""
    data = Dataset(spark, data_dir, store)
    landing_path = data.unpack("landing_files")
    files = read_landed_documents(spark, landing_path)
    if not (unlisted_paths := find_unlisted_documents(spark, landing_path)).isEmpty():
        files = files.union(read_whole(materialise(unlisted_paths), landing_path))
    documents = select_fields(parse_documents(infer_file_schemas(files)))
    measures = ["pollutant_min", "pollutant_max", "pollutant_avg"]
    columns = [
        "country",
        *STATION_KEYS,
        *POSITION_COLUMNS,
        "last_update",
        "pollutant_id",
        *measures,
        "ingested_at",
        "source_file",
    ]
    return flatten_live_records(add_processing_time(documents, "ingested_at"), columns)


def bronze_schema_evolution(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    restarts: Sequence[datetime] = _ARRIVAL_DAYS,
) -> DataFrame:
    """Replay the landing area over several runs and return the fields added by schema evolution for each file.

    Each run ingests the files that arrived before the next time in ``restarts`` and evolves the bronze schema.
    """
    data = Dataset(spark, data_dir, store)
    for run_number, period_filter in enumerate(
        _build_period_filters("modified_at", restarts), start=1
    ):
        bronze = ingest_documents(
            spark,
            data.unpack("landing_files", period_filter),
            data.path("live_documents"),
            run_number,
        )
    new_fields_ddl = "revision bigint, review struct<provisional boolean>, records array<struct<unit string>>"
    return select_fields(bronze.read(), StructType.fromDDL(new_fields_ddl)).selectExpr(
        "source_file",
        "run_number",
        "revision",
        "review.provisional",
        "coalesce(array_size(records), 0) AS record_count",
        "coalesce(array_size(array_compact(records.unit)), 0) AS records_with_unit",
    )


def polls_to_alerts_resumable(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    restarts: Sequence[datetime] = (datetime(2024, 3, 7, 12, tzinfo=UTC),),
) -> DataFrame:
    """Process polls through landing, bronze and silver into alerts, stopping and resuming at ``restarts``."""
    data = Dataset(spark, data_dir, store)
    silver = AppendTable(spark, data.path("live_readings"))
    alerts = AppendTable(spark, data.path("alerts"))
    for run_number, period_filter in enumerate(
        _build_period_filters("fetched_at", restarts), start=1
    ):
        write_files(
            landing_files(data.table("api_polls").filter(period_filter)),
            data.path("landing"),
        )
        bronze = ingest_documents(
            spark, data.path("landing"), data.path("live_documents")
        )
        clean_live(select_fields(stream_appended_rows(bronze)), silver)
        lineage = [
            landing_date().alias("landing_date"),
            lit(run_number).alias("run_number"),
        ]
        alerts.write(build_critical_alerts(silver.read(streaming=True), carry=lineage))
    return alerts.read()


def continuous_file_alerts(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    waves: Sequence[datetime] = _ARRIVAL_DAYS,
) -> DataFrame:
    """Run the live pipeline continuously while files land in batches and return the resulting alerts."""
    data = Dataset(spark, data_dir, store)
    lakehouse = Lakehouse(spark, data.path("lakehouse"))
    first_filter, *remaining_filters = _build_period_filters("modified_at", waves)
    query = lakehouse.follow(
        data.unpack("landing_files", first_filter), every_seconds=0
    )
    try:
        await_fresh_trigger(query)
        for period_filter in remaining_filters:
            data.unpack("landing_files", period_filter)
            await_fresh_trigger(query)
    finally:
        query.stop()
    return lakehouse.read("critical_alerts_stream")


def _build_period_filters(
    time_column: str, boundaries: Sequence[datetime]
) -> list[Column]:
    """Build one filter per interval: before the first boundary, between consecutive ones, and from the last onwards."""
    starts = [lit(True), *(col(time_column) >= boundary for boundary in boundaries)]
    ends = [*(col(time_column) < boundary for boundary in boundaries), lit(True)]
    return [start & end for start, end in zip(starts, ends)]
