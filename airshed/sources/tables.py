"""The six Parquet tables of a telemetry dataset. Each may be a single file or a folder of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airshed.schemas import (
    ARCHIVE_HEADERS,
    DOCUMENT_SCHEMA,
    LINEAGE_SCHEMA,
    build_string_schema,
)
from airshed.sources.files import file_reader

_FILE_BUNDLE_SCHEMA = "file_path string, modified_at timestamp, file_text string"

TABLE_SCHEMAS: dict[str, StructType | str] = {
    "api_polls": "poll_id bigint, fetched_at timestamp, http_status int, body string",
    "landing_files": _FILE_BUNDLE_SCHEMA,
    "archive_files": _FILE_BUNDLE_SCHEMA,
    "live_envelopes": StructType([*LINEAGE_SCHEMA, *DOCUMENT_SCHEMA]),
    "archive_rows": build_string_schema(["file_name", *ARCHIVE_HEADERS]),
    "station_registry": (
        "file_name string, state string, city string, agency string, station_location string, "
        "start_year int, listed_at timestamp"
    ),
}


def read_table(
    spark: SparkSession, folder: str, table_name: str, streaming: bool = False
) -> DataFrame:
    """Read ``<table_name>.parquet`` from a folder as a batch or streaming DataFrame."""
    schema = TABLE_SCHEMAS[table_name]
    if not streaming:
        return spark.read.schema(schema).parquet(f"{folder}/{table_name}.parquet")
    # The streaming file source rejects a path to a single file, but accepts a glob that matches only that file.
    return (
        file_reader(spark, streaming)
        .schema(schema)
        .parquet(f"{folder}/{{{table_name}}}.parquet")
    )
