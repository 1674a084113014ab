"""Catalog registration that exposes stored tables to SQL users and dashboards."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from airshed.functions.text import quoted


def register_schema(
    spark: SparkSession, name: str, location: str, comment: str
) -> None:
    """Create a catalog schema with its own storage location if it does not already exist."""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quoted(name)} COMMENT {_quote_sql_string(comment)} LOCATION {_quote_sql_string(location)}"
    )


def register_table(
    spark: SparkSession,
    table: str,
    schema: StructType,
    location: str,
    layer: str,
    comment: str,
    partition_by: Sequence[str] = (),
) -> None:
    """Register a Parquet folder as an external table, recording its layer in the ``quality`` table property.

    An existing table is altered in place to add new columns and update its location, so it stays readable
    throughout a refresh. Partition columns are strings, matching the folder names.
    """
    data_schema = StructType(
        [field for field in schema if field.name not in partition_by]
    )
    if not spark.catalog.tableExists(table):
        partition_clause = (
            f"PARTITIONED BY ({', '.join(f'{name} string' for name in partition_by)})"
        )
        spark.sql(
            f"""CREATE TABLE {table} ({data_schema.toNullable().toDDL()}) USING parquet
            {partition_clause if partition_by else "OPTIONS (recursiveFileLookup true)"} LOCATION {_quote_sql_string(location)}
            COMMENT {_quote_sql_string(comment)} TBLPROPERTIES (quality = {_quote_sql_string(layer)})"""
        )
        return
    existing_columns = set(spark.table(table).columns)
    new_fields = StructType(
        [field for field in data_schema if field.name not in existing_columns]
    )
    if new_fields:
        spark.sql(
            f"ALTER TABLE {table} ADD COLUMNS ({new_fields.toNullable().toDDL()})"
        )
    spark.sql(f"ALTER TABLE {table} SET LOCATION {_quote_sql_string(location)}")


def register_partitions(
    spark: SparkSession, table: str, partition_paths: Collection[str]
) -> None:
    """Sync an external table's partitions with the given ``name=value/...`` paths. No files are modified."""

    def format_partition_spec(partition_path: str) -> str:
        pairs = (segment.split("=") for segment in partition_path.split("/"))
        return f"PARTITION ({', '.join(f'{name} = {_quote_sql_string(value)}' for name, value in pairs)})"

    existing_partitions = set(
        spark.sql(f"SHOW PARTITIONS {table}").toArrow()["partition"].to_pylist()
    )
    if stale_partitions := existing_partitions - set(partition_paths):
        spark.sql(
            f"ALTER TABLE {table} DROP {', '.join(map(format_partition_spec, stale_partitions))}"
        )
    if new_partitions := set(partition_paths) - existing_partitions:
        spark.sql(
            f"ALTER TABLE {table} ADD {' '.join(map(format_partition_spec, new_partitions))}"
        )


def _quote_sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
