"""Exports for consumers outside Spark: archive-style CSV and compacted JSON. The target folder must be new."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    count_distinct,
    count_if,
    expr,
    from_json,
    lit,
    octet_length,
    regexp_replace,
    struct,
    to_json,
)
from pyspark.sql.types import DoubleType

from airshed.functions.documents import to_single_line, parse_document, record_count
from airshed.functions.text import parent_dir
from airshed.schemas import (
    ARCHIVE_HEADERS,
    ARCHIVE_POLLUTANTS,
    STATION_KEYS,
    build_string_schema,
)
from airshed.storage.scratch import materialise

# Match the archive format: escape quotes by doubling them and preserve whitespace. Spark's defaults do neither.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

PACKED_FILE_BYTES = 256 * 2**20


def write_archive_csv(df: DataFrame, path: str) -> None:
    """Write wide-format hourly rows as CSV files with the archive's headers."""
    df.withColumnsRenamed(ARCHIVE_HEADERS).write.options(**_CSV_DIALECT).csv(path)


def read_archive_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_archive_csv``, restoring the original rows exactly."""
    schema = build_string_schema(
        [*STATION_KEYS, ARCHIVE_HEADERS["from_date"], ARCHIVE_HEADERS["to_date"]]
    )
    for pollutant in ARCHIVE_POLLUTANTS:
        schema.add(pollutant.header, DoubleType())
    # Use a random null sentinel; otherwise Spark also reads quoted empty strings as null.
    reader = spark.read.options(**_CSV_DIALECT, nullValue=uuid.uuid4().hex)
    df = reader.csv(path, schema, multiLine=True, enforceSchema=False)
    return df.withColumnsRenamed(
        {header: column for column, header in ARCHIVE_HEADERS.items()}
    )


def compact_documents(
    files: DataFrame, path: str, file_bytes: int = PACKED_FILE_BYTES
) -> DataFrame:
    """Compact landed documents into a few files per date folder and return per-folder statistics.

    Each line under ``packed/`` is ``{"file_path": ..., "document": ...}`` with the original JSON tokens, so types
    and field order are preserved. Files that are not JSON objects are quarantined in ``set_aside/`` with their text.
    High-volume days are sharded into files of about ``file_bytes`` each.
    """
    spark = files.sparkSession
    classified_files = materialise(
        files.withColumn("document", parse_document("file_text")).select(
            parent_dir("file_path").alias("folder"),
            "file_path",
            "file_text",
            octet_length("file_text").alias("bytes"),
            col("document").isNotNull().alias("readable"),
            record_count(col("document")).alias("records"),
        )
    )
    folder_stats = materialise(
        classified_files.groupBy("folder").agg(
            count_if("readable").alias("packed_documents"),
            expr("count_if(NOT readable) AS set_aside_files"),
            F.sum("records").alias("packed_records"),
            ceil(F.sum("bytes") / file_bytes).alias("wanted_files"),
        )
    )

    shard = expr(
        "pmod(xxhash64(file_path), greatest(1, least(wanted_files, packed_documents - 1)))"
    )
    json_prefix = regexp_replace(to_json(struct("file_path")), r"\}\z", ',"document":')
    (
        classified_files.filter("readable")
        .join(folder_stats, "folder")
        .select(
            "folder",
            shard.alias("shard"),
            concat(json_prefix, to_single_line("file_text"), lit("}")).alias("line"),
        )
        .repartition("folder", "shard")
        .drop("shard")
        .write.partitionBy("folder")
        .text(f"{path}/packed")
    )
    classified_files.filter("NOT readable").select(
        "file_path", "file_text"
    ).write.parquet(f"{path}/set_aside")

    output_file_counts = (
        _read_packed_lines(spark, path)
        .groupBy("folder")
        .agg(count_distinct("_metadata.file_path").alias("output_files"))
    )
    return (
        folder_stats.drop("wanted_files")
        .join(output_file_counts, "folder", "left")
        .fillna(0)
    )


def read_compacted(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``file_path`` and ``file_text`` of every compacted or quarantined document for re-ingestion."""
    compacted = _read_packed_lines(spark, path).select(
        from_json("value", "file_path string, document string").alias("line")
    )
    quarantined = spark.read.schema("file_path string, file_text string").parquet(
        f"{path}/set_aside"
    )
    return compacted.selectExpr(
        "line.file_path", "line.document AS file_text"
    ).unionByName(quarantined)


def _read_packed_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("value string, folder string").text(f"{path}/packed")
