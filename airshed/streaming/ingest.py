"""Lossless, exactly-once ingestion of raw files into bronze tables.

The schema is inferred from each micro-batch just before it is written, so old files are never reread
and a file that arrives mid-run cannot bypass schema inference.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    arrays_overlap,
    col,
    explode,
    expr,
    lit,
    map_from_entries,
    min_by,
    monotonically_increasing_id,
    size,
    struct,
    transform,
    transform_values,
    when,
)

from airshed.operators.joins import join_lookup
from airshed.operators.polls import landing_files
from airshed.operators.readings import add_processing_time
from airshed.schemas import (
    ARCHIVE_HEADERS,
    REGISTRY_FOLDER,
    REGISTRY_HEADERS,
    build_string_schema,
)
from airshed.session import run_concurrently
from airshed.sources import unlisted
from airshed.sources.csv_lines import cell_at, is_blank, split_cells
from airshed.sources.documents import parse_documents, infer_file_schemas
from airshed.sources.files import (
    read_landed_documents,
    read_text_lines,
    url_decode_path,
)
from airshed.storage.files import write_files
from airshed.storage.folders import Folder
from airshed.storage.scratch import cached, materialised
from airshed.storage.tables import Batch, VersionedTable, create_empty_df
from airshed.streaming.sinks import update_from_stream


def land_polls(polls: DataFrame, landing_folder: str, path: str) -> DataFrame:
    """Write each valid poll in a stream to a landing file, and return the manifest table at ``path``."""
    manifest_table = VersionedTable(polls.sparkSession, path)

    def write_batch(new_polls: DataFrame, batch: Batch) -> None:
        with cached(landing_files(new_polls)) as files_df:
            write_files(files_df, landing_folder)
            manifest_table.append(files_df.drop("file_text"), batch)

    update_from_stream(polls, manifest_table, write_batch)
    return manifest_table.read()


def ingest_documents(
    spark: SparkSession,
    landing_folder: str,
    path: str,
    run_number: int | None = None,
    within: str = "",
) -> VersionedTable:
    """Append newly landed documents to the bronze table at ``path`` with schema evolution, and return the table.

    In addition to the document fields, each row has ``source_file``, ``bronze_ingested_at``, ``corrupt``,
    ``run_number`` (if given) and ``raw_text``, which preserves documents that do not fit the schema. Set
    ``within`` to scan only that subfolder, so frequent runs avoid listing the full history.
    """
    table = VersionedTable(spark, path)

    def write_batch(files_df: DataFrame, batch: Batch) -> None:
        with cached(infer_file_schemas(files_df)) as files_with_schemas:
            documents = parse_documents(files_with_schemas, table.schema()).withColumn(
                "run_number", lit(run_number).cast("int")
            )
            table.append(add_processing_time(documents, "bronze_ingested_at"), batch)

    stream = read_landed_documents(spark, landing_folder, streaming=True, within=within)
    unlisted_paths = unlisted.find_unlisted_documents(spark, landing_folder, within)
    _ingest_new_files(
        table,
        write_batch,
        stream,
        unlisted_paths,
        partial(unlisted.read_whole, root=landing_folder),
        "source_file",
    )
    return table


def ingest_archive(
    spark: SparkSession, archive_folder: str, path: str
) -> VersionedTable:
    """Append rows from new station files to the bronze table at ``path``, using their headers as column names."""
    return _ingest_csv(
        VersionedTable(spark, path),
        archive_folder,
        ".csv",
        ARCHIVE_HEADERS.values(),
        "file_name",
    )


def ingest_registry(
    spark: SparkSession, archive_folder: str, path: str
) -> VersionedTable:
    """Append rows from new registry files to the bronze table at ``path``, without merging entries."""
    table = VersionedTable(spark, path)
    folder = f"{archive_folder}/{REGISTRY_FOLDER}"
    if Folder(spark, folder).exists():
        return _ingest_csv(table, folder, "", REGISTRY_HEADERS, "source_file")
    if not table.exists():
        empty_df = create_empty_df(
            spark, build_string_schema([*REGISTRY_HEADERS, "source_file", "raw_text"])
        )
        table.replace(add_processing_time(empty_df, "bronze_ingested_at"))
    return table


def _ingest_new_files(
    table: VersionedTable,
    write_batch: Callable[[DataFrame, Batch], None],
    stream: DataFrame,
    unlisted_paths: DataFrame,
    read_files: Callable[[DataFrame], DataFrame],
    file_column: str,
) -> None:
    """Ingest the file stream, then any files skipped by Spark's listing that have no rows in the table yet."""
    _, no_unlisted_files = run_concurrently(
        table.spark,
        lambda: update_from_stream(stream, table, write_batch),
        unlisted_paths.isEmpty,
    )
    if no_unlisted_files:
        return
    ingested_paths = table.read().select(col(file_column).alias("file_path")).distinct()
    with materialised(
        unlisted_paths.join(ingested_paths, "file_path", "left_anti")
    ) as new_paths:
        if not new_paths.isEmpty():
            write_batch(read_files(new_paths), table.next_batch("unlisted files"))


def _ingest_csv(
    table: VersionedTable,
    folder: str,
    suffix: str,
    expected_headers: Collection[str],
    file_column: str,
) -> VersionedTable:
    """Stream a folder's CSV lines into a table with a string column for every header seen so far.

    Values whose header cannot be used as a column name go in the ``other_cells`` map, keyed by the exact header.
    This applies to empty headers, headers that differ from a column only in case, and all headers in a file with
    none of the ``expected_headers``, since its first line is probably data. Lines with more fields than their
    header, or from a file with duplicate headers, are also preserved in ``raw_text``.
    """
    metadata_columns = [file_column, "other_cells", "raw_text", "bronze_ingested_at"]

    def write_batch(lines: DataFrame, batch: Batch) -> None:
        # A micro-batch has fixed input splits, so line IDs are stable across both passes and any retries.
        lines = lines.withColumn("line_id", monotonically_increasing_id())
        with materialised(_extract_headers(lines)) as headers:
            recognised_headers = headers.filter(
                arrays_overlap("header", lit(list(expected_headers)))
            )
            columns = _merge_column_names(
                [*metadata_columns, *expected_headers, *table.schema().names],
                recognised_headers,
            )[len(metadata_columns) :]
            table.append(
                add_processing_time(
                    _map_cells_to_columns(lines, headers, columns, file_column),
                    "bronze_ingested_at",
                ),
                batch,
            )

    stream = read_text_lines(table.spark, folder, suffix, streaming=True)
    unlisted_paths = unlisted.find_unlisted_files(table.spark, folder, suffix)
    _ingest_new_files(
        table,
        write_batch,
        stream,
        unlisted_paths,
        partial(unlisted.read_lines, folder=folder),
        file_column,
    )
    return table


def _extract_headers(lines: DataFrame) -> DataFrame:
    return (
        lines.filter("in_first_split")
        .groupBy("escaped_name")
        .agg(
            F.min("line_id").alias("header_id"), min_by("line", "line_id").alias("line")
        )
        .withColumns(
            {
                "name": url_decode_path(col("escaped_name")),
                "header": split_cells(col("line")),
            }
        )
        .drop("line")
    )


def _merge_column_names(known_names: list[str], headers: DataFrame) -> list[str]:
    """Return known names, then new ones by descending frequency. Deduplicate case-insensitively, keeping the first."""
    counts = (
        headers.select(explode("header").alias("name"))
        .filter("name != ''")
        .groupBy("name")
        .count()
    )
    header_names = (
        counts.toArrow()
        .sort_by([("count", "descending"), ("name", "ascending")])["name"]
        .to_pylist()
    )
    unique_names: dict[str, str] = {}
    for name in [*known_names, *header_names]:
        unique_names.setdefault(name.lower(), name)
    return list(unique_names.values())


def _map_cells_to_columns(
    lines: DataFrame, headers: DataFrame, columns: list[str], file_column: str
) -> DataFrame:
    """Map CSV values to columns by header name. Column positions are computed once per file."""
    file_layouts = headers.select(
        "escaped_name",
        "header_id",
        "name",
        transform(lit(columns), lambda name: array_position("header", name)).alias(
            "positions"
        ),
        transform(
            array_except("header", lit(columns)),
            lambda name: struct(name, array_position("header", name)),
        ).alias("others"),
        expr(
            "if(size(array_distinct(header)) = size(header), size(header), 0) AS placed_cells"
        ),
    )
    other_cells = transform_values(
        map_from_entries("others"), lambda _, position: cell_at(position)
    )
    return (
        join_lookup(lines, file_layouts, ["escaped_name"], spread_by=["line_id"])
        .filter((col("line_id") != col("header_id")) & ~is_blank("line"))
        .withColumn("cells", split_cells(col("line")))
        .select(
            *(
                cell_at(col("positions")[index]).alias(name)
                for index, name in enumerate(columns)
            ),
            col("name").alias(file_column),
            when(size("others") > 0, other_cells).alias("other_cells"),
            expr("if(size(cells) > placed_cells, line, NULL) AS raw_text"),
        )
    )
