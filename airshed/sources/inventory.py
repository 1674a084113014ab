"""Storage inventory: file counts and sizes per folder or table partition."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from airshed.functions.text import parent_dir
from airshed.storage.files import PARTIAL_SUFFIX, resolve_arrow_uri
from airshed.storage.folders import Folder

_ENTRY_SCHEMA = pa.schema([("file_path", pa.string()), ("bytes", pa.int64())])


def list_files(spark: SparkSession, root: str, spread_levels: int = 3) -> DataFrame:
    """List the ``file_path`` and ``bytes`` of every file under ``root`` without opening any.

    Spark's file sources collect their listing on the driver and skip names that start with a dot or an
    underscore. This listing runs on the executors: folders are repartitioned at each of the first
    ``spread_levels`` levels, then each task recursively lists the folders assigned to it.
    """
    uri = resolve_arrow_uri(Folder(spark, root))
    schema = "file_path string, bytes long"
    entries = spark.range(1, numPartitions=1).selectExpr(
        "'' AS file_path", "bigint(NULL) AS bytes"
    )
    for _ in range(spread_levels):
        entries = entries.mapInArrow(partial(_expand_folders, uri, False), schema)
        entries = entries.repartition(
            spark.sparkContext.defaultParallelism, "file_path"
        )
    return entries.mapInArrow(partial(_expand_folders, uri, True), schema).filter(
        "bytes IS NOT NULL"
    )


def _expand_folders(
    root_uri: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pass file entries through and replace each folder entry (null ``bytes``) with its contents."""
    filesystem, root = fs.FileSystem.from_uri(root_uri)
    subtree_fs = fs.SubTreeFileSystem(root, filesystem)
    for batch in batches:
        yield batch.filter(batch["bytes"].is_valid()).cast(_ENTRY_SCHEMA)
        for folder in batch["file_path"].filter(batch["bytes"].is_null()).to_pylist():
            file_infos = subtree_fs.get_file_info(
                fs.FileSelector(folder, recursive=recursive)
            )
            entries = [
                {
                    "file_path": entry.path,
                    "bytes": entry.size if entry.is_file else None,
                }
                for entry in file_infos
                if not entry.path.endswith(PARTIAL_SUFFIX)
            ]
            yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)


def summarise_folders(files: DataFrame) -> DataFrame:
    """Aggregate the count and sizes of non-empty files by their immediate parent folder."""
    return (
        files.filter("bytes > 0")
        .groupBy(parent_dir("file_path").alias("folder"))
        .agg(
            count("*").alias("file_count"),
            F.sum("bytes").alias("total_bytes"),
            F.min("bytes").alias("smallest_bytes"),
            F.max("bytes").alias("largest_bytes"),
        )
    )


def profile_storage(
    df: DataFrame, partition_col: str, time_col: str = "observation_time"
) -> DataFrame:
    """Return row count, time range, file count and size per partition. ``df`` must be read directly from files."""
    file_stats = df.groupBy(
        partition_col, "_metadata.file_path", "_metadata.file_size"
    ).agg(
        count("*").alias("row_count"),
        F.min(time_col).alias("first_time"),
        F.max(time_col).alias("last_time"),
    )
    return file_stats.groupBy(partition_col).agg(
        F.sum("row_count").alias("row_count"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        count("*").alias("file_count"),
        F.sum("file_size").alias("total_bytes"),
    )
