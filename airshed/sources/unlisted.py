"""Executor-side listing and reading of raw files that Spark's file sources cannot read.

Spark skips most files and folders whose names start with a dot or an underscore, and Hadoop cannot open a
file with a colon in its name. Feeds and agencies may still use such names, and those files must be ingested.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from airshed.functions.text import is_at_depth
from airshed.sources.files import is_landed_document
from airshed.sources.inventory import list_files
from airshed.storage.files import resolve_arrow_uri
from airshed.storage.folders import Folder

_CHARACTERS_PER_BATCH = 4 << 20
# Matches exactly the paths that ``sources.files`` cannot read.
_UNLISTED_PATH_PATTERN = (
    r"(?:\A|/)(?:\.|_[^/=]*\z|_(?!metadata|common_metadata)[^/=]*/)|:[^/]*\z"
)
_CHECKSUM_FILE_PATTERN = r"(?:\A|/)\.[^/]*\.crc\z"


def find_unlisted_documents(
    spark: SparkSession, root: str, within: str = ""
) -> DataFrame:
    """Return the ``file_path`` of each document that ``read_landed_documents`` skips."""
    files = list_files(spark, f"{root}/{within}", spread_levels=2)
    paths = files.select(
        concat_ws("/", lit(within.strip("/") or None), "file_path").alias("file_path")
    )
    return paths.filter(is_landed_document() & _is_unlisted("file_path"))


def find_unlisted_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """Return the ``file_path`` of each file that ``read_text_lines`` skips, excluding Hadoop checksum files."""
    paths = list_files(spark, folder, spread_levels=0).select("file_path")
    return paths.filter(is_at_depth("file_path", 0, suffix) & _is_unlisted("file_path"))


def read_whole(paths: DataFrame, root: str) -> DataFrame:
    """Read whole files at ``paths`` relative to ``root``, with the same schema as ``read_landed_documents``."""
    read_partition = partial(
        _read_whole_files, resolve_arrow_uri(Folder(paths.sparkSession, root))
    )
    return _repartition_paths(paths).mapInArrow(
        read_partition, "file_path string, file_text string"
    )


def read_lines(paths: DataFrame, folder: str) -> DataFrame:
    """Read lines from the files at ``paths`` in ``folder``, with the same schema as ``read_text_lines``."""
    read_partition = partial(
        _read_lines, resolve_arrow_uri(Folder(paths.sparkSession, folder))
    )
    lines = _repartition_paths(paths).mapInArrow(
        read_partition, "file_path string, line string"
    )
    return lines.selectExpr(
        "replace(file_path, '%', '%25') AS escaped_name",
        "true AS in_first_split",
        "line",
    )


def _is_unlisted(path_col: str) -> Column:
    return col(path_col).rlike(_UNLISTED_PATH_PATTERN) & ~col(path_col).rlike(
        _CHECKSUM_FILE_PATTERN
    )


def _repartition_paths(paths: DataFrame) -> DataFrame:
    """Repartition and sort paths so that each task gets the same files in the same order on every pass and retry."""
    num_partitions = paths.sparkSession.sparkContext.defaultParallelism
    return (
        paths.select("file_path")
        .repartition(num_partitions, "file_path")
        .sortWithinPartitions("file_path")
    )


def _open_files(
    address: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[str, io.TextIOWrapper]]:
    filesystem, root = fs.FileSystem.from_uri(address)
    for batch in batches:
        for path in batch["file_path"].to_pylist():
            with filesystem.open_input_file(f"{root}/{path}") as stream:
                yield path, io.TextIOWrapper(stream, "utf-8-sig", "replace", newline="")


def _read_whole_files(
    address: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for path, stream in _open_files(address, batches):
        yield pa.record_batch(
            {
                "file_path": [path],
                "file_text": [stream.buffer.read().decode(errors="replace")],
            }
        )


def _read_lines(
    address: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for path, stream in _open_files(address, batches):
        while lines := stream.readlines(_CHARACTERS_PER_BATCH):
            yield pa.record_batch(
                {
                    "file_path": [path] * len(lines),
                    "line": [line.rstrip("\r\n") for line in lines],
                }
            )
