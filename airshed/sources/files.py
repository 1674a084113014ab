"""Readers for raw text files and their source paths. ``sources.unlisted`` handles the files that Spark skips."""

from __future__ import annotations

import logging
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    regexp_replace,
    replace,
    substr,
    url_decode,
)
from pyspark.sql.streaming import DataStreamReader

from airshed.functions.text import is_at_depth
from airshed.storage.folders import Folder

log = logging.getLogger(__name__)

# Maximum number of files per micro-batch when processing a backlog.
FILES_PER_BATCH = 10_000


def is_landed_document() -> Column:
    """Check whether ``file_path`` is a JSON file at ``year=/month=/day=`` depth, not a misplaced or ``.tmp`` file."""
    return is_at_depth("file_path", 3, ".json")


def is_station_file() -> Column:
    """Check whether ``file_path`` is a CSV file in the archive root, not a backup or registry file."""
    return is_at_depth("file_path", 0, ".csv")


def file_reader(
    spark: SparkSession, streaming: bool
) -> DataFrameReader | DataStreamReader:
    """Return a batch or streaming reader with recursive file lookup, which disables partition discovery."""
    if not streaming:
        return spark.read.options(recursiveFileLookup=True)
    # By default, a stream ignores files over a week older than the latest file, which would drop late arrivals.
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=FILES_PER_BATCH,
        maxFileAge="36500d",
    )


def read_landed_documents(
    spark: SparkSession, root: str, streaming: bool = False, within: str = ""
) -> DataFrame:
    """Read the ``file_path`` and full ``file_text`` of each document that Spark lists in a landing folder.

    ``within`` restricts the scan to one subfolder, such as ``year=2024/month=03``.
    """
    files = _read_text_files(spark, f"{root}/{within}", ".json", streaming, whole=True)
    absolute_path = url_decode_path(
        regexp_replace("_metadata.file_path", r"\A[^/]*:(//[^/]*)?", "")
    )
    relative_path = substr(absolute_path, lit(len(_absolute_path(spark, root)) + 2))
    return files.select(
        relative_path.alias("file_path"), col("value").alias("file_text")
    ).filter(is_landed_document())


def read_text_lines(
    spark: SparkSession, folder: str, suffix: str = "", streaming: bool = False
) -> DataFrame:
    """Read each ``line`` of the files that Spark lists directly in a folder. Large files are split across tasks.

    ``in_first_split`` flags lines from the file's first split, which contains the header. ``escaped_name``
    stays URL-encoded as Spark returns it, because decoding it costs more than reading a line.
    """
    file_uri = replace("_metadata.file_path", lit("//"))
    depth = octet_length(file_uri) - octet_length(replace(file_uri, lit("/")))
    lines = _read_text_files(spark, folder, suffix, streaming, whole=False)
    return lines.filter(depth == _absolute_path(spark, folder).count("/") + 1).select(
        col("_metadata.file_name").alias("escaped_name"),
        (col("_metadata.file_block_start") == 0).alias("in_first_split"),
        col("value").alias("line"),
    )


def url_decode_path(path: Column) -> Column:
    """URL-decode a file path or name. Unlike query string decoding, this preserves plus signs."""
    return url_decode(replace(path, lit("+"), lit("%2B")))


def _read_text_files(
    spark: SparkSession, folder: str, suffix: str, streaming: bool, whole: bool
) -> DataFrame:
    if (
        Folder(spark, folder).uri.startswith("file:")
        and spark._jvm.System.getProperty("sun.jnu.encoding") != "UTF-8"
    ):
        log.warning(
            "without a UTF-8 locale, Java does not see the files with non-ASCII paths in %s",
            folder,
        )
    files = file_reader(spark, streaming).text(
        folder, wholetext=whole, pathGlobFilter=f"*{suffix}"
    )
    return files.filter(~col("_metadata.file_name").contains(":"))


def _absolute_path(spark: SparkSession, folder: str) -> str:
    return unquote(urlsplit(Folder(spark, folder).uri).path).rstrip("/")
