"""Write DataFrame rows as individually named files from the executors."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.storage.folders import Folder

# Suffix of the hidden temporary file used while a write is in progress.
PARTIAL_SUFFIX = ".airshed-partial"

# Maps Hadoop URI schemes to their PyArrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3", "wasb": "abfs", "wasbs": "abfss"}


def resolve_arrow_uri(folder: Folder) -> str:
    """Return the folder's PyArrow URI for use in tasks. Fail fast if PyArrow cannot resolve it."""
    scheme, _, rest = folder.uri.partition(":")
    arrow_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}"
    try:
        fs.FileSystem.from_uri(arrow_uri)
    except (pa.ArrowException, OSError) as error:
        raise ValueError(f"PyArrow cannot reach {folder}: {error}") from error
    return arrow_uri


def write_files(files_df: DataFrame, root: str) -> int:
    """Write each row's ``file_text`` as UTF-8 to its ``file_path`` under ``root``; return the number of new files.

    Spark's writers generate their own file names, so tasks write the files directly. Each file is renamed to
    its final path only once complete, and existing files are skipped, so retries and reruns are idempotent.
    """
    folder = Folder(files_df.sparkSession, root)
    write_partition = partial(_write_batches, resolve_arrow_uri(folder))
    folder.create()
    counts_df = files_df.select("file_path", "file_text").mapInArrow(
        write_partition, "written long"
    )
    return counts_df.agg(F.sum("written")).first()[0] or 0


def _write_batches(
    root_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = fs.FileSystem.from_uri(root_uri)
    written_count = 0
    for batch in batches:
        for path, text in zip(batch["file_path"].to_pylist(), batch["file_text"]):
            if {"", ".", ".."} & set(path.split("/")):
                raise ValueError(f"not a plain relative path: {path!r}")
            written_count += _write_if_new(
                filesystem, f"{root}/{path}", text.as_buffer()
            )
    yield pa.record_batch({"written": [written_count]})


def _write_if_new(filesystem: fs.FileSystem, path: str, content: pa.Buffer) -> bool:
    if filesystem.get_file_info(path).is_file:
        return False
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.{uuid.uuid4().hex}{PARTIAL_SUFFIX}"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    filesystem.move(temp_path, path)
    return True
