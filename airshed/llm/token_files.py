"""Read and write a corpus as binary files of Simple-8b encoded token ids, in ascending ``doc_id`` order.

A file is ``MAGIC`` followed by segments of a few million ids. A segment is a ``SEGMENT_HEADER`` and a body of seven
arrays in NumPy's ``.npy`` format: the document ids, their null mask, the document offsets into the token ids, and
the four arrays of ``simple8b.EncodedIds``. A ``manifest`` Parquet table in the same folder lists the files in
order.
"""

from __future__ import annotations

import io
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from numpy.lib.format import read_array, write_array
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from airshed.llm.arrays import to_binary_array, iter_text_blocks
from airshed.llm.corpus import doc_id, utf8_or_empty
from airshed.llm.simple8b import EncodedIds, decode_range, encode
from airshed.llm.tokens import CachingEncoder
from airshed.storage.files import resolve_arrow_uri
from airshed.storage.folders import Folder

MAGIC = b"S8B-IDS2"
# Token count, body size in bytes and CRC-32 of the body.
SEGMENT_HEADER = "<QQI"
ALL_TOKENS = range(2**63 - 1)

_MANIFEST_SCHEMA = "file string, n_segments long, n_documents long, n_tokens long"


def write_token_files(
    documents: DataFrame, folder: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize each document, append ``end_id`` and write the ids to ``folder``, which must not have a manifest yet.

    Each task writes one file for its ``doc_id`` range, with nulls first. Documents with the same id are ordered
    by text hash and may span several files. Each task attempt uses a unique file name and only the successful
    attempt is recorded in the manifest, so orphan files from a lost executor are never read.
    """
    target = Folder(documents.sparkSession, folder)
    write_partition = partial(
        _write_file,
        resolve_arrow_uri(target),
        Path(tokenizer_path).read_text("utf-8"),
        end_id,
    )
    target.create()
    rows = documents.select(
        doc_id(), utf8_or_empty(), spark_partition_id().alias("origin")
    )
    # Rows with the same id and text are interchangeable, so splitting them by source partition preserves the order.
    partitioned_rows = rows.withColumn("hash", xxhash64("text")).repartitionByRange(
        "doc_id", "hash", "origin"
    )
    sorted_rows = partitioned_rows.sortWithinPartitions("doc_id", "hash")
    # This unpartitioned window only processes one row per task.
    start = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    sorted_rows.mapInArrow(write_partition, _MANIFEST_SCHEMA).withColumn(
        "start", start
    ).write.parquet(f"{target}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, starts: range = ALL_TOKENS
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (its token offset in the corpus), ``n_tokens`` and binary ``ids``.

    To resume training or apply a token budget, pass a range of start offsets as ``starts``. Only overlapping segments
    are read, and only the blocks of matching documents are decoded. A corrupt segment raises an error.
    """
    source = Folder(spark, folder)
    manifest = spark.read.schema(f"{_MANIFEST_SCHEMA}, start long").parquet(
        f"{source}/manifest"
    )
    files = manifest.filter(
        (col("start") < starts.stop) & (col("start") + col("n_tokens") > starts.start)
    )
    return files.repartition(max(1, files.count())).mapInArrow(
        partial(_read_files, resolve_arrow_uri(source), starts),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _write_file(
    address: str, definition: str, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    blocks = iter_text_blocks(batches)
    if (first_block := next(blocks, None)) is None:
        return
    encoder = CachingEncoder(definition, end_id)
    filesystem, root = fs.FileSystem.from_uri(address)
    file_name = f"tokens-{TaskContext.get().partitionId():010d}-{uuid.uuid4().hex}.s8b"
    segment_sizes = []
    with filesystem.open_output_stream(f"{root}/{file_name}") as stream:
        stream.write(MAGIC)
        for block in chain([first_block], blocks):
            ids, offsets = encoder.encode(block["text"])
            body = _encode_segment(block["doc_id"], offsets, ids)
            stream.write(
                struct.pack(SEGMENT_HEADER, len(ids), len(body), zlib.crc32(body))
            )
            stream.write(body)
            segment_sizes.append((len(block), len(ids)))
    n_documents, n_tokens = map(sum, zip(*segment_sizes))
    yield pa.RecordBatch.from_pylist(
        [
            {
                "file": file_name,
                "n_segments": len(segment_sizes),
                "n_documents": n_documents,
                "n_tokens": n_tokens,
            }
        ]
    )


def _encode_segment(doc_ids: pa.Array, offsets: np.ndarray, ids: np.ndarray) -> bytes:
    body = io.BytesIO()
    for array in (doc_ids.fill_null(0), doc_ids.is_null(), offsets, *encode(ids)):
        write_array(body, np.asarray(array), allow_pickle=False)
    return body.getvalue()


def _read_files(
    address: str, starts: range, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = fs.FileSystem.from_uri(address)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with filesystem.open_input_file(f"{root}/{entry['file']}") as file:
            if file.read(len(MAGIC)) != MAGIC:
                raise ValueError(f"not a token file: {entry['file']}")
            start = entry["start"]
            for _ in range(entry["n_segments"]):
                n_tokens, size, checksum = struct.unpack(
                    SEGMENT_HEADER, file.read(struct.calcsize(SEGMENT_HEADER))
                )
                if start >= starts.stop or start + n_tokens <= starts.start:
                    file.seek(size, io.SEEK_CUR)
                elif zlib.crc32(body := file.read(size)) == checksum:
                    yield _decode_segment(io.BytesIO(body), start, starts)
                else:
                    raise ValueError(f"damaged token file: {entry['file']}")
                start += n_tokens


def _decode_segment(
    body: io.BytesIO, segment_start: int, starts: range
) -> pa.RecordBatch:
    doc_ids, is_null, offsets = (read_array(body) for _ in range(3))
    encoded = EncodedIds(*(read_array(body) for _ in EncodedIds._fields))
    start_doc, end_doc = np.searchsorted(
        segment_start + offsets[:-1], [starts.start, starts.stop]
    )
    offsets = offsets[start_doc : end_doc + 1]
    return pa.record_batch(
        {
            "doc_id": pa.array(
                doc_ids[start_doc:end_doc], mask=is_null[start_doc:end_doc]
            ),
            "start": segment_start + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": to_binary_array(
                decode_range(encoded, offsets[0], offsets[-1]), offsets - offsets[0]
            ),
        }
    )
