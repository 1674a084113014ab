"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from airshed.storage.folders import Folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Make a new folder below ``spark.checkpoint.dir`` that lasts until the application exits."""
    folder = _get_unique_folder(spark)
    folder.create_temporary()
    return str(folder)


def _get_unique_folder(spark: SparkSession) -> Folder:
    return Folder(spark, f"{_get_checkpoint_root(spark)}/airshed-{uuid.uuid4().hex}")


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="airshed-"))
    return sc.getCheckpointDir()


def materialise(frame: DataFrame, **parquet_options: str) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back, so it is computed only once.

    This truncates the lineage and gives Spark accurate size statistics for choosing between a broadcast
    join and a shuffle join downstream.
    """
    return _write_and_read_back(
        frame, create_scratch_folder(frame.sparkSession), **parquet_options
    )


@contextmanager
def materialised(frame: DataFrame) -> Iterator[DataFrame]:
    """Materialise a DataFrame and delete it on context exit, so repeated steps do not accumulate scratch tables."""
    with _get_unique_folder(frame.sparkSession).for_a_while() as folder:
        yield _write_and_read_back(frame, str(folder))


def _write_and_read_back(
    frame: DataFrame, folder: str, **parquet_options: str
) -> DataFrame:
    frame.write.options(**parquet_options).parquet(f"{folder}/rows")
    return frame.sparkSession.read.schema(frame.schema).parquet(f"{folder}/rows")


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame and unpersist it on context exit. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
