"""Versioned Parquet tables with exactly-once batch writes.

Retrying a plain append would duplicate rows, and retrying a merge would double-count them. Instead, each batch is
written to a hidden staging folder, with metadata recording the batches applied so far, and renamed to ``version=N``
once complete. This commits the data and the batch progress atomically.

Each table requires a single writer at a time and a file system with atomic folder renames. Nothing is ever
deleted; ``superseded`` lists the folders that a retention job may remove.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, lit
from pyspark.sql.types import StructType

from airshed.functions.text import quoted
from airshed.storage.folders import Folder

_METADATA_FILE = "_table.json"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Batch(NamedTuple):
    """Identifies an input batch. Batches from the same source are applied in ascending order."""

    source: str
    number: int = 0


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict = field(default_factory=StructType().jsonValue)
    progress: dict[str, int] = field(default_factory=dict)
    # `base` is the version of the last full overwrite. If `merged`, only each partition's latest folder is active.
    base: int = 1
    merged: bool = False

    def has_applied(self, batch: Batch) -> bool:
        return (
            batch.source in self.progress
            and batch.number <= self.progress[batch.source]
        )


class VersionedTable:
    """A table stored in one folder. If partitioned (by a date or number), use either appends or merges, not both."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: str | None = None
    ) -> None:
        self.spark = spark
        self.partition_by = partition_by
        self._folder = Folder(spark, path)
        self.path = str(self._folder)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._folder.last_name("version=*") is not None

    def version(self) -> int:
        """Return the current version, which is the number of committed writes."""
        return self._latest().number

    def schema(self) -> StructType:
        """Return the latest version's schema, or an empty schema before the first write."""
        return StructType.fromJson(self._latest().schema)

    def has_applied(self, batch: Batch) -> bool:
        """Return whether the batch has already been applied."""
        return self._latest().has_applied(batch)

    def next_batch(self, source: str) -> Batch:
        """Return the first unapplied batch for a source."""
        return Batch(source, self._latest().progress.get(source, -1) + 1)

    def latest_folder(self) -> str:
        """Return the latest version's folder. After a full ``replace`` it holds the whole table as plain Parquet."""
        return f"{self.path}/{_version_name(self._latest().number)}"

    def folders(self) -> list[str]:
        """Return the relative paths of the table's active data folders."""
        return self._folders(self._latest())

    def partitions(self, since_version: int = 0) -> set[str]:
        """Return the partition values written at or after ``since_version``, as they appear in folder names."""
        return {
            _parse_partition_value(folder)
            for folder in self.folders()
            if folder >= _version_name(since_version)
        }

    def in_partitions(self, partitions: Collection[str]) -> Column:
        """Return a predicate that matches rows in the given partitions."""
        return self._partition_name().isin(*partitions)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Collect a DataFrame's distinct partition values. They are calendar-based, so cardinality is bounded."""
        return set(df.agg(collect_set(self._partition_name())).first()[0])

    def superseded(self) -> list[str]:
        """Return the staging folders of failed writes and the data folders replaced by later versions."""
        latest = self._latest()
        active_folders = set(self._folders(latest))
        latest_name = _version_name(latest.number)
        stale_folders = [
            name
            for name in self._all_folders()
            if name < latest_name and name not in active_folders
        ]
        orphaned_folders = [
            name
            for name in self._folder.paths("_staging-*")
            if int(name.split("-")[1]) <= latest.number
        ]
        return [f"{self.path}/{name}" for name in stale_folders + orphaned_folders]

    def read(
        self, partitions: Collection[str] | None = None, since_version: int = 0
    ) -> DataFrame:
        """Read a snapshot isolated from later writes, optionally filtered by partition or minimum version."""
        latest = self._latest()
        if not latest.number:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        schema = StructType.fromJson(latest.schema)
        folders = [
            name
            for name in self._folders(latest)
            if partitions is None or _parse_partition_value(name) in partitions
        ]
        folders = [name for name in folders if name >= _version_name(since_version)]
        reader = self.spark.read.schema(schema)
        if self.partition_by:
            reader = reader.option("basePath", self.path)
        if folders:
            snapshot_df = reader.parquet(*(f"{self.path}/{name}" for name in folders))
        else:
            snapshot_df = reader.parquet(self.latest_folder()).filter("false")
        return snapshot_df.selectExpr(*map(quoted, schema.names))

    def append(self, df: DataFrame, batch: Batch) -> None:
        """Append rows, unless the batch has already been applied. New columns read as null in older rows."""
        self._write(df, batch)

    def replace(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Overwrite the table, or only the given partitions, unless the batch has already been applied."""
        self._write(df, batch, whole=partitions is None, replaced=partitions)

    def _write(
        self,
        df: DataFrame,
        batch: Batch | None,
        whole: bool = False,
        replaced: Collection[str] | None = None,
    ) -> None:
        latest = self._latest()
        if batch and latest.has_applied(batch):
            return
        version_number = latest.number + 1
        staging_name = f"_staging-{version_number}-{uuid.uuid4().hex}"
        df.write.parquet(f"{self.path}/{staging_name}", partitionBy=self.partition_by)
        # A partition that is now empty still needs a folder to supersede its previous version.
        for partition in replaced or ():
            Folder(
                self.spark,
                f"{self.path}/{staging_name}/{self.partition_by}={partition}",
            ).create()
        progress = (
            {**latest.progress, batch.source: batch.number}
            if batch
            else latest.progress
        )
        base_version = version_number if whole else latest.base
        version = _Version(
            version_number,
            df.schema.jsonValue(),
            progress,
            base_version,
            merged=replaced is not None,
        )
        self._folder.write_text(
            f"{staging_name}/{_METADATA_FILE}", json.dumps(asdict(version))
        )
        self._folder.rename(staging_name, _version_name(version_number))

    def _all_folders(self) -> list[str]:
        return self._folder.paths(
            f"version=*/{self.partition_by}=*" if self.partition_by else "version=*"
        )

    def _folders(self, latest: _Version) -> list[str]:
        start = _version_name(latest.base)
        end = _version_name(latest.number + 1)
        folders = [name for name in self._all_folders() if start <= name < end]
        return (
            list({_parse_partition_value(name): name for name in folders}.values())
            if latest.merged
            else folders
        )

    def _partition_name(self) -> Column:
        return coalesce(col(self.partition_by).cast("string"), lit(_NULL_PARTITION))

    def _latest(self) -> _Version:
        name = self._folder.last_name("version=*")
        return (
            _Version(**json.loads(self._folder.read_text(f"{name}/{_METADATA_FILE}")))
            if name
            else _Version()
        )


def _version_name(number: int) -> str:
    return f"version={number:09d}"


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return (
        spark.range(0)
        .select(
            [lit(None).cast(column.dataType).alias(column.name) for column in schema]
        )
        .limit(0)
    )
