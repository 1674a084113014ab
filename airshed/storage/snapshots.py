"""Full-refresh report tables: each refresh writes a plain Parquet snapshot, and readers use the latest complete one.

Spark's ``_SUCCESS`` file marks a snapshot as complete, so failed refreshes are invisible to readers and running
queries keep reading their original snapshot. Cleanup of older snapshots is left to a retention job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.functions.levels import MONTH_COLUMN, observation_month
from airshed.functions.text import quoted
from airshed.storage.folders import Folder


def refresh_table(
    df: DataFrame, path: str, partition_by: str | None = None, gathered: bool = False
) -> DataFrame:
    """Write a DataFrame as the new snapshot of the table at ``path`` and read it back.

    Rows are rebalanced by the partition column, unless ``gathered`` indicates they are already clustered by it.
    """
    folder = Folder(df.sparkSession, path)
    refresh_number = (
        int((folder.last_name("refresh-*") or "0").removeprefix("refresh-")) + 1
    )
    snapshot_path = f"{folder}/refresh-{refresh_number:09d}"
    # Rebalance so that each task writes few partitions and large partitions are split across tasks.
    output_df = (
        df.hint("rebalance", partition_by) if partition_by and not gathered else df
    )
    output_df.write.parquet(snapshot_path, partitionBy=partition_by)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(snapshot_path)
        .selectExpr(*map(quoted, df.columns))
    )


def refresh_facts(readings: DataFrame, path: str, gathered: bool = False) -> DataFrame:
    """Refresh a readings table with ``refresh_table``, partitioned by observation month."""
    return refresh_table(
        readings.select("*", observation_month()), path, MONTH_COLUMN, gathered
    ).drop(MONTH_COLUMN)


def read_latest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest complete snapshot of the table at ``path``."""
    folder = Folder(spark, path)
    if not (success_markers := folder.paths("refresh-*/_SUCCESS")):
        raise FileNotFoundError(f"no table has been written to {folder}")
    return spark.read.parquet(
        f"{folder}/{success_markers[-1].removesuffix('/_SUCCESS')}"
    )
