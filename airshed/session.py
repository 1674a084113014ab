"""Spark session settings that the jobs rely on."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings affect correctness, so they are always applied.
REQUIRED_SETTINGS = {
    # Observation times have no time zone. Treat them, and derived hours, dates and months, as UTC.
    "spark.sql.session.timeZone": "UTC",
    # A JSON object with duplicate keys is still valid.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# These settings only affect performance, so user-supplied values take precedence.
TUNING_DEFAULTS = {
    # One site can account for a third of all rows, so split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JIT skips larger methods, making whole-stage codegen several times slower than running without it.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Landed documents are tiny, and Spark's default 4 MB open cost would assign only a few to each task.
    "spark.sql.files.openCostInBytes": "256k",
    # Each task writes few month or day partitions. One open writer per partition avoids a sort and spill.
    "spark.sql.maxConcurrentOutputFileWriters": "64",
    # Sketches are small but span thousands of groups; Spark would fall back to sort-based aggregation after 128.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}

# Readings compress to a few bytes each, but unpivoting, grouping or sorting them takes far more memory.
MAX_TASK_INPUT = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    "spark.sql.files.maxPartitionBytes": "16m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to an existing session and return it."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    # By default, Spark starts one listing task per file in a micro-batch.
    listing_parallelism = str(2 * spark.sparkContext.defaultParallelism)
    defaults = {
        **TUNING_DEFAULTS,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_parallelism,
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def limit_task_input(spark: SparkSession) -> SparkSession:
    """Cap partition size settings at ``MAX_TASK_INPUT`` so that more data yields more tasks, not larger ones."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for key, max_size in MAX_TASK_INPUT.items():
        if parse_bytes(spark.conf.get(key)) > parse_bytes(max_size):
            spark.conf.set(key, max_size)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = (
        SparkSession.builder.appName("airshed")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(settings or {}))
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
