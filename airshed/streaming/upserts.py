"""Streaming upserts that keep the latest version of each key, regardless of input order or batching."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    desc,
    expr,
    inline,
    lit,
    sort_array,
    struct,
)

from airshed.functions.levels import observation_date
from airshed.operators.groups import get_partition_count, get_top_n_per_group
from airshed.schemas import (
    CITY_KEYS,
    HAZARD_THRESHOLD,
    LINEAGE_COLUMNS,
    OBSERVATION_KEYS,
    SERIES_KEYS,
)
from airshed.storage.tables import Batch, VersionedTable
from airshed.streaming.sinks import CombineFn, merge_batch, update_from_stream

_VALUE_COLUMNS = ("pollutant_min", "pollutant_max", "pollutant_avg")

# The columns of a live reading that an upsert needs.
DELIVERY_COLUMNS = (
    *OBSERVATION_KEYS,
    *_VALUE_COLUMNS,
    *LINEAGE_COLUMNS,
    "record_number",
)


def _deduplicate_by_precedence(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str], *aggregations: Column
) -> DataFrame:
    """Return the greatest row per key, ordered by the ``precedence`` columns, plus any extra aggregations."""
    grouped_df = df.groupBy(*keys).agg(
        F.max(struct(*precedence)).alias("winner"), *aggregations
    )
    return grouped_df.select("*", "winner.*").drop("winner")


def _merge_versions(
    versions_df: DataFrame,
    path: str,
    combine: CombineFn,
    partition_by: str | None = None,
) -> DataFrame:
    """Like ``merge_stream``, but scale shuffle partitions with the row count, because deduplication sorts all rows.

    The partition count is set in the stream's own session, so it affects no other job. Unlike a repartition, this
    preserves map-side aggregation before the shuffle, so heavily skewed keys stay cheap.
    """
    table = VersionedTable(versions_df.sparkSession, path, partition_by)
    min_partitions = int(
        versions_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    def combine_with_scaled_partitions(df: DataFrame) -> DataFrame:
        df.sparkSession.conf.set(
            "spark.sql.shuffle.partitions",
            max(min_partitions, get_partition_count(df.count())),
        )
        return combine(df)

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        merge_batch(
            VersionedTable(batch_df.sparkSession, path, partition_by),
            batch_df,
            combine_with_scaled_partitions,
            batch,
        )

    update_from_stream(versions_df, table, upsert_batch)
    return table.read()


def upsert_readings(readings_df: DataFrame, path: str) -> DataFrame:
    """Upsert the latest delivery of each observation and count its ``deliveries``.

    The latest ingestion takes precedence. Ties are broken by greatest file name, then highest record number.
    """

    def combine(df: DataFrame) -> DataFrame:
        precedence = [
            "bronze_ingested_at",
            "source_file",
            "record_number",
            *_VALUE_COLUMNS,
        ]
        return _deduplicate_by_precedence(
            df,
            ["date", *OBSERVATION_KEYS],
            precedence,
            F.sum("deliveries").alias("deliveries"),
        )

    deliveries_df = readings_df.filter("observation_time IS NOT NULL").select(
        *DELIVERY_COLUMNS, observation_date(), lit(1).alias("deliveries")
    )
    return _merge_versions(deliveries_df, path, combine, "date").select(
        *OBSERVATION_KEYS, *_VALUE_COLUMNS, *LINEAGE_COLUMNS, "deliveries"
    )


def upsert_registry(entries_df: DataFrame, path: str) -> DataFrame:
    """Upsert the latest registry entry for each file stem, so that duplicates do not fan out readings in joins."""

    def combine(df: DataFrame) -> DataFrame:
        return _deduplicate_by_precedence(
            df,
            ["file_name"],
            ["listed_at", "station_location", "city", "state", "agency", "start_year"],
            F.min("first_listed_at").alias("first_listed_at"),
            F.sum("entry_count").alias("entry_count"),
        )

    listings_df = entries_df.filter("file_name IS NOT NULL").selectExpr(
        "*", "listed_at AS first_listed_at", "1 AS entry_count"
    )
    return _merge_versions(listings_df, path, combine).select(
        "file_name",
        *CITY_KEYS,
        "agency",
        "station_location",
        "start_year",
        "listed_at",
        "first_listed_at",
        "entry_count",
    )


def upsert_current_conditions(
    readings_df: DataFrame, path: str, threshold: float = HAZARD_THRESHOLD
) -> DataFrame:
    """Upsert one row per series with the levels at its two latest observation times.

    Readings for the same time are deduplicated by latest ingestion, then highest level. The table stores
    ingestion times, so a late-arriving stale reading overwrites nothing, while a revision does.
    """

    def combine(df: DataFrame) -> DataFrame:
        observations_df = df.select(*SERIES_KEYS, inline("newest"))
        deduplicated_df = _deduplicate_by_precedence(
            observations_df, OBSERVATION_KEYS, ["bronze_ingested_at", "pollutant_avg"]
        )
        return (
            get_top_n_per_group(
                deduplicated_df, SERIES_KEYS, [desc("observation_time")], 2
            )
            .groupBy(*SERIES_KEYS)
            .agg(sort_array(collect_list(observation), asc=False).alias("newest"))
        )

    observation = struct("observation_time", "bronze_ingested_at", "pollutant_avg")
    return _merge_versions(
        readings_df.select(*SERIES_KEYS, array(observation).alias("newest")),
        path,
        combine,
    ).select(
        *SERIES_KEYS,
        expr("newest[0].observation_time AS latest_time"),
        expr("newest[0].pollutant_avg AS latest_level"),
        expr("get(newest, 1).observation_time AS previous_time"),
        expr("get(newest, 1).pollutant_avg AS previous_level"),
        (expr("newest[0].pollutant_avg") > threshold).alias("hazardous"),
    )
