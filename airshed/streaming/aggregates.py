"""Incremental aggregates, maintained by merging each batch's totals into the stored totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    size,
    to_date,
    trunc,
)

from airshed.functions.levels import (
    exact_mean,
    exact_sum,
    hour_interval,
    merge_exact_sums,
    observation_date,
    observation_hour,
)
from airshed.operators.audits import ingest_date
from airshed.operators.estimates import distinct_sketch
from airshed.operators.groups import fingerprint
from airshed.operators.summaries import city_day_metrics, compute_city_day_totals
from airshed.schemas import CITY_KEYS, HAZARD_THRESHOLD, OBSERVATION_KEYS, SERIES_KEYS
from airshed.storage.scratch import materialised
from airshed.storage.tables import Batch, VersionedTable
from airshed.streaming.sinks import (
    merge_batch,
    merge_changes,
    merge_stream,
    update_from_stream,
)


def update_hourly_city_levels(
    readings: DataFrame, path: str, threshold: float = HAZARD_THRESHOLD
) -> DataFrame:
    """Update the hourly reading count, mean, maximum and hazardous reading count per city and pollutant."""
    group_keys = [*CITY_KEYS, "pollutant_id", "hour_start"]

    def merge_totals(df: DataFrame) -> DataFrame:
        return df.groupBy("date", *group_keys).agg(
            *(
                F.sum(name).alias(name)
                for name in ("reading_count", "level_sum", "above_count")
            ),
            F.max("max_level").alias("max_level"),
            expr("sum(level_sum) / sum(reading_count) AS avg_level"),
        )

    per_reading_totals = readings.select(
        *CITY_KEYS,
        "pollutant_id",
        observation_hour(),
        observation_date(),
        lit(1).alias("reading_count"),
        col("pollutant_avg").alias("level_sum"),
        col("pollutant_avg").alias("max_level"),
        (col("pollutant_avg") > threshold).cast("int").alias("above_count"),
    )
    return merge_stream(per_reading_totals, path, merge_totals, "date").select(
        *group_keys, "reading_count", "avg_level", "max_level", "above_count"
    )


def update_sustained_exposure(
    readings: DataFrame,
    path: str,
    window_hours: int = 8,
    threshold: float = HAZARD_THRESHOLD,
) -> DataFrame:
    """Update each series' totals over windows that slide hourly; return the windows with a hazardous mean.

    Non-hazardous windows are stored too, since a late reading can raise or lower a mean. Only hourly totals
    are shuffled; they are exploded into their windows after the shuffle.
    """
    table = VersionedTable(readings.sparkSession, path, "date")

    def merge_totals(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("date", *SERIES_KEYS, "window_start")
            .agg(*merge_exact_sums(), F.max("max_level").alias("max_level"))
            .withColumn("avg_level", exact_mean())
        )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        window_starts = array(
            *(
                col("hour_start") - hour_interval(offset)
                for offset in range(window_hours)
            )
        )
        windowed_totals = (
            batch_df.groupBy(*SERIES_KEYS, observation_hour())
            .agg(*exact_sum(), F.max("pollutant_avg").alias("max_level"))
            .repartition(*SERIES_KEYS)
            .withColumn("window_start", explode(window_starts))
            .withColumn("date", to_date("window_start"))
        )
        merge_batch(table, windowed_totals, merge_totals, batch)

    update_from_stream(readings, table, process_batch)
    return (
        table.read()
        .filter(col("avg_level") > threshold)
        .select(
            *SERIES_KEYS,
            "window_start",
            (col("window_start") + hour_interval(window_hours)).alias("window_end"),
            "avg_level",
            col("value_count").alias("reading_count"),
            "max_level",
        )
    )


def update_duplicate_rate(readings: DataFrame, path: str) -> DataFrame:
    """Update the fraction of readings that duplicate an earlier observation, per state and day.

    Distinct counts are estimated with one fixed-size HyperLogLog sketch per row to avoid storing every observation.
    """
    table = VersionedTable(readings.sparkSession, path, "month")
    group_keys = ["month", "state", "date"]

    def merge_sketches(df: DataFrame) -> DataFrame:
        return df.groupBy(*group_keys).agg(
            F.sum("reading_count").alias("reading_count"),
            hll_union_agg("observations").alias("observations"),
        )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        sketches = batch_df.groupBy(*group_keys).agg(
            count("*").alias("reading_count"),
            distinct_sketch("observation").alias("observations"),
        )
        merge_batch(table, sketches, merge_sketches, batch)

    hashed_readings = (
        readings.filter("observation_time IS NOT NULL")
        .select(
            "state",
            observation_date(),
            fingerprint(*OBSERVATION_KEYS).alias("observation"),
        )
        .withColumn("month", trunc("date", "month"))
    )
    update_from_stream(hashed_readings, table, process_batch)
    distinct_estimate = least(hll_sketch_estimate("observations"), "reading_count")
    return (
        table.read()
        .select(
            "state",
            "date",
            "reading_count",
            distinct_estimate.alias("observation_estimate"),
        )
        .withColumn("repeat_share", expr("1 - observation_estimate / reading_count"))
    )


def apply_daily_loads(readings: DataFrame, path: str) -> DataFrame:
    """Update the daily city summary one load at a time, in ingestion date order.

    A load consists of the readings ingested on one day and may span several batches. It rewrites only the
    observation date partitions it has readings for, including late-arriving ones. New readings are scanned
    once, regardless of how many loads they contain.
    """
    table = VersionedTable(readings.sparkSession, path, "date")

    def merge_totals(totals: DataFrame) -> DataFrame:
        return totals.groupBy(*CITY_KEYS, "date").agg(
            *merge_exact_sums(),
            F.max("peak").alias("peak"),
            F.sum("reading_count").alias("reading_count"),
            array_distinct(flatten(collect_list("load_dates"))).alias("load_dates"),
        )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        new_totals = compute_city_day_totals(batch_df, ingest_date()).withColumn(
            "load_dates", array("ingest_date")
        )
        with materialised(new_totals) as totals:
            for load_date in sorted(totals.agg(collect_set("ingest_date")).first()[0]):
                load_totals = totals.filter(col("ingest_date") == load_date).drop(
                    "ingest_date"
                )
                merge_changes(
                    table,
                    load_totals,
                    merge_totals,
                    Batch(f"load of {load_date}", batch.number),
                )
            if not table.exists():
                table.replace(merge_totals(totals))

    update_from_stream(readings, table, process_batch)
    load_metrics = [
        size("load_dates").alias("load_count"),
        array_max("load_dates").alias("last_load_date"),
    ]
    return table.read().select(*CITY_KEYS, "date", *city_day_metrics(), *load_metrics)
