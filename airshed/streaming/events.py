"""Event detection on the stream of usable readings: alerts, episodes, outages and particulate pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit, timestamp_diff, to_date

from airshed.functions.levels import hour_interval, observation_date
from airshed.operators.joins import join_null_safe, hash_salt
from airshed.operators.readings import live_readings, filter_usable
from airshed.operators.runs import build_hourly_intervals, merge_intervals
from airshed.schemas import (
    COARSE_PARTICLES,
    FINE_PARTICLES,
    HAZARD_THRESHOLD,
    LEVEL_COLUMNS,
    OBSERVATION_KEYS,
    SERIES_KEYS,
    STATION_KEYS,
    Pollutant,
)
from airshed.storage.scratch import cached
from airshed.storage.tables import Batch, VersionedTable
from airshed.streaming.sinks import (
    merge_batch,
    replace_groups,
    filter_new_rows,
    update_from_stream,
)


def _deduplicate_observations(readings: DataFrame) -> DataFrame:
    return readings.groupBy(*OBSERVATION_KEYS, observation_date()).agg(
        F.max("pollutant_avg").alias("pollutant_avg")
    )


def append_deduplicated_alerts(
    readings: DataFrame, path: str, threshold: float = HAZARD_THRESHOLD
) -> DataFrame:
    """Append one alert per hazardous observation, deduplicating against the alerts already in the table."""
    alerts_table = VersionedTable(readings.sparkSession, path, "date")

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(_deduplicate_observations(batch_df)) as observations:
            alerts_table.append(
                filter_new_rows(observations, alerts_table, OBSERVATION_KEYS), batch
            )

    update_from_stream(
        readings.filter(col("pollutant_avg") > threshold), alerts_table, process_batch
    )
    return alerts_table.read().drop("date")


def update_alert_episodes(
    readings: DataFrame,
    folder: str,
    max_gap_hours: int = 2,
    threshold: float = HAZARD_THRESHOLD,
) -> DataFrame:
    """Update each series' episodes: sessions of hazardous readings at most ``max_gap_hours`` apart.

    New readings are merged into the stored episodes without reprocessing past readings, and a late reading can
    merge two episodes. A state table tracks the observation times already seen to prevent double counting.
    """
    spark = readings.sparkSession
    episodes_table = VersionedTable(spark, f"{folder}/episodes", "last_date")
    seen_times_table = VersionedTable(spark, f"{folder}/counted_times", "date")
    agg_exprs = [
        F.sum("observation_count").alias("observation_count"),
        F.max("peak_level").alias("peak_level"),
    ]

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(_deduplicate_observations(batch_df)) as observations:
            new_times = filter_new_rows(
                observations.drop("pollutant_avg"), seen_times_table, OBSERVATION_KEYS
            )
            episode_updates = observations.withColumnRenamed(
                "pollutant_avg", "peak_level"
            ).unionByName(
                new_times.withColumn("observation_count", lit(1)),
                allowMissingColumns=True,
            )
            _upsert_intervals(
                episodes_table,
                build_hourly_intervals(episode_updates, SERIES_KEYS, agg_exprs),
                SERIES_KEYS,
                max_gap_hours,
                agg_exprs,
                batch,
            )
            seen_times_table.append(new_times, batch)

    update_from_stream(
        readings.filter(col("pollutant_avg") > threshold),
        seen_times_table,
        process_batch,
    )
    return episodes_table.read().selectExpr(
        *SERIES_KEYS,
        "first_time AS episode_start",
        "last_time AS episode_end",
        "observation_count",
        "peak_level",
    )


def update_station_outages(
    documents: DataFrame, folder: str, max_silence_hours: int = 3
) -> DataFrame:
    """Update station outages: periods longer than ``max_silence_hours`` with no usable reading.

    Outages are the gaps between a station's stored activity intervals, so a late reading can shorten, split
    or remove one. An ongoing outage has a null ``resumed_at`` and is measured up to the latest ingestion time
    of any document, even an empty one. Each batch recomputes gaps only for the stations it contains.
    """
    spark = documents.sparkSession
    activity_table = VersionedTable(spark, f"{folder}/activity", "last_date")
    latest_ingestion_table = VersionedTable(spark, f"{folder}/clock")
    outages_table = VersionedTable(spark, f"{folder}/outages", "last_date")

    def get_latest_ingestion(df: DataFrame) -> DataFrame:
        return df.agg(F.max("bronze_ingested_at").alias("bronze_ingested_at"))

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(
            build_hourly_intervals(
                filter_usable(live_readings(batch_df, LEVEL_COLUMNS)), STATION_KEYS
            )
        ) as new_intervals:
            _upsert_intervals(
                activity_table,
                new_intervals,
                STATION_KEYS,
                max_silence_hours,
                [],
                batch,
            )
            merge_batch(latest_ingestion_table, batch_df, get_latest_ingestion, batch)
            affected_stations = new_intervals.select(*STATION_KEYS).distinct()
            activity_intervals = join_null_safe(
                activity_table.read(), affected_stations, STATION_KEYS, "left_semi"
            )
            replace_groups(
                outages_table,
                affected_stations,
                _find_activity_gaps(activity_intervals),
                batch,
            )

    update_from_stream(
        documents.select("bronze_ingested_at", "records"), outages_table, process_batch
    )
    # Apply the latest ingestion time at read time to avoid rewriting each station's open gap whenever it advances.
    return (
        outages_table.read()
        .withColumn(
            "until", coalesce("resumed_at", latest_ingestion_table.read().scalar())
        )
        .filter(col("until") > col("last_seen") + hour_interval(max_silence_hours))
        .withColumn("silent_minutes", timestamp_diff("MINUTE", "last_seen", "until"))
        .drop("until", "last_date")
    )


def _find_activity_gaps(intervals: DataFrame) -> DataFrame:
    resumed_at = lead("first_time").over(
        Window.partitionBy(*STATION_KEYS).orderBy("first_time")
    )
    return intervals.select(
        *STATION_KEYS,
        col("last_time").alias("last_seen"),
        resumed_at.alias("resumed_at"),
        "last_date",
    )


def _upsert_intervals(
    table: VersionedTable,
    new_intervals: DataFrame,
    keys: Sequence[str],
    max_gap_hours: int,
    agg_exprs: Sequence[Column],
    batch: Batch,
) -> None:
    """Merge intervals into a table partitioned by end date, rewriting only the affected partitions."""

    def merge_with_end_date(intervals: DataFrame) -> DataFrame:
        return merge_intervals(intervals, keys, max_gap_hours, agg_exprs).withColumn(
            "last_date", to_date("last_time")
        )

    if max_gap_hours < 1:
        raise ValueError("the gap must be at least an hour")
    if not table.exists():
        table.replace(merge_with_end_date(new_intervals), batch)
        return
    max_gap = hour_interval(max_gap_hours)
    with cached(merge_with_end_date(new_intervals)) as updates_df:
        min_date = updates_df.agg(
            to_date(F.min("first_time") - max_gap).cast("string")
        ).first()[0]
        candidates_df = table.read(
            {day for day in table.partitions() if min_date and day >= min_date}
        )
        bounds_df = updates_df.select(
            *keys,
            (col("first_time") - max_gap).alias("since"),
            (col("last_time") + max_gap).alias("until"),
        )
        overlapping_df = join_null_safe(candidates_df, bounds_df, keys).filter(
            "last_time >= since AND first_time <= until"
        )
        # A merged interval takes its end time from one of its inputs, so it falls in one of these partitions.
        affected_partitions = table.partitions_of(
            overlapping_df.select("last_date").union(updates_df.select("last_date"))
        )
        table.replace(
            merge_with_end_date(
                table.read(affected_partitions).unionByName(updates_df)
            ),
            batch,
            affected_partitions,
        )


def append_particulate_pairs(readings: DataFrame, folder: str) -> DataFrame:
    """Append each distinct pair of fine (PM2.5) and coarse (PM10) levels per station and observation time.

    A high PM2.5/PM10 ratio suggests smoke and a low ratio suggests dust; PM2.5 above PM10 is physically impossible.
    Levels are deduplicated before the join, and each pair is appended by the batch in which its second level arrives.
    """
    spark = readings.sparkSession
    pairs_table = VersionedTable(spark, f"{folder}/pairs")
    seen_levels_table = VersionedTable(spark, f"{folder}/known_levels", "date")

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df.distinct()) as distinct_levels:
            new_levels = filter_new_rows(
                distinct_levels, seen_levels_table, LEVEL_COLUMNS
            )
            new_pairs = _join_particulate_levels(new_levels, new_levels)
            if seen_levels_table.exists():
                seen_levels = seen_levels_table.read(
                    seen_levels_table.partitions_of(distinct_levels)
                )
                new_pairs = new_pairs.unionByName(
                    _join_particulate_levels(new_levels, seen_levels)
                ).unionByName(_join_particulate_levels(seen_levels, new_levels))
            pairs_table.append(new_pairs, batch)
            seen_levels_table.append(new_levels, batch)

    particulates = readings.filter(
        col("pollutant_id").isin(FINE_PARTICLES.label, COARSE_PARTICLES.label)
    )
    update_from_stream(
        particulates.select(*LEVEL_COLUMNS, observation_date()).dropna(),
        seen_levels_table,
        process_batch,
    )
    return pairs_table.read()


def _join_particulate_levels(
    fine_source_df: DataFrame, coarse_source_df: DataFrame
) -> DataFrame:
    """Join fine and coarse levels on station and time, salting to handle skew from keys with many revisions.

    Fine levels are salted, and each coarse level is replicated only to the salts present for its key, usually one.
    """
    join_keys = [*STATION_KEYS, "observation_time"]

    def select_levels(readings: DataFrame, pollutant: Pollutant) -> DataFrame:
        level = col("pollutant_avg").alias(pollutant.column)
        return readings.filter(col("pollutant_id") == pollutant.label).select(
            *join_keys, level
        )

    fine_df = select_levels(fine_source_df, FINE_PARTICLES).withColumn(
        "salt", hash_salt("pm25")
    )
    coarse_df = select_levels(coarse_source_df, COARSE_PARTICLES).join(
        fine_df.select(*join_keys, "salt").distinct(), join_keys
    )
    pairs = fine_df.join(coarse_df, [*join_keys, "salt"]).drop("salt")
    return pairs.selectExpr(
        "*", "try_divide(pm25, pm10) AS fine_ratio", "pm25 > pm10 AS implausible"
    )
