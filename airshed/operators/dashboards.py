"""Leaderboards and breakdowns for dashboards. Window functions run only over pre-aggregated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    rank,
    row_number,
    try_divide,
    unix_date,
)

from airshed.functions.levels import (
    exact_mean,
    exact_sum,
    merge_exact_sums,
    observation_date,
    observation_hour,
    round_level,
)
from airshed.operators.groups import get_top_n_per_group
from airshed.operators.summaries import compute_state_averages
from airshed.operators.totals import mean_level, merged
from airshed.schemas import (
    CITY_KEYS,
    DOCUMENT_SCHEMA,
    HAZARD_THRESHOLD,
    SERIES_KEYS,
    STATION_KEYS,
)


def get_latest_payloads(documents: DataFrame, count: int = 5) -> DataFrame:
    """Return the most recently ingested documents. Documents in one load share a timestamp, so file name breaks ties.

    The cutoff is computed from the timestamp column alone, which lets the scan skip records from older loads.
    """
    newest_first = [desc("bronze_ingested_at"), desc("source_file")]
    latest_timestamps = (
        documents.select("bronze_ingested_at").orderBy(newest_first[0]).limit(count)
    )
    cutoff = latest_timestamps.agg(F.min("bronze_ingested_at"))
    recency = row_number().over(Window.orderBy(*newest_first)).alias("recency")
    return (
        documents.filter(col("bronze_ingested_at") >= cutoff.scalar())
        .orderBy(*newest_first)
        .limit(count)
        .select("source_file", recency, "bronze_ingested_at", *DOCUMENT_SCHEMA.names)
    )


def dashboard_totals(monthly_totals: DataFrame) -> DataFrame:
    """Roll up totals by state, pollutant and month. All ``DASHBOARDS`` can be computed exactly from the result.

    The table size is independent of the number of stations or readings, so dashboards stay fast at any scale.
    """
    return monthly_totals.groupBy("state", "pollutant_id", "month_start").agg(
        *merge_exact_sums(), *merged("level_sum")
    )


def pollutant_mix(totals: DataFrame) -> DataFrame:
    """Return each pollutant's mean level and its share of the sum of all finite levels. Units are not converted."""
    pollutant_totals = totals.groupBy("pollutant_id").agg(
        *merged("level_sum"), *merge_exact_sums()
    )
    # Negative levels can cancel positive ones; only the exact sum distinguishes a true zero from rounding error.
    grand_total = expr("sum(sum_units) OVER () + sum(sum_billionths) OVER () / 1e9")
    return pollutant_totals.select(
        "pollutant_id",
        col("value_count").alias("reading_count"),
        try_divide("level_sum", "value_count").alias("avg_level"),
        (100 * try_divide("level_sum", grand_total)).alias("share_pct"),
    )


def top_states(totals: DataFrame, count: int = 10) -> DataFrame:
    """Return the non-null states with the highest mean level across all pollutants, breaking ties by name."""
    averages = compute_state_averages(totals.filter("state IS NOT NULL")).filter(
        "reading_count > 0"
    )
    return get_top_n_per_group(
        averages, [], [desc("avg_level"), "state"], count
    ).select("state", "ranking", "avg_level", "reading_count")


def monthly_trend(monthly_totals: DataFrame) -> DataFrame:
    """Return each pollutant's mean per ``month_start``, giving equal weight to each reading rather than each day."""
    return (
        monthly_totals.filter("value_count > 0")
        .groupBy("month_start", "pollutant_id")
        .agg(
            mean_level().alias("avg_level"), F.sum("value_count").alias("reading_count")
        )
        .filter("month_start IS NOT NULL")
    )


DASHBOARDS = {
    "pollutant_mix": pollutant_mix,
    "top_states": top_states,
    "monthly_trend": monthly_trend,
}


def rank_states_by_day(readings: DataFrame) -> DataFrame:
    """Rank states by mean level per day and pollutant, with the change from the previous day. Ties share a rank."""
    rank_window = Window.partitionBy("date", "pollutant_id").orderBy(desc("avg_level"))
    previous_day_window = (
        Window.partitionBy("pollutant_id", "state")
        .orderBy(unix_date("date"))
        .rangeBetween(-1, -1)
    )
    return (
        readings.filter("state IS NOT NULL")
        .groupBy(observation_date(), "pollutant_id", "state")
        .agg(*exact_sum())
        .select(
            "date",
            "pollutant_id",
            "state",
            round_level(exact_mean()).alias("avg_level"),
        )
        .withColumn("ranking", rank().over(rank_window))
        .withColumn("previous_ranking", F.max("ranking").over(previous_day_window))
        .withColumn("places_risen", expr("previous_ranking - ranking"))
    )


def daily_top_hotspots(readings: DataFrame, count: int = 3) -> DataFrame:
    """Return the top stations by peak level per state, day and pollutant, with the time each peak first occurred."""
    peaks = get_top_n_per_group(
        readings.select("*", observation_date()),
        [*SERIES_KEYS, "date"],
        [desc("pollutant_avg"), "observation_time"],
        1,
    ).withColumnsRenamed(
        {"pollutant_avg": "peak_level", "observation_time": "peak_time"}
    )
    group_keys = ["date", "state", "pollutant_id"]
    return get_top_n_per_group(
        peaks, group_keys, [desc("peak_level"), "city", "station"], count
    ).select(*group_keys, "ranking", "city", "station", "peak_level", "peak_time")


def compute_dominant_pollutant_share(
    readings: DataFrame, threshold: float = HAZARD_THRESHOLD
) -> DataFrame:
    """Compute the share of each city's hazardous station hours in which each pollutant had the highest level."""
    hazardous = readings.filter(col("pollutant_avg") > threshold).select(
        *SERIES_KEYS, "pollutant_avg", observation_hour()
    )
    dominant = get_top_n_per_group(
        hazardous,
        [*STATION_KEYS, "hour_start"],
        [desc("pollutant_avg"), "pollutant_id"],
        1,
    )
    city_hours = F.sum("dominant_hours").over(Window.partitionBy(*CITY_KEYS))
    return (
        dominant.groupBy(*CITY_KEYS, "pollutant_id")
        .agg(F.count("*").alias("dominant_hours"))
        .withColumn("share_pct", 100 * col("dominant_hours") / city_hours)
    )
