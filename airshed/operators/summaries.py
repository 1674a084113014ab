"""The gold layer: alerts, daily summaries and the state ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    grouping,
    row_number,
    try_divide,
    when,
)

from airshed.functions.levels import (
    exact_mean,
    exact_sum,
    finite_or_null,
    merge_exact_sums,
    observation_date,
    round_level,
)
from airshed.operators.totals import to_totals, mean_level, merged
from airshed.schemas import (
    CITY_KEYS,
    HAZARD_THRESHOLD,
    OBSERVATION_KEYS,
    POSITION_COLUMNS,
    SERIES_KEYS,
    STATION_KEYS,
)


def build_critical_alerts(
    readings: DataFrame,
    threshold: float = HAZARD_THRESHOLD,
    carry: Sequence[Column | str] = (),
) -> DataFrame:
    """Return one alert per reading above the threshold, including duplicates, passing through the ``carry`` columns.

    The filter runs before rounding, so 80.004 triggers an alert and is shown as 80.0. NaN compares greater
    than any number and also triggers an alert, since a sensor that reports it needs investigating anyway.
    """
    return readings.filter(col("pollutant_avg") > threshold).select(
        "station",
        "city",
        "state",
        "pollutant_id",
        round_level("pollutant_avg").alias("pollutant_avg"),
        "observation_time",
        *carry,
    )


def compute_city_day_totals(
    readings: DataFrame, *extra_keys: Column | str
) -> DataFrame:
    """Compute unrounded totals for the daily city summary, which can be merged across loads."""
    return readings.groupBy(*CITY_KEYS, observation_date(), *extra_keys).agg(
        *exact_sum(),
        F.max("pollutant_max").alias("peak"),
        count("*").alias("reading_count"),
    )


def city_day_metrics() -> list[Column]:
    """Return the published columns of the daily city summary, derived from ``compute_city_day_totals`` output."""
    return [
        round_level(exact_mean()).alias("city_daily_avg"),
        round_level("peak").alias("city_daily_max"),
        col("reading_count").alias("active_stations_count"),
    ]


def daily_city_summary(readings: DataFrame) -> DataFrame:
    """Compute each city's daily mean level and highest reported maximum across all pollutants.

    ``active_stations_count`` counts readings, but keeps its name for dashboard compatibility; for station
    counts, see ``compute_city_pollutant_daily_stats``. Readings without a timestamp are grouped under a null date.
    """
    return compute_city_day_totals(readings).select(
        *CITY_KEYS, "date", *city_day_metrics()
    )


def compute_state_averages(totals: DataFrame) -> DataFrame:
    """Compute each state's rounded ``avg_level`` and its ``reading_count`` of finite values."""
    return (
        totals.groupBy("state")
        .agg(*merge_exact_sums())
        .select(
            "state",
            round_level(exact_mean()).alias("avg_level"),
            col("value_count").alias("reading_count"),
        )
    )


def state_ranking(readings: DataFrame) -> DataFrame:
    """Rank states from most to least polluted across all pollutants and times, breaking ties by name."""
    ranking_window = Window.orderBy(desc_nulls_last("avg_level"), "state")
    return compute_state_averages(to_totals(readings)).select(
        "state",
        col("avg_level").alias("state_overall_avg"),
        row_number().over(ranking_window).alias("ranking"),
    )


def daily_station_heatmap(daily_totals: DataFrame) -> DataFrame:
    """Compute the daily mean and peak level per station, position and pollutant from totals by ``date``.

    Position is part of the grouping key, so a station-day splits into multiple rows if its coordinates change
    or are sometimes missing.
    """
    keys = (*STATION_KEYS, *POSITION_COLUMNS, "pollutant_id", "date")
    return (
        daily_totals.groupBy(*keys)
        .agg(*merge_exact_sums(), *merged("peak"))
        .select(
            *keys,
            round_level(exact_mean()).alias("daily_avg"),
            round_level("peak").alias("daily_max"),
        )
    )


def compute_city_pollutant_daily_stats(readings: DataFrame) -> DataFrame:
    """Compute the daily minimum, mean, maximum and station count per city and pollutant from deduplicated readings."""
    station_daily_stats = (
        readings.filter("observation_time IS NOT NULL")
        .select(*OBSERVATION_KEYS, "pollutant_min", "pollutant_avg", "pollutant_max")
        .distinct()
        .groupBy(*SERIES_KEYS, observation_date())
        .agg(
            F.min(finite_or_null("pollutant_min")).alias("lowest"),
            F.max(finite_or_null("pollutant_max")).alias("highest"),
            F.sum(finite_or_null("pollutant_avg")).alias("level_sum"),
            count(finite_or_null("pollutant_avg")).alias("level_count"),
        )
    )
    return station_daily_stats.groupBy(*CITY_KEYS, "pollutant_id", "date").agg(
        F.min("lowest").alias("daily_min"),
        try_divide(F.sum("level_sum"), F.sum("level_count")).alias("daily_avg"),
        F.max("highest").alias("daily_max"),
        count("level_sum").alias("station_count"),
    )


def roll_up_by_location(yearly_totals: DataFrame) -> DataFrame:
    """Roll up totals by ``year`` and pollutant to the station, city, state and network grains.

    The coarser grains are rolled up from the station totals, so the input is not expanded fourfold.
    ``grain`` distinguishes nulls introduced by the rollup from location names that are null in the data.
    """
    station_totals = yearly_totals.groupBy(*SERIES_KEYS, "year").agg(
        *merged("value_count", "level_sum", "peak", "above_count")
    )
    grouping_sets = [
        [*STATION_KEYS[:depth], "pollutant_id", "year"]
        for depth in range(len(STATION_KEYS) + 1)
    ]
    grain = (
        when(grouping("station") == 0, "station")
        .when(grouping("city") == 0, "city")
        .when(grouping("state") == 0, "state")
        .otherwise("network")
    )
    return (
        station_totals.groupingSets(grouping_sets, *SERIES_KEYS, "year")
        .agg(
            grain.alias("grain"),
            F.sum("value_count").alias("reading_count"),
            mean_level().alias("avg_level"),
            F.max("peak").alias("max_level"),
            *merged("above_count"),
        )
        .select(
            "grain",
            *SERIES_KEYS,
            "year",
            "reading_count",
            "avg_level",
            "max_level",
            "above_count",
        )
    )
