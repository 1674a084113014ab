"""Report jobs for dashboards and analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.functions.levels import (
    is_weekend,
    hour_of_day,
    observation_date,
    observation_month,
)
from airshed.operators import (
    climatology,
    dashboards,
    estimates,
    health_index,
    sampling,
    summaries,
    time_series,
    wide,
)
from airshed.operators.readings import filter_usable
from airshed.plans.dataset import Dataset
from airshed.schemas import LEVEL_COLUMNS
from airshed.storage.snapshots import refresh_table


def pollutant_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pollutant's share of total measured pollution across live and archive data."""
    return dashboards.pollutant_mix(
        Dataset(spark, data_dir).all_totals(columns=["pollutant_id", "pollutant_avg"])
    )


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten states with the highest mean level across live and archive data."""
    return dashboards.top_states(
        Dataset(spark, data_dir).all_totals(columns=["state", "pollutant_avg"])
    )


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pollutant's monthly mean level over the full history."""
    columns = ["pollutant_id", "observation_time", "pollutant_avg"]
    return dashboards.monthly_trend(
        Dataset(spark, data_dir).all_totals(observation_month(), columns=columns)
    )


def state_monthly_levels(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Refresh the aggregate table shared by all three dashboards and return its monthly mean levels."""
    dataset = Dataset(spark, data_dir, store)
    columns = ["state", "pollutant_id", "observation_time", "pollutant_avg"]
    totals = dashboards.dashboard_totals(
        dataset.all_totals(observation_month(), columns=columns)
    )
    return refresh_table(totals, dataset.path("dashboard_totals")).selectExpr(
        "state",
        "pollutant_id",
        "month_start",
        "value_count AS reading_count",
        "try_divide(level_sum, value_count) AS avg_level",
    )


def air_quality_index(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Refresh each station's daily air quality index (AQI), category and dominant pollutant."""
    dataset = Dataset(spark, data_dir, store)
    daily_aqi = health_index.compute_daily_aqi(
        wide.aggregate_station_hours(dataset.usable_side_by_side())
    )
    return refresh_table(daily_aqi, dataset.path("air_quality_index"))


def city_pollutant_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily minimum, mean, maximum and distinct station count per city and pollutant."""
    readings = Dataset(spark, data_dir).live_readings(
        [*LEVEL_COLUMNS, "pollutant_min", "pollutant_max"]
    )
    return summaries.compute_city_pollutant_daily_stats(readings)


def state_ranking_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by live pollution level for each day, including changes in rank."""
    readings = Dataset(spark, data_dir).live_readings(
        ["state", "pollutant_id", "observation_time", "pollutant_avg"]
    )
    return dashboards.rank_states_by_day(filter_usable(readings))


def daily_top_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most polluted stations per state, day and pollutant."""
    return dashboards.daily_top_hotspots(
        filter_usable(Dataset(spark, data_dir).live_readings())
    )


def dominant_pollutant_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each city's hazardous hours by dominant pollutant."""
    return dashboards.compute_dominant_pollutant_share(
        Dataset(spark, data_dir).usable_readings()
    )


def hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to hourly intervals and fill gaps of up to three hours."""
    return time_series.fill_short_gaps(Dataset(spark, data_dir).usable_side_by_side())


def rolling_24h_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing 24-hour mean and maximum per station and pollutant."""
    return time_series.compute_rolling_levels(
        Dataset(spark, data_dir).usable_side_by_side()
    )


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the long-term seasonal profile per state and pollutant."""
    return climatology.compute_seasonal_profile(
        Dataset(spark, data_dir).usable_archive_totals(observation_month())
    )


def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's hourly profile for weekdays and weekends, to distinguish traffic from other sources."""
    return climatology.compute_diurnal_profile(
        Dataset(spark, data_dir).usable_totals(hour_of_day(), is_weekend())
    )


def weather_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return state levels by wind and humidity, to distinguish trapped local pollution from wind-blown dust."""
    return climatology.weather_profile(
        Dataset(spark, data_dir).usable_archive_totals(*climatology.classify_weather())
    )


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's annual levels with the previous year."""
    return climatology.compute_year_over_year(
        Dataset(spark, data_dir).usable_archive_totals(observation_date())
    )


def live_vs_archive_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's live daily levels with its historical baseline for the same month."""
    dataset = Dataset(spark, data_dir)
    archive_totals = dataset.usable_archive_totals(
        observation_month(), short_labels=True
    )
    return climatology.compare_to_monthly_baseline(
        filter_usable(dataset.live_readings()), archive_totals
    )


def city_exceedance_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's days above the hazard threshold per year and its longest consecutive streak."""
    return climatology.count_exceedance_days(
        Dataset(spark, data_dir).usable_totals(observation_date())
    )


def pollutant_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return correlations between pollutants in each state, as an indicator of shared sources."""
    dataset = Dataset(spark, data_dir)
    archive_rows = dataset.archive_rows()
    wide_rows = wide.archive_to_wide(archive_rows, dataset.registry())
    # The archive row count comes from Parquet metadata, whereas counting matched rows would recompute the join.
    return climatology.pollutant_correlation(
        wide.aggregate_station_hours(wide_rows, archive_rows.count())
    )


def approx_level_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the yearly median and upper percentiles per state and pollutant."""
    return estimates.estimate_level_percentiles(
        Dataset(spark, data_dir).usable_side_by_side()
    )


def approx_distinct_stations(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Store monthly station sketches and use them to estimate distinct stations per month, per year and overall."""
    dataset = Dataset(spark, data_dir, store)
    sketches = estimates.build_monthly_station_sketches(
        dataset.usable_totals(observation_month())
    )
    return estimates.estimate_stations_per_period(
        refresh_table(sketches, dataset.path("monthly_station_sketches"))
    )


def stratified_reading_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a small, reproducible, weighted sample of readings for exploration, stratified by state and pollutant."""
    dataset = Dataset(spark, data_dir)
    return sampling.draw_stratified_sample(
        dataset.usable_readings(), dataset.usable_totals(observation_date())
    )
