"""Modelling jobs: trends, forecasts and other models of the readings."""

from __future__ import annotations

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from airshed.functions.levels import hour_of_day, observation_hour, observation_month
from airshed.models import (
    alert_risk,
    forecast,
    imputation,
    network_trend,
    source_factors,
    station_clusters,
)
from airshed.operators.climatology import fit_trend_lines
from airshed.operators.readings import union_readings, filter_usable
from airshed.operators.totals import to_totals
from airshed.plans.dataset import Dataset
from airshed.schemas import FINE_PARTICLES
from airshed.storage.scratch import materialise
from airshed.storage.snapshots import refresh_table

log = logging.getLogger(__name__)

# Default train/test split: predictive models train on data before this day and are evaluated on it.
DEFAULT_TEST_DAY = datetime(2024, 3, 2, tzinfo=UTC)


def network_adjusted_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly trend, adjusted for stations joining and leaving the network."""
    return network_trend.compute_adjusted_trend(
        Dataset(spark, data_dir).usable_archive_totals(observation_month())
    )


def long_term_trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a seasonally adjusted long-term trend line per state and pollutant."""
    return fit_trend_lines(
        Dataset(spark, data_dir).usable_archive_totals(observation_month())
    )


def next_day_forecast(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    day: datetime = DEFAULT_TEST_DAY,
) -> DataFrame:
    """Forecast hourly levels on ``day`` for each live series and write the forecasts and their errors."""
    data = Dataset(spark, data_dir, store)
    forecasts = refresh_table(
        forecast.forecast_day(filter_usable(data.live_readings()), day),
        data.path("forecasts"),
    )
    errors = refresh_table(
        forecast.compute_forecast_errors(forecasts), data.path("forecast_errors")
    )
    log.info(
        "forecast for %s: %s",
        day.date(),
        errors.filter("pollutant_id IS NULL").drop("pollutant_id").first(),
    )
    return forecasts


def alert_risk_model(
    spark: SparkSession, data_dir: str, day: datetime = DEFAULT_TEST_DAY
) -> DataFrame:
    """Predict each live series' probability of exceeding the hazard threshold three hours ahead, from ``day`` onwards."""
    return alert_risk.alert_risk(
        filter_usable(Dataset(spark, data_dir).live_readings()), day
    )


def station_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster archive stations by the shape of their diurnal PM2.5 profile."""
    totals = Dataset(spark, data_dir).usable_archive_totals(
        hour_of_day(), pollutants=[FINE_PARTICLES]
    )
    return station_clusters.cluster_stations(totals)


def pm25_imputation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing PM2.5 levels in the archive from each station's other pollutants."""
    return imputation.impute_pm25(Dataset(spark, data_dir).archive_rows())


def pollution_source_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apportion each station's pollutant mix to fitted source factors, such as traffic, dust and industry."""
    data = Dataset(spark, data_dir)
    live = to_totals(filter_usable(data.live_readings()), observation_hour())
    measures = source_factors.ARCHIVE_MEASURES
    archive = data.usable_archive_totals(
        observation_hour(), short_labels=True, pollutants=measures
    )
    hourly_means = materialise(
        source_factors.pivot_hourly_means(union_readings(live, archive))
    )
    return source_factors.apportion_sources(
        hourly_means, source_factors.fit_sources(hourly_means)
    )
