"""Day-ahead forecasts of hourly levels for every series."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    expm1,
    expr,
    greatest,
    least,
    lit,
    log1p,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from airshed.functions.levels import epoch_hour, hour_interval
from airshed.models.daily_cycle import (
    CYCLE_COLUMNS,
    clip,
    fit_daily_cycle,
    expected_log_level,
)
from airshed.operators.readings import compute_hourly_levels
from airshed.schemas import SERIES_KEYS

# Half-life for weighting past weather-driven anomalies, and the fraction of an anomaly that persists each hour.
_DECAY_HALF_LIFE_HOURS = 3
_HOURLY_PERSISTENCE = 0.93

# Cap on the log level, so that exponentiating it does not overflow a double.
_MAX_LOG_LEVEL = 700.0


def forecast_day(
    readings: DataFrame, day_start: datetime, min_training_hours: int = 24
) -> DataFrame:
    """Forecast the 24 hours from ``day_start`` for each series, using only earlier readings.

    The forecast is the series' daily cycle, shifted by an exponentially weighted mean of its recent anomalies. The
    shift decays over the forecast horizon. ``actual`` and ``baseline`` (the unweighted mean of the training hours)
    are included for evaluation.
    """
    hours_ahead = col("hours_ahead")
    is_training = hours_ahead < 0
    recency_weight = when(is_training, F.pow(2.0, hours_ahead / _DECAY_HALF_LIFE_HOURS))
    anomaly = clip(col("anomaly"), 1)
    hourly_levels = compute_hourly_levels(
        readings.filter(col("observation_time") < day_start + timedelta(days=1))
    )
    models = (
        fit_daily_cycle(hourly_levels, day_start)
        .withColumn(
            "hours_ahead", epoch_hour("hour_start") - int(day_start.timestamp() // 3600)
        )
        .withColumn("anomaly", log1p("level") - expected_log_level("hour_of_day"))
        .groupBy(*SERIES_KEYS, *CYCLE_COLUMNS)
        .agg(
            count_if(is_training).alias("training_hours"),
            avg(when(is_training, col("level"))).alias("baseline"),
            # The extra 0.5 in the denominator shrinks the shift towards 0 for a series with no recent readings.
            (F.sum(recency_weight * anomaly) / (F.sum(recency_weight) + 0.5)).alias(
                "shift"
            ),
            map_from_entries(
                collect_list(when(~is_training, struct("hour_start", "level")))
            ).alias("actuals"),
        )
        .filter(col("training_hours") >= min_training_hours)
    )

    forecast_hours = sequence(
        lit(day_start), lit(day_start) + hour_interval(23), hour_interval(1)
    )
    log_forecast = expected_log_level("hour(hour_start)") + col("shift") * F.pow(
        _HOURLY_PERSISTENCE, hours_ahead + 1
    )
    return models.select(
        "*", posexplode(forecast_hours).alias("hours_ahead", "hour_start")
    ).select(
        *SERIES_KEYS,
        "hour_start",
        greatest(expm1(least(log_forecast, lit(_MAX_LOG_LEVEL))), lit(0.0)).alias(
            "forecast"
        ),
        try_element_at("actuals", "hour_start").alias("actual"),
        "baseline",
    )


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute forecast and baseline mean absolute error per pollutant, plus an overall row with a null pollutant."""
    return (
        forecasts.filter("actual IS NOT NULL")
        .rollup("pollutant_id")
        .agg(
            count("*").alias("hours_tested"),
            expr("avg(abs(forecast - actual)) AS forecast_error"),
            expr("avg(abs(baseline - actual)) AS baseline_error"),
        )
        .withColumn("error_ratio", try_divide("forecast_error", "baseline_error"))
    )
