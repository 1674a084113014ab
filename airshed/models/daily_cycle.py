"""Daily seasonality per series, modelled as the mean log level plus Fourier terms over the hour of day.

Levels are log-transformed because pollution varies multiplicatively. Clipping stops spikes from distorting the fit.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, col, count, expr, hour, log1p, when

from airshed.schemas import SERIES_KEYS

# Periods of 24, 12 and 8 hours are enough to capture the morning and evening rush hours.
_HARMONICS = {
    f"{trig_fn}_{frequency}": (trig_fn, 2 * math.pi * frequency / 24)
    for frequency in (1, 2, 3)
    for trig_fn in ("sin", "cos")
}

# Shrinks the amplitudes of a short series, as if it had this many extra hours with no seasonality.
_DAMPING_HOURS = 8

CYCLE_COLUMNS = ("mean_log", *_HARMONICS)


def fit_daily_cycle(hourly_levels: DataFrame, train_before: datetime) -> DataFrame:
    """Add ``CYCLE_COLUMNS`` to hourly rows, fitted per series on ``level`` values before ``train_before``."""
    series_window = Window.partitionBy(*SERIES_KEYS)
    log_level = when(col("hour_start") < train_before, log1p("level"))
    weight = 2 / (count("swing").over(series_window) + _DAMPING_HOURS)
    amplitudes = {
        name: weight
        * expr(f"sum(swing * {_harmonic_sql(name, 'hour_of_day')})").over(series_window)
        for name in _HARMONICS
    }
    return (
        hourly_levels.withColumn("mean_log", avg(log_level).over(series_window))
        .withColumns(
            {
                "swing": clip(log_level - col("mean_log"), 1),
                "hour_of_day": hour("hour_start"),
            }
        )
        .withColumns(amplitudes)
    )


def expected_log_level(hour_of_day: str) -> Column:
    """Return the log level predicted by a row's ``CYCLE_COLUMNS`` at ``hour_of_day``, a SQL expression."""
    return expr(
        " + ".join(
            [
                "mean_log",
                *(
                    f"{name} * {_harmonic_sql(name, hour_of_day)}"
                    for name in _HARMONICS
                ),
            ]
        )
    )


def _harmonic_sql(name: str, hour_of_day: str) -> str:
    trig_fn, radians_per_hour = _HARMONICS[name]
    return f"{trig_fn}({radians_per_hour}D * ({hour_of_day}))"


def clip(value: Column, limit: float) -> Column:
    """Clip ``value`` to ``[-limit, limit]``, preserving nulls."""
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)
