"""Compute a daily air quality index (AQI) that normalises pollutants with different units and toxicity to one scale.

The scale is India's National Air Quality Index. The simple means and single threshold of the gold tables
treat 80 units of ammonia the same as 80 of fine particles; the AQI rates only the former as good.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    map_from_arrays,
    min_by,
    struct,
    to_date,
    when,
)

from airshed.functions.levels import epoch_hour
from airshed.operators.wide import (
    VALUE_COLUMNS,
    WIDE_KEYS,
    cell_pollutant,
    stack_columns,
)
from airshed.schemas import COARSE_PARTICLES, FINE_PARTICLES, STATION_KEYS

# Inclusive upper AQI bound of each category.
CATEGORIES = {
    "good": 50,
    "satisfactory": 100,
    "moderate": 200,
    "poor": 300,
    "very poor": 400,
    "severe": 500,
}

# Upper concentration bounds of the first five categories, in ug/m3 (mg/m3 for CO).
BREAKPOINTS = {
    "PM2.5": (30, 60, 90, 120, 250),
    "PM10": (50, 100, 250, 350, 430),
    "NO2": (40, 80, 180, 280, 400),
    "CO": (1, 2, 10, 17, 34),
    "OZONE": (50, 100, 168, 208, 748),
    "SO2": (40, 80, 380, 800, 1600),
    "NH3": (200, 400, 800, 1200, 1800),
}

# Fast-acting pollutants use their maximum 8-hour rolling mean. Each window needs at least 6 measured hours.
SHORT_TERM_COLUMNS = ("co", "ozone")
WINDOW_HOURS = 8
MIN_WINDOW_HOURS = 6


def compute_daily_aqi(
    station_hours: DataFrame, min_hours: int = 16, min_pollutants: int = 3
) -> DataFrame:
    """Compute each station's daily AQI, the maximum pollutant sub-index, from wide-format hourly values.

    A pollutant is included if it has at least ``min_hours`` measured hours that day. Its level is the mean of those
    hourly values or, for a short-term pollutant, the maximum rolling mean ending at one of them; these windows may
    start on the previous day. Days with fewer than ``min_pollutants`` levels, or with no particulate level, are
    dropped because their AQI would understate the pollution.
    """
    pollutant = col("pollutant_id")
    rolling_means = {
        f"{column}_rolling": _rolling_mean(column) for column in SHORT_TERM_COLUMNS
    }
    level_aggs = [
        (
            F.max(f"{column}_rolling") if column in SHORT_TERM_COLUMNS else avg(column)
        ).alias(column)
        for column in VALUE_COLUMNS
    ]
    daily_sub_indices = (
        station_hours.withColumn("hour", epoch_hour("hour_start"))
        .withColumns(rolling_means)
        .groupBy(*WIDE_KEYS, to_date("hour_start").alias("date"))
        .agg(
            *level_aggs,
            *(count(column).alias(f"{column}_hours") for column in VALUE_COLUMNS),
        )
        .select(*WIDE_KEYS, "date", stack_columns(level="{0}", hour_count="{0}_hours"))
        .select("*", cell_pollutant())
        .filter(
            pollutant.isin(*BREAKPOINTS)
            & (col("hour_count") >= min_hours)
            & isnotnull("level")
        )
        .withColumn("edges", _category_breakpoints())
        .withColumn("sub_index", _sub_index())
    )
    category = coalesce(
        *(when(col("index_value") <= upper, name) for name, upper in CATEGORIES.items())
    )
    return (
        daily_sub_indices.groupBy(*STATION_KEYS, "date")
        .agg(
            F.max("sub_index").alias("index_value"),
            min_by(pollutant, struct(-col("sub_index"), pollutant)).alias(
                "leading_pollutant"
            ),
            count("*").alias("pollutant_count"),
            bool_or(pollutant.isin(FINE_PARTICLES.label, COARSE_PARTICLES.label)).alias(
                "has_particulates"
            ),
        )
        .filter(col("has_particulates") & (col("pollutant_count") >= min_pollutants))
        .select(
            *STATION_KEYS,
            "date",
            "index_value",
            category.alias("category"),
            "leading_pollutant",
            "pollutant_count",
        )
    )


def _rolling_mean(column: str) -> Column:
    window = (
        Window.partitionBy(*WIDE_KEYS).orderBy("hour").rangeBetween(1 - WINDOW_HOURS, 0)
    )
    return when(
        isnotnull(column) & (count(column).over(window) >= MIN_WINDOW_HOURS),
        avg(column).over(window),
    )


def _category_breakpoints() -> Column:
    """Return the pollutant's concentration breakpoints. The last band is as wide as the previous one."""
    breakpoints = [
        [0, *bounds, 2 * bounds[-1] - bounds[-2]] for bounds in BREAKPOINTS.values()
    ]
    return map_from_arrays(lit(list(BREAKPOINTS)), lit(breakpoints))[
        col("pollutant_id")
    ]


def _sub_index() -> Column:
    """Compute the sub-index of ``level`` by piecewise linear interpolation between the breakpoints in ``edges``."""
    band_terms = [
        f"{upper - lower} * least(greatest((level - edges[{band}]) / (edges[{band + 1}] - edges[{band}]), 0), 1)"
        for band, (lower, upper) in enumerate(pairwise([0, *CATEGORIES.values()]))
    ]
    return F.round(expr(" + ".join(band_terms)), 9)
