"""Long-term seasonality, trends, baselines and exceedances, computed from valid readings or their totals."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    datediff,
    expr,
    inline,
    lit,
    min_by,
    month,
    regr_sxx,
    regr_sxy,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    unix_date,
    when,
    year,
)

from airshed.functions.levels import exact_mean, merge_exact_sums, observation_date
from airshed.operators.joins import join_lookup
from airshed.operators.totals import mean_level, merged
from airshed.schemas import (
    ARCHIVE_POLLUTANTS,
    CITY_KEYS,
    HAZARD_THRESHOLD,
    LEVEL_COLUMNS,
    SERIES_KEYS,
)

_STATE_POLLUTANT = ("state", "pollutant_id")
_CITY_POLLUTANT = (*CITY_KEYS, "pollutant_id")

# Inclusive upper bound of each weather class: wind in m/s on the Beaufort scale, relative humidity in percent.
WIND_CLASSES = {"calm": 0.2, "light air": 1.5, "light breeze": 3.3, "windy": 120}
HUMIDITY_CLASSES = {"dry": 40, "moderate": 70, "humid": 100}


def _aggregate_by_state_month(monthly_totals: DataFrame) -> DataFrame:
    return monthly_totals.groupBy(*_STATE_POLLUTANT, "month_start").agg(
        *merged("level_sum", "value_count")
    )


def compute_seasonal_profile(monthly_totals: DataFrame) -> DataFrame:
    """Compute the mean level per state, pollutant and month of the year, and its ratio to the average monthly mean."""
    avg_monthly_level = avg("avg_level").over(Window.partitionBy(*_STATE_POLLUTANT))
    return (
        _aggregate_by_state_month(monthly_totals)
        .groupBy(*_STATE_POLLUTANT, month("month_start").alias("month_of_year"))
        .agg(
            mean_level().alias("avg_level"),
            F.sum("value_count").alias("reading_count"),
            count("*").cast("int").alias("year_count"),
        )
        .withColumn("seasonal_index", try_divide("avg_level", avg_monthly_level))
    )


def fit_trend_lines(monthly_totals: DataFrame) -> DataFrame:
    """Fit a linear trend to the monthly means of each state and pollutant, and return the slope per year.

    Each month of the year has its own intercept to control for seasonality, so a series that starts in winter
    and ends in summer shows no spurious decline. The shared slope is the pooled covariance of year and level
    divided by the pooled variance of the year.
    """
    calendar_month_stats = (
        _aggregate_by_state_month(monthly_totals)
        .withColumns(
            {"level": expr("level_sum / value_count"), "year": year("month_start")}
        )
        .groupBy(*_STATE_POLLUTANT, month("month_start"))
        .agg(
            count("*").alias("months"),
            F.min("month_start").alias("first_month"),
            F.max("month_start").alias("last_month"),
            F.sum("level").alias("level_sum"),
            regr_sxy("level", "year").alias("covariation"),
            regr_sxx("level", "year").alias("variation"),
        )
    )
    return calendar_month_stats.groupBy(*_STATE_POLLUTANT).agg(
        F.sum("months").cast("int").alias("month_count"),
        F.min("first_month").alias("first_month"),
        F.max("last_month").alias("last_month"),
        (F.sum("level_sum") / F.sum("months")).alias("avg_level"),
        try_divide(F.sum("covariation"), F.sum("variation")).alias("slope_per_year"),
    )


def compute_diurnal_profile(totals: DataFrame) -> DataFrame:
    """Compute the mean level per city, pollutant and hour from totals grouped by ``hour_of_day`` and ``at_weekend``."""
    agg_exprs = []
    for day_type, condition in {
        "weekday": "NOT at_weekend",
        "weekend": "at_weekend",
    }.items():
        count_sql = f"sum(if({condition}, value_count, 0))"
        agg_exprs.append(
            expr(
                f"try_divide(sum(if({condition}, level_sum, 0)), {count_sql}) AS {day_type}_avg"
            )
        )
        agg_exprs.append(expr(f"{count_sql} AS {day_type}_count"))
    return (
        totals.groupBy(*_CITY_POLLUTANT, "hour_of_day")
        .agg(*agg_exprs)
        .withColumn("weekend_ratio", try_divide("weekend_avg", "weekday_avg"))
    )


def classify_weather() -> list[Column]:
    """Return an archive row's ``wind_class`` and ``humidity_class``; null if the measurement is missing or out of range."""

    def classify(column: str, upper_bounds: Mapping[str, float]) -> Column:
        value = col(column)
        return when(
            value >= 0,
            coalesce(
                *(when(value <= bound, label) for label, bound in upper_bounds.items())
            ),
        )

    return [
        classify("wind_speed", WIND_CLASSES).alias("wind_class"),
        classify("humidity", HUMIDITY_CLASSES).alias("humidity_class"),
    ]


def weather_profile(totals: DataFrame) -> DataFrame:
    """Compute the mean level per state, pollutant and ``classify_weather`` class, and its ratio to the all-weather mean."""
    state_window = Window.partitionBy(*_STATE_POLLUTANT)
    avg_level = expr("level_sum / value_count")
    overall_avg = F.sum("level_sum").over(state_window) / F.sum("value_count").over(
        state_window
    )
    keys = (*_STATE_POLLUTANT, "wind_class", "humidity_class")
    return (
        totals.groupBy(*keys)
        .agg(*merged("level_sum", "value_count"))
        .select(
            *keys,
            col("value_count").alias("reading_count"),
            avg_level.alias("avg_level"),
            try_divide(avg_level, overall_avg).alias("weather_ratio"),
        )
    )


def compute_year_over_year(daily_totals: DataFrame) -> DataFrame:
    """Compare each city's annual mean per pollutant with the previous year, weighting each observed ``date`` equally."""
    previous_year_window = (
        Window.partitionBy(*_CITY_POLLUTANT).orderBy("year").rangeBetween(-1, -1)
    )
    return (
        daily_totals.groupBy(*_CITY_POLLUTANT, "date")
        .agg(mean_level().alias("level"))
        .groupBy(*_CITY_POLLUTANT, year("date").alias("year"))
        .agg(
            avg("level").alias("annual_avg"), count("*").cast("int").alias("day_count")
        )
        .withColumn("previous_avg", F.max("annual_avg").over(previous_year_window))
        .withColumn("change_ratio", try_divide("annual_avg", "previous_avg"))
    )


def compare_to_monthly_baseline(
    live_readings: DataFrame, monthly_totals: DataFrame
) -> DataFrame:
    """Compare each city's daily mean in ``live_readings`` with its mean for the same month across all archive years."""
    baselines = monthly_totals.groupBy(
        *_CITY_POLLUTANT, month("month_start").alias("month")
    ).agg(
        mean_level().alias("baseline_avg"), F.sum("value_count").alias("baseline_count")
    )
    return (
        live_readings.groupBy(*_CITY_POLLUTANT, observation_date())
        .agg(avg("pollutant_avg").alias("live_avg"))
        .withColumn("month", month("date"))
        .join(baselines, [*_CITY_POLLUTANT, "month"], "left")
        .selectExpr(
            *_CITY_POLLUTANT,
            "date",
            "live_avg",
            "baseline_avg",
            "coalesce(baseline_count, 0) AS baseline_count",
            "try_divide(live_avg, baseline_avg) AS baseline_ratio",
        )
    )


def compute_series_baselines(readings: DataFrame, min_readings: int = 30) -> DataFrame:
    """Compute the mean and sample standard deviation of each non-constant series with at least ``min_readings`` rows."""
    return (
        readings.groupBy(*SERIES_KEYS)
        .agg(
            avg("pollutant_avg").alias("baseline_avg"),
            stddev_samp("pollutant_avg").alias("baseline_stddev"),
            (
                (count("*") >= min_readings)
                & (F.min("pollutant_avg") < F.max("pollutant_avg"))
            ).alias("reliable"),
        )
        .filter("reliable")
        .drop("reliable")
    )


def detect_baseline_anomalies(
    readings: DataFrame, baselines: DataFrame, z_threshold: float = 3.0
) -> DataFrame:
    """Return readings more than ``z_threshold`` standard deviations above their series baseline."""
    return (
        join_lookup(
            readings.select(*LEVEL_COLUMNS),
            baselines,
            SERIES_KEYS,
            spread_by=["observation_time", "pollutant_avg"],
        )
        .withColumn(
            "z_score", expr("try_divide(pollutant_avg - baseline_avg, baseline_stddev)")
        )
        .filter(col("z_score") > z_threshold)
    )


def count_exceedance_days(
    daily_totals: DataFrame, threshold: float = HAZARD_THRESHOLD
) -> DataFrame:
    """Count days whose mean exceeds the threshold and find the longest streak, per city, pollutant and year."""
    group_keys = (*_CITY_POLLUTANT, "year")
    date_window = Window.partitionBy(*group_keys).orderBy(unix_date("date"))
    previous_day_exceeded = count_if("above").over(date_window.rangeBetween(-1, -1)) > 0
    daily_streaks = (
        daily_totals.groupBy(*_CITY_POLLUTANT, "date")
        .agg(*merge_exact_sums())
        .select(
            *_CITY_POLLUTANT,
            "date",
            year("date").alias("year"),
            (exact_mean() > threshold).alias("above"),
        )
        .withColumn("opens_spell", col("above") & ~previous_day_exceeded)
        .withColumn(
            "since",
            when(
                col("above"),
                F.max(expr("if(opens_spell, date, NULL)")).over(date_window),
            ),
        )
        .withColumn("spell_days", coalesce(datediff("date", "since") + 1, lit(0)))
    )
    return daily_streaks.groupBy(*group_keys).agg(
        count("*").cast("int").alias("days_observed"),
        count_if("above").cast("int").alias("days_above"),
        F.max("spell_days").alias("longest_spell_days"),
        min_by("since", struct(-col("spell_days"), "date")).alias("spell_start"),
    )


def pollutant_correlation(station_hours: DataFrame) -> DataFrame:
    """Compute the Pearson correlation per state and archive pollutant pair, over station hours that have both values.

    Each input row holds all five levels for an hour, so the ten pairs can be built without a self-join.
    """
    pairs = [
        struct(
            lit(first.header).alias("pollutant_a"),
            lit(second.header).alias("pollutant_b"),
            col(first.column).alias("a"),
            col(second.column).alias("b"),
        )
        for first, second in combinations(
            sorted(ARCHIVE_POLLUTANTS, key=lambda pollutant: pollutant.header), 2
        )
    ]
    correlation = covar_pop("a", "b") / _stddev_or_null("a") / _stddev_or_null("b")
    return (
        station_hours.select("state", inline(array(*pairs)))
        .dropna(subset=["a", "b"])
        .groupBy("state", "pollutant_a", "pollutant_b")
        .agg(count("*").alias("pair_count"), correlation.alias("correlation"))
    )


def _stddev_or_null(column: str) -> Column:
    """Return the population standard deviation, or null if it is within the floating-point error of the mean."""
    return when(stddev_pop(column) > 1e-13 * avg(column), stddev_pop(column))
