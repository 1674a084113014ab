"""Sensor fault detection: data gaps, stuck values, spikes and bias."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    bit_count,
    btrim,
    col,
    count,
    dayofyear,
    expr,
    greatest,
    instr,
    lag,
    length,
    lit,
    lpad,
    make_date,
    median,
    rtrim,
    split,
    to_date,
    try_divide,
    unix_date,
    year,
)

from airshed.functions.levels import finite_or_null
from airshed.operators.groups import (
    MAX_ROWS_PER_TASK,
    compute_exact_median,
    split_oversized_groups,
)
from airshed.operators.joins import join_lookup
from airshed.operators.readings import compute_hourly_levels
from airshed.operators.runs import find_constant_runs
from airshed.operators.totals import merged
from airshed.operators.wide import (
    VALUE_COLUMNS,
    WIDE_KEYS,
    cell_pollutant,
    melt,
    stack_columns,
)
from airshed.schemas import CITY_KEYS, SERIES_KEYS, STATION_KEYS
from airshed.storage.scratch import materialise

# Scales a median absolute deviation (MAD) to the standard deviation of normally distributed values.
MAD_TO_SIGMA = 1.4826
# A reading is a spike if it is more than this many robust standard deviations from its series median.
SPIKE_LIMIT = 5.0
# A sensor is stuck if it reports the same value at STUCK_POINTS consecutive timestamps, at most STUCK_GAP_HOURS apart.
STUCK_POINTS, STUCK_GAP_HOURS = 6, 1


def compute_station_completeness(daily_totals: DataFrame) -> DataFrame:
    """Compute the hours and days covered and the longest gap between covered hours, per series and year.

    Hourly coverage for each ``date`` is stored as a bitmask, so only one row per series and day is shuffled.
    """
    daily_coverage = (
        daily_totals.groupBy(*SERIES_KEYS, "date")
        .agg(*merged("hour_bits"))
        .withColumns({"year": year("date"), "hours": lpad(F.bin("hour_bits"), 24, "0")})
    )
    day_start_hour = 24 * unix_date("date")
    first_hour = day_start_hour + instr("hours", "1")
    last_hour = day_start_hour + length(rtrim("hours", lit("0")))
    interday_gap = (
        first_hour
        - lag(last_hour).over(Window.partitionBy(*SERIES_KEYS, "year").orderBy("date"))
        - 1
    )
    intraday_gap = length(array_max(split(btrim("hours", lit("0")), "1")))
    hours_in_year = 24 * dayofyear(make_date("year", lit(12), lit(31)))
    return (
        daily_coverage.withColumn("gap", greatest(interday_gap, intraday_gap))
        .groupBy(*SERIES_KEYS, "year")
        .agg(
            F.sum(bit_count("hour_bits")).cast("int").alias("hours_covered"),
            count("*").cast("int").alias("days_covered"),
            (100 * F.sum(bit_count("hour_bits")) / hours_in_year).alias("coverage_pct"),
            F.max("gap").alias("longest_gap_hours"),
        )
    )


def detect_stuck_runs(
    wide_df: DataFrame,
    min_points: int = STUCK_POINTS,
    max_gap_hours: int = STUCK_GAP_HOURS,
) -> DataFrame:
    """Find runs where a series reports the same value for at least ``min_points`` consecutive timestamps.

    Readings are deduplicated to the maximum value per timestamp, so repeated polling never extends a run.
    """
    deduplicated_df = wide_df.groupBy(*WIDE_KEYS, "observation_time").agg(
        *(F.max(col_name).alias(col_name) for col_name in VALUE_COLUMNS)
    )
    return find_constant_runs(
        deduplicated_df, WIDE_KEYS, VALUE_COLUMNS, max_gap_hours, min_points
    ).select(
        *STATION_KEYS,
        cell_pollutant(),
        "run_start",
        "run_end",
        "point_count",
        col("value").alias("stuck_value"),
    )


def spike_outliers(
    wide_df: DataFrame,
    threshold: float = SPIKE_LIMIT,
    short_labels: bool = False,
    max_rows_per_task: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Return readings more than ``threshold`` robust standard deviations from their series median.

    The median and MAD are exact and, unlike the mean, robust to the spikes themselves. A series with a MAD
    of 0 cannot be scored and returns no rows. Regular stations need one shuffle; oversized stations need
    extra passes, but are never processed in a single task.
    """
    finite_df = wide_df.withColumns(
        {col_name: finite_or_null(col_name) for col_name in VALUE_COLUMNS}
    )
    regular_df, oversized_df = split_oversized_groups(
        finite_df, WIDE_KEYS, finite_df.columns, max_rows_per_task
    )
    metric_templates = dict(
        pollutant_avg="{0}", series_median="{0}_median", series_mad="{0}_mad"
    )
    with_stats_df = (
        add_median_and_mad(regular_df, VALUE_COLUMNS)
        .select(*WIDE_KEYS, "observation_time", stack_columns(**metric_templates))
        .select(
            *STATION_KEYS,
            cell_pollutant(short_labels),
            "observation_time",
            *metric_templates,
        )
    )
    if oversized_df is not None:
        readings = melt(oversized_df, short_labels)
        series_stats = compute_bucketed_median_and_mad(readings)
        with_stats_df = with_stats_df.unionByName(
            join_lookup(
                readings,
                series_stats,
                SERIES_KEYS,
                spread_by=["observation_time"],
                nulls_match=True,
            )
        )
    return with_stats_df.withColumn("score", spike_score(*metric_templates)).filter(
        F.abs("score") > threshold
    )


def spike_score(level_col: str, median_col: str, mad_col: str) -> Column:
    """Return the robust z-score of a level relative to its series median, or null if the MAD is 0 or null."""
    return try_divide(col(level_col) - col(median_col), MAD_TO_SIGMA * col(mad_col))


def add_median_and_mad(wide_df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Add per-station ``_median`` and ``_mad`` columns for each value column. Each station must fit in one task."""
    station_window = Window.partitionBy(*WIDE_KEYS)
    medians = {
        f"{col_name}_median": median(col_name).over(station_window)
        for col_name in value_cols
    }
    mads = {
        f"{col_name}_mad": median(expr(f"abs({col_name} - {col_name}_median)")).over(
            station_window
        )
        for col_name in value_cols
    }
    return wide_df.withColumns(medians).withColumns(mads)


def compute_bucketed_median_and_mad(readings: DataFrame) -> DataFrame:
    """Compute and materialise ``series_median`` and ``series_mad`` for series too large for a single task."""
    value_counts = materialise(
        readings.groupBy(*SERIES_KEYS, "pollutant_avg").agg(count("*").alias("copies"))
    )
    medians = materialise(
        compute_exact_median(
            value_counts, SERIES_KEYS, "pollutant_avg", "series_median"
        )
    )
    with_median_df = join_lookup(
        value_counts,
        medians,
        SERIES_KEYS,
        spread_by=["pollutant_avg"],
        nulls_match=True,
    )
    deviations = with_median_df.withColumn("deviation", F.abs(_deviation()))
    return materialise(
        compute_exact_median(
            deviations, [*SERIES_KEYS, "series_median"], "deviation", "series_mad"
        )
    )


def _deviation() -> Column:
    return expr("pollutant_avg - series_median")


def compute_peer_bias(readings: DataFrame) -> DataFrame:
    """Compare each series' mean level with that of the other stations in its city over the same hours.

    The peer sum is the city total minus the station's own level, which avoids a self-join. Extreme levels
    are summed separately, since subtracting one from a combined floating-point sum would cause catastrophic
    cancellation. Each city-hour has one row per station and each city-day stays in one partition, so the
    final shuffle only moves daily partial aggregates.
    """
    city_day_keys = [*CITY_KEYS, "pollutant_id", "date"]
    city_hour_window = Window.partitionBy(*city_day_keys, "hour_start")
    totals = {
        "ordinary_sum": F.sum("ordinary"),
        "absurd_sum": F.sum("absurd"),
        "stations": count("*"),
    }
    return (
        compute_hourly_levels(readings.dropna(subset=list(CITY_KEYS)))
        .withColumn("date", to_date("hour_start"))
        .repartition(*city_day_keys)
        .selectExpr(
            "*",
            "if(level < 1e6, level, 0) AS ordinary",
            "if(level < 1e6, 0, level) AS absurd",
        )
        .withColumns(
            {name: total.over(city_hour_window) for name, total in totals.items()}
        )
        .filter("stations > 1")
        .groupBy(*SERIES_KEYS)
        .agg(
            count("*").alias("hours_compared"),
            avg("level").alias("own_avg"),
            expr(
                "avg(((ordinary_sum - ordinary) + (absurd_sum - absurd)) / (stations - 1)) AS peer_avg"
            ),
        )
        .withColumn("bias_ratio", try_divide("own_avg", "peer_avg"))
    )
