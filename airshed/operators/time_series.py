"""Hourly time series for charts, models and export, built from usable readings in wide format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_format,
    explode,
    expr,
    floor,
    last,
    sequence,
)

from airshed.functions.levels import epoch_hour, hour_interval
from airshed.operators.groups import repartition_by_keys
from airshed.operators.wide import (
    VALUE_COLUMNS,
    WIDE_KEYS,
    cell_pollutant,
    stack_columns,
    aggregate_station_hours,
)
from airshed.schemas import ARCHIVE_POLLUTANTS, STATION_KEYS

ARCHIVE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Windows are partitioned into blocks of this many hours to spread a station's long history across tasks.
_BLOCK_HOURS = 2048


def fill_short_gaps(wide_df: DataFrame, max_missing_hours: int = 3) -> DataFrame:
    """Return each series' hourly ``level``, with short gaps linearly interpolated and flagged as ``filled``.

    Longer gaps are left unfilled because interpolating across them would be unreliable.
    """
    preceding_window = _block_window().rowsBetween(Window.unboundedPreceding, -1)
    last_known_cols = {}
    for col_name in VALUE_COLUMNS:
        last_known_cols[f"{col_name}_level"] = last(col_name, ignorenulls=True).over(
            preceding_window
        )
        last_known_cols[f"{col_name}_hour"] = F.max(
            expr(f"nvl2({col_name}, hour, NULL)")
        ).over(preceding_window)
    observed_df = (
        _apply_block_window(wide_df, last_known_cols, hours_back=max_missing_hours + 1)
        .select(
            *WIDE_KEYS,
            "hour",
            stack_columns(level="{0}", last_level="{0}_level", span="hour - {0}_hour"),
        )
        .filter("level IS NOT NULL")
    )
    hour_offsets = expr(
        f"explode(sequence(0, if(span <= {max_missing_hours + 1}, span - 1, 0)))"
    )
    return observed_df.withColumn("back", hour_offsets).select(
        *STATION_KEYS,
        cell_pollutant(),
        expr("timestamp_seconds(3600 * (hour - back)) AS hour_start"),
        expr(
            "if(back = 0, level, level + (last_level - level) * (back / span)) AS level"
        ),
        expr("back > 0 AS filled"),
    )


def compute_rolling_levels(wide_df: DataFrame, window_hours: int = 24) -> DataFrame:
    """Compute the rolling mean and maximum of each series' hourly values over a trailing window of clock hours."""
    trailing_window = _block_window().rangeBetween(1 - window_hours, 0)
    aggregates = {"count": count, "avg": avg, "max": F.max}
    window_cols = {
        f"{col_name}_{name}": agg_func(col_name).over(trailing_window)
        for col_name in VALUE_COLUMNS
        for name, agg_func in aggregates.items()
    }
    metric_templates = dict(
        hourly_avg="{0}",
        hours_present="int({0}_count)",
        rolling_avg="{0}_avg",
        rolling_max="{0}_max",
    )
    return (
        _apply_block_window(wide_df, window_cols, hours_back=window_hours - 1)
        .select(*WIDE_KEYS, "hour_start", stack_columns(**metric_templates))
        .filter("hourly_avg IS NOT NULL")
        .select(*STATION_KEYS, cell_pollutant(), "hour_start", *metric_templates)
    )


def _block_window() -> WindowSpec:
    return Window.partitionBy(*WIDE_KEYS, "block").orderBy("hour")


def _apply_block_window(
    wide_df: DataFrame, window_cols: dict[str, Column], hours_back: int
) -> DataFrame:
    """Aggregate to station-hours and add ``window_cols``, which are defined over ``_block_window``.

    Each block also gets a copy of the preceding ``hours_back`` hours, so lookbacks work across block boundaries.
    """
    primary_block = floor(col("hour") / _BLOCK_HOURS)
    row_count = wide_df.count()
    blocks = (
        aggregate_station_hours(wide_df, row_count)
        .withColumn("hour", epoch_hour("hour_start"))
        .withColumn(
            "block",
            explode(
                sequence(
                    primary_block, floor((col("hour") + hours_back) / _BLOCK_HOURS)
                )
            ),
        )
    )
    return (
        repartition_by_keys(blocks, [*STATION_KEYS, "block"], row_count)
        .withColumns(window_cols)
        .filter(col("block") == primary_block)
    )


def to_archive_rows(wide_df: DataFrame) -> DataFrame:
    """Return hourly rows of the archive's five pollutants, keyed by station instead of by file."""
    return aggregate_station_hours(wide_df.filter("extra_id IS NULL")).select(
        *STATION_KEYS,
        date_format("hour_start", ARCHIVE_TIME_FORMAT).alias("from_date"),
        date_format(col("hour_start") + hour_interval(1), ARCHIVE_TIME_FORMAT).alias(
            "to_date"
        ),
        *(pollutant.column for pollutant in ARCHIVE_POLLUTANTS),
    )
