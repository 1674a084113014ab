"""Data quality checks that screen readings for duplicates and sensor faults before they are published as valid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    isnotnull,
    isnull,
    last,
    max_by,
    sequence,
    when,
)

from airshed.functions.levels import (
    finite_or_null,
    epoch_hour,
    hour_interval,
    is_plausible,
    observation_date,
)
from airshed.operators import sensors
from airshed.operators.groups import MAX_ROWS_PER_TASK, split_oversized_groups
from airshed.operators.joins import join_lookup, hash_salt
from airshed.operators.readings import rebalance_by_month, union_readings
from airshed.operators.sensors import SPIKE_LIMIT, STUCK_GAP_HOURS, STUCK_POINTS
from airshed.operators.wide import (
    VALUE_COLUMNS,
    WIDE_KEYS,
    cell_pollutant,
    melt,
    stack_columns,
    readings_to_wide,
)
from airshed.schemas import LEVEL_COLUMNS, SERIES_KEYS
from airshed.storage.scratch import materialise

# Checks in the order they are applied. Each only evaluates readings that passed the earlier ones.
SCREENS = ("unusable", "repeat", "stuck", "spike")

# A station that is too large for one task is screened in blocks of this many hours.
_BLOCK_HOURS = 256

# In wide format, null means no reading, so a live reading with a null level records its pollutant in ``blank_id``.
_SCREENED_COLUMNS = (
    *WIDE_KEYS,
    "observation_time",
    "blank_id",
    *VALUE_COLUMNS,
    *(f"{col_name}_screen" for col_name in VALUE_COLUMNS),
)


def screen_readings(
    live_df: DataFrame,
    archive_df: DataFrame,
    max_rows_per_task: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Union live readings with wide archive rows, adding a ``_screen`` rejection reason for each usable value.

    For each timestamp, one reading with the maximum value is kept and the rest are flagged as duplicates.
    Readings that ``detect_stuck_runs`` and ``spike_outliers`` would report are flagged in place, so all
    checks on a regular station take one shuffle and one sort. Oversized stations need extra passes, but are
    never processed in a single task.
    """
    blank_id = when(isnull("pollutant_avg"), col("pollutant_id")).alias("blank_id")
    wide_df = union_readings(readings_to_wide(live_df, carry=[blank_id]), archive_df)
    regular_df, oversized_df = split_oversized_groups(
        wide_df, WIDE_KEYS, wide_df.columns, max_rows_per_task
    )
    flagged_df = _mark_repeats_and_runs(regular_df.repartition(*WIDE_KEYS), WIDE_KEYS)
    valid_level_cols = {
        f"{col_name}_left": _level_if_valid(col_name) for col_name in VALUE_COLUMNS
    }
    screened_df = _mark_spikes(
        sensors.add_median_and_mad(
            flagged_df.withColumns(valid_level_cols), list(valid_level_cols)
        )
    )
    if oversized_df is None:
        return screened_df
    return screened_df.union(
        _mark_spikes(
            _add_bucketed_median_and_mad(
                materialise(_mark_in_blocks(oversized_df))
            ).withColumns(valid_level_cols)
        )
    )


def unpivot_screened_readings(screened_df: DataFrame) -> DataFrame:
    """Unpivot ``screen_readings`` output to one row per reading, with the failed check in ``screen`` (null if valid)."""
    return (
        screened_df.select(
            *WIDE_KEYS,
            "observation_time",
            "blank_id",
            stack_columns(pollutant_avg="{0}", screen="{0}_screen"),
        )
        .select("*", cell_pollutant())
        .filter("pollutant_avg IS NOT NULL OR pollutant_id = blank_id")
        .withColumn(
            "screen",
            when(_is_usable("pollutant_avg"), col("screen")).otherwise("unusable"),
        )
        .select(*LEVEL_COLUMNS, "screen")
    )


def get_valid_readings(screened_df: DataFrame) -> DataFrame:
    """Return the readings from ``screen_readings`` that pass every check, rebalanced by month before unpivoting."""
    valid_df = screened_df.select(
        *WIDE_KEYS,
        "observation_time",
        *(_level_if_valid(col_name).alias(col_name) for col_name in VALUE_COLUMNS),
    )
    return melt(
        rebalance_by_month(valid_df.dropna(how="all", subset=list(VALUE_COLUMNS)))
    )


def summarise_daily_screening(screened_df: DataFrame) -> DataFrame:
    """Compute rejection counts by check and the mean level before and after screening, per series and day."""
    rejection_reason = col("screen")
    return screened_df.groupBy(*SERIES_KEYS, observation_date()).agg(
        *(
            count_if(rejection_reason == name).alias(f"{name}_count")
            for name in SCREENS
        ),
        count_if(rejection_reason.isNull()).alias("valid_count"),
        avg(finite_or_null("pollutant_avg")).alias("raw_avg"),
        avg(when(rejection_reason.isNull(), col("pollutant_avg"))).alias("valid_avg"),
    )


def _is_usable(level_col: str) -> Column:
    return isnotnull("observation_time") & is_plausible(level_col)


def _level_if_valid(col_name: str) -> Column:
    """Return the column's level, or null if it has failed any check so far."""
    return when(_is_usable(col_name) & isnull(f"{col_name}_screen"), col(col_name))


def _mark_repeats_and_runs(wide_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Flag duplicate readings and stuck runs in each value column.

    Deduplicated readings are indexed in time order, so a run's length is the next run's start index minus its own.
    """
    timestamp = col("observation_time")
    ordered_window = Window.partitionBy(*keys).orderBy(timestamp)
    preceding_window, cumulative_window, full_window = (
        ordered_window.rowsBetween(Window.unboundedPreceding, frame_end)
        for frame_end in (-1, 0, Window.unboundedFollowing)
    )
    (
        peak_cols,
        previous_cols,
        run_start_cols,
        index_cols,
        run_length_cols,
        screen_cols,
    ) = steps = [{} for _ in range(6)]
    for col_name in VALUE_COLUMNS:
        level = when(_is_usable(col_name), col(col_name))
        peak_cols[f"{col_name}_is_peak"] = level == F.max(level).over(
            Window.partitionBy(*keys, timestamp)
        )
        is_peak = col(f"{col_name}_is_peak")
        previous_time = col(f"{col_name}_previous_time")
        previous_cols[f"{col_name}_previous"] = last(
            when(is_peak, col(col_name)), ignorenulls=True
        ).over(preceding_window)
        previous_cols[f"{col_name}_previous_time"] = F.max(
            when(is_peak, timestamp)
        ).over(preceding_window)
        continues_run = expr(f"{col_name} <=> {col_name}_previous") & (
            timestamp <= previous_time + hour_interval(STUCK_GAP_HOURS)
        )
        # Null for every reading except the one kept for each timestamp.
        run_start_cols[f"{col_name}_opens"] = when(
            is_peak & ~timestamp.eqNullSafe(previous_time), ~continues_run
        )
        index_cols[f"{col_name}_number"] = count(f"{col_name}_opens").over(
            cumulative_window
        )
        start_index_sql = f"if({col_name}_opens, {col_name}_number, NULL)"
        end_index = coalesce(
            expr(f"lead({start_index_sql}) IGNORE NULLS").over(ordered_window),
            F.max(f"{col_name}_number").over(full_window) + 1,
        )
        run_length_cols[f"{col_name}_length"] = end_index - F.max(
            expr(start_index_sql)
        ).over(cumulative_window)
        rejection_reason = when(isnull(f"{col_name}_opens"), "repeat").when(
            col(f"{col_name}_length") >= STUCK_POINTS, "stuck"
        )
        screen_cols[f"{col_name}_screen"] = when(_is_usable(col_name), rejection_reason)
    for columns in steps:
        wide_df = wide_df.withColumns(columns)
    return wide_df


def _mark_in_blocks(wide_df: DataFrame) -> DataFrame:
    """Flag duplicates and stuck runs within overlapping time blocks.

    Blocks overlap enough on either side to detect runs that cross a boundary. Rows without a timestamp are
    salted across blocks.
    """
    hour = coalesce(
        epoch_hour("observation_time"), hash_salt(*VALUE_COLUMNS, salts=_BLOCK_HOURS**2)
    )
    overlap_hours = (STUCK_POINTS - 1) * STUCK_GAP_HOURS
    first_block, primary_block, last_block = (
        floor((hour + offset) / _BLOCK_HOURS)
        for offset in (-overlap_hours, 0, overlap_hours)
    )
    keys = [*WIDE_KEYS, "block"]
    blocks = wide_df.withColumn(
        "block", explode(sequence(first_block, last_block))
    ).repartition(*keys)
    return (
        _mark_repeats_and_runs(blocks, keys)
        .filter(col("block") == primary_block)
        .select(*_SCREENED_COLUMNS)
    )


def _add_bucketed_median_and_mad(flagged_df: DataFrame) -> DataFrame:
    series_stats = sensors.compute_bucketed_median_and_mad(
        melt(
            flagged_df.withColumns(
                {col_name: _level_if_valid(col_name) for col_name in VALUE_COLUMNS}
            )
        )
    )
    medians = series_stats.selectExpr(
        *SERIES_KEYS,
        "NULL AS observation_time",
        "series_median AS pollutant_avg",
        "series_mad",
    )
    station_stats = (
        readings_to_wide(medians, carry=[col("series_mad")])
        .groupBy(*WIDE_KEYS)
        .agg(
            *(
                F.max(col_name).alias(f"{col_name}_left_median")
                for col_name in VALUE_COLUMNS
            ),
            *(
                max_by("series_mad", col_name).alias(f"{col_name}_left_mad")
                for col_name in VALUE_COLUMNS
            ),
        )
    )
    return join_lookup(
        flagged_df,
        materialise(station_stats),
        WIDE_KEYS,
        ["observation_time", *VALUE_COLUMNS],
        "left",
        nulls_match=True,
    )


def _mark_spikes(with_stats_df: DataFrame) -> DataFrame:
    screen_cols = {}
    for col_name in VALUE_COLUMNS:
        score = sensors.spike_score(
            f"{col_name}_left", f"{col_name}_left_median", f"{col_name}_left_mad"
        )
        screen_cols[f"{col_name}_screen"] = when(
            F.abs(score) > SPIKE_LIMIT, "spike"
        ).otherwise(col(f"{col_name}_screen"))
    return with_stats_df.withColumns(screen_cols).select(*_SCREENED_COLUMNS)
