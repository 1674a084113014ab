"""Gaps-and-islands operators for time series: constant-value runs and activity intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    expr,
    lag,
    last,
    lit,
    trunc,
    when,
)

from airshed.functions.levels import hour_interval, observation_hour
from airshed.operators.wide import stack_columns


def find_constant_runs(
    points: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
    max_gap_hours: int | None = None,
    min_points: int = 1,
) -> DataFrame:
    """Find maximal runs of one ``value`` per column (``cell``), with ``run_start``, ``run_end`` and ``point_count``.

    ``points`` must have one row per key and ``observation_time``; null values are ignored. A site may log every
    second for years, so runs are first computed per month. Only a month's first and last runs can cross a month
    boundary, so only those two are shuffled into the key's cross-month window partition to be merged.
    """
    monthly_runs = _find_monthly_runs(
        points, keys, value_columns, max_gap_hours, min_points
    )
    merge_window = Window.partitionBy(*keys, "cell", "inner_month").orderBy("run_start")
    continues_run = (
        (col("month") != lag("month").over(merge_window))
        & (col("value") == lag("value").over(merge_window))
        & _is_within_gap(
            lag("run_end").over(merge_window), col("run_start"), max_gap_hours
        )
    )
    return (
        monthly_runs.withColumn("inner_month", when(~col("at_edge"), col("month")))
        .withColumn("run", count_if(~continues_run).over(merge_window))
        .groupBy(*keys, "cell", "inner_month", "run", "value")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("point_count").alias("point_count"),
        )
        .filter(col("point_count") >= min_points)
        .drop("inner_month", "run")
    )


def _find_monthly_runs(
    points: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
    max_gap_hours: int | None,
    min_points: int,
) -> DataFrame:
    """Find the runs in each ``month`` that reach ``min_points``, or are ``at_edge`` and may reach it once merged."""
    timestamp = col("observation_time")
    month_window = Window.partitionBy(*keys, "month").orderBy(timestamp)
    preceding_window, running_window, full_window = (
        month_window.rowsBetween(Window.unboundedPreceding, end)
        for end in (-1, 0, Window.unboundedFollowing)
    )
    context_columns, run_start_columns = {}, {}
    for column in value_columns:
        point_time = expr(f"nvl2({column}, observation_time, NULL)")
        context_columns[f"{column}_previous"] = last(column, ignorenulls=True).over(
            preceding_window
        )
        context_columns[f"{column}_previous_time"] = F.max(point_time).over(
            preceding_window
        )
        context_columns[f"{column}_final_time"] = F.max(point_time).over(full_window)
        continues_run = expr(f"{column} <=> {column}_previous") & _is_within_gap(
            col(f"{column}_previous_time"), timestamp, max_gap_hours
        )
        run_start_columns[f"{column}_start"] = F.max(
            when(~continues_run, point_time)
        ).over(running_window)

    at_edge_template = (
        "({0}_previous_time IS NULL OR observation_time = {0}_final_time)"
    )
    return (
        points.withColumn("month", trunc(timestamp, "month"))
        .withColumns(context_columns)
        .withColumns(run_start_columns)
        .select(
            *keys,
            "month",
            timestamp,
            stack_columns(
                value_columns,
                value="{0}",
                run_start="{0}_start",
                at_edge=at_edge_template,
            ),
        )
        # Most runs have a single point, so filter out run starts early. Longer runs are derived from their later points.
        .filter(
            col("value").isNotNull()
            & (col("at_edge") | (timestamp > col("run_start")) | lit(min_points < 2))
        )
        .groupBy(*keys, "month", "cell", "value", "run_start")
        .agg(
            F.max(timestamp).alias("run_end"),
            (1 + count_if(timestamp > col("run_start"))).alias("point_count"),
            bool_or("at_edge").alias("at_edge"),
        )
        .filter(col("at_edge") | (col("point_count") >= min_points))
    )


def _is_within_gap(
    previous_time: Column, current_time: Column, max_gap_hours: int | None
) -> Column:
    return (
        lit(True)
        if max_gap_hours is None
        else current_time <= previous_time + hour_interval(max_gap_hours)
    )


def build_hourly_intervals(
    points: DataFrame, keys: Sequence[str], aggregations: Sequence[Column] = ()
) -> DataFrame:
    """Compute ``first_time``, ``last_time`` and any extra ``aggregations`` per key and clock hour.

    If the allowed gap is at least one hour, merging these intervals gives the same result as merging the raw points.
    """
    return (
        points.groupBy(*keys, observation_hour())
        .agg(
            F.min("observation_time").alias("first_time"),
            F.max("observation_time").alias("last_time"),
            *aggregations,
        )
        .drop("hour_start")
    )


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    max_gap_hours: int,
    aggregations: Sequence[Column] = (),
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``max_gap_hours`` apart, applying ``aggregations``."""
    window = Window.partitionBy(*keys).orderBy("first_time")
    max_previous_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "after_gap",
            col("first_time") > max_previous_end + hour_interval(max_gap_hours),
        )
        .withColumn("spell", count_if("after_gap").over(window))
        .groupBy(*keys, "spell")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            *aggregations,
        )
        .drop("spell")
    )
