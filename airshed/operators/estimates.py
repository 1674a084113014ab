"""Approximate aggregations using sketches with bounded size and known error at any data volume."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from airshed.functions.levels import observation_year
from airshed.operators.groups import fingerprint
from airshed.operators.wide import VALUE_COLUMNS, cell_pollutant, stack_columns
from airshed.schemas import STATION_KEYS

# A HyperLogLog sketch with 2**15 buckets takes about 16 KB and has a standard error of 0.6%.
SKETCH_BITS = 15


def distinct_sketch(hash_col: Column | str) -> Column:
    """Aggregate a hash column into a HyperLogLog sketch. Sketches can be merged without double counting."""
    return hll_sketch_agg(hash_col, SKETCH_BITS)


def estimate_level_percentiles(
    wide_readings: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Estimate the yearly median, 90th and 98th percentiles per state and pollutant, to within ``rank_error`` in rank."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p98": 0.98}
    quantile_templates = {
        name: f"{{0}}[{index}]" for index, name in enumerate(quantiles)
    }
    return (
        wide_readings.groupBy("state", "extra_id", observation_year())
        .agg(
            *(count(column).alias(f"{column}_count") for column in VALUE_COLUMNS),
            *(
                percentile_approx(
                    column, list(quantiles.values()), round(1 / rank_error)
                ).alias(column)
                for column in VALUE_COLUMNS
            ),
        )
        .select(
            "state",
            "extra_id",
            "year",
            stack_columns(reading_count="{0}_count", **quantile_templates),
        )
        .filter("reading_count > 0")
        .select("state", cell_pollutant(), "year", "reading_count", *quantiles)
    )


def build_monthly_station_sketches(monthly_totals: DataFrame) -> DataFrame:
    """Return the reading count and a sketch of distinct reporting stations per pollutant and month."""
    return (
        monthly_totals.groupBy(
            "pollutant_id", "month_start", fingerprint(*STATION_KEYS).alias("station")
        )
        .agg(F.sum("value_count").alias("count"))
        .groupBy("pollutant_id", "month_start")
        .agg(
            F.sum("count").alias("reading_count"),
            distinct_sketch("station").alias("stations"),
        )
    )


def estimate_stations_per_period(sketches: DataFrame) -> DataFrame:
    """Estimate monthly, yearly and all-time distinct station counts per pollutant from the monthly sketches."""
    periods_sql = "stack(3, 'month', month_start, 'year', trunc(month_start, 'year'), 'all', NULL) AS (grain, period_start)"
    return (
        sketches.selectExpr("*", periods_sql)
        .groupBy("pollutant_id", "grain", "period_start")
        .agg(
            F.sum("reading_count").alias("reading_count"),
            hll_sketch_estimate(hll_union_agg("stations")).alias("station_estimate"),
        )
    )
