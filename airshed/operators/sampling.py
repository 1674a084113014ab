"""Deterministic stratified sampling with a fixed size per stratum, without a full shuffle of the readings.

Conceptually, this is bottom-k sampling: each reading gets a random sort key and the smallest keys are selected.
Rényi's representation of exponential order statistics gives a group's smallest keys directly from its size.
The first pass therefore only counts readings per series and day, and allocates the sample from those counts.
The second pass reads the few selected days and samples the allocated number of readings from each.

All randomness comes from hashes of the data, so the sample is independent of row order and retries, and each
duplicate of a reading has the same selection probability as any other reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    log,
    row_number,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from airshed.functions.levels import observation_date
from airshed.operators.groups import fingerprint, get_top_n_per_group
from airshed.operators.joins import join_null_safe, join_lookup
from airshed.schemas import SERIES_KEYS
from airshed.storage.scratch import materialise

_STRATUM_KEYS = ("state", "pollutant_id")
_SERIES_DAY_KEYS = (*SERIES_KEYS, "date")
_POINT_COLUMNS = ("observation_time", "pollutant_avg")


def draw_stratified_sample(
    readings: DataFrame, daily_totals: DataFrame, sample_size: int = 100, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` readings per state and pollutant, with inverse-probability weights.

    ``daily_totals`` must hold the per-``date`` totals of the same usable readings.
    """
    daily_counts = materialise(
        daily_totals.groupBy(*_SERIES_DAY_KEYS)
        .agg(F.sum("value_count").alias("readings"))
        .withColumn("luck", xxhash64(fingerprint(*_SERIES_DAY_KEYS), lit(seed)))
    )
    stratum_sizes = daily_counts.groupBy(*_STRATUM_KEYS).agg(
        F.sum("readings").alias("stratum_size")
    )
    allocations = materialise(
        join_null_safe(
            _allocate_daily_samples(daily_counts, sample_size),
            stratum_sizes,
            _STRATUM_KEYS,
        )
    )
    random_order_window = Window.partitionBy(*_STRATUM_KEYS).orderBy(
        xxhash64("luck", "position")
    )
    return _sample_within_days(readings, allocations).select(
        *_STRATUM_KEYS,
        row_number().over(random_order_window).alias("draw"),
        "city",
        "station",
        *_POINT_COLUMNS,
        "stratum_size",
        (col("stratum_size") / least("stratum_size", lit(sample_size))).alias("weight"),
    )


def _allocate_daily_samples(daily_counts: DataFrame, sample_size: int) -> DataFrame:
    """Return the days that hold any of their stratum's ``sample_size`` smallest sort keys, with the count in ``wins``."""

    def exponential_spacing(rank: Column) -> Column:
        return -log(1 - _uniform(rank)) / (col("readings") - rank + 1)

    candidate_days = get_top_n_per_group(
        daily_counts.withColumn("ticket", exponential_spacing(lit(1))),
        _STRATUM_KEYS,
        ["ticket", "luck"],
        sample_size,
    )
    ranks = sequence(lit(1), least("readings", lit(sample_size)).cast("int"))
    sort_key = aggregate(
        sequence(lit(1), "rank"),
        lit(0.0),
        lambda acc, rank: acc + exponential_spacing(rank),
    )
    candidate_draws = candidate_days.withColumn("rank", explode(ranks)).filter(
        col("ranking") + col("rank") <= sample_size + 1
    )
    return (
        get_top_n_per_group(
            candidate_draws.withColumn("ticket", sort_key),
            _STRATUM_KEYS,
            ["ticket", "luck"],
            sample_size,
        )
        .groupBy(*_SERIES_DAY_KEYS, "readings", "luck")
        .agg(count("*").alias("wins"))
    )


def _sample_within_days(readings: DataFrame, allocations: DataFrame) -> DataFrame:
    """Systematically sample ``wins`` of each selected day's sorted readings, evenly spaced from a random offset."""
    positions_sql = "transform(sequence(0, wins - 1), step -> (pmod(luck, readings) + step * readings) DIV wins)"
    day_window = Window.partitionBy(*_SERIES_DAY_KEYS).orderBy(*_POINT_COLUMNS)
    dated_readings = readings.select(*SERIES_KEYS, *_POINT_COLUMNS, observation_date())
    return (
        join_lookup(
            dated_readings,
            allocations,
            _SERIES_DAY_KEYS,
            spread_by=["observation_time"],
            nulls_match=True,
        )
        .groupBy(*allocations.columns, *_POINT_COLUMNS)
        .agg(count("*").alias("copies"))
        .withColumn("up_to", F.sum("copies").over(day_window))
        .withColumn("position", explode(expr(positions_sql)))
        .filter("position >= up_to - copies AND position < up_to")
    )


def _uniform(draw_index: Column) -> Column:
    """Return a deterministic uniform value in [0, 1) from the day's hash and ``draw_index``."""
    return shiftrightunsigned(xxhash64("luck", draw_index), 11) / 2**53
