"""Source apportionment: estimate how much each source type contributes to a station's pollution.

A source emits pollutants in fixed proportions (its profile), and hourly levels are a non-negative combination of
profiles. If sources vary independently, the pollutant correlation matrix equals ``profiles.T @ profiles``. Spark
computes pairwise correlations over all station hours with both pollutants, and non-negative matrix factorisation
recovers the profiles. Each station's mean levels are then apportioned to the sources by non-negative least
squares (NNLS) on the pollutants it measures.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, expr, inline, regr_slope

from airshed.operators.totals import mean_level
from airshed.schemas import ARCHIVE_HEADERS, ARCHIVE_POLLUTANTS, STATION_KEYS, Pollutant

# Besides its five pollutants, the archive has SO2, the usual industrial marker. Only the live feed has ammonia.
ARCHIVE_MEASURES = (
    *ARCHIVE_POLLUTANTS,
    Pollutant("SO2", ARCHIVE_HEADERS["so2"], "so2"),
)
_LABEL_TO_COLUMN = {
    **{pollutant.label: pollutant.column for pollutant in ARCHIVE_MEASURES},
    "NH3": "nh3",
}
_COLUMNS = list(_LABEL_TO_COLUMN.values())

# Marker pollutants for each source type, used only to initialise the fit and label its factors.
SOURCE_MARKERS = {
    "traffic": ("no2", "co"),
    "dust and smoke": ("pm10", "pm25"),
    "photochemical": ("ozone",),
    "industry": ("so2",),
    "farming and waste": ("nh3",),
}
# Label for the residual that is not attributed to any source.
UNEXPLAINED = "unexplained"

_FIT_STEPS = 500
# Resolves underdetermined fits at stations with few pollutants, favouring the sources that emit most of them.
_RIDGE = 1e-3


class SourceModel(NamedTuple):
    """The ``scale`` of each pollutant, and the profile of each source in units of that scale."""

    scale: np.ndarray
    profiles: np.ndarray


def pivot_hourly_means(hourly_totals: DataFrame) -> DataFrame:
    """Pivot to one row per station and ``hour_start``, with a column for each pollutant's mean level.

    Conditional aggregation needs only one shuffle, whereas ``pivot`` would first shuffle a row per pollutant.
    """
    means = [
        mean_level(col("pollutant_id") == label).alias(column)
        for label, column in _LABEL_TO_COLUMN.items()
    ]
    return hourly_totals.groupBy(*STATION_KEYS, "hour_start").agg(*means)


def fit_sources(hourly_means: DataFrame) -> SourceModel:
    """Fit the source profiles by symmetric non-negative matrix factorisation (Ding, He and Simon, 2005).

    All hours are used. To stop a few sentinel values from forming their own factor, the scales are interquartile
    ranges and the correlations are computed on ``level / (level + typical level)``.
    """
    quartiles = np.array(
        [
            quantiles or [0.0] * 3
            for quantiles in hourly_means.approxQuantile(
                _COLUMNS, [0.25, 0.5, 0.75], 0.001
            )
        ]
    )
    scale = np.where(
        quartiles[:, 2] > quartiles[:, 0], quartiles[:, 2] - quartiles[:, 0], 1.0
    )
    typical_levels = quartiles[:, 1] + scale
    bounded_levels = hourly_means.select(
        *(
            (col(name) / (col(name) + typical_level)).alias(name)
            for name, typical_level in zip(_COLUMNS, typical_levels)
        )
    )
    # One row per pollutant pair keeps the aggregate small enough for Spark's code generation.
    pairs = [
        expr(f"struct({a} AS a, {b} AS b, {x_column} AS x, {y_column} AS y)")
        for (a, x_column), (b, y_column) in combinations(enumerate(_COLUMNS), 2)
    ]
    complete_pairs = bounded_levels.select(inline(array(*pairs))).where(
        "x IS NOT NULL AND y IS NOT NULL"
    )
    # Correlation is the geometric mean of the two regression slopes, which unlike ``corr`` handle zero variance.
    slopes = complete_pairs.groupBy("a", "b").agg(
        regr_slope("x", "y"), regr_slope("y", "x")
    )
    correlation = np.eye(len(_COLUMNS))
    for a, b, slope_xy, slope_yx in slopes.collect():
        correlation[a, b] = correlation[b, a] = np.sqrt(
            max(slope_xy or 0, 0) * max(slope_yx or 0, 0)
        )

    profiles = np.array(
        [
            [1.0 if name in markers else 0.2 for name in _COLUMNS]
            for markers in SOURCE_MARKERS.values()
        ]
    )
    for _ in range(_FIT_STEPS):
        profiles *= 0.5 + 0.5 * (profiles @ correlation) / (
            profiles @ profiles.T @ profiles + 1e-12
        )
    return SourceModel(scale, profiles)


def apportion_sources(hourly_means: DataFrame, model: SourceModel) -> DataFrame:
    """Return one row per station and ``source``, with its ``share`` and its contribution to each pollutant.

    Including the ``unexplained`` source, a station's contributions sum to its observed mean levels and its shares
    to 1. Unmeasured pollutants are null. Shares normalise each pollutant by its scale, since units differ.
    ``misfit`` is the relative residual norm between the mean levels and the best-fitting combination of sources.
    """
    means = [avg(name).alias(name) for name in _COLUMNS]
    stations = hourly_means.groupBy(*STATION_KEYS).agg(
        count("*").alias("hour_count"), *means
    )
    metric_fields = ", ".join(
        f"{name} double" for name in ["share", *_COLUMNS, "misfit"]
    )
    schema = f"state string, city string, station string, source string, hour_count long, {metric_fields}"
    return stations.mapInPandas(
        partial(_apportion_batches, model.scale, model.profiles), schema
    )


def _apportion_batches(
    scale: np.ndarray, profiles: np.ndarray, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    for stations in batches:
        means = stations[_COLUMNS].to_numpy(float)
        is_measured = ~np.isnan(means)
        levels = np.nan_to_num(means / scale)
        levels /= np.maximum(levels.max(axis=1, keepdims=True), 1e-300)
        weights = np.zeros((len(levels), len(profiles)))
        for pollutant_mask in np.unique(is_measured, axis=0):
            station_mask = (is_measured == pollutant_mask).all(axis=1)
            weights[station_mask] = solve_nnls(
                levels[station_mask], profiles * pollutant_mask
            )
        fitted = weights @ profiles * is_measured
        misfit = np.linalg.norm(levels - fitted, axis=1) / np.maximum(
            np.linalg.norm(levels, axis=1), 1e-300
        )

        # Fraction of each mean level attributed to each source, with shape (source, station, pollutant).
        fractions = (
            weights.T[:, :, None]
            * profiles[:, None]
            * is_measured
            / np.maximum(np.maximum(fitted, levels), 1e-300)
        )
        shares = (fractions * levels).sum(axis=2) / np.maximum(
            levels.sum(axis=1), 1e-300
        )
        fractions, shares = (
            [*values, np.maximum(1 - values.sum(axis=0), 0)]
            for values in (fractions, shares)
        )
        for source, fraction, share in zip(
            [*SOURCE_MARKERS, UNEXPLAINED], fractions, shares
        ):
            yield stations.assign(
                source=source,
                share=share,
                misfit=misfit,
                **dict(zip(_COLUMNS, (fraction * means).T)),
            )


def solve_nnls(levels: np.ndarray, profiles: np.ndarray) -> np.ndarray:
    """Return the non-negative least squares weights of the profiles for each row of ``levels``.

    The optimum is the unconstrained fit on some subset of the profiles. There are few, so every subset is tried.
    """
    best_weights = np.zeros((len(levels), len(profiles)))
    best_error = np.square(levels).sum(axis=1)
    for size in range(1, len(profiles) + 1):
        for subset in map(list, combinations(range(len(profiles)), size)):
            subset_profiles = profiles[subset]
            weights = np.zeros_like(best_weights)
            weights[:, subset] = (
                levels
                @ subset_profiles.T
                @ np.linalg.inv(
                    subset_profiles @ subset_profiles.T + _RIDGE * np.eye(size)
                )
            )
            error = np.square(levels - weights @ profiles).sum(
                axis=1
            ) + _RIDGE * np.square(weights).sum(axis=1)
            is_better = (weights >= 0).all(axis=1) & (error < best_error)
            best_weights[is_better], best_error[is_better] = (
                weights[is_better],
                error[is_better],
            )
    return best_weights
