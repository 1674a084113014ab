"""Monthly trend, adjusted for stations joining and leaving the network.

Each station's monthly mean is modelled as a monthly level plus a station offset, with a unit L2 penalty on the
offsets. Given the levels, a station's optimal offset is the sum of its residuals divided by (month count + 1).
Substituting this gives a linear system in the levels alone, whose size depends on the number of months rather
than the number of stations. Tasks build partial systems from their stations, which are summed and then solved
exactly, once per pollutant.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, date_from_unix_date, struct, unix_date

from airshed.operators.totals import mean_level
from airshed.schemas import SERIES_KEYS

_SUM_COLUMNS = ("overlap", "stations", "total", "offsets")
_PARTIAL_SYSTEM_SCHEMA = (
    "pollutant_id string, month int, other_month int, "
    + ", ".join(f"{name} double" for name in _SUM_COLUMNS)
)
_TREND_SCHEMA = "pollutant_id string, month int, station_count long, raw_avg double, adjusted_avg double"


def compute_adjusted_trend(monthly_totals: DataFrame) -> DataFrame:
    """Compute the raw mean across stations and the coverage-adjusted level, per pollutant and month."""
    stations = (
        monthly_totals.groupBy(*SERIES_KEYS, unix_date("month_start").alias("month"))
        .agg(mean_level().alias("mean"))
        .groupBy(*SERIES_KEYS)
        .agg(collect_list(struct("month", "mean")).alias("record"))
        .selectExpr("pollutant_id", "record.month AS months", "record.mean AS means")
    )
    system = (
        stations.mapInPandas(_build_partial_systems, _PARTIAL_SYSTEM_SCHEMA)
        .groupBy("pollutant_id", "month", "other_month")
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
    )
    return (
        system.groupBy("pollutant_id")
        .applyInPandas(_solve_system, _TREND_SCHEMA)
        .withColumn("month", date_from_unix_date("month"))
        .withColumnRenamed("month", "month_start")
    )


def _build_partial_systems(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Aggregate each batch into a months-by-months matrix per pollutant, with the monthly sums on its diagonal."""
    for batch in batches:
        for pollutant, stations in batch.groupby("pollutant_id"):
            month_counts = stations["months"].map(len).to_numpy()
            months, month_indices = np.unique(
                np.concatenate(stations["months"].to_list()), return_inverse=True
            )
            indices = (np.repeat(np.arange(len(stations)), month_counts), month_indices)
            observed, means = np.zeros((2, len(stations), len(months)))
            observed[indices], means[indices] = 1.0, np.concatenate(
                stations["means"].to_list()
            )

            weights = observed / (month_counts + 1)[:, None]
            overlap = weights.T @ observed
            row_indices, col_indices = np.nonzero(overlap)
            monthly_sums = {
                "stations": observed.sum(0),
                "total": means.sum(0),
                "offsets": weights.T @ means.sum(1),
            }
            yield pd.DataFrame(
                {
                    "pollutant_id": pollutant,
                    "month": months[row_indices],
                    "other_month": months[col_indices],
                    "overlap": overlap[row_indices, col_indices],
                    **{
                        name: np.where(
                            row_indices == col_indices, sums[row_indices], 0.0
                        )
                        for name, sums in monthly_sums.items()
                    },
                }
            )


def _solve_system(system: pd.DataFrame) -> pd.DataFrame:
    diagonal = system[system["month"] == system["other_month"]].sort_values("month")
    matrix = np.diag(diagonal["stations"])
    indices = tuple(
        np.searchsorted(diagonal["month"], system[column])
        for column in ("month", "other_month")
    )
    matrix[indices] -= system["overlap"].to_numpy()
    return diagonal[["pollutant_id", "month"]].assign(
        station_count=diagonal["stations"].astype("int64"),
        raw_avg=diagonal["total"] / diagonal["stations"],
        adjusted_avg=np.linalg.solve(matrix, diagonal["total"] - diagonal["offsets"]),
    )
