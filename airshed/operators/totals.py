"""Partial aggregates (totals) of pollutant levels. Most reports use them because they can be merged in any order.

A totals DataFrame has its keys plus the ``TOTAL_AGGREGATES`` columns, and may contain multiple rows per key.
``to_totals`` converts readings to this schema without a shuffle. ``compute_archive_totals`` aggregates the raw
archive directly, without unpivoting it into readings first. Spark prunes any totals that a report does not use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide, when

from airshed.functions.levels import FINITE_LEVEL_SQL, SUM_PARTS
from airshed.functions.parsing import to_number
from airshed.operators.readings import (
    get_registered_stations,
    cast_archive_rows,
    nullify_unusable_values,
)
from airshed.schemas import (
    ARCHIVE_POLLUTANTS,
    HAZARD_THRESHOLD,
    STATION_KEYS,
    WEATHER_COLUMNS,
    Pollutant,
)

# Maps each total to the SQL template for its per-reading input and the aggregate function that merges it.
TOTAL_AGGREGATES = {
    **{name: (input_sql, "sum") for name, input_sql in SUM_PARTS.items()},
    "level_sum": (FINITE_LEVEL_SQL, "sum"),
    "peak": ("{level}", "max"),
    "finite_peak": (FINITE_LEVEL_SQL, "max"),
    "above_count": ("if({level} > {threshold}, 1L, 0L)", "sum"),
    "hour_bits": (
        "if({level} IS NULL, 0, shiftleft(1, 23 - hour(observation_time)))",
        "bit_or",
    ),
}


def merged(*names: str) -> list[Column]:
    """Return aggregate expressions that merge the named totals across rows."""
    return [expr(f"{TOTAL_AGGREGATES[name][1]}({name}) AS {name}") for name in names]


def mean_level(condition: Column | None = None) -> Column:
    """Return an aggregate for the mean finite level over rows of totals, optionally filtered by ``condition``.

    The result is null if there are no finite levels.
    """
    sum_and_count = [
        col(name) if condition is None else when(condition, col(name))
        for name in ("level_sum", "value_count")
    ]
    return try_divide(*map(F.sum, sum_and_count))


def to_totals(
    readings: DataFrame, *periods: Column, threshold: float = HAZARD_THRESHOLD
) -> DataFrame:
    """Convert each reading to a row of totals, keeping its other columns and adding any time ``periods``."""
    names = [
        name
        for name in TOTAL_AGGREGATES
        if name != "hour_bits" or "observation_time" in readings.columns
    ]
    input_exprs = [
        f"{_aggregate_input_sql(name, 'pollutant_avg', threshold)} AS {name}"
        for name in names
    ]
    return (
        readings.select("*", *periods)
        .selectExpr("*", *input_exprs)
        .drop("pollutant_avg", "observation_time")
    )


def compute_archive_totals(
    archive_df: DataFrame,
    registry: DataFrame,
    *group_exprs: Column,
    usable_only: bool = False,
    short_labels: bool = False,
    pollutants: Sequence[Pollutant] = ARCHIVE_POLLUTANTS,
    threshold: float = HAZARD_THRESHOLD,
) -> DataFrame:
    """Compute totals of archive readings per series and ``group_exprs``, which may use time or weather columns.

    Wide rows are pre-aggregated map-side per file and group. Only those totals are shuffled, joined to the
    registry and unpivoted, so even a file holding a third of the archive does not become a hot key downstream.
    """
    typed_df = cast_archive_rows(archive_df, pollutants, carry=WEATHER_COLUMNS)
    typed_df = typed_df.withColumns({name: to_number(name) for name in WEATHER_COLUMNS})
    if usable_only:
        typed_df = nullify_unusable_values(typed_df, pollutants)
    wide_totals = typed_df.groupBy("stem", *group_exprs).agg(
        *(
            expr(
                f"{agg_func}({_aggregate_input_sql(name, pollutant.column, threshold)}) AS {pollutant.column}_{name}"
            )
            for pollutant in pollutants
            for name, (_, agg_func) in TOTAL_AGGREGATES.items()
        )
    )
    keys = [*STATION_KEYS, *wide_totals.columns[1 : 1 + len(group_exprs)]]
    unpivot_groups = [
        f"({', '.join(f'{pollutant.column}_{name}' for name in TOTAL_AGGREGATES)}) AS `{pollutant.name(short_labels)}`"
        for pollutant in pollutants
    ]
    return archive_df.sparkSession.sql(
        f"""SELECT {", ".join([*keys, "pollutant_id", *TOTAL_AGGREGATES])} FROM {{wide}}
        UNPIVOT INCLUDE NULLS (({", ".join(TOTAL_AGGREGATES)}) FOR pollutant_id IN ({", ".join(unpivot_groups)}))
        WHERE peak IS NOT NULL""",
        wide=wide_totals.join(get_registered_stations(registry), "stem"),
    )


def _aggregate_input_sql(name: str, level_col: str, threshold: float) -> str:
    return TOTAL_AGGREGATES[name][0].format(
        level=level_col, threshold=f"{float(threshold)!r}D"
    )
