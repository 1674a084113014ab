"""Wide-format readings: one row per station and timestamp, with a value column for each pollutant.

The archive arrives in this format. Operations that shuffle or sort every reading keep it as long as possible,
because it moves a fifth as many rows and copies of the station keys. Pollutants without an archive column get
separate rows, with the value in ``extra`` and the pollutant name in ``extra_id``. A null value means no reading.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    expr,
    row_number,
    trim,
    when,
)

from airshed.functions.levels import MONTH_COLUMN, observation_hour, observation_month
from airshed.functions.text import ascii_upper
from airshed.operators.groups import repartition_by_keys
from airshed.operators.joins import join_lookup
from airshed.operators.readings import (
    get_registered_stations,
    cast_archive_rows,
    union_readings,
    nullify_unusable_values,
)
from airshed.schemas import ARCHIVE_POLLUTANTS, STATION_KEYS

WIDE_KEYS = (*STATION_KEYS, "extra_id")
VALUE_COLUMNS = (*(pollutant.column for pollutant in ARCHIVE_POLLUTANTS), "extra")


def readings_to_wide(
    readings: DataFrame, short_labels: bool = True, carry: Sequence[Column] = ()
) -> DataFrame:
    """Convert each reading to a wide row with one value column populated.

    Pollutants are matched by their live feed names if ``short_labels`` is set, otherwise by their archive headers.
    """
    labels_by_column = {
        pollutant.column: pollutant.name(short_labels)
        for pollutant in ARCHIVE_POLLUTANTS
    }
    pollutant_id = col("pollutant_id")
    level = col("pollutant_avg")
    is_extra = ~pollutant_id.isin(*labels_by_column.values())
    return readings.select(
        *STATION_KEYS,
        when(is_extra, pollutant_id).alias("extra_id"),
        "observation_time",
        *(
            when(pollutant_id == label, level).alias(col_name)
            for col_name, label in labels_by_column.items()
        ),
        when(is_extra, level).alias("extra"),
        *carry,
    )


def archive_to_wide(
    archive_df: DataFrame, registry: DataFrame, usable_only: bool = True
) -> DataFrame:
    """Convert raw archive rows to wide-format readings without unpivoting them."""
    typed_df = cast_archive_rows(archive_df)
    if usable_only:
        typed_df = nullify_unusable_values(typed_df)
    matched_df = join_lookup(
        typed_df,
        get_registered_stations(registry),
        ["stem"],
        spread_by=typed_df.columns,
    ).drop("stem")
    return matched_df.selectExpr(
        "*", "string(NULL) AS extra_id", "double(NULL) AS extra"
    )


def aggregate_station_hours(
    wide_df: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Average each value column per station and ``hour_start``.

    This caps a station at 8,784 rows a year regardless of its sampling rate, so per-station windows stay small.
    The input is counted to choose the number of partitions, unless an approximate ``row_count`` is given.
    """
    df = wide_df.select(*WIDE_KEYS, observation_hour(), *VALUE_COLUMNS)
    # Omit extra_id: when it is constant, Spark drops it from the grouping keys and would not reuse a shuffle on it.
    df = repartition_by_keys(
        df,
        [*STATION_KEYS, "hour_start"],
        wide_df.count() if row_count is None else row_count,
    )
    return df.groupBy(*WIDE_KEYS, "hour_start").agg(
        *(avg(col_name).alias(col_name) for col_name in VALUE_COLUMNS)
    )


def stack_columns(
    value_cols: Sequence[str] = VALUE_COLUMNS, /, **columns: str
) -> Column:
    """Build a Spark generator that emits one row per value column, with the column's name in ``cell``.

    ``columns`` maps output names to SQL templates, where ``{0}`` is replaced by the value column's name.
    Unlike ``unpivot``, a generator preserves its input partitioning, which avoids another shuffle downstream.
    """
    fields = ", ".join(
        ["'{0}' AS cell", *(f"{sql} AS {name}" for name, sql in columns.items())]
    )
    return expr(
        f"inline(array({', '.join(f'struct({fields.format(col_name)})' for col_name in value_cols)}))"
    )


def cell_pollutant(short_labels: bool = True) -> Column:
    """Map the value column name in ``cell`` to its ``pollutant_id``."""
    cases = " ".join(
        f"WHEN '{pollutant.column}' THEN '{pollutant.name(short_labels)}'"
        for pollutant in ARCHIVE_POLLUTANTS
    )
    return expr(f"CASE cell {cases} ELSE extra_id END AS pollutant_id")


def melt(wide_df: DataFrame, short_labels: bool = True) -> DataFrame:
    """Unpivot wide rows to one row per reading. This is the inverse of ``readings_to_wide``."""
    long_df = wide_df.select("*", stack_columns(pollutant_avg="{0}")).filter(
        "pollutant_avg IS NOT NULL"
    )
    return long_df.select(
        *STATION_KEYS, cell_pollutant(short_labels), "observation_time", "pollutant_avg"
    )


def harmonise_readings(live_df: DataFrame, archive_df: DataFrame) -> DataFrame:
    """Merge usable live readings and usable wide archive rows into one row per observation, clustered by month.

    Pollutant names are trimmed and uppercased. The level is the mean of the distinct values reported, so
    repeatedly polling an unchanged reading does not give it more weight. A single shuffle of wide rows both
    co-locates duplicates and clusters observations by month.
    """
    live_df = readings_to_wide(
        live_df.withColumn("pollutant_id", ascii_upper(trim("pollutant_id")))
    )
    keys = [MONTH_COLUMN, *WIDE_KEYS, "observation_time"]
    ordered_window = Window.partitionBy(*keys).orderBy("origin")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_cols = {"copy": row_number().over(ordered_window)}
    for col_name in VALUE_COLUMNS:
        # Adding zero normalises -0.0 to 0.0, so they count as one distinct value.
        window_cols[f"{col_name}_values"] = collect_set(col(col_name) + 0.0).over(
            full_window
        )
        window_cols[f"{col_name}_copies"] = count(col_name).over(full_window)
        window_cols[f"{col_name}_live"] = count(
            when(col("origin") == "live", col(col_name))
        ).over(full_window)
    mean_template = "if(size({0}) > 1, aggregate(sort_array({0}), 0D, (total, level) -> total + level) / size({0}), get({0}, 0))"
    metric_templates = dict(
        pollutant_avg="{0}",
        distinct_values="bigint(size({0}_values))",
        copies="{0}_copies",
        origin="CASE {0}_live WHEN {0}_copies THEN 'live' WHEN 0 THEN 'archive' ELSE 'both' END",
    )
    return (
        union_readings(live_df, archive_df, origin=True)
        .select("*", observation_month())
        .repartitionByRange(*keys)
        .withColumns(window_cols)
        .filter("copy = 1")
        .withColumns(
            {
                col_name: expr(mean_template.format(f"{col_name}_values"))
                for col_name in VALUE_COLUMNS
            }
        )
        .select(*WIDE_KEYS, "observation_time", stack_columns(**metric_templates))
        .filter("copies > 0")
        .select(*STATION_KEYS, cell_pollutant(), "observation_time", *metric_templates)
    )
