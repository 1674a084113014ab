"""Transform raw documents and wide archive rows into readings: one typed row per station, pollutant and time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    current_timestamp,
    expr,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from airshed.functions.levels import (
    MONTH_COLUMN,
    is_plausible,
    observation_hour,
    observation_month,
)
from airshed.functions.parsing import to_archive_time, to_feed_time, to_number
from airshed.functions.text import file_stem, quoted
from airshed.operators.joins import join_lookup
from airshed.operators.quality import filter_accepted
from airshed.schemas import (
    ARCHIVE_HEADERS,
    ARCHIVE_POLLUTANTS,
    CITY_KEYS,
    LINEAGE_COLUMNS,
    REGISTRY_HEADERS,
    SERIES_KEYS,
    STATION_KEYS,
    Pollutant,
)

LIVE_COLUMNS = (
    "country",
    *STATION_KEYS,
    "latitude",
    "longitude",
    "observation_time",
    "pollutant_id",
    "pollutant_min",
    "pollutant_max",
    "pollutant_avg",
    *LINEAGE_COLUMNS,
)
ARCHIVE_COLUMNS = (*SERIES_KEYS, "pollutant_avg", "observation_time")

# Maps each typed column of a live reading to its source field and parser.
_TYPED_COLUMNS = {
    "latitude": ("latitude", to_number),
    "longitude": ("longitude", to_number),
    "observation_time": ("last_update", to_feed_time),
    "pollutant_min": ("min_value", to_number),
    "pollutant_max": ("max_value", to_number),
    "pollutant_avg": ("avg_value", to_number),
}


def _pushdown_barrier(*columns: Column) -> Column:
    """Wrap columns in a generator to block predicate pushdown, so downstream filters do not parse them again."""
    return inline(array(struct(*columns)))


def flatten_live_records(
    documents: DataFrame, columns: Sequence[str] = LIVE_COLUMNS
) -> DataFrame:
    """Explode ``records`` into one row per element, without applying quality rules.

    ``columns`` may include typed columns, raw record fields, document columns and ``record_number``, the
    element's 1-based position. Spark cannot prune the nested schema when several fields of an exploded array
    are used, so only the required source fields are selected before the explode.
    """
    document_columns = [name for name in columns if name in documents.columns]
    typed_columns = {
        name: _TYPED_COLUMNS[name] for name in columns if name in _TYPED_COLUMNS
    }
    raw_fields = [
        name
        for name in columns
        if name not in (*document_columns, *typed_columns, "record_number")
    ]
    source_fields = dict.fromkeys(
        [*raw_fields, *(field for field, _ in typed_columns.values())]
    )
    pruned_records = arrays_zip(
        *(expr(f"records.{field} AS {field}") for field in source_fields)
    )
    records = documents.select(
        *document_columns, posexplode(pruned_records).alias("position", "record")
    ).selectExpr(*document_columns, "position + 1 AS record_number", "record.*")
    if typed_columns:
        parsed_values = _pushdown_barrier(
            *(
                parse(field).alias(name)
                for name, (field, parse) in typed_columns.items()
            )
        )
        records = records.select(
            *document_columns, "record_number", *raw_fields, parsed_values
        )
    return records.selectExpr(*columns)


def live_readings(
    documents: DataFrame, columns: Sequence[str] = LIVE_COLUMNS
) -> DataFrame:
    """Return the records that have a station and a pollutant. Duplicates, null values and null timestamps are kept."""
    required_columns = list(dict.fromkeys([*columns, "station", "pollutant_id"]))
    return filter_accepted(
        flatten_live_records(documents, required_columns)
    ).selectExpr(*columns)


def parse_archive_lines(lines: DataFrame) -> DataFrame:
    """Convert stored lines to archive rows by mapping their CSV headers to column names."""
    return lines.selectExpr(
        "file_name",
        *(f"{quoted(header)} AS {name}" for name, header in ARCHIVE_HEADERS.items()),
    )


def parse_registry_lines(lines: DataFrame) -> DataFrame:
    """Parse stored lines into registry entries, using the ingestion time as ``listed_at``."""
    entries = lines.selectExpr(*REGISTRY_HEADERS, "bronze_ingested_at AS listed_at")
    return entries.withColumn("start_year", col("start_year").try_cast("int"))


def cast_archive_rows(
    archive_rows: DataFrame,
    pollutants: Sequence[Pollutant] = ARCHIVE_POLLUTANTS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Cast pollutant values to numbers and derive the file ``stem`` and ``observation_time``, keeping the wide format."""
    return archive_rows.select(
        file_stem("file_name").alias("stem"),
        to_archive_time("from_date").alias("observation_time"),
        *(
            to_number(pollutant.column).alias(pollutant.column)
            for pollutant in pollutants
        ),
        *carry,
    )


def nullify_unusable_values(
    typed_rows: DataFrame, pollutants: Sequence[Pollutant] = ARCHIVE_POLLUTANTS
) -> DataFrame:
    """Null out the values in typed wide rows that ``filter_usable`` would exclude."""
    value_columns = [pollutant.column for pollutant in pollutants]
    return typed_rows.withColumns(
        {column: when(_is_usable(column), col(column)) for column in value_columns}
    )


def get_registered_stations(
    registry: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Return the registry as a lookup from file ``stem`` to station. Duplicates are kept."""
    return registry.selectExpr(
        "file_name AS stem", *CITY_KEYS, "station_location AS station", *carry
    )


def archive_readings(
    archive_rows: DataFrame,
    registry: DataFrame,
    short_labels: bool = False,
    carry: Sequence[str] = (),
    by_month: bool = False,
) -> DataFrame:
    """Return one reading per archive row, matching registry entry and numeric pollutant value.

    Rows from unregistered files are dropped, and duplicate entries fan out the join. ``pollutant_id`` is the CSV
    header, or the live feed's name if ``short_labels`` is set. ``carry`` lists passthrough columns from either input.
    Rows are cast before the join and unpivoted after it, so the join processes narrower rows and a fifth as many.
    ``by_month`` rebalances the rows by month, also before the unpivot, for writing to a month-partitioned table.
    """
    pollutant_labels = {
        pollutant.column: pollutant.name(short_labels)
        for pollutant in ARCHIVE_POLLUTANTS
    }
    typed_rows = cast_archive_rows(
        archive_rows, carry=[name for name in carry if name in archive_rows.columns]
    )
    stations = get_registered_stations(
        registry, [name for name in carry if name not in archive_rows.columns]
    )
    id_columns = [*STATION_KEYS, "observation_time", *carry]
    matched_rows = join_lookup(
        typed_rows,
        stations,
        ["stem"],
        spread_by=["observation_time", *pollutant_labels],
    )
    if by_month:
        matched_rows = rebalance_by_month(matched_rows)
    return (
        matched_rows.withColumnsRenamed(pollutant_labels)
        .unpivot(
            id_columns,
            [quoted(label) for label in pollutant_labels.values()],
            "pollutant_id",
            "pollutant_avg",
        )
        .filter("pollutant_avg IS NOT NULL")
        .selectExpr(*ARCHIVE_COLUMNS, *carry)
    )


def rebalance_by_month(df: DataFrame) -> DataFrame:
    """Rebalance rows so that each partition holds few months. Spark splits a large month across partitions."""
    return (
        df.select("*", observation_month())
        .hint("rebalance", MONTH_COLUMN)
        .drop(MONTH_COLUMN)
    )


def find_unregistered_rows(archive_rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the archive rows that ``archive_readings`` drops because their file has no registry entry."""
    keyed_rows = archive_rows.withColumn("stem", file_stem("file_name"))
    registered_stems = registry.selectExpr("file_name AS stem")
    return join_lookup(
        keyed_rows,
        registered_stems,
        ["stem"],
        spread_by=list(ARCHIVE_HEADERS),
        how="left_anti",
    ).drop("stem")


def add_processing_time(
    df: DataFrame, column: str = "silver_processed_at", now: datetime | None = None
) -> DataFrame:
    """Add a processing timestamp column. Pass a fixed ``now`` to make a run reproducible."""
    return df.withColumn(column, current_timestamp() if now is None else lit(now))


def union_readings(
    live: DataFrame, archive: DataFrame, origin: bool = False
) -> DataFrame:
    """Union live and archive readings by name, filling missing columns with null.

    If ``origin`` is set, add an ``origin`` column that identifies each row's source.
    """
    if origin:
        live = live.withColumn("origin", lit("live"))
        archive = archive.withColumn("origin", lit("archive"))
    return live.unionByName(archive, allowMissingColumns=True)


def filter_usable(readings: DataFrame) -> DataFrame:
    """Return the readings that are valid for analysis: those with a timestamp and a finite, non-negative level."""
    return readings.filter(_is_usable("pollutant_avg"))


def _is_usable(value_column: str) -> Column:
    return col("observation_time").isNotNull() & is_plausible(value_column)


def compute_hourly_levels(readings: DataFrame) -> DataFrame:
    """Compute the mean ``level`` per series and ``hour_start``.

    This caps a series at 8,784 rows per year regardless of its sampling rate, which keeps window partitions small.
    """
    return readings.groupBy(*SERIES_KEYS, observation_hour()).agg(
        avg("pollutant_avg").alias("level")
    )
