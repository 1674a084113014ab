"""Definitions shared by all jobs: keys, pollutant names, the hazard threshold and raw schemas."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# A level strictly above this threshold is hazardous for any pollutant.
HAZARD_THRESHOLD = 80.0

# Location names are not unique, so each composite key includes its parent locations.
CITY_KEYS = ("state", "city")
STATION_KEYS = (*CITY_KEYS, "station")
SERIES_KEYS = (*STATION_KEYS, "pollutant_id")
OBSERVATION_KEYS = (*SERIES_KEYS, "observation_time")
POSITION_COLUMNS = ("latitude", "longitude")
LINEAGE_COLUMNS = ("source_file", "bronze_ingested_at")

# Columns common to live and archive readings. Most reports need only these.
LEVEL_COLUMNS = (*OBSERVATION_KEYS, "pollutant_avg")
LOCATED_COLUMNS = (*LEVEL_COLUMNS, *POSITION_COLUMNS)


class Pollutant(NamedTuple):
    """A pollutant's live feed label, CSV header and archive column name."""

    label: str
    header: str
    column: str

    def name(self, short_labels: bool) -> str:
        """Return the ``pollutant_id``: the live feed label if ``short_labels``, otherwise the archive header."""
        return self.label if short_labels else self.header


# The archive's pollutants: label in the live feed, header in the CSV files, column in archive rows.
ARCHIVE_POLLUTANTS = (
    Pollutant("PM2.5", "PM2.5 (ug/m3)", "pm25"),
    Pollutant("PM10", "PM10 (ug/m3)", "pm10"),
    Pollutant("NO2", "NO2 (ug/m3)", "no2"),
    Pollutant("CO", "CO (mg/m3)", "co"),
    Pollutant("OZONE", "Ozone (ug/m3)", "ozone"),
)
FINE_PARTICLES, COARSE_PARTICLES = ARCHIVE_POLLUTANTS[:2]

# Maps archive column names to their CSV headers.
ARCHIVE_HEADERS = {
    "from_date": "From Date",
    "to_date": "To Date",
    **{pollutant.column: pollutant.header for pollutant in ARCHIVE_POLLUTANTS},
    "so2": "SO2 (ug/m3)",
    "humidity": "RH (%)",
    "wind_speed": "WS (m/s)",
}
WEATHER_COLUMNS = ("humidity", "wind_speed")

# The station registry's subfolder in the archive, and its CSV headers.
REGISTRY_FOLDER = "station_info"
REGISTRY_HEADERS = (
    "file_name",
    "state",
    "city",
    "agency",
    "station_location",
    "start_year",
)

# Fields of a live feed record. All values arrive as strings.
RECORD_FIELDS = (
    "country",
    "state",
    "city",
    "station",
    "last_update",
    "latitude",
    "longitude",
    "pollutant_id",
    "min_value",
    "max_value",
    "avg_value",
)


def build_string_schema(column_names: Iterable[str]) -> StructType:
    """Build a schema of nullable string columns."""
    return StructType([StructField(name, StringType()) for name in column_names])


# Feed document fields used by downstream layers. Bronze also retains all other fields.
DOCUMENT_SCHEMA = StructType(
    [
        StructField("title", StringType()),
        StructField("total", LongType()),
        StructField("count", LongType()),
        StructField("records", ArrayType(build_string_schema(RECORD_FIELDS))),
    ]
)

LINEAGE_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("bronze_ingested_at", TimestampType()),
    ]
)
