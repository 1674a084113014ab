"""Helpers for building small test datasets and comparing results."""

from __future__ import annotations

import csv
import json
import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from airshed.plans import sql
from airshed.schemas import ARCHIVE_HEADERS, RECORD_FIELDS

_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_FILE_FIELDS = [("file_path", _TEXT), ("modified_at", _TIME), ("file_text", _TEXT)]

ARROW_SCHEMAS = {
    "api_polls": [
        ("poll_id", pa.int64()),
        ("fetched_at", _TIME),
        ("http_status", pa.int32()),
        ("body", _TEXT),
    ],
    "landing_files": _FILE_FIELDS,
    "archive_files": _FILE_FIELDS,
    "live_envelopes": [
        ("source_file", _TEXT),
        ("bronze_ingested_at", _TIME),
        ("title", _TEXT),
        ("total", pa.int64()),
        ("count", pa.int64()),
        ("records", pa.list_(pa.struct([(name, _TEXT) for name in RECORD_FIELDS]))),
    ],
    "archive_rows": [(name, _TEXT) for name in ("file_name", *ARCHIVE_HEADERS)],
    "station_registry": [
        *(
            (name, _TEXT)
            for name in ("file_name", "state", "city", "agency", "station_location")
        ),
        ("start_year", pa.int32()),
        ("listed_at", _TIME),
    ],
}

_READING_DEFAULTS = {
    "state": "North",
    "city": "Alder",
    "station": "A1",
    "pollutant_id": "PM2.5",
    "observation_time": datetime(2024, 3, 1, 10),
    "pollutant_avg": 50.0,
    "pollutant_min": None,
    "pollutant_max": None,
    "latitude": 28.5,
    "longitude": 77.25,
}
_READING_SCHEMA = pa.schema(
    zip(_READING_DEFAULTS, [_TEXT] * 4 + [_TIME] + [pa.float64()] * 5)
)


def make_record(**overrides: str | None) -> dict:
    """Return a valid live feed record with the given field overrides."""
    defaults = (
        "X",
        "North",
        "Alder",
        "A1",
        "01-03-2024 10:00:00",
        "28.5",
        "77.25",
        "PM2.5",
        "10",
        "150",
        "50",
    )
    return {**dict(zip(RECORD_FIELDS, defaults)), **overrides}


def create_readings_df(spark: SparkSession, overrides: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame of typed readings from valid defaults and per-row column overrides."""
    rows = [{**_READING_DEFAULTS, **row} for row in overrides]
    return spark.createDataFrame(pa.Table.from_pylist(rows, _READING_SCHEMA))


def append_rows(folder: Path, table: str, rows: Sequence[Mapping]) -> None:
    """Append rows to a dataset table as a new Parquet part file."""
    table_path = folder / f"{table}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    part_path = table_path / f"part-{len(list(table_path.iterdir()))}.parquet"
    pq.write_table(
        pa.Table.from_pylist(list(rows), pa.schema(ARROW_SCHEMAS[table])), part_path
    )


def write_dataset(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write all six input tables, empty unless rows are provided, and return the dataset path."""
    for table in ARROW_SCHEMAS:
        append_rows(folder, table, tables.get(table, []))
    return str(folder)


def write_text_files(folder: Path, file_contents: Mapping[str, str]) -> str:
    """Write UTF-8 files at paths relative to ``folder`` and return the folder path."""
    for name, text in file_contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def parse_json_object(text: str | None) -> dict | None:
    """Parse text as a single well-formed JSON object, returning None for anything else."""
    try:
        value = json.loads(text or "")
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def parse_csv_rows(text: str) -> list[dict]:
    """Parse CSV text into dicts keyed by header, skipping blank lines and empty cells."""
    header, *lines = text.removeprefix("\ufeff").splitlines() or [""]
    rows = csv.DictReader([header, *filter(str.strip, lines)])
    return [{name: cell for name, cell in row.items() if name and cell} for row in rows]


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return _arrow_to_rows(pq.read_table(f"{data_dir}/{table}.parquet"))


def query_rows(data_dir: str, query: str) -> list[dict]:
    """Run a DuckDB query against a dataset after expanding the shared relations and macros."""
    return _arrow_to_rows(_run_duckdb_query(data_dir, sql.expand_query(query)))


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with naive UTC timestamps regardless of the system time zone."""
    return _arrow_to_rows(df.toArrow())


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return _to_sorted_tuples(collect_rows(df.select(*columns) if columns else df))


def assert_same_rows(
    actual: Iterable[Mapping | tuple], expected: Iterable[Mapping | tuple]
) -> None:
    """Assert that two multisets of rows match, comparing columns by position with a floating-point tolerance."""
    actual_rows = _to_sorted_tuples(actual)
    expected_rows = _to_sorted_tuples(expected)
    for got, wanted in zip(actual_rows, expected_rows):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_reference_sql(
    result_df: DataFrame, job_name: str, data_dir: str
) -> None:
    """Assert that a job's result matches its reference SQL, ignoring columns the SQL omits."""
    actual = result_df.drop(*sql.get_omitted_columns(job_name)).toArrow()
    expected = _run_duckdb_query(data_dir, sql.get_job_sql(job_name))
    assert actual.column_names == expected.column_names
    assert_same_rows(_arrow_to_rows(actual), _arrow_to_rows(expected))


def _run_duckdb_query(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ARROW_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(table)
        return connection.sql(query).to_arrow_table()


def _arrow_to_rows(table: pa.Table) -> list[dict]:
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table
    ]
    return pa.table(columns, table.column_names).to_pylist()


def _to_sorted_tuples(rows: Iterable[Mapping | tuple]) -> list[tuple]:
    tuples = [tuple(row.values()) if isinstance(row, Mapping) else row for row in rows]
    return sorted(tuples, key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value: object) -> tuple:
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.9g}"))
    return (
        (0, 0)
        if value is None
        else (1, str(value) if isinstance(value, list) else value)
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return (math.isnan(got) and math.isnan(wanted)) or math.isclose(
            got, wanted, rel_tol=1e-9, abs_tol=1e-9
        )
    return got == wanted
