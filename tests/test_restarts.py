"""Test that incremental jobs give the same result regardless of input batching or where they are interrupted."""

import random
from collections.abc import Iterator
from datetime import datetime
from pathlib import Path

import pytest

from airshed.plans.jobs import JOBS
from airshed.storage.tables import VersionedTable
from tests import awkward_data
from tests.support import (
    append_rows,
    query_rows,
    make_record,
    collect_sorted_tuples,
    write_dataset,
)

# Maps each incremental job to the source table that it consumes in batches.
SOURCE_TABLE_BY_JOB = {
    "land_poll_responses": "api_polls",
    "live_bronze_ingest": "landing_files",
    "archive_bronze_ingest": "archive_files",
    "registry_bronze_ingest": "archive_files",
    "archive_silver_stream": "archive_rows",
    "late_registration_replay": "archive_rows",
    "registry_upsert": "station_registry",
    "live_silver_stream": "live_envelopes",
    "critical_alerts_stream": "live_envelopes",
    "incremental_daily_refresh": "live_envelopes",
    "quality_rule_report": "live_envelopes",
    "rejected_records_quarantine": "live_envelopes",
    "live_readings_upsert": "live_envelopes",
    "approx_repeat_rate": "live_envelopes",
    **{name: "live_envelopes" for name in JOBS if name.startswith("stream_")},
}


def write_incremental_batches(
    folder: Path, table_name: str, num_batches: int
) -> Iterator[str]:
    """Write the edge-case dataset, appending one table's rows in out-of-order batches. Yield its path after each."""
    tables = awkward_data.tables()
    rows = tables.pop(table_name)
    random.Random(1).shuffle(rows)
    write_dataset(folder, **tables)
    for batch_index in range(num_batches):
        append_rows(folder, table_name, rows[batch_index::num_batches])
        yield str(folder)


def delete_last_commits(store_dir: Path) -> None:
    """Delete each stream's last checkpoint commit to simulate a crash between writing and committing a batch."""
    for commits_dir in store_dir.rglob("_checkpoint/commits"):
        last_batch_id = max(
            (int(path.name) for path in commits_dir.glob("[0-9]*")), default=None
        )
        for path in (
            commits_dir / f"{last_batch_id}",
            commits_dir / f".{last_batch_id}.crc",
        ):
            path.unlink(missing_ok=True)


def test_unregistered_rows_stay_on_hold(spark, awkward_dir, tmp_path):
    JOBS["late_registration_replay"](spark, awkward_dir, str(tmp_path))
    on_hold_df = VersionedTable(spark, f"{tmp_path}/on_hold/rows").read()
    expected = query_rows(
        awkward_dir, "SELECT file_name FROM archive_rows WHERE file_name = 'S5.CSV'"
    )
    assert collect_sorted_tuples(on_hold_df, "file_name") == [("S5.CSV",)] * len(
        expected
    )


def test_incremental_load_rewrites_only_affected_date_partitions(spark, tmp_path):
    def make_batch(load_day: int, observed_days: list[int], level: str) -> list[dict]:
        records = [
            make_record(last_update=f"0{day}-03-2024 10:00:00", avg_value=level)
            for day in observed_days
        ]
        return [
            {
                "source_file": f"{load_day}.json",
                "bronze_ingested_at": datetime(2024, 3, load_day),
                "records": records,
            }
        ]

    data_dir = write_dataset(
        tmp_path / "data", live_envelopes=make_batch(2, [1, 2], "10")
    )
    store_dir = tmp_path / "store"
    JOBS["incremental_daily_refresh"](spark, data_dir, str(store_dir))
    append_rows(tmp_path / "data", "live_envelopes", make_batch(3, [1, 3], "20"))
    for _ in range(2):
        summary_df = JOBS["incremental_daily_refresh"](spark, data_dir, str(store_dir))

    assert collect_sorted_tuples(summary_df, "city_daily_avg", "load_count") == [
        (10.0, 1),
        (15.0, 2),
        (20.0, 1),
    ]
    written_partitions = sorted(
        path.name for path in store_dir.glob("city_day_totals/version=*/date=*")
    )
    assert written_partitions == [
        "date=2024-03-01",
        "date=2024-03-01",
        "date=2024-03-02",
        "date=2024-03-03",
    ]


def test_resumed_run_scores_new_readings_against_updated_archive(spark, tmp_path):
    data_dir = tmp_path / "data"
    store_dir = f"{tmp_path}/store"
    assert JOBS["stream_baseline_anomalies"](
        spark, write_dataset(data_dir), store_dir
    ).isEmpty()
    history = [
        {"file_name": "A.csv", "from_date": "2020-01-01 00:00:00", "pm25": level}
        for level in ("9", "11") * 20
    ]
    append_rows(data_dir, "archive_rows", [*history, {**history[0], "pm25": "10"}])
    append_rows(
        data_dir,
        "station_registry",
        [
            {
                "file_name": "A",
                "state": "North",
                "city": "Alder",
                "station_location": "A1",
            }
        ],
    )
    append_rows(
        data_dir,
        "live_envelopes",
        [{"records": [make_record(avg_value="12"), make_record(avg_value="50")]}],
    )
    anomalies_df = JOBS["stream_baseline_anomalies"](spark, str(data_dir), store_dir)
    assert collect_sorted_tuples(
        anomalies_df, "baseline_avg", "baseline_stddev", "z_score"
    ) == [pytest.approx((10, 1, 40))]
