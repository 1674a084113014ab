"""Tests for the medallion pipeline and CLI, using synthetic files with hand-calculated expected results."""

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from airshed.cli import main
from airshed.lakehouse import TABLES, Lakehouse
from airshed.plans import layers, sql
from airshed.plans.jobs import JOBS
from airshed.schemas import ARCHIVE_HEADERS, RECORD_FIELDS
from airshed.streaming.sinks import await_fresh_trigger
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    parse_csv_rows,
    parse_json_object,
    query_rows,
    make_record,
    read_table_rows,
    collect_sorted_tuples,
    write_dataset,
    write_text_files,
)

FIELDS = (
    "station",
    "latitude",
    "longitude",
    "last_update",
    "pollutant_id",
    "min_value",
    "max_value",
    "avg_value",
)
NORTH_RECORDS = [
    ("A1", "28.5", "77.25", "05-03-2024 10:00:00", "PM2.5", "90", "150", "120"),
    ("A1", "28.5", "77.25", "05-03-2024 10:00:00", "PM2.5", "90", "150", "120"),
    ("A1", "28.5", "77.25", "2024-03-05 10:00:00", "NO2", "60", "95", "80"),
    ("A2", "NA", "77.5", "05-03-2024 11:00:00", "PM10", "70", "99", "80.004"),
    (None, "28.5", "77.25", "05-03-2024 10:00:00", "PM2.5", "1", "999", "500"),
]
SOUTH_RECORDS = [
    ("B1", "13.0", "80.25", "05-03-2024 10:00:00", None, "1", "999", "500"),
    ("B1", "13.0", "80.25", "05-03-2024 10:00:00", "CO", "NA", "NA", "NA"),
    ("B1", "13.0", "80.25", "yesterday", "NO2", "10", "30", "20"),
    ("B1", "13.0", "80.25", "05-03-2024 23:59:59", "NO2", "20", "50", "40"),
    ("B1", "13.5", "80.5", "06-03-2024 00:00:00", "NO2", "5", "15", "10"),
]
STATION_CSV = """From Date,PM2.5 (ug/m3),PM10 (ug/m3),NO2 (ug/m3),CO (mg/m3),Ozone (ug/m3)
2015-01-01 00:00:00,100,200,30,1.5,
2015-01-01 01:00:00,50,,NA,0.5,
2015-01-01 02:00:00,,,,,
"""
REORDERED_CSV = "From Date,Ozone (ug/m3),PM10 (ug/m3),PM2.5 (ug/m3),Extra\n2015-02-01 00:00:00,12,,40,7\n"
REGISTRY_HEADER = "file_name,state,city,station_location\n"
EXPECTED_ROW_COUNTS = dict(zip(TABLES, [3, 7, 2, 8, 8, 3, 4, 2, 16, 13]))


def document(state: str, city: str, rows: list[tuple], **extra_fields) -> str:
    records = [
        make_record(state=state, city=city, **dict(zip(FIELDS, row))) for row in rows
    ]
    return json.dumps({"records": records, **extra_fields}, indent=2)


def write_raw_files(folder: Path) -> tuple[str, str]:
    landing_files = {
        "year=2024/month=03/day=05/a.json": document("North", "Alder", NORTH_RECORDS),
        "year=2024/month=03/day=06/b.json": document("South", "Birch", SOUTH_RECORDS),
        "year=2024/month=03/day=06/c.json": document("South", "Birch", []),
    }
    archive_files = {
        "N001.csv": STATION_CSV,
        "S001.csv": REORDERED_CSV,
        "Z999.csv": STATION_CSV,
        "station_info/stations.csv": REGISTRY_HEADER
        + "N001,North,Alder,A1\nS001,South,Birch,B9\n",
    }
    return write_text_files(folder / "landing", landing_files), write_text_files(
        folder / "archive", archive_files
    )


def get_row_counts(lakehouse: Lakehouse) -> dict[str, int]:
    return dict(collect_sorted_tuples(lakehouse.contents(), "table_name", "row_count"))


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("lakehouse")
    landing_dir, archive_dir = write_raw_files(folder)
    main(
        [
            "update",
            f"{folder}/root",
            "--landing",
            landing_dir,
            "--archive",
            archive_dir,
            "--schema-prefix",
            "worked",
        ]
    )
    return f"{folder}/root"


def test_all_ten_tables_are_built(spark, root):
    assert get_row_counts(Lakehouse(spark, root)) == EXPECTED_ROW_COUNTS


def test_alerts_apply_threshold_before_rounding_and_keep_duplicates(spark, root):
    alerts = collect_sorted_tuples(
        spark.table("worked_gold.critical_alerts_stream"), "station", "pollutant_avg"
    )
    assert alerts == [("A1", 120.0), ("A1", 120.0), ("A2", 80.0)]


def test_city_summary_counts_readings_and_keeps_null_dates(spark, root):
    assert collect_sorted_tuples(spark.table("worked_gold.daily_city_summary")) == [
        ("North", "Alder", date(2024, 3, 5), 100.0, 150.0, 4),
        ("South", "Birch", None, 20.0, 30.0, 1),
        ("South", "Birch", date(2024, 3, 5), 40.0, 50.0, 2),
        ("South", "Birch", date(2024, 3, 6), 10.0, 15.0, 1),
    ]


def test_bronze_preserves_source_column_names(spark, root):
    archive_df = spark.table("worked_bronze.archive_lines").filter(
        "file_name = 'S001.csv'"
    )
    assert collect_sorted_tuples(
        archive_df, "`PM2.5 (ug/m3)`", "`Ozone (ug/m3)`", "Extra"
    ) == [("40", "12", "7")]


def test_tables_are_published_by_layer_with_quality_property_and_comment(spark, root):
    for name, info in TABLES.items():
        details = dict(
            collect_sorted_tuples(
                spark.sql(f"DESCRIBE EXTENDED worked_{info.layer}.{name}"),
                "col_name",
                "data_type",
            )
        )
        assert details["Comment"] == info.comment
        assert f"quality={info.layer}" in details["Table Properties"]
        assert f"{root}/{info.layer}/{name}" in details["Location"]


def test_dashboards_read_precomputed_totals(spark, root, tmp_path):
    main(["dashboard", "top_states", root, "--output", f"{tmp_path}/top"])
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/top")) == [
        ("North", 1, 78.2, 10),
        ("South", 2, 24.4, 5),
    ]
    trend_df = Lakehouse(spark, root).dashboard("monthly_trend")
    assert all("dashboard_totals" in path for path in trend_df.inputFiles())
    assert (date(2015, 1, 1), "PM2.5 (ug/m3)", 75.0, 2) in collect_sorted_tuples(
        trend_df
    )


def test_update_publishes_backfilled_heatmap_and_rule_counts(spark, root):
    heatmap_df = spark.table("worked_gold.backfilled_heatmap").filter(
        "pollutant_id = 'PM2.5 (ug/m3)'"
    )
    assert collect_sorted_tuples(
        heatmap_df, "latitude", "longitude", "daily_avg", "backfilled_count"
    ) == [(28.5, 77.25, 75.0, 2)]
    assert collect_sorted_tuples(
        spark.table("worked_gold.geography"), "station", "latitude"
    ) == [("A1", 28.5), ("B1", 13.5)]
    assert collect_sorted_tuples(
        spark.table("worked_gold.rule_counts"), "rule_name", "passed", "failed"
    ) == [
        (name, 9, 1)
        for name in ("valid_coordinates", "valid_pollutant", "valid_station")
    ]


def test_new_reading_rewrites_one_partition_and_station_move_refreshes_heatmap(
    spark, tmp_path
):
    source_dirs = write_raw_files(tmp_path)
    root = tmp_path / "root"
    lakehouse = Lakehouse(spark, str(root))
    lakehouse.update(*source_dirs, schema_prefix="monthly")
    write_text_files(
        tmp_path,
        {"landing/y/m/d/same.json": document("North", "Alder", NORTH_RECORDS[:1])},
    )
    lakehouse.update(*source_dirs, schema_prefix="monthly")
    assert [path.name for path in root.glob("gold/*/version=*2/month_start=*")] == [
        "month_start=2024-03-01"
    ] * 3
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in root.glob("gold/unified_telemetry/**/*.parquet")
        )
        == 17
    )

    relocated_record = (
        "A1",
        "29.0",
        "78.0",
        "09-03-2024 10:00:00",
        "PM2.5",
        "1",
        "3",
        "2",
    )
    write_text_files(
        tmp_path,
        {"landing/y/m/d/moved.json": document("North", "Alder", [relocated_record])},
    )
    lakehouse.update(*source_dirs, schema_prefix="monthly")
    lakehouse.refine_further()
    heatmap_df = spark.table("monthly_gold.backfilled_heatmap").filter(
        "backfilled_count > 0"
    )
    assert set(collect_sorted_tuples(heatmap_df, "latitude", "longitude")) == {
        (29.0, 78.0)
    }
    assert collect_sorted_tuples(
        lakehouse.read("rule_counts").filter("rule_name = 'valid_station'"), "passed"
    ) == [(1,), (1,), (9,)]

    rebuilt = Lakehouse(spark, f"{tmp_path}/rebuilt", bronze_root=str(root))
    rebuilt.refine()
    rebuilt.refine_further()
    for name in (
        "unified_telemetry",
        "daily_station_heatmap",
        "backfilled_heatmap",
        "dashboard_totals",
    ):
        assert_same_rows(
            *(
                collect_sorted_tuples(instance.read(name).drop("silver_processed_at"))
                for instance in (lakehouse, rebuilt)
            )
        )


def test_streaming_query_alerts_on_newly_arrived_files(spark, tmp_path):
    landing_dir = write_text_files(tmp_path / "landing", {"y/m/d/cut.json": "{"})
    lakehouse = Lakehouse(spark, f"{tmp_path}/root")
    query = lakehouse.follow(landing_dir, every_seconds=0.1)
    try:
        await_fresh_trigger(query)
        write_text_files(
            tmp_path / "arriving",
            {"a.json": document("North", "Alder", NORTH_RECORDS[:1], revision=2)},
        )
        (tmp_path / "arriving/a.json").rename(tmp_path / "landing/y/m/d/a.json")
        await_fresh_trigger(query)
        assert collect_sorted_tuples(
            lakehouse.read("critical_alerts_stream"), "source_file"
        ) == [("y/m/d/a.json",)]
    finally:
        query.stop()
    write_text_files(
        tmp_path / "landing",
        {"y/m/d/b.json": document("North", "Alder", NORTH_RECORDS[:1])},
    )
    main(["follow", f"{tmp_path}/root", "--landing", landing_dir])
    assert collect_sorted_tuples(
        lakehouse.read("critical_alerts_stream"), "source_file"
    ) == [("y/m/d/a.json",), ("y/m/d/b.json",)]


def test_jobs_accept_lakehouse_root_as_input(spark, root):
    backfilled_df = JOBS["coordinate_backfill"](spark, root).filter("backfilled")
    assert (
        collect_sorted_tuples(backfilled_df, "station", "latitude", "longitude")
        == [("A1", 28.5, 77.25)] * 6
    )
    alerts_df = JOBS["stream_alerts_once"](spark, root)
    assert collect_sorted_tuples(alerts_df, "station", "pollutant_avg") == [
        ("A1", 120.0),
        ("A2", 80.004),
    ]
    registry_df = JOBS["registry_upsert"](spark, root).filter("listed_at IS NOT NULL")
    assert collect_sorted_tuples(registry_df, "file_name", "station_location") == [
        ("N001", "A1"),
        ("S001", "B9"),
    ]


def test_silver_and_gold_can_be_rebuilt_from_bronze_alone(spark, root, tmp_path):
    rebuilt = Lakehouse(spark, str(tmp_path), bronze_root=root)
    assert rebuilt.refine() == {
        "records": 10,
        "valid_station": 1,
        "valid_pollutant": 1,
        "valid_coordinates": 1,
    }
    assert get_row_counts(rebuilt) == EXPECTED_ROW_COUNTS


def test_rerun_is_idempotent_and_resumes_interrupted_update(
    spark, tmp_path, failing_write, capsys
):
    raw_dir = tmp_path / "raw files é+"
    root = f"{tmp_path}/root"
    source_dirs = write_raw_files(raw_dir)
    lakehouse = Lakehouse(spark, root)
    for _ in range(2):
        lakehouse.run(*source_dirs, schema_prefix="growing")
    assert get_row_counts(lakehouse) == EXPECTED_ROW_COUNTS
    assert lakehouse.superseded() == []

    new_files = {
        "landing/year=2024/month=03/day=07/d.json": document(
            "West", "Cedar", NORTH_RECORDS[:1], revision=2
        ),
        "archive/W001.csv": REORDERED_CSV,
        "archive/station_info/more.csv": REGISTRY_HEADER
        + "W001,West,Cedar,C1\nZ999,West,Cedar,C2\n",
    }
    write_text_files(raw_dir, new_files)
    with failing_write("daily_station_heatmap"):
        lakehouse.run(*source_dirs, schema_prefix="growing")
    Lakehouse(spark, root).run(*source_dirs, schema_prefix="growing")

    published_counts = [
        spark.table(f"growing_{info.layer}.{name}").count()
        for name, info in TABLES.items()
    ]
    assert published_counts == [4, 8, 4, 9, 10, 4, 5, 3, 19, 16]
    assert collect_sorted_tuples(
        spark.table("growing_bronze.live_documents"), "revision"
    ) == [(None,)] * 3 + [(2,)]
    main(["superseded", root])
    assert capsys.readouterr().out.count("version=000000001") == 4


def build_expected_bronze_rows(data_dir: str) -> dict[str, list[dict]]:
    """Build the expected bronze rows from a dataset's raw files using Python's JSON and CSV parsers."""
    bronze_rows = {"live_envelopes": [], "archive_rows": [], "station_registry": []}
    for file in read_table_rows(data_dir, "landing_files"):
        if (
            file["file_path"].count("/") == 3
            and file["file_path"].endswith(".json")
            and file["file_text"].strip()
        ):
            raw_records = (parse_json_object(file["file_text"]) or {}).get("records")
            raw_records = (
                [record for record in raw_records if isinstance(record, dict)]
                if isinstance(raw_records, list)
                else []
            )
            records = [
                {
                    key: str(record[key])
                    for key in RECORD_FIELDS
                    if record.get(key) is not None
                }
                for record in raw_records
            ]
            bronze_rows["live_envelopes"].append(
                {"source_file": file["file_path"], "records": records}
            )
    for file in read_table_rows(data_dir, "archive_files"):
        folder, _, name = file["file_path"].rpartition("/")
        for row in parse_csv_rows(file["file_text"]):
            if folder == "station_info":
                bronze_rows["station_registry"].append({**row, "start_year": None})
            elif not folder and name.endswith(".csv"):
                cells = {
                    column: row.get(header)
                    for column, header in ARCHIVE_HEADERS.items()
                }
                bronze_rows["archive_rows"].append({"file_name": name, **cells})
    return bronze_rows


def compute_control_totals(data_dir: str) -> list[tuple]:
    """Compute the expected ``Lakehouse.contents`` rows, using a dataset's ingested tables as the bronze layer."""
    bronze_sources = {
        "live_documents": "live_envelopes",
        "archive_lines": "archive_rows",
        "registry_lines": "station_registry",
    }
    totals = []
    for name, info in TABLES.items():
        relation = (
            f"({sql.get_job_sql(name)})"
            if info.layer == "gold"
            else bronze_sources.get(name, name)
        )
        level_expr = info.level_column or "NULL::DOUBLE"
        (aggregates,) = query_rows(
            data_dir,
            f"SELECT count(*), sum({level_expr}) FILTER (isfinite({level_expr})) FROM {relation}",
        )
        totals.append((name, info.layer, *aggregates.values()))
    return totals


def test_full_build_matches_reference_parsers_and_sql(spark, data_dir, tmp_path):
    expected = compute_control_totals(
        write_dataset(tmp_path, **build_expected_bronze_rows(data_dir))
    )
    assert_same_rows(
        collect_sorted_tuples(layers.all_layers_build(spark, data_dir)), expected
    )


def write_combined_dataset(data_dir: str, folder: Path) -> str:
    """Write a dataset that combines the already ingested rows with rows parsed from the raw files."""
    new_rows = build_expected_bronze_rows(data_dir)
    existing_rows = {name: read_table_rows(data_dir, name) for name in new_rows}
    # Archive rows with no registry match in the first run are not retried, so give them a join key that never matches.
    registered_stems = {
        entry["file_name"] for entry in existing_rows["station_registry"]
    }
    for row in existing_rows["archive_rows"]:
        if row["file_name"].replace(".csv", "") not in registered_stems:
            row["file_name"] = "never registered"
    return write_dataset(
        folder, **{name: existing_rows[name] + new_rows[name] for name in new_rows}
    )


def test_incremental_update_appends_raw_files_to_ingested_tables(
    spark, data_dir, tmp_path
):
    updated_totals = compute_control_totals(write_combined_dataset(data_dir, tmp_path))
    expected = [
        (before[0], before[2], after[2])
        for before, after in zip(compute_control_totals(data_dir), updated_totals)
    ]
    assert_same_rows(
        collect_sorted_tuples(layers.all_layers_incremental_update(spark, data_dir)),
        expected,
    )


def test_heatmap_after_two_updates_matches_full_recompute(spark, data_dir, tmp_path):
    heatmap_df = layers.all_layers_map_publish(spark, data_dir)
    assert_matches_reference_sql(
        heatmap_df, "backfilled_heatmap", write_combined_dataset(data_dir, tmp_path)
    )


def test_cli_lists_and_runs_jobs(spark, awkward_dir, tmp_path, capsys):
    main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    main(["run", "state_ranking", awkward_dir, "--store", str(tmp_path)])
    assert "state_overall_avg" in capsys.readouterr().out
    assert (tmp_path / "state_ranking").is_dir()
    with pytest.raises(SystemExit, match="takes no --day"):
        main(["run", "top_states", awkward_dir, "--day", "2024-03-01"])
