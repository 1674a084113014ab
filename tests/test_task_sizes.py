"""Test shuffle volume, I/O and per-task load using metrics from the Spark event log."""

import json
import random
from collections.abc import Callable
from datetime import datetime, timedelta
from typing import NamedTuple

import pytest

from airshed.lakehouse import Lakehouse
from airshed.operators import groups
from airshed.operators.wide import archive_to_wide
from airshed.plans.dataset import Dataset
from airshed.plans.jobs import JOBS
from airshed.storage.snapshots import read_latest_snapshot
from tests.support import (
    append_rows,
    assert_matches_reference_sql,
    make_record,
    collect_sorted_tuples,
    write_dataset,
)

STATIONS, HOURS = 8, 960
POLLUTANT_LABELS = {
    "pm25": "PM2.5",
    "pm10": "PM10",
    "no2": "NO2",
    "co": "CO",
    "ozone": "OZONE",
}
ARCHIVE_ROWS = LIVE_RECORDS = STATIONS * HOURS


class Task(NamedTuple):
    """Task metrics: input, shuffle read, shuffle write and output row counts, plus peak execution memory in bytes."""

    read: int
    fetched: int
    shuffled: int
    written: int
    memory: int


@pytest.fixture
def tasks_of(spark, tmp_path_factory) -> Callable[[Callable[[], object]], list[Task]]:
    """Return a function that runs an action and collects the metrics of its Spark tasks."""

    def collect_task_metrics(action: Callable[[], object]) -> list[Task]:
        log_dir = tmp_path_factory.mktemp("events")
        context = spark._jsc.sc()
        jvm = spark._jvm
        conf = (
            context.getConf()
            .set("spark.eventLog.compress", "false")
            .set("spark.eventLog.rolling.enabled", "false")
        )
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "step", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
        )
        context.listenerBus().waitUntilEmpty()
        listener.start()
        context.addSparkListener(listener)
        try:
            action()
            context.listenerBus().waitUntilEmpty()
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        return [
            Task(
                metrics["Input Metrics"]["Records Read"],
                metrics["Shuffle Read Metrics"]["Total Records Read"],
                metrics["Shuffle Write Metrics"]["Shuffle Records Written"],
                metrics["Output Metrics"]["Records Written"],
                metrics["Peak Execution Memory"],
            )
            for line in (log_dir / "step").read_bytes().splitlines()
            if (metrics := json.loads(line).get("Task Metrics"))
        ]

    return collect_task_metrics


@pytest.fixture(scope="module")
def hourly_dir(tmp_path_factory) -> str:
    """Write synthetic hourly data for one city, with one archive file and one live file per station."""
    input_dir = tmp_path_factory.mktemp("hourly")
    names = [f"S{index}" for index in range(STATIONS)]
    points = [
        (str(datetime(2020, 1, 12) + timedelta(hours=hour)), str(hour % 97))
        for hour in range(HOURS)
    ]
    for name in names:
        rows = [
            {
                "file_name": f"{name}.csv",
                "from_date": time,
                **dict.fromkeys(POLLUTANT_LABELS, level),
            }
            for time, level in points
        ]
        append_rows(input_dir, "archive_rows", rows)
        records = [
            make_record(station=name, last_update=time, avg_value=level)
            for time, level in points
        ]
        append_rows(
            input_dir, "live_envelopes", [{"records": [record]} for record in records]
        )
    common_fields = {
        "state": "North",
        "city": "Alder",
        "listed_at": datetime(2020, 1, 1),
    }
    return write_dataset(
        input_dir,
        station_registry=[
            {"file_name": n, "station_location": n, **common_fields} for n in names
        ],
    )


def test_harmonising_shuffles_each_wide_row_once(spark, tasks_of, hourly_dir):
    tasks = tasks_of(lambda: JOBS["harmonised_readings"](spark, hourly_dir))
    assert sum(task.shuffled for task in tasks) == ARCHIVE_ROWS + LIVE_RECORDS


def test_wide_rows_are_shuffled_once_for_validation_and_once_for_write(
    spark, tasks_of, hourly_dir, tmp_path
):
    tasks = tasks_of(
        lambda: JOBS["validated_daily_levels"](spark, hourly_dir, str(tmp_path))
    )
    duplicate_count = LIVE_RECORDS
    assert (
        sum(task.shuffled for task in tasks)
        < 2.2 * (ARCHIVE_ROWS + LIVE_RECORDS) + duplicate_count
    )
    assert (
        read_latest_snapshot(spark, f"{tmp_path}/valid_readings").count()
        == len(POLLUTANT_LABELS) * ARCHIVE_ROWS
    )
    rejected_df = read_latest_snapshot(spark, f"{tmp_path}/screened_out_readings")
    assert collect_sorted_tuples(
        rejected_df.groupBy("pollutant_id", "screen").count()
    ) == [("PM2.5", "repeat", duplicate_count)]


def test_maps_and_dashboards_do_not_rescan_fact_table(
    spark, tasks_of, hourly_dir, tmp_path
):
    dataset = Dataset(spark, hourly_dir)
    lakehouse = Lakehouse(spark, str(tmp_path))
    lakehouse.import_bronze(
        dataset.documents(), dataset.archive_rows(), dataset.registry()
    )
    lakehouse.refine()
    fact_count = len(POLLUTANT_LABELS) * ARCHIVE_ROWS + LIVE_RECORDS
    assert sum(task.read for task in tasks_of(lakehouse.refine_further)) < fact_count
    assert collect_sorted_tuples(
        lakehouse.read("backfilled_heatmap").selectExpr("sum(reading_count)")
    ) == [(fact_count,)]
    assert collect_sorted_tuples(
        lakehouse.read("dashboard_totals").selectExpr("sum(value_count)")
    ) == [(fact_count,)]


@pytest.mark.parametrize("name", ["station_name_matching", "registry_geography"])
def test_fuzzy_match_keys_are_distributed_across_tasks(spark, tasks_of, tmp_path, name):
    rng = random.Random(0)
    live_names = ["".join(rng.choices("abcdefghijklmnop", k=40)) for _ in range(600)]
    data_dir = write_dataset(
        tmp_path,
        live_envelopes=[
            {"records": [make_record(station=station) for station in live_names]}
        ],
        station_registry=[
            {"state": "North", "city": "Alder", "station_location": f"{station}z"}
            for station in live_names
        ],
    )
    matches = []
    tasks = tasks_of(
        lambda: matches.extend(
            collect_sorted_tuples(
                JOBS[name](spark, data_dir), "live_station", "edit_distance"
            )
        )
    )
    assert matches == [(station, 1) for station in sorted(live_names)]
    assert max(task.shuffled for task in tasks) < 300_000


def test_source_factors_shuffle_station_hours_instead_of_readings(
    spark, tasks_of, hourly_dir
):
    tasks = tasks_of(lambda: JOBS["pollution_source_factors"](spark, hourly_dir))
    assert sum(task.shuffled for task in tasks) < 1.1 * (
        2 * ARCHIVE_ROWS + LIVE_RECORDS
    )


@pytest.mark.parametrize(
    "name",
    [
        "all_layers_incremental_update",
        "unified_telemetry",
        "archive_silver_stream",
        "archive_restatement",
        "live_silver_stream",
        "rejected_records_quarantine",
    ],
)
def test_month_partitioned_writes_need_no_sort(
    spark, set_conf, tasks_of, hourly_dir, name
):
    set_conf("spark.sql.files.minPartitionNum", "1")
    write_tasks = [
        task
        for task in tasks_of(lambda: JOBS[name](spark, hourly_dir))
        if task.written > ARCHIVE_ROWS / 3
    ]
    assert {task.memory for task in write_tasks} == {0}


@pytest.mark.parametrize(("chosen", "used"), [("1g", "32m"), ("16k", "16k")])
def test_advisory_partition_size_is_capped(spark, set_conf, hourly_dir, chosen, used):
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", chosen)
    assert (
        Dataset(spark, hourly_dir).spark.conf.get(
            "spark.sql.adaptive.advisoryPartitionSizeInBytes"
        )
        == used
    )


def test_peer_bias_avoids_joining_hourly_rows_to_aggregates(
    spark, set_conf, tasks_of, hourly_dir
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    tasks = tasks_of(lambda: JOBS["station_peer_bias"](spark, hourly_dir).collect())
    assert sum(task.shuffled + task.written for task in tasks) < 2.1 * LIVE_RECORDS


@pytest.mark.parametrize(
    "name",
    [
        "hourly_gap_fill",
        "rolling_24h_average",
        "pollutant_correlation",
        "live_readings_upsert",
    ],
)
def test_task_size_stays_bounded_as_input_grows(
    spark, set_conf, tasks_of, hourly_dir, name
):
    set_conf("spark.sql.files.minPartitionNum", "1")
    set_conf("spark.sql.files.maxPartitionBytes", "128m")
    # Make each small file count as 8 MB when Spark plans input partitions.
    set_conf("spark.sql.files.openCostInBytes", "8m")
    tasks = tasks_of(lambda: JOBS[name](spark, hourly_dir).toArrow())
    assert max(task.read for task in tasks if task.shuffled) == 2 * HOURS


@pytest.mark.parametrize("name", ["station_name_matching", "registry_geography"])
def test_name_join_parallelism_scales_with_key_count(
    spark, set_conf, monkeypatch, tasks_of, tmp_path, name
):
    set_conf("spark.sql.shuffle.partitions", "2")
    monkeypatch.setattr(groups, "SHUFFLED_ROWS_PER_TASK", 20_000)
    rng = random.Random(0)
    live_names = ["".join(rng.choices("abcdefghijklmnop", k=40)) for _ in range(100)]
    live_names += [f"numberedsite{index:04d}" for index in range(100)]
    data_dir = write_dataset(
        tmp_path,
        live_envelopes=[
            {"records": [make_record(station=station) for station in live_names]}
        ],
        station_registry=[
            {"state": "North", "city": "Alder", "station_location": f"{station}z"}
            for station in live_names
        ],
    )
    matches = []
    tasks = tasks_of(
        lambda: matches.extend(
            collect_sorted_tuples(
                JOBS[name](spark, data_dir), "live_station", "edit_distance"
            )
        )
    )
    assert matches == [(station, 1) for station in sorted(live_names)]
    assert max(task.fetched for task in tasks) < 25_000


def test_fact_table_build_shuffles_only_wide_archive_rows(
    spark, tasks_of, hourly_dir, tmp_path
):
    tasks = tasks_of(
        lambda: JOBS["unified_telemetry"](spark, hourly_dir, str(tmp_path))
    )
    assert sum(task.shuffled for task in tasks) == ARCHIVE_ROWS
    facts_df = read_latest_snapshot(spark, f"{tmp_path}/unified_telemetry").filter(
        "month_start = trunc(observation_time, 'MM')"
    )
    assert facts_df.count() == len(POLLUTANT_LABELS) * ARCHIVE_ROWS + LIVE_RECORDS


def test_correlation_joins_and_groups_archive_once(
    spark, set_conf, monkeypatch, tasks_of, hourly_dir
):
    name = "pollutant_correlation"
    set_conf("spark.sql.shuffle.partitions", "1")
    monkeypatch.setattr(groups, "SHUFFLED_ROWS_PER_TASK", HOURS)
    tasks = tasks_of(
        lambda: assert_matches_reference_sql(
            JOBS[name](spark, hourly_dir), name, hourly_dir
        )
    )
    assert max(task.fetched for task in tasks) < 1.25 * HOURS
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    tasks = tasks_of(lambda: JOBS[name](spark, hourly_dir).collect())
    assert sum(task.shuffled for task in tasks) < 2.1 * ARCHIVE_ROWS


def test_upsert_parallelism_scales_with_row_count(
    spark, set_conf, monkeypatch, tasks_of, tmp_path
):
    name = "live_readings_upsert"
    input_dir = tmp_path / "input"
    store_dir = str(tmp_path / "store")
    set_conf("spark.sql.shuffle.partitions", "1")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(groups, "SHUFFLED_ROWS_PER_TASK", 500)
    data_dir = write_dataset(input_dir)
    backlog = [make_record(station=f"S{index}") for index in range(3000)] + [
        make_record()
    ] * 2000
    for records in (backlog, [make_record(avg_value="7")]):
        append_rows(
            input_dir,
            "live_envelopes",
            [{"source_file": f"{len(records)}.json", "records": records}],
        )
        tasks = tasks_of(
            lambda: assert_matches_reference_sql(
                JOBS[name](spark, data_dir, store_dir), name, data_dir
            )
        )
        assert max(task.fetched for task in tasks) < 600
    assert spark.conf.get("spark.sql.shuffle.partitions") == "1"
