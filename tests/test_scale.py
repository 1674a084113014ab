"""Test that jobs scale to large data through column pruning, minimal shuffles and skew handling."""

import random
import re
import statistics
from collections import Counter
from datetime import datetime, timedelta
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from airshed.operators import geography, readings, sensors, summaries
from airshed.operators.groups import compute_exact_median
from airshed.operators.joins import join_lookup
from airshed.operators.wide import readings_to_wide
from airshed.plans.dataset import Dataset
from airshed.plans.jobs import JOBS
from tests.support import (
    assert_matches_reference_sql,
    create_readings_df,
    make_record,
    collect_sorted_tuples,
    write_dataset,
)


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def lopsided_dir(tmp_path_factory) -> str:
    """Write a skewed synthetic archive in which one of 201 files holds a third of the rows."""
    rng = random.Random(0)
    stems = ["HOT"] * 100 + [f"S{index}" for index in range(200)]
    return write_dataset(
        tmp_path_factory.mktemp("lopsided"),
        archive_rows=[
            {
                "file_name": f"{stem}.csv",
                "from_date": str(day),
                "pm25": str(rng.random()),
            }
            for day in (datetime(2020, 1, 1) + timedelta(days) for days in range(200))
            for stem in stems
        ],
        station_registry=[
            {
                "file_name": stem,
                "state": "North",
                "city": "Alder",
                "station_location": stem,
            }
            for stem in set(stems)
        ],
        live_envelopes=[
            {"records": [make_record(station=stem) for stem in set(stems)]}
        ],
    )


@pytest.mark.parametrize(
    "name", ["archive_silver_stream", "unified_telemetry", "coordinate_backfill"]
)
def test_skewed_file_is_split_when_station_table_exceeds_broadcast_threshold(
    spark, set_conf, lopsided_dir, name
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "100")
    set_conf("spark.sql.shuffle.partitions", "64")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    set_conf("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "32k")
    rows_per_task = [
        pq.read_metadata(path).num_rows
        for path in JOBS[name](spark, lopsided_dir).inputFiles()
    ]
    assert sum(rows_per_task) >= 60_000 and max(rows_per_task) < 6_000


def test_only_hot_keys_are_salted(spark, set_conf, capsys):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.shuffle.partitions", "32")
    set_conf("spark.sql.adaptive.enabled", "false")
    lookup_df = spark.range(1000).selectExpr("id AS key", "-id AS value")
    uniform_df, skewed_df = (
        join_lookup(
            spark.range(30_000).selectExpr("id", f"{key_expr} AS key"),
            lookup_df,
            ["key"],
            ["id"],
        )
        for key_expr in ("id % 1000", "if(id % 3 = 0, 7, id % 1000)")
    )
    assert "Generate" not in get_query_plan(uniform_df, capsys)
    rows = collect_sorted_tuples(
        skewed_df.selectExpr("spark_partition_id()", "key + value")
    )
    assert (
        len(rows) == 30_000
        and {total for _, total in rows} == {0}
        and max(Counter(rows).values()) < 5_000
    )


def test_position_history_partitions_version_window_by_month(spark, capsys):
    times = [datetime(2020, 1, 1) + timedelta(days=3 * index) for index in range(100)]
    rows = [
        {"observation_time": time, "latitude": 28.0 + index % 2}
        for index, time in enumerate(times)
    ]
    history_df = geography.build_position_history(create_readings_df(spark, rows))
    assert collect_sorted_tuples(
        history_df, "version", "valid_from", "valid_to"
    ) == list(zip(range(1, 101), times, [*times[1:], None]))
    assert re.search(
        r"row_number\(\) windowspecdefinition\([^)]*month",
        get_query_plan(history_df, capsys),
    )


@pytest.fixture(scope="session")
def no_broadcasts(spark) -> SparkSession:
    """Return a session with automatic broadcast joins disabled, to simulate a very large station network."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_cleaning_and_alerting_need_no_shuffle(spark, network_dir, capsys):
    alerts_df = summaries.build_critical_alerts(
        readings.live_readings(Dataset(spark, network_dir).table("live_envelopes"))
    )
    assert "Exchange" not in get_query_plan(alerts_df, capsys)


def test_report_prunes_unused_source_columns(spark, network_dir, capsys):
    read_schemas = " ".join(
        re.findall(
            "ReadSchema: .*",
            get_query_plan(JOBS["top_states"](spark, network_dir), capsys),
        )
    )
    assert "avg_value" in read_schemas
    assert not re.search(
        "latitude|last_update|min_value|from_date|humidity|agency", read_schemas
    )


@pytest.mark.parametrize(
    "name",
    [
        "monthly_trend",
        "hourly_gap_fill",
        "rolling_24h_average",
        "stuck_sensor_runs",
        "interpolated_surface",
    ],
)
def test_reports_avoid_python_udfs_and_use_only_equi_joins(
    spark, network_dir, capsys, name
):
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop",
        get_query_plan(JOBS[name](spark, network_dir), capsys),
    )


def test_top_n_limit_is_applied_before_shuffle(spark, network_dir, capsys):
    assert "row_number(), 3, Partial" in get_query_plan(
        JOBS["daily_top_hotspots"](spark, network_dir), capsys
    )


def test_spikes_match_reference_when_stations_exceed_task_row_limit(spark, awkward_dir):
    spikes_df = sensors.spike_outliers(
        Dataset(spark, awkward_dir).all_side_by_side(), max_rows_per_task=300
    )
    assert_matches_reference_sql(spikes_df, "spike_outliers", awkward_dir)


@pytest.mark.parametrize("max_rows", [1000, 3])
def test_bucketed_medians_are_exact(spark, max_rows):
    rng = random.Random(0)
    groups = {
        key: [
            round(rng.gauss(0, 10 ** rng.randint(-1, 6)), 1)
            for _ in range(rng.randint(1, 40))
        ]
        for key in [None, *map(str, range(60))]
    }
    groups["steady"] = [rng.gauss(60, 1e-6) for _ in range(200)] + [60.1, 59.9]
    rows = [
        (key, value, count)
        for key, values in groups.items()
        for value, count in Counter(values).items()
    ]
    counts_df = spark.createDataFrame(rows, "key string, value double, copies long")
    medians = dict(
        collect_sorted_tuples(
            compute_exact_median(counts_df, ["key"], "value", "median", max_rows)
        )
    )
    assert medians == {key: statistics.median(values) for key, values in groups.items()}


def test_stuck_runs_are_merged_across_month_boundaries(spark):
    rng = random.Random(0)
    max_gap = timedelta(days=20)
    rows = []
    expected = []
    for pollutant in ("PM2.5", "CO", "SO2"):
        times = sorted(
            {
                datetime(2020, 1, 1) + timedelta(days=rng.randrange(3000))
                for _ in range(400)
            }
        )
        points = [(time, float(rng.random() < 0.2)) for time in times]
        rows += [
            {"pollutant_id": pollutant, "observation_time": time, "pollutant_avg": x}
            for time, x in points
        ]
        breaks = [
            n
            for n, (a, b) in enumerate(pairwise(points), start=1)
            if a[1] != b[1] or b[0] - a[0] > max_gap
        ]
        runs = [points[start:end] for start, end in pairwise([0, *breaks, len(points)])]
        expected += [
            (pollutant, run[0][0], run[-1][0], len(run), run[0][1])
            for run in runs
            if len(run) >= 3
        ]
    runs_df = sensors.detect_stuck_runs(
        readings_to_wide(create_readings_df(spark, rows)),
        min_points=3,
        max_gap_hours=24 * max_gap.days,
    )
    assert collect_sorted_tuples(runs_df.drop("state", "city", "station")) == sorted(
        expected
    )


def test_large_csv_text_keeps_all_lines_across_block_boundaries(spark, tmp_path):
    text = "CO (mg/m3)\n" + "\n".join(map(str, range(4001)))
    data_dir = write_dataset(
        tmp_path, archive_files=[{"file_path": "big.csv", "file_text": text}]
    )
    assert collect_sorted_tuples(
        JOBS["archive_all_measures_tall"](spark, data_dir), "value"
    ) == [(n,) for n in range(4001)]
