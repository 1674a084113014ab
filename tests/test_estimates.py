"""Tests that sketches and samples stay within their documented error bounds."""

import math
import statistics

from airshed.plans import monitoring, reports
from tests import awkward_data
from tests.support import query_rows, collect_rows, collect_sorted_tuples, write_dataset

USABLE_READINGS_SQL = "SELECT state, city, station, pollutant_id, observation_time, pollutant_avg FROM usable_readings"
SAMPLE_COLUMNS = ("city", "station", "observation_time", "pollutant_avg")


def test_approx_distinct_count_is_within_three_percent(spark, data_dir):
    query = """SELECT state, observation_time::DATE AS date,
        count(DISTINCT (city, station, pollutant_id, observation_time)) AS exact FROM live_readings GROUP BY ALL"""
    exact_counts = {
        (row["state"], row["date"]): row["exact"] for row in query_rows(data_dir, query)
    }
    for row in collect_rows(monitoring.approx_repeat_rate(spark, data_dir)):
        exact_count = exact_counts[row["state"], row["date"]]
        assert abs(row["observation_estimate"] - exact_count) <= max(
            2, 0.03 * exact_count
        )
        assert (
            row["repeat_share"]
            == 1 - row["observation_estimate"] / row["reading_count"]
            >= 0
        )


def test_sample_is_independent_of_row_order(spark, awkward_dir, tmp_path):
    reversed_dir = write_dataset(
        tmp_path, **{name: rows[::-1] for name, rows in awkward_data.tables().items()}
    )
    original_sample, reversed_sample = (
        collect_sorted_tuples(reports.stratified_reading_sample(spark, path))
        for path in (awkward_dir, reversed_dir)
    )
    assert original_sample == reversed_sample


def test_duplicate_readings_are_sampled_independently(spark, tmp_path):
    def make_row(day: int, level: int) -> dict:
        cells = dict.fromkeys(["pm25", "pm10", "no2", "co", "ozone"], str(level))
        return {
            "file_name": "A.csv",
            "from_date": f"2020-01-{day:02} 00:00:00",
            **cells,
        }

    rows = [make_row(1, 0)] * 3000 + [
        make_row(1 + level % 28, level) for level in range(1, 6001)
    ]
    data_dir = write_dataset(
        tmp_path, archive_rows=rows, station_registry=[{"file_name": "A"}]
    )
    levels = [
        row["pollutant_avg"]
        for row in collect_rows(reports.stratified_reading_sample(spark, data_dir))
    ]
    assert len(levels) == 500 and abs(levels.count(0) / 500 - 1 / 3) < 0.07
