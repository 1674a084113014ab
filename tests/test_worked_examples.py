"""Test reports against hand-calculated results for small synthetic datasets."""

from datetime import date, datetime

from airshed.models.forecast import compute_forecast_errors
from airshed.plans.jobs import JOBS
from airshed.streaming.sinks import AppendTable
from tests.support import (
    assert_same_rows,
    make_record,
    collect_sorted_tuples,
    write_dataset,
)

REGISTRY_ENTRY = {
    "file_name": "A",
    "state": "North",
    "city": "Alder",
    "station_location": "A1",
}


def make_record_at_hour(
    hour: int, level: float, minute: int = 0, **fields: str
) -> dict:
    return make_record(
        last_update=f"01-03-2024 {hour:02d}:{minute:02d}:00",
        avg_value=str(level),
        **fields,
    )


def test_aqi_uses_max_rolling_8h_mean_for_ozone(spark, tmp_path):
    ozone_by_station = {
        "from eight": {hour: 200 if 8 <= hour < 16 else 10 for hour in range(24)},
        "from noon": {hour: 200 if 12 <= hour < 20 else 10 for hour in range(24)},
        "one hour": {hour: 200 if hour == 16 else 10 for hour in range(17)},
        "after a gap": {hour: 200 if hour == 23 else 10 for hour in (*range(16), 23)},
    }
    records = [
        make_record_at_hour(
            hour,
            level if pollutant == "OZONE" else 4,
            station=station,
            pollutant_id=pollutant,
        )
        for station, levels in ozone_by_station.items()
        for hour, level in levels.items()
        for pollutant in ("OZONE", "PM10", "NO2")
    ]
    # Each hour has equal weight, whether it has one reading or fifty: (23 * 4 + 2404) / 24 = 104.
    records += [
        make_record_at_hour(hour, 4, station="busy", pollutant_id=pollutant)
        for hour in range(1, 24)
        for pollutant in ("PM10", "NO2", "SO2")
    ]
    records += [
        make_record_at_hour(0, 2404, minute, station="busy", pollutant_id="PM10")
        for minute in range(50)
    ]
    aqi_df = JOBS["air_quality_index"](
        spark, write_dataset(tmp_path, live_envelopes=[{"records": records}])
    )
    expected = [
        ("from eight", 280.0, "poor"),
        ("from noon", 280.0, "poor"),
        ("one hour", 33.75, "good"),
        ("after a gap", 10.0, "good"),
        ("busy", 100 + 100 * 4 / 150, "moderate"),
    ]
    assert_same_rows(
        collect_sorted_tuples(aqi_df, "station", "index_value", "category"), expected
    )


def test_aggregates_levels_by_weather_and_by_month(spark, tmp_path):
    readings = [
        ("2020-01-05", "90", "0.1", "80"),
        ("2020-01-06", "70", "0.2", "71"),
        ("2020-02-01", "20", "5", "NA"),
    ]
    rows = [
        {
            "file_name": "A.csv",
            "from_date": f"{day} 00:00:00",
            "co": level,
            "wind_speed": wind_speed,
            "humidity": humidity,
        }
        for day, level, wind_speed, humidity in readings
    ]
    data_dir = write_dataset(
        tmp_path, archive_rows=rows, station_registry=[REGISTRY_ENTRY]
    )
    assert_same_rows(
        collect_sorted_tuples(
            JOBS["weather_profile"](spark, data_dir).drop("state", "pollutant_id")
        ),
        [("calm", "humid", 2, 80.0, 80 / 60), ("windy", None, 1, 20.0, 20 / 60)],
    )
    assert collect_sorted_tuples(JOBS["state_monthly_levels"](spark, data_dir)) == [
        ("North", "CO (mg/m3)", date(2020, 1, 1), 2, 80.0),
        ("North", "CO (mg/m3)", date(2020, 2, 1), 1, 20.0),
    ]


def test_revision_report_counts_false_and_late_alerts(spark, tmp_path):
    envelopes = [
        {
            "bronze_ingested_at": datetime(2024, 3, day),
            "records": [make_record_at_hour(*reading) for reading in enumerate(levels)],
        }
        for day, levels in ((2, [100, 70, 30, 10]), (3, [60, 90, 30]))
    ]
    report_df = JOBS["revision_report"](
        spark, write_dataset(tmp_path, live_envelopes=envelopes)
    )
    assert collect_sorted_tuples(report_df) == [
        ("North", "PM2.5", date(2024, 3, 1), 4, 2, 30.0, 1, 1)
    ]


def test_forecast_errors_per_pollutant_and_overall(spark):
    forecasts_df = spark.createDataFrame(
        [
            ("CO", 3.0, 2.0, 6.0),
            ("CO", 1.0, 4.0, 0.0),
            ("NO2", 15.0, 10.0, 10.0),
            ("NO2", 99.0, None, 0.0),
        ],
        "pollutant_id string, forecast double, actual double, baseline double",
    )
    expected = [
        (None, 3, 3.0, 8 / 3, 9 / 8),
        ("CO", 2, 2.0, 4.0, 0.5),
        ("NO2", 1, 5.0, 0.0, None),
    ]
    assert_same_rows(
        collect_sorted_tuples(compute_forecast_errors(forecasts_df)), expected
    )


def test_routes_each_record_to_silver_or_quarantine(spark, tmp_path):
    records = [
        make_record_at_hour(0, 1),
        make_record_at_hour(0, 2, station=None),
        make_record_at_hour(0, 3, latitude=None),
        make_record_at_hour(0, 4, pollutant_id=None),
    ]
    data_dir = write_dataset(tmp_path / "data", live_envelopes=[{"records": records}])
    rejected_df = JOBS["rejected_records_quarantine"](spark, data_dir, str(tmp_path))
    assert collect_sorted_tuples(rejected_df, "avg_value", "failed_rules") == [
        ("2", "valid_station"),
        ("4", "valid_pollutant"),
    ]
    assert collect_sorted_tuples(
        AppendTable(spark, f"{tmp_path}/live_readings").read(), "pollutant_avg"
    ) == [(1.0,), (3.0,)]


def test_means_preserve_precision_beyond_nine_decimal_places(spark, tmp_path):
    records = [
        make_record_at_hour(0, 1.0049999999, station="low"),
        make_record_at_hour(0, 80.0000000004, station="high", city="Birch"),
    ]
    data_dir = write_dataset(tmp_path, live_envelopes=[{"records": records}])
    assert collect_sorted_tuples(
        JOBS["daily_station_heatmap"](spark, data_dir), "daily_avg", "daily_max"
    ) == [(1, 1), (80, 80)]
    assert collect_sorted_tuples(
        JOBS["city_exceedance_days"](spark, data_dir), "city", "days_above"
    ) == [("Alder", 0), ("Birch", 1)]
    assert (
        collect_sorted_tuples(
            JOBS["stream_sliding_8h_levels"](spark, data_dir), "avg_level"
        )
        == [(80.0000000004,)] * 8
    )
