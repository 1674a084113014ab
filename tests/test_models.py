"""Test models against brute-force solutions, held-out data and synthetic data with known structure."""

import math
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from airshed.models import alert_risk, forecast, station_clusters
from airshed.plans import modelling
from airshed.plans.modelling import DEFAULT_TEST_DAY
from airshed.schemas import STATION_KEYS
from tests.support import (
    assert_same_rows,
    query_rows,
    create_readings_df,
    make_record,
    collect_rows,
    collect_sorted_tuples,
    write_dataset,
)


def test_adjusted_levels_match_full_least_squares_solution(spark, data_dir):
    means_by_pollutant = defaultdict(list)
    monthly_means_sql = """SELECT pollutant_id, to_json([state, city, station])::VARCHAR AS site,
        date_trunc('month', observation_time)::DATE AS month_start, avg(pollutant_avg) AS mean
        FROM usable_archive GROUP BY ALL"""
    for row in query_rows(data_dir, monthly_means_sql):
        means_by_pollutant[row["pollutant_id"]].append(row)

    expected = []
    for pollutant, rows in means_by_pollutant.items():
        means_pdf = pd.DataFrame(rows)
        months, sites = (
            pd.get_dummies(means_pdf[name], dtype=float)
            for name in ("month_start", "site")
        )
        design = np.hstack([months, sites])
        penalty = np.diag([0.0] * months.shape[1] + [1.0] * sites.shape[1])
        levels = np.linalg.solve(
            design.T @ design + penalty, design.T @ means_pdf["mean"]
        )
        for (month, group), level in zip(means_pdf.groupby("month_start"), levels):
            expected.append((pollutant, month, len(group), group["mean"].mean(), level))
    assert_same_rows(
        collect_rows(modelling.network_adjusted_trend(spark, data_dir)), expected
    )


def test_imputed_levels_match_per_file_ridge_regression(spark, data_dir):
    rows_by_file = defaultdict(list)
    numeric_columns = ", ".join(
        f"as_number({name}) AS {name}" for name in ("pm25", "pm10", "no2", "co")
    )
    for row in query_rows(
        data_dir, f"SELECT file_name, from_date, {numeric_columns} FROM archive_rows"
    ):
        file_name, time, *levels = row.values()
        target, *predictors = [
            math.log1p(x) if x is not None and 0 <= x < math.inf else None
            for x in levels
        ]
        if None not in predictors:
            rows_by_file[file_name].append((time, target, [1.0, *predictors]))

    expected = []
    for file_name, rows in rows_by_file.items():
        targets = np.array([target for _, target, _ in rows if target is not None])
        design = np.array(
            [predictors for _, target, predictors in rows if target is not None]
        )
        can_fit = len(targets) >= 30
        weights = can_fit and np.linalg.solve(
            design.T @ design + np.diag([0, 0.1, 0.1, 0.1]), design.T @ targets
        )
        for time, target, predictors in rows:
            if target is None:
                expected.append(
                    (
                        file_name,
                        time,
                        len(targets),
                        math.expm1(weights @ predictors) if can_fit else None,
                    )
                )
    assert_same_rows(
        collect_rows(modelling.pm25_imputation_model(spark, data_dir)), expected
    )


def test_forecast_beats_series_mean_on_held_out_day(spark, network_dir):
    hourly = modelling.next_day_forecast(spark, network_dir).toArrow().to_pandas()
    assert (
        np.isfinite(hourly.forecast).all()
        and (hourly.forecast >= 0).all()
        and hourly.actual.count() >= 1000
    )
    assert (hourly.forecast - hourly.actual).abs().mean() < 0.95 * (
        hourly.baseline - hourly.actual
    ).abs().mean()


def test_risk_model_beats_base_rate_and_persistence_on_held_out_day(spark, network_dir):
    hourly = modelling.alert_risk_model(spark, network_dir).toArrow().to_pandas()
    outcome = hourly.exceeded.astype(float)
    assert hourly.probability.between(0, 1).all() and len(hourly) >= 1000
    persistence_error = (hourly.exceeded != (hourly.current_peak > 80)).mean()
    assert ((hourly.probability - outcome) ** 2).mean() < min(
        outcome.var(ddof=0), persistence_error
    )


def create_three_day_readings(spark, spike_start: datetime | None = None):
    """Create hourly readings for four stations through the test day, scaled by 10 from `spike_start` if given."""
    rows = []
    for hour in range(72):
        time = datetime(2024, 2, 29) + timedelta(hours=hour)
        factor = 10 if spike_start and time >= spike_start else 1
        for site in range(4):
            level = factor * (
                75 + 30 * math.sin(hour / 4 + site) + (7 * hour + site) % 11
            )
            rows.append(
                {
                    "station": f"S{site}",
                    "observation_time": time,
                    "pollutant_avg": level,
                }
            )
    return create_readings_df(spark, rows)


def test_forecast_day_readings_do_not_leak_into_forecast(spark):
    original_df, perturbed_df = (
        forecast.forecast_day(create_three_day_readings(spark, start), DEFAULT_TEST_DAY)
        for start in (None, datetime(2024, 3, 2))
    )
    assert_same_rows(
        collect_rows(original_df.drop("actual")),
        collect_rows(perturbed_df.drop("actual")),
    )


def test_future_readings_do_not_leak_into_alert_risk(spark):
    original_df, perturbed_df = (
        alert_risk.alert_risk(create_three_day_readings(spark, start), DEFAULT_TEST_DAY)
        .where("hour(hour_start) < 6")
        .drop("exceeded")
        for start in (None, datetime(2024, 3, 2, 6))
    )
    assert_same_rows(collect_rows(original_df), collect_rows(perturbed_df))


def test_stations_are_assigned_to_nearest_centroid(spark, data_dir):
    profiles_sql = """SELECT state, city, station, list(level ORDER BY hour_of_day) AS levels FROM (
        SELECT state, city, station, hour(observation_time) AS hour_of_day, avg(pollutant_avg) AS level
        FROM usable_archive WHERE pollutant_id = 'PM2.5 (ug/m3)' GROUP BY ALL
    ) GROUP BY ALL HAVING count(*) = 24"""
    levels = {
        tuple(map(row.get, STATION_KEYS)): np.array(row["levels"])
        for row in query_rows(data_dir, profiles_sql)
    }
    actual = {
        tuple(map(row.get, STATION_KEYS)): row
        for row in collect_rows(modelling.station_profile_clusters(spark, data_dir))
    }
    assert actual.keys() == levels.keys()

    profiles = np.array(
        [levels[station] / levels[station].mean() for station in actual]
    )
    clusters = np.array([row["cluster"] for row in actual.values()])
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[clusters == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert [row["distance"] for row in actual.values()] == pytest.approx(
        distances.min(axis=1), abs=1e-9
    )


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    totals_df = spark.range(24 * 10).selectExpr(
        "'North' AS state",
        "'Alder' AS city",
        "string(id DIV 24) AS station",
        "id % 24 AS hour_of_day",
        "double((1 + id DIV 24) * if(id < 48, 1, 1 + id % 24)) AS level_sum",
        "1 AS value_count",
    )
    sizes_df = station_clusters.cluster_stations(totals_df).groupBy("cluster").count()
    assert collect_sorted_tuples(sizes_df) in ([(0, 2), (1, 8)], [(0, 8), (1, 2)])


def test_source_factors_recover_synthetic_sources(spark, tmp_path):
    pollutants = ["PM2.5", "PM10", "NO2", "CO", "OZONE", "SO2", "NH3"]
    emissions = {
        "traffic": [5, 5, 30, 1, 0, 0, 0],
        "dust and smoke": [30, 60, 0, 0, 0, 0, 0],
        "photochemical": [0, 0, 0, 0, 25, 0, 0],
        "industry": [3, 3, 3, 0, 0, 20, 0],
        "farming and waste": [0, 0, 0, 0, 0, 0, 10],
    }
    rng = np.random.default_rng(0)
    records = []
    means = {}
    for index, source in enumerate(emissions):
        strengths = rng.gamma(1 + 2 * np.eye(5)[index], size=(600, 5))
        levels = pd.DataFrame(
            strengths @ np.array(list(emissions.values())), columns=pollutants
        )
        if source == "industry":
            levels = levels.drop(columns="OZONE")
            levels.loc[0, "SO2"] = 99_999
        means[source] = levels.mean()
        for (hour, pollutant), level in levels.stack().items():
            time = str(datetime(2024, 1, 1) + timedelta(hours=hour))
            records.append(
                make_record(
                    station=source,
                    pollutant_id=pollutant,
                    last_update=time,
                    avg_value=str(level),
                )
            )
    data_dir = write_dataset(tmp_path, live_envelopes=[{"records": records}])
    shares = modelling.pollution_source_factors(spark, data_dir).toArrow().to_pandas()

    by_station = shares.pivot(index="station", columns="source", values="share")
    assert list(by_station.idxmax(axis=1)) == list(by_station.index)
    assert list(by_station.sum(axis=1)) == pytest.approx([1] * 5)
    assert shares.misfit.max() < 0.05
    totals = shares.groupby("station")[
        ["pm25", "pm10", "no2", "co", "ozone", "so2", "nh3"]
    ].sum(min_count=1)
    assert np.allclose(
        totals, pd.DataFrame(means).T.loc[totals.index, pollutants], equal_nan=True
    )


def test_risk_model_learns_from_only_fifty_examples(spark):
    # The level flips every three hours, so a persistence baseline would always be wrong.
    rows = [
        {
            "observation_time": DEFAULT_TEST_DAY + timedelta(hours=hour),
            "pollutant_avg": 150.0 if hour // 3 % 2 else 30.0,
        }
        for hour in range(-53, 12)
    ]
    risks = collect_rows(
        alert_risk.alert_risk(create_readings_df(spark, rows), DEFAULT_TEST_DAY)
    )
    assert len(risks) == 9 and all(
        abs(row["probability"] - row["exceeded"]) < 0.2 for row in risks
    )
