"""Test name matching, nearest neighbours and connected components against brute force on dense synthetic networks."""

import math
import random
from collections import defaultdict
from string import ascii_lowercase, ascii_uppercase

from airshed.operators.components import connected_components
from airshed.operators.maps import find_hotspot_regions
from airshed.operators.neighbours import find_nearest_stations
from airshed.operators.station_names import find_candidate_names, match_station_names
from airshed.plans import places
from tests.support import (
    assert_same_rows,
    query_rows,
    create_readings_df,
    make_record,
    collect_rows,
    collect_sorted_tuples,
    write_dataset,
)


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[j + 1] + 1,
                    prev_costs[j] + (source_char != target_char),
                )
            )
    return costs[-1]


def find_closest_names(
    data_dir: str, candidate_table: str = "live_readings"
) -> list[tuple]:
    """Return each registry station's best match and edit distance by comparing it with every name in its city."""

    def normalise(name: str) -> str:
        return name.split(" - ")[0].translate(
            str.maketrans(ascii_uppercase, ascii_lowercase, " ,")
        )

    candidates, expected = defaultdict(list), []
    for row in query_rows(
        data_dir, f"SELECT DISTINCT state, city, station FROM {candidate_table}"
    ):
        candidates[row["state"], row["city"]].append(row["station"])
    for row in query_rows(
        data_dir, "SELECT DISTINCT state, city, station_location FROM station_registry"
    ):
        state, city, name = row.values()
        if None not in row.values():
            scores = [
                (edit_distance(normalise(name), normalise(other)), other != name, other)
                for other in candidates[state, city]
            ]
            distance, _, best_match = min(
                (score for score in scores if score[0] <= 2), default=(None, None, None)
            )
            expected.append((state, city, name, best_match, distance))
    return expected


def test_registry_names_match_closest_live_name(spark, data_dir):
    assert_same_rows(
        collect_rows(places.station_name_matching(spark, data_dir)),
        find_closest_names(data_dir),
    )


def test_name_matching_handles_any_name_length_and_edit_position(spark, tmp_path):
    rng = random.Random(0)
    names = [
        "".join(rng.choices("abcÉ🌳", k=length))
        for length in [0, 1, 3, 5, 8, 15, 16, 17, 31, 50] * 3
    ]

    def add_typos(name: str) -> str:
        for _ in range(rng.randint(1, 3)):
            position = rng.randint(0, len(name))
            name = (
                name[:position]
                + rng.choice(["", "a", "z"])
                + name[position + rng.randint(0, 1) :]
            )
        return name

    registry = [
        {"state": "North", "city": "Alder", "station_location": add_typos(name)}
        for name in names * 8
    ]
    documents = [{"records": [make_record(station=name) for name in names]}]
    data_dir = write_dataset(
        tmp_path, station_registry=registry, live_envelopes=documents
    )
    assert_same_rows(
        collect_rows(places.station_name_matching(spark, data_dir)),
        find_closest_names(data_dir),
    )


def test_geocoded_stations_keep_registry_spelling(spark, tmp_path):
    latitudes = {"Mill Road - NEB": "28.5", "Quay": "13", "Pond": None}
    live_records = [
        make_record(station=name, latitude=latitude)
        for name, latitude in latitudes.items()
    ]
    names = ["MILL ROAD", "Key", "Quai", "Pond"]
    registry = [
        {"state": "North", "city": "Alder", "station_location": name} for name in names
    ]
    data_dir = write_dataset(
        tmp_path, station_registry=registry, live_envelopes=[{"records": live_records}]
    )
    geocoded = collect_sorted_tuples(
        places.registry_geography(spark, data_dir),
        "station",
        "latitude",
        "edit_distance",
    )
    assert geocoded == [("MILL ROAD", 28.5, 0), ("Quai", 13.0, 1)]


def test_registry_stations_use_closest_name_with_known_coordinates(spark, data_dir):
    positions = {
        tuple(row.values())[:3]: row
        for row in query_rows(data_dir, "SELECT * FROM known_positions")
    }
    expected = [
        (
            state,
            city,
            name,
            positions[state, city, match]["latitude"],
            positions[state, city, match]["longitude"],
            match,
            distance,
        )
        for state, city, name, match, distance in find_closest_names(
            data_dir, "known_positions"
        )
        if match is not None
    ]
    assert_same_rows(collect_rows(places.registry_geography(spark, data_dir)), expected)


def test_nearest_stations_are_exact_in_dense_and_sparse_areas(spark):
    def haversine_km(
        origin: tuple[float, float], destination: tuple[float, float]
    ) -> float:
        sin_half_dlat, sin_half_dlon = (
            math.sin(math.radians(b - a) / 2) for a, b in zip(origin, destination)
        )
        cos_lat_product = math.cos(math.radians(origin[0])) * math.cos(
            math.radians(destination[0])
        )
        return (
            2
            * 6371
            * math.asin(
                math.sqrt(sin_half_dlat**2 + cos_lat_product * sin_half_dlon**2)
            )
        )

    rng = random.Random(0)
    points = [
        (rng.gauss(20, stddev), rng.gauss(70, stddev))
        for stddev in [1e-6, 1e-3, 0.1, 1.5] * 60
    ]
    stations = {
        f"S{index:03}": point for index, point in enumerate(points + points[:2] * 10)
    }
    expected = []
    for name, point in stations.items():
        neighbours = sorted(
            (haversine_km(point, other_point), other)
            for other, other_point in stations.items()
            if other_point != point
        )
        expected += [
            (name, rank, other, km)
            for rank, (km, other) in enumerate(neighbours[:3], start=1)
            if km <= 50
        ]

    rows = [
        {"station": name, "latitude": point[0], "longitude": point[1]}
        for name, point in stations.items()
    ]
    nearest_df = find_nearest_stations(create_readings_df(spark, rows))
    assert_same_rows(
        collect_sorted_tuples(
            nearest_df, "station", "ranking", "neighbour_station", "distance_km"
        ),
        expected,
    )


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain_df = spark.range(300).selectExpr("id AS node", "id + 1 AS other")
    star_df = spark.range(1001, 3000).selectExpr("id AS node", "1000L AS other")
    sizes_df = (
        connected_components(chain_df.union(star_df)).groupBy("component").count()
    )
    assert collect_sorted_tuples(sizes_df, "count") == [(301,), (2000,)]


def test_zigzag_hotspot_forms_single_region(spark):
    cells = (
        [(row, row % 2) for row in range(1, 21)]
        + [(20, column) for column in range(1, 9)]
        + [(1, 5)]
    )
    rows = [
        {"latitude": row / 8, "longitude": column / 8, "pollutant_avg": 99.0}
        for row, column in cells
    ]
    regions_df = find_hotspot_regions(create_readings_df(spark, rows)).select(
        "region_row", "region_col", "region_cells"
    )
    assert collect_sorted_tuples(regions_df.distinct()) == [(1, 1, 28), (1, 5, 1)]


def test_numbered_names_match_correctly_without_all_pairs_comparison(spark):
    def create_names_df(suffixes, column: str):
        rows = [
            ("North", "Alder", f"continuousambientmonitoringsite{suffix}")
            for suffix in suffixes
        ]
        return spark.createDataFrame(
            rows, f"state string, city string, {column} string"
        )

    def count_candidate_pairs(size: int) -> int:
        live_df = create_names_df(
            [f"{2 * n:04d}" for n in range(size)], "plain"
        ).selectExpr("*", "plain AS station")
        return find_candidate_names(
            create_names_df([f"{2 * n + 1:04d}" for n in range(size)], "plain"), live_df
        ).count()

    assert (
        count_candidate_pairs(500) < 2.5 * count_candidate_pairs(250) < 2.5 * 20 * 250
    )

    rng = random.Random(0)
    registry_suffixes, live_suffixes = (
        {str(rng.randrange(10 ** rng.randint(2, 6))) for _ in range(150)}
        for _ in range(2)
    )
    closest = [
        min((edit_distance(suffix, other), other) for other in live_suffixes)
        for suffix in sorted(registry_suffixes)
    ]
    matches = collect_sorted_tuples(
        match_station_names(
            create_names_df(registry_suffixes, "station_location"),
            create_names_df(live_suffixes, "station"),
        )
    )
    assert [
        (distance, name and name.partition("site")[2]) for *_, name, distance in matches
    ] == [best if best[0] <= 2 else (None, None) for best in closest]
