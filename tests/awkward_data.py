"""A small, fully synthetic test dataset with a high proportion of malformed values and edge cases."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from airshed.schemas import ARCHIVE_HEADERS, ARCHIVE_POLLUTANTS
from tests.support import make_record

EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        " ",
        "NA",
        "None",
        "<5",
        "12,5",
        "12d",
        "1f",
        "0x1p3",
        "1_0",
        "inf",
        "nan",
        "+NaN",
        "1e",
        ".",
    ),
    *(
        "NaN",
        "Infinity",
        "-Infinity",
        "+Infinity",
        " 42 ",
        "\t7\t",
        "1.2e2",
        "+5",
        ".5",
        "5.",
        "-0",
        "0",
        "-999",
    ),
    *("80", "80.004", "80.005", "1.005", "-1.005", "2.675", "99999.995"),
]
EDGE_CASE_TIMESTAMPS = [
    *(
        None,
        "",
        "NA",
        "31-02-2024 10:00:00",
        "2023-02-29 10:00:00",
        "1-3-2024 9:00:00",
        "2024-03-01T10:00:00",
    ),
    *(
        "2024-03-01 24:00:00",
        "2024-03-01 10:00:60",
        " 2024-03-01 10:00:00",
        "2024-03-01 10:00:00.5",
        "2024-03-01",
    ),
    *(
        "1969-12-31 23:30:00",
        "2023-12-31 23:59:59",
        "2024-01-01 00:00:00",
        "2031-05-05 05:05:05",
    ),
]
EDGE_CASE_COORDINATES = [
    ("NA", "NA"),
    (None, "77.3"),
    ("28.6", ""),
    ("0", "0"),
    ("95", "77"),
    ("NaN", "77"),
    ("-0.0", "10"),
]

# State, city, station, and the coordinates that the station reports in sequence.
STATIONS = [
    (
        "North",
        "Alder",
        "Mill Road, Alder - NEB",
        [(28.5, 77.25), (28.625, 77.375), (28.5, 77.25)],
    ),
    ("North", "Alder", "MILL ROAD, ALDER - NEB ", [(28.75, 77.5)]),
    ("North", "Alder", "Old Mill", [(28.625, 77.375)]),
    ("North", "Alder", 'The "Green",\\ Alder', [(28.500001, 77.25)]),
    ("North", "Alder", "Parc Émile 公园 🌳", [(28.51, 77.26)]),
    ("North", "Alder", "parc émile 公园 🌳", [(28.52, 77.24)]),
    ("North", "Alder", "", [(28.51, 77.26)]),
    ("North", None, "Mill Road, Alder - NEB", [(28.9, 77.6)]),
    (None, "Alder", "Quay", [(-33.9, -70.6)]),
    ("South", "Alder", "Quay", [(-33.95, -70.55)]),
    ("south", "", "Two\nlines", [(-0.01, 0.01)]),
    ("Isles", "East", "Date Line", [(-16.8, 179.99)]),
    ("Isles", "West", "Date Line", [(-16.82, -179.95), (-16.82, -180.0)]),
    ("Ice", "Pole", "Drift 1", [(89.95, 10.0)]),
    ("Ice", "Pole", "Drift 2", [(89.9, -170.0)]),
]
POLLUTANTS = ["PM2.5", "PM10", "NO2"]
START_TIME = datetime(2024, 2, 28, 18)

MALFORMED_DOCUMENTS = [
    *(
        "",
        " \n",
        "<html>busy</html>",
        '{"records": [{"station": "A',
        "null",
        "7",
        '"text"',
        "{'records': [{}]}",
    ),
    *(
        '[{"records": [{}]}]',
        '{"records": [{}]} trailing',
        '{"records": [{}]}{"records": [{}]}',
        '{"records": [{}]}]',
    ),
]
EDGE_CASE_DOCUMENTS = [
    *(
        "{}",
        '{"records": null}',
        '{"records": []}',
        '{"records": [null]}',
        '{"title": 5, "records": [{}]}',
    ),
    *(
        '{"Records": [{}], "source_file": "x"}',
        ' {"total": "many", "records": [{"Station": "A"}]}\n',
    ),
]
SCHEMA_MISMATCH_DOCUMENTS = [
    '{"records": "[1]"}',
    '{"records": {"station": "A"}}',
    '{"records": [1, {"unit": "x"}], "review": 3}',
]


def tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate the rows of all six tables, keyed by table name."""
    rng = random.Random(seed)
    return {
        "live_envelopes": _generate_envelopes(rng),
        "archive_rows": _generate_archive_rows(rng),
        "station_registry": _registry(),
        "api_polls": _generate_polls(rng),
        "landing_files": _generate_landing_files(rng),
        "archive_files": _generate_archive_files(rng),
    }


def _generate_concentration(rng: random.Random) -> str | None:
    if rng.random() < 0.15:
        return rng.choice(EDGE_CASE_NUMBERS)
    return f"{rng.lognormvariate(4.2, 0.4):.{rng.choice([0, 2, 3])}f}"


def _generate_records(rng: random.Random, hour: int) -> list[dict | None]:
    records: list[dict | None] = []
    for index, (state, city, station, positions) in enumerate(STATIONS):
        if (hour // 5 + index) % 7 == 0 or (state == "Ice" and hour > 3):
            continue
        for pollutant in POLLUTANTS:
            delay_hours = rng.choice([0] * 8 + [1, 30])
            observed_at = START_TIME + timedelta(
                hours=hour - delay_hours, minutes=rng.choice([0] * 9 + [20])
            )
            timestamp = observed_at.strftime(
                rng.choice(["%d-%m-%Y %H:%M:%S", "%Y-%m-%d %H:%M:%S"])
            )
            position = map(str, positions[hour // 25 % len(positions)])
            latitude, longitude = (
                rng.choice(EDGE_CASE_COORDINATES) if rng.random() < 0.1 else position
            )
            records.append(
                make_record(
                    state=state,
                    city=city,
                    station=None if rng.random() < 0.02 else station,
                    last_update=(
                        rng.choice(EDGE_CASE_TIMESTAMPS)
                        if rng.random() < 0.03
                        else timestamp
                    ),
                    latitude=latitude,
                    longitude=longitude,
                    pollutant_id=(
                        rng.choice([None, "", " pm2.5", "ñox"])
                        if rng.random() < 0.03
                        else pollutant
                    ),
                    min_value=_generate_concentration(rng),
                    max_value=_generate_concentration(rng),
                    avg_value=(
                        "81"
                        if index == 2 and pollutant == "NO2"
                        else _generate_concentration(rng)
                    ),
                )
            )
    return [*records, *rng.sample(records, 3), None]


def _generate_envelopes(rng: random.Random) -> list[dict]:
    envelopes = []
    for hour in range(80):
        records = {5: None, 6: [], 79: []}.get(hour, _generate_records(rng, hour))
        delay_hours = 40 if hour % 39 == 1 else 0
        envelopes.append(
            {
                "source_file": f"poll_{rng.random():.6f}.json",
                "bronze_ingested_at": START_TIME
                + timedelta(hours=hour // 2 * 2 + delay_hours, seconds=1.5),
                "title": rng.choice(["Readings", None]),
                "total": rng.choice([100, None]),
                "count": rng.choice([len(records or []), 3, None]),
                "records": records,
            }
        )
    return envelopes


def _generate_archive_rows(rng: random.Random) -> list[dict]:
    rows = []
    file_names = [
        "S0.csv",
        "S1.csv.csv",
        "S2.csv",
        "S3.csv",
        "S4.csv",
        "S7.csv",
        "S8.csv",
        "S9.csv",
        "S0 (1).csv",
        "S5.CSV",
    ]
    start_times = [
        datetime(2015, 12, 30),
        datetime(2016, 2, 28),
        datetime(2017, 12, 30),
        datetime(2018, 2, 27),
    ]
    for index, file_name in enumerate(file_names):
        for start_time in rng.sample(start_times, 3):
            for step in range(8 if index == 4 else 70):
                observed_at = start_time + step * timedelta(
                    minutes=50 if index == 0 else 60
                )
                row = {
                    pollutant.column: _generate_concentration(rng)
                    for pollutant in ARCHIVE_POLLUTANTS
                }
                if index == 2 or 40 <= step < 55:
                    row["co"] = "0.1"
                row["wind_speed"], row["humidity"] = EDGE_CASE_NUMBERS[
                    step % len(EDGE_CASE_NUMBERS)
                ], str(5 * (step % 23 - 1))
                from_date = (
                    rng.choice(EDGE_CASE_TIMESTAMPS)
                    if rng.random() < 0.02
                    else str(observed_at)
                )
                rows += [
                    {**row, "file_name": file_name, "from_date": from_date}
                ] * rng.choice([0, 2, 3] + [1] * 30)
    rng.shuffle(rows)
    return rows


def _registry() -> list[dict]:
    entries = [
        {
            "file_name": f"S{index}",
            "state": state,
            "city": city,
            "agency": "NEB",
            "station_location": station,
            "start_year": 2010 + index,
            "listed_at": datetime(2024, 2, 20 + index % 7),
        }
        for index, (state, city, station, _) in enumerate(STATIONS)
    ]
    return [
        *entries,
        entries[1],
        {
            **entries[2],
            "station_location": "Old Mills - NEB",
            "listed_at": datetime(2024, 3, 1),
        },
        {**entries[3], "station_location": None, "start_year": None},
        {**entries[4], "file_name": None, "station_location": "Parc Émil 公园 🌲"},
        {**entries[0], "file_name": "s0", "station_location": "Mil Rode,Alder"},
        {**entries[0], "file_name": "S0 (1)", "listed_at": datetime(2024, 2, 25)},
    ]


def _generate_document(rng: random.Random, hour: int, day: int) -> str:
    records = _generate_records(rng, hour)[-12:]
    records[0] = {**records[0], "avg_value": rng.choice([95, 80.5])}
    del records[0]["city"]
    document = {
        "title": "Mesures µ 🌫",
        "total": 9,
        "count": len(records),
        "took_seconds": 2,
        "records": records,
    }
    if day >= 1:
        document |= {"revision": day, "took_seconds": 1.5}
    if day >= 2:
        document |= {"review": {"provisional": hour % 2 == 0, "remark": None}}
        records[1] = {**records[1], "unit": "µg/m³"}
    return json.dumps(document, indent=2, ensure_ascii=hour % 2 == 0)


def _generate_payloads_by_day(rng: random.Random) -> list[tuple[int, str]]:
    valid_payloads = [
        (day, _generate_document(rng, hour, day))
        for day in range(3)
        for hour in range(3)
    ]
    edge_case_payloads = [
        (index % 2 + 1, text)
        for index, text in enumerate(MALFORMED_DOCUMENTS + EDGE_CASE_DOCUMENTS)
    ]
    return [
        *valid_payloads,
        valid_payloads[0],
        *edge_case_payloads,
        *((2, text) for text in SCHEMA_MISMATCH_DOCUMENTS),
    ]


def _generate_polls(rng: random.Random) -> list[dict]:
    payloads = _generate_payloads_by_day(rng)
    responses = [(day, 200, text) for day, text in payloads]
    responses += [
        (1, status, payloads[0][1]) for status in (None, 304, 399, 400, 599, 600)
    ] + [(1, 200, None)]
    return [
        dict(
            poll_id=index,
            fetched_at=datetime(2024, 3, 6 + day, 11 + index % 2),
            http_status=status,
            body=body,
        )
        for index, (day, status, body) in enumerate(responses)
    ]


def _generate_landing_files(rng: random.Random) -> list[dict]:
    payloads = _generate_payloads_by_day(rng)
    files = [
        (f"year=2024/month=03/day=0{3 + day}/poll {index}+é%20.json", day, text)
        for index, (day, text) in enumerate(payloads)
    ]
    nonstandard_paths = [
        "top.json",
        "resent/a.json",
        "a/b/c/d/deep.json",
        "a/b/c/x.json.tmp",
        "a/b/c/x.JSON",
        "a/b/c/[odd].json",
    ]
    files += [(path, 0, payloads[0][1]) for path in nonstandard_paths] + [
        ("a/b/broken/only.json", 0, "{")
    ]
    return [
        dict(file_path=path, modified_at=datetime(2024, 3, 3 + day), file_text=text)
        for path, day, text in files
    ]


def _generate_archive_files(rng: random.Random) -> list[dict]:
    def generate_station_csv(headers: list[str], line_ending: str = "\n") -> str:
        lines = [",".join(headers)]
        for hour in range(6):
            cells = [
                (
                    f"2019-05-01 0{hour}:00:00"
                    if name.endswith("Date")
                    else _generate_concentration(rng) or ""
                )
                for name in headers
            ]
            lines.append(
                ",".join(f'"{cell}"' if "," in cell else cell for cell in cells)
            )
        return line_ending.join(
            [
                *lines,
                "",
                "  ",
                lines[0],
                lines[1],
                lines[1][:25],
                ",,",
                lines[2] + ",9,9",
                "",
            ]
        )

    standard_headers = list(ARCHIVE_HEADERS.values())
    text_by_path = {
        "S0.csv": generate_station_csv(standard_headers),
        "N 1+%41.csv": "\ufeff" + generate_station_csv(standard_headers[::-1], "\r\n"),
        "N2.csv.csv": generate_station_csv(
            [
                "From Date",
                "Ozone (ppb)",
                "pm10 (ug/m3)",
                "Temp (dry) (C)",
                "",
                "file_name",
            ]
        ),
        "N3.csv": 'From Date,Remarks,CO (mg/m3)\n2019-05-01 00:00:00,"wet, said ""Jo""", 1.5 \nsoon,"","2"',
        "header only.csv": "From Date,Benzene (ug/m3)\n",
        "empty.csv": "",
        **dict.fromkeys(
            ["N4.CSV", "N4.txt", "backup/N3.csv", "old=1/N3.csv"],
            generate_station_csv(standard_headers),
        ),
        "station_info/a.csv": (
            "file_name,state,city,agency,station_location,start_year\n"
            'N 1+%41,North,Alder,NEB,"Pond, ""Émile"" ",2019\nN2,,,,,soon\nN2,,,,,soon\n\n,South\n'
        ),
        "station_info/b.txt": "\ufeffstart_year,file_name,state\r\n 2020 ,N3,South\r\n20.5,N9,South\r\n",
        "station_info/old/c.csv": "file_name,state\nN4,West\n",
    }
    return [
        {"file_path": path, "modified_at": START_TIME, "file_text": text}
        for path, text in text_by_path.items()
    ]
