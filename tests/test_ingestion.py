"""Tests that bronze ingestion is lossless and adds no spurious data. Edge-case paths and documents are synthetic."""

import json
from datetime import datetime
from types import SimpleNamespace

import pytest

from airshed.operators.readings import live_readings
from airshed.plans import ingestion
from airshed.sources.documents import select_fields
from airshed.storage import files
from airshed.streaming.ingest import ingest_archive, ingest_documents, ingest_registry
from tests.support import (
    make_record,
    collect_rows,
    collect_sorted_tuples,
    write_dataset,
    write_text_files,
)

DOCUMENT = json.dumps({"records": [make_record(avg_value="500")]})
EDGE_CASE_PATHS = [
    "y/m/d/a.json",
    "y/m/d/_b.json",
    "y/m/d/.c.json",
    "y/m/d/poll_10:00:00.json",
    "y/m/d/_k=v.json",
    "y/m/d/_metadata.json",
    "y/_m/d/e.json",
    "y/m/1:2/f.json",
]


def test_documents_are_ingested_exactly_once_regardless_of_name(spark, tmp_path):
    for count in (3, len(EDGE_CASE_PATHS), len(EDGE_CASE_PATHS)):
        landing_dir = write_text_files(
            tmp_path / "landing",
            dict.fromkeys([*EDGE_CASE_PATHS[:count], "y/m/_stray.json"], DOCUMENT),
        )
        bronze_table = ingest_documents(spark, landing_dir, f"{tmp_path}/bronze")
    assert collect_sorted_tuples(
        live_readings(select_fields(bronze_table.read())), "source_file"
    ) == sorted(zip(EDGE_CASE_PATHS))


def test_batch_read_discovers_documents_regardless_of_name(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path,
        landing_files=[
            {"file_path": path, "file_text": DOCUMENT} for path in EDGE_CASE_PATHS
        ],
    )
    assert collect_sorted_tuples(
        ingestion.landing_batch_flatten(spark, data_dir), "source_file"
    ) == sorted(zip(EDGE_CASE_PATHS))


def test_ingestion_can_be_limited_to_landing_subdirectory(spark, tmp_path):
    paths = ["y/1/d/_a.json", "y/1/d/b.json", "y/2/d/_c.json", "y/2/d/d.json"]
    landing_dir = write_text_files(tmp_path / "landing", dict.fromkeys(paths, DOCUMENT))
    for subdir, expected in (("y/2", paths[2:]), ("", paths)):
        bronze_table = ingest_documents(
            spark, landing_dir, f"{tmp_path}/bronze", within=subdir
        )
        assert collect_sorted_tuples(bronze_table.read(), "source_file") == list(
            zip(expected)
        )


def test_csv_files_are_ingested_exactly_once_regardless_of_name(spark, tmp_path):
    names = ["A.csv", "_B.csv", ".C é+%20.csv", "D 10:00.csv"]
    for count in (2, 4, 4):
        file_contents = dict.fromkeys(
            names[:count], "\ufeffCO (mg/m3),From Date\r\n1,a\r\n\r\n2,b"
        )
        file_contents |= {
            f"station_info/{name}": "file_name,city\nA,Alder\n"
            for name in (*names[:count], ".other.crc")
        }
        archive_dir = write_text_files(tmp_path / "archive", file_contents)
        archive_df = ingest_archive(spark, archive_dir, f"{tmp_path}/lines").read()
        registry_df = ingest_registry(spark, archive_dir, f"{tmp_path}/registry").read()
    assert collect_sorted_tuples(archive_df, "file_name", "CO (mg/m3)") == [
        (name, cell) for name in sorted(names) for cell in "12"
    ]
    assert collect_sorted_tuples(registry_df, "source_file", "city") == [
        (name, "Alder") for name in sorted(names)
    ]


def test_csv_values_are_preserved_under_original_headers(spark, tmp_path):
    batches = [
        {
            "wide.csv": {
                "From Date": "day",
                **{f"sensor {number}": str(number) for number in range(599)},
            }
        },
        {
            "later.csv": {
                "From Date": "day",
                "NH3 (ug/m3)": "7",
                "from date": "other",
                "file_name": "own",
                "": "x",
            },
            "headless.csv": {
                "2020-01-01 00:00:00": "2020-01-01 01:00:00",
                "17.5": "18.5",
            },
        },
    ]
    for batch in batches:
        file_contents = {
            name: f"{','.join(cells)}\n{','.join(cells.values())}\n"
            for name, cells in batch.items()
        }
        archive_df = ingest_archive(
            spark,
            write_text_files(tmp_path / "archive", file_contents),
            f"{tmp_path}/bronze",
        ).read()
    assert {"sensor 598", "NH3 (ug/m3)"} < set(
        archive_df.columns
    ) and "17.5" not in archive_df.columns
    actual = {}
    for row in collect_rows(archive_df.drop("bronze_ingested_at")):
        name, other_cells = row.pop("file_name"), dict(row.pop("other_cells") or ())
        actual[name] = {
            header: cell for header, cell in row.items() if cell
        } | other_cells
    assert actual == batches[0] | batches[1]


@pytest.mark.parametrize("odd_first", [False, True])
def test_double_encoded_records_produce_no_readings(spark, tmp_path, odd_first):
    file_contents = {
        "y/m/d/text.json": json.dumps({"records": json.dumps([make_record()])}),
        "y/m/d/good.json": DOCUMENT,
        "y/m/d/texts.json": json.dumps({"records": [json.dumps(make_record())]}),
    }
    for count in (1, 3) if odd_first else (3,):
        landing_dir = write_text_files(
            tmp_path / "landing", dict(list(file_contents.items())[:count])
        )
        documents_df = select_fields(
            ingest_documents(spark, landing_dir, f"{tmp_path}/bronze").read()
        )
    assert [
        size
        for _, size in collect_sorted_tuples(
            documents_df.selectExpr("source_file", "array_size(records)")
        )
    ] == [1, None, 1]
    assert collect_sorted_tuples(live_readings(documents_df), "source_file") == [
        ("y/m/d/good.json",)
    ]


def test_raw_text_is_retained_only_for_nonconforming_documents(spark, tmp_path):
    file_contents = {f"y/m/d/{number}.json": DOCUMENT for number in range(20)} | {
        "y/m/d/odd.json": '{"tags": []}'
    }
    bronze_df = ingest_documents(
        spark,
        write_text_files(tmp_path / "landing", file_contents),
        f"{tmp_path}/bronze",
    ).read()
    assert collect_sorted_tuples(
        bronze_df.filter("raw_text IS NOT NULL"), "source_file"
    ) == [("y/m/d/odd.json",)]


def test_id_keyed_object_is_preserved_without_adding_columns(spark, tmp_path):
    text = json.dumps(
        {
            "records": [make_record()],
            "by_id": {f"sensor {number}": number for number in range(1500)},
        }
    )
    bronze_df = ingest_documents(
        spark,
        write_text_files(tmp_path / "in", {"y/m/d/a.json": text}),
        f"{tmp_path}/bronze",
    ).read()
    assert "by_id" not in bronze_df.columns and collect_sorted_tuples(
        bronze_df, "raw_text"
    ) == [(text,)]
    assert live_readings(select_fields(bronze_df)).count() == 1


def test_landing_preserves_body_except_unnecessary_unicode_escapes(spark, tmp_path):
    body = r'{"records": [1e400, %d, 1.10], "title": "%s \\u00e9 \u0022\u005C\u000a"}'
    poll = {"poll_id": 1, "fetched_at": datetime(2024, 3, 1), "http_status": 200}
    data_dir = write_dataset(
        tmp_path / "data",
        api_polls=[{**poll, "body": body % (10**42 + 1, r"\u00E9\ud83d\ude42")}],
    )
    ingestion.land_poll_responses(spark, data_dir, str(tmp_path))
    (landing_file,) = (tmp_path / "landing").rglob("*.json")
    assert landing_file.read_text("utf-8") == body % (10**42 + 1, "é🙂")


def test_resolve_arrow_uri_translates_s3a_and_rejects_unknown_schemes(monkeypatch):
    with pytest.raises(ValueError, match="cannot reach"):
        files.resolve_arrow_uri(SimpleNamespace(uri="unheard://bucket/landing"))
    monkeypatch.setattr(
        files, "fs", SimpleNamespace(FileSystem=SimpleNamespace(from_uri=str))
    )
    assert (
        files.resolve_arrow_uri(SimpleNamespace(uri="s3a://bucket/landing"))
        == "s3://bucket/landing"
    )
