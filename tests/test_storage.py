"""Test tables, scratch directories and raw files. The malformed documents and paths are synthetic."""

import json
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.errors import PythonException, SparkRuntimeException
from pyspark.sql.functions import assert_true, col

from airshed.plans import housekeeping, ingestion
from airshed.storage.exports import compact_documents, read_compacted
from airshed.storage.files import write_files
from airshed.storage.scratch import materialise, materialised
from airshed.storage.snapshots import read_latest_snapshot, refresh_table
from airshed.storage.tables import Batch, VersionedTable
from airshed.streaming.ingest import ingest_archive, ingest_documents
from tests.support import (
    assert_same_rows,
    parse_json_object,
    make_record,
    collect_rows,
    read_table_rows,
    collect_sorted_tuples,
    write_dataset,
    write_text_files,
)


def read_landed_files(data_dir: str) -> list[dict]:
    files = read_table_rows(data_dir, "landing_files")
    return [
        file
        for file in files
        if file["file_path"].count("/") == 3 and file["file_path"].endswith(".json")
    ]


def test_batch_append_is_idempotent_and_supports_schema_evolution(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.append(spark.range(1), Batch("feed", 0))
    for _ in range(2):
        table.append(
            spark.range(1, 2).selectExpr("id", "'new' AS note"), Batch("feed", 1)
        )
    assert collect_sorted_tuples(table.read()) == [(0, None), (1, "new")]


def test_replace_is_atomic_with_snapshot_isolation(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(spark.range(5, 6))
    with pytest.raises(SparkRuntimeException):
        table.replace(spark.range(8).filter(assert_true(col("id") < 7).isNull()))
    assert (
        collect_sorted_tuples(snapshot_df),
        collect_sorted_tuples(table.read()),
    ) == ([(0,), (1,)], [(5,)])
    assert [Path(folder).name for folder in table.superseded()] == ["version=000000001"]
    table.replace(spark.range(1))
    assert [Path(folder).name[:10] for folder in table.superseded()] == [
        "version=00",
        "version=00",
        "_staging-3",
    ]


def test_latest_snapshot_reflects_last_successful_refresh(spark, tmp_path):
    refresh_table(spark.range(1), str(tmp_path))
    with pytest.raises(SparkRuntimeException):
        refresh_table(
            spark.range(8).filter(assert_true(col("id") < 7).isNull()), str(tmp_path)
        )
    assert collect_sorted_tuples(read_latest_snapshot(spark, str(tmp_path))) == [(0,)]
    refresh_table(spark.range(5, 6), str(tmp_path))
    assert collect_sorted_tuples(read_latest_snapshot(spark, str(tmp_path))) == [(5,)]


def test_partition_overwrite_can_empty_a_partition_and_preserves_others(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path), "part")
    table.replace(spark.sql("VALUES (1, 'a'), (2, 'b'), (NULL, 'c') AS t(part, name)"))
    updates_df = spark.sql("SELECT int(NULL) AS part, 'd' AS name")
    table.replace(updates_df, partitions={"2", *table.partitions_of(updates_df)})
    assert collect_sorted_tuples(table.read()) == [(None, "d"), (1, "a")]


def test_materialise_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        f"{checkpoint_dir}/" in path
        for path in materialise(spark.range(3)).inputFiles()
    )


def test_materialised_deletes_scratch_dir_on_exit(spark):
    with materialised(spark.range(3)) as df:
        scratch_dir = Path(df.inputFiles()[0].removeprefix("file://")).parent
        assert df.count() == 3 and scratch_dir.exists()
    assert not scratch_dir.exists()


def test_write_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PythonException, match="not a plain relative path"):
        write_files(
            spark.sql("SELECT '../out.json' AS file_path, '{}' AS file_text"),
            f"{tmp_path}/root",
        )
    assert not (tmp_path / "out.json").exists()


def test_landed_files_contain_poll_body_with_unescaped_unicode(
    spark, data_dir, tmp_path
):
    bodies = {
        poll["poll_id"]: poll["body"] for poll in read_table_rows(data_dir, "api_polls")
    }
    landed_polls = collect_rows(
        ingestion.land_poll_responses(spark, data_dir, str(tmp_path))
    )
    assert len(
        [path for path in (tmp_path / "landing").rglob("*") if path.is_file()]
    ) == len(landed_polls)
    for poll in landed_polls:
        (path,) = (tmp_path / "landing" / poll["folder"]).glob(
            f"*{poll['file_label']}_{poll['poll_id']}.json"
        )
        assert json.loads(path.read_bytes()) == json.loads(bodies[poll["poll_id"]])
        assert b"\\u" not in path.read_bytes()


def test_bronze_keeps_raw_text_on_type_mismatch_or_corrupt_json(spark, tmp_path):
    texts = [
        '{"total": 1}',
        '{"total": "many", "review": {"by": "Jo"}}',
        '{"total": 3, "rec',
    ]
    for index, text in enumerate(texts):
        landing_dir = write_text_files(
            tmp_path / "landing", {f"y/m/d/{index}.json": text}
        )
        bronze = ingest_documents(spark, landing_dir, f"{tmp_path}/bronze")
    assert collect_sorted_tuples(
        bronze.read(), "source_file", "total", "review.by", "corrupt", "raw_text"
    ) == [
        ("y/m/d/0.json", 1, None, False, None),
        ("y/m/d/1.json", None, "Jo", False, texts[1]),
        ("y/m/d/2.json", None, None, True, texts[2]),
    ]


def test_large_csv_file_is_split_across_tasks_and_keeps_header(
    spark, set_conf, tmp_path
):
    set_conf("spark.sql.files.maxPartitionBytes", "4096")
    text = "CO (mg/m3),From Date\n" + "".join(
        f"{index},day {index}\n" for index in range(2000)
    )
    bronze_df = ingest_archive(
        spark,
        write_text_files(tmp_path / "archive", {"big.csv": text}),
        f"{tmp_path}/bronze",
    ).read()
    assert_same_rows(
        collect_sorted_tuples(bronze_df, "`CO (mg/m3)`", "From Date"),
        [(f"{n}", f"day {n}") for n in range(2000)],
    )
    assert len(bronze_df.inputFiles()) > 4


def test_compaction_round_trip_preserves_documents(spark, data_dir, tmp_path):
    def parse_contents(files: list[dict]) -> dict[str, object]:
        parsed = [(file, parse_json_object(file["file_text"])) for file in files]
        return {
            file["file_path"]: file["file_text"] if value is None else value
            for file, value in parsed
        }

    folder_stats = collect_rows(
        housekeeping.landing_compaction(spark, data_dir, str(tmp_path))
    )
    assert all(
        stats["output_files"] == min(stats["packed_documents"], 1)
        for stats in folder_stats
    )
    (compacted_dir,) = (tmp_path / "compacted").iterdir()
    assert parse_contents(
        collect_rows(read_compacted(spark, str(compacted_dir)))
    ) == parse_contents(read_landed_files(data_dir))


def test_compaction_splits_high_volume_day_into_multiple_files(
    spark, set_conf, tmp_path
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    files_df = spark.range(500).selectExpr(
        "'y/m/d/' || id || '.json' AS file_path", "'{\"records\": [1]}' AS file_text"
    )
    (stats,) = collect_rows(compact_documents(files_df, str(tmp_path), file_bytes=1000))
    assert stats["packed_records"] == 500 and 2 < stats["output_files"] <= 8


def test_export_round_trip_preserves_names(spark, tmp_path):
    names = [
        "",
        " padded ",
        '"',
        'a "b", c',
        "back\\",
        "#1",
        "NULL",
        "公园",
        "two\nlines",
        "cr\r\nlf",
        "cr\r",
        "\uffff",
    ]
    records = [make_record(state=name, city=None, station=name) for name in names]
    data_dir = write_dataset(tmp_path, live_envelopes=[{"records": records}])
    exported_df = housekeeping.live_to_archive_export(spark, data_dir)
    assert collect_sorted_tuples(exported_df, "state", "city", "station") == sorted(
        (name, None, name) for name in names
    )


def test_inferred_schema_matches_full_document_traversal(spark, data_dir):
    field_types = defaultdict(set)
    modified_times = defaultdict(dict)

    def walk(value: object, path: str, file: dict) -> None:
        if isinstance(value, dict):
            for name, member in value.items():
                walk(member, f"{path}.{name}", file)
        elif isinstance(value, list):
            for element in value:
                walk(element, f"{path}[]", file)
        elif value is not None:
            field_types[path[1:]].add(type(value))
            modified_times[path[1:]][file["file_path"]] = file["modified_at"]

    def infer_type(observed_types: set[type]) -> str:
        candidates = {
            "boolean": {bool},
            "bigint": {int},
            "double": {int, float},
            "string": observed_types,
        }
        return next(
            name
            for name, allowed_types in candidates.items()
            if observed_types <= allowed_types
        )

    for file in read_landed_files(data_dir):
        walk(parse_json_object(file["file_text"]), "", file)
    expected = [
        (path, infer_type(field_types[path]), len(times), min(times.values()))
        for path, times in modified_times.items()
    ]
    assert_same_rows(
        collect_rows(housekeeping.landing_schema_inference(spark, data_dir)), expected
    )
