"""Tests for rendezvous hashing: weighted shard sizes, minimal reassignment and contiguous slots."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from airshed.llm import queries, sharding
from tests.llm.support import (
    create_df,
    get_documents_with_edge_cases,
    collect_sorted_rows,
    with_conflicting_columns,
    write_corpus,
)


def assert_contiguous_slots(rows) -> None:
    shard_sizes = Counter(row.shard for row in rows)
    assert sorted((row.shard, row.slot) for row in rows) == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]


def test_adding_shard_moves_rows_only_to_new_shard(spark, tmp_path):
    documents = get_documents_with_edge_cases()
    rows = queries.shard_assignment(
        spark, write_corpus(tmp_path, documents=documents)
    ).collect()
    encoded_texts = {doc_id: (text or "").encode() for doc_id, text in documents}
    assert sorted(row[:4] for row in rows) == sorted(
        (n, len(text) + 1, zlib.crc32(text), "key") for n, text in encoded_texts.items()
    )
    assert_contiguous_slots(rows)
    assert {row.shard for row in rows} == set(range(8))
    assert all(row.grown_shard in (row.shard, 8) for row in rows)
    assert sum(row.grown_shard == 8 for row in rows) == pytest.approx(
        len(rows) / 9, rel=0.3
    )


def test_shard_sizes_match_weights_and_moves_involve_changed_shard(spark):
    records_df = spark.range(60_000).toDF("doc_id")
    weights = {0: 1.0, 4: 2.0, 9: 3.0}
    shard_sizes = dict(
        collect_sorted_rows(
            records_df.groupBy(sharding.rendezvous_shard("doc_id", weights)).count()
        )
    )
    assert shard_sizes == pytest.approx({0: 10_000, 4: 20_000, 9: 30_000}, rel=0.03)
    moves_df = sharding.find_shard_moves(records_df, weights, {0: 1.0, 9: 3.0})
    assert collect_sorted_rows(moves_df.groupBy("from_shard").count()) == [
        (4, shard_sizes[4])
    ]
    assert collect_sorted_rows(
        sharding.find_shard_moves(records_df, weights, {**weights, 0: 2.0})
        .select("to_shard")
        .distinct()
    ) == [(0,)]


def test_slots_are_independent_of_partition_count(spark, set_conf):
    records_df = spark.range(2000).toDF("doc_id")
    expected = collect_sorted_rows(
        sharding.assign_shards(records_df, sharding.equal_weights(3))
    )
    set_conf("spark.sql.shuffle.partitions", "70")
    assert (
        collect_sorted_rows(
            sharding.assign_shards(records_df.repartition(5), sharding.equal_weights(3))
        )
        == expected
    )


def test_shard_files_store_records_in_slot_order(spark, set_conf, tmp_path):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    records_df = spark.range(2000).toDF("doc_id")
    weights = {0: 1.0, 1: 3.0}
    sharding.write_shards(records_df, weights, str(tmp_path / "shards"))
    files = [
        (shard, file)
        for shard in weights
        for file in sorted(tmp_path.glob(f"shards/shard={shard}/part-*.parquet"))
    ]
    stored_rows = [
        (shard, row["slot"], row["doc_id"])
        for shard, file in files
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert len(files) >= 8
    assert stored_rows == collect_sorted_rows(
        sharding.assign_shards(records_df, weights), "shard", "slot", "doc_id"
    )


def test_equal_and_null_keys_share_a_shard_but_not_a_slot(spark):
    records_df = with_conflicting_columns(
        create_df(spark, [(None, None), (None, "a"), (1, "b"), (1, "b"), (2, "c")])
    )
    rows = sharding.assign_shards(records_df, sharding.equal_weights(50)).collect()
    assert len(rows) == 5 and len({(row.doc_id, row.shard) for row in rows}) == 3
    assert {row["range"] for row in rows} == {"theirs"}
    assert_contiguous_slots(rows)


@pytest.mark.parametrize("weights", [{}, {0: 0.0}, {0: float("nan")}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        sharding.rendezvous_shard("doc_id", weights)
