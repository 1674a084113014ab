"""Assign records to weighted shards with rendezvous hashing, which minimises data movement when resharding."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    expr,
    log,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from airshed.storage.scratch import materialise


def equal_weights(n_shards: int) -> dict[int, float]:
    """Return equal weights for ``n_shards`` shards numbered from 0."""
    return dict.fromkeys(range(n_shards), 1.0)


def rendezvous_shard(key_col: str, weights: Mapping[int, float]) -> Column:
    """Return an expression for a record's shard. It needs no shuffle and is independent of other records.

    For each shard, the key and shard number are hashed to a uniform ``u`` between 0 and 1. The shard with the highest
    ``ln(u) / weight`` is selected, with probability proportional to its weight. Adding, removing or reweighting a
    shard leaves the other scores unchanged, so records move only to or from that shard. Keys are hashed as strings,
    so widening their type does not change assignments. Equal keys map to the same shard, as do null keys.
    """
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError("every shard needs a positive, finite weight")

    def score_shard(shard: Column) -> Column:
        key_hash = xxhash64(col(key_col).cast("string"), shard["number"])
        uniform = (shiftrightunsigned(key_hash, 12) + 0.5) / 2.0**52
        return struct(
            (log(uniform) / shard["weight"]).alias("score"),
            shard["number"].alias("number"),
        )

    shards_sql = ", ".join(
        f"struct({shard_id:d} AS number, {float(weight)}D AS weight)"
        for shard_id, weight in weights.items()
    )
    return array_max(transform(expr(f"array({shards_sql})"), score_shard))["number"]


def assign_shards(
    records: DataFrame,
    weights: Mapping[int, float],
    key_col: str = "doc_id",
    id_col: str = "doc_id",
) -> DataFrame:
    """Add each record's ``shard``, based on ``key_col``, and ``slot``, its contiguous 0-based index in that shard.

    Slots are ordered by a hash of ``id_col``, giving each shard a deterministic pseudo-random order. Records with the
    same id get adjacent slots. To avoid numbering a whole shard in one task, each shard is split into hash ranges
    according to the shuffle partition count, and row numbers are offset by the total size of the preceding ranges.
    """
    range_bits = int(
        records.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ).bit_length()
    assignments = records.select(
        rendezvous_shard(key_col, weights).alias("shard"),
        col(id_col).cast("string").alias("id"),
        struct("*").alias("record"),
    ).withColumn("range", shiftright(xxhash64("id"), 64 - range_bits))
    offset = F.sum("count").over(Window.partitionBy("shard").orderBy("range")) - col(
        "count"
    )
    range_offsets = materialise(
        assignments.groupBy("shard", "range")
        .count()
        .select("shard", "range", offset.alias("before"))
    )
    row_index = (
        row_number().over(
            Window.partitionBy("shard", "range").orderBy(xxhash64("id"), "id")
        )
        - 1
    )
    indexed_records = assignments.withColumn("within", row_index).join(
        range_offsets, ["shard", "range"]
    )
    record = (
        col("record")
        .withField("shard", col("shard"))
        .withField("slot", col("before") + col("within"))
    )
    return indexed_records.select(record.alias("record")).select("record.*")


def write_shards(
    records: DataFrame,
    weights: Mapping[int, float],
    path: str,
    key_col: str = "doc_id",
    id_col: str = "doc_id",
) -> None:
    """Write the records to a new Parquet table with a ``shard=N`` partition for each non-empty shard.

    A large shard is split across tasks, each writing one file for a range of slots. Reading a shard's files in
    name order yields its records in the order defined by ``assign_shards``.
    """
    assignments = assign_shards(records, weights, key_col, id_col).repartitionByRange(
        "shard", "slot"
    )
    assignments.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )


def find_shard_moves(
    records: DataFrame,
    old_weights: Mapping[int, float],
    new_weights: Mapping[int, float],
    key_col: str = "doc_id",
) -> DataFrame:
    """Return the records that the new weights reassign, with their ``from_shard`` and ``to_shard``."""
    shard_cols = {
        "from_shard": rendezvous_shard(key_col, old_weights),
        "to_shard": rendezvous_shard(key_col, new_weights),
    }
    return records.withColumns(shard_cols).filter("from_shard != to_shard")
