"""Pack documents into training sequences and report a lower bound on each partition's sequence count.

Packing operates on lengths only. They are distributed across partitions of bounded size, each of which runs
best-fit decreasing and computes a lower bound. A partition that meets its bound is optimal and needs no more
work. The remaining partitions are paired, and each pair pools and repacks its underfilled sequences.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    isnull,
    lag,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from airshed.llm.best_fit import best_fit_decreasing, bin_count_lower_bound
from airshed.llm.tokens import ID_TYPE
from airshed.operators.joins import join_lookup
from airshed.storage.scratch import materialise

# Partitions are paired within groups of this size, which bounds the size of each pairing task.
PAIRING_GROUP_SIZE = 4096

_PLACEMENT_SCHEMA = "item long, rank long, length long, part long, bin long, offset long, n_bins long, lower_bound long"


def split_into_pieces(tokens: DataFrame, capacity: int = 2048) -> DataFrame:
    """Split each document's binary ``ids`` into pieces: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    A document that fits in one sequence is not split. For longer documents, every piece except the first
    fills a whole sequence. Documents with null or empty ids produce no rows.
    """
    token_bytes = ID_TYPE.itemsize
    end_expr = f"length(ids) DIV {token_bytes} - later * {capacity}L"
    return (
        tokens.filter("length(ids) > 0")
        .selectExpr(
            "doc_id",
            "ids",
            f"posexplode(sequence((length(ids) - 1) DIV {token_bytes * capacity}, 0)) AS (piece, later)",
        )
        .selectExpr(
            "doc_id",
            "piece",
            f"greatest({end_expr} - {capacity}, 0) AS start",
            f"least({end_expr}, {capacity}) AS length",
            "ids",
        )
        .withColumn(
            "ids",
            expr(
                f"substring(ids, int({token_bytes} * start) + 1, int({token_bytes} * length))"
            ),
        )
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    partition_rows: int = 50_000,
    exchanges: int = 2,
) -> DataFrame:
    """Pack pieces contiguously, adding ``sequence_id`` and ``offset`` and preserving all other columns.

    The input needs ``doc_id``, ``piece`` and a ``length`` of at most ``capacity``; a null length counts as zero.
    Three more columns report the optimality gap: the piece's ``partition``, the number of sequences in that
    partition (``partition_sequences``), and a lower bound on that number (``partition_bound``). They are
    null for a piece that fills a sequence by itself.

    Ties are broken by a hash of id and piece, so which pieces share a sequence is independent of input layout.
    Duplicate rows are all packed; row order only matters when they make a partition oversized and force its
    redistribution. ``exchanges`` is the maximum number of pairing and repacking rounds.
    """
    items = materialise(
        pieces.select(
            monotonically_increasing_id().alias("item"),
            xxhash64(coalesce("doc_id", monotonically_increasing_id()), "piece").alias(
                "rank"
            ),
            coalesce(col("length").cast("long"), lit(0)).alias("length"),
            struct("*").alias("columns"),
        ),
        compression="zstd",
    )
    length = col("length")
    n_short, n_invalid = items.agg(
        count_if(length < capacity), count_if(~length.between(0, capacity))
    ).first()
    if n_invalid:
        raise ValueError(
            f"{n_invalid} pieces have a length outside 0 to {capacity}; cut them first"
        )

    short_items = _assign_partitions(
        items.filter(length < capacity),
        max(1, math.ceil(n_short / partition_rows)),
        2 * partition_rows,
    )
    placements = materialise(
        short_items.groupBy("part").applyInArrow(
            lambda table: _pack_partition(capacity, table), _PLACEMENT_SCHEMA
        )
    )
    for attempt in range(exchanges):
        partition_pairs = materialise(_pair_underfilled_partitions(placements, attempt))
        if partition_pairs.isEmpty():
            break
        grouped_by_pair = placements.join(partition_pairs, "part").groupBy("pair")
        repacked = grouped_by_pair.applyInArrow(
            lambda table: _repack_partition_pair(capacity, table), _PLACEMENT_SCHEMA
        )
        placements = materialise(
            placements.join(partition_pairs, "part", "left_anti").unionByName(repacked)
        )

    packing_columns = {
        "sequence_id": expr("coalesce(2 * (shiftleft(part, 32) + bin), 2 * item + 1)"),
        "offset": coalesce("offset", lit(0)),
        "partition": col("part"),
        "partition_sequences": col("n_bins"),
        "partition_bound": col("lower_bound"),
    }
    columns = col("columns")
    for name, value in packing_columns.items():
        columns = columns.withField(name, value)
    return (
        items.join(placements, "item", "left")
        .select(columns.alias("columns"))
        .select("columns.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its binary ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    return (
        packed.groupBy("sequence_id")
        .agg(
            sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
        )
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _assign_partitions(items: DataFrame, n_partitions: int, max_rows: int) -> DataFrame:
    """Assign each item a ``part`` by rank. Duplicates share a rank, so skewed partitions are rehashed by item id."""
    by_rank = items.select(
        "item", "rank", "length", pmod("rank", lit(n_partitions)).alias("part")
    )
    oversized = materialise(
        by_rank.groupBy("part").count().filter(col("count") > max_rows)
    )
    part = when(isnull("count"), col("part")).otherwise(
        pmod(xxhash64("item"), lit(n_partitions))
    )
    return join_lookup(by_rank, oversized, ["part"], ["item"], "left").select(
        "item", "rank", "length", part.alias("part")
    )


def _pair_underfilled_partitions(placements: DataFrame, attempt: int) -> DataFrame:
    """Pair partitions that exceed their lower bound, in an order seeded by ``attempt``. Omit unpaired partitions."""
    pairing_group = expr(f"part DIV {PAIRING_GROUP_SIZE}")
    window = Window.partitionBy(pairing_group).orderBy(
        xxhash64("part", lit(attempt)), "part"
    )
    partner = when(
        row_number().over(window) % 2 == 1, lead("part").over(window)
    ).otherwise(lag("part").over(window))
    underfilled = placements.filter("n_bins > lower_bound").select("part").distinct()
    return (
        underfilled.withColumn("partner", partner)
        .dropna()
        .select("part", least("part", "partner").alias("pair"))
    )


def _pack_partition(capacity: int, items: pa.Table) -> pa.Table:
    items = items.sort_by([("rank", "ascending"), ("item", "ascending")])
    bins, offsets = best_fit_decreasing(items["length"].to_numpy(), capacity)
    return _build_placement_table(
        items, items["part"].to_numpy(), bins, offsets, capacity
    )


def _repack_partition_pair(capacity: int, items: pa.Table) -> pa.Table:
    """Repack the underfilled bins of two partitions and redistribute them if this reduces the bin count."""
    items = items.drop_columns("pair").sort_by(
        [("rank", "ascending"), ("item", "ascending")]
    )
    lengths, parts, bins, offsets = (
        items[name].to_numpy().copy() for name in ("length", "part", "bin", "offset")
    )
    pair, index_in_pair = np.unique(parts, return_inverse=True)
    bins = 2 * bins + index_in_pair
    underfilled = np.bincount(bins, lengths)[bins] < capacity
    new_bins, new_offsets = best_fit_decreasing(lengths[underfilled], capacity)
    if len(np.unique(new_bins)) < len(np.unique(bins[underfilled])):
        parts[underfilled], offsets[underfilled] = pair[new_bins % 2], new_offsets
        bins[underfilled] = bins.max() + 1 + new_bins
    return _build_placement_table(items, parts, bins, offsets, capacity)


def _build_placement_table(
    items: pa.Table,
    parts: np.ndarray,
    bins: np.ndarray,
    offsets: np.ndarray,
    capacity: int,
) -> pa.Table:
    """Renumber each partition's bins from 0 and attach its bin count and lower bound to every item."""
    lengths = items["length"].to_numpy()
    bin_ids, n_bins, lower_bounds = np.empty((3, len(items)), np.int64)
    for part in np.unique(parts):
        mask = parts == part
        used_bins, bin_ids[mask] = np.unique(bins[mask], return_inverse=True)
        n_bins[mask], lower_bounds[mask] = len(used_bins), bin_count_lower_bound(
            lengths[mask], capacity
        )
    placement_columns = {
        "part": parts,
        "bin": bin_ids,
        "offset": offsets,
        "n_bins": n_bins,
        "lower_bound": lower_bounds,
    }
    return pa.table(
        {
            "item": items["item"],
            "rank": items["rank"],
            "length": lengths,
            **placement_columns,
        }
    )
