"""SimHash near-duplicate detection: groups are connected components of fingerprints within a Hamming distance.

Fingerprints are deduplicated first. The search then indexes each part of every fingerprint, probes the parts at
the thresholds that ``pigeonhole`` allocates, and verifies the candidate pairs. It has no false negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    inline,
    least,
    lit,
    when,
    xxhash64,
)

from airshed.llm import pigeonhole
from airshed.llm.arrays import expand_ranges, slice_by_size, rebatch_by_key
from airshed.llm.corpus import doc_id, drop_documents, utf8_or_empty
from airshed.operators.components import connected_components
from airshed.operators.joins import join_lookup
from airshed.storage.scratch import materialise

_SHINGLES_PER_BATCH = 1 << 16
_PAIRS_PER_BATCH = 1 << 20
_PROBES_PER_BATCH = 1 << 18
_MAX_REKEYINGS = 4


def compute_fingerprints(
    documents: DataFrame, shingle_words: int = 3, seed: int = 42
) -> DataFrame:
    """Return each ``doc_id`` with its 64-bit SimHash ``fingerprint`` as a signed integer.

    Text is split on ASCII whitespace, and A-Z is lowercased. A bit is set if it is set in the XXH64 of
    more than half of the shingles, counting duplicates. A text shorter than ``shingle_words`` is a single shingle,
    and a text with no words has fingerprint 0.
    """

    @arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text.as_py(), shingle_words, seed) for text in texts],
            pa.int64(),
        )

    return documents.select(doc_id(), fingerprint(utf8_or_empty()).alias("fingerprint"))


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_rows: int = 2048,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Texts without words are grouped like any others. ``component_id`` is null only if all ids in the group are null.
    """
    return group_fingerprints(
        compute_fingerprints(documents, shingle_words), max_distance, tile_rows
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    If an id is the smallest in any group, all of its distinct texts are kept. Rows with the same id and text
    are deduplicated.
    """
    groups = group_near_duplicates(documents, shingle_words, max_distance)
    id_stats = materialise(
        groups.groupBy("doc_id").agg(
            expr("any(doc_id <=> component_id) AS leads"), F.count("*").alias("n")
        )
    )
    canonical_docs = drop_documents(documents, id_stats.filter("NOT leads"))
    return (
        canonical_docs
        if id_stats.filter("leads AND n > 1").isEmpty()
        else canonical_docs.dropDuplicates(["doc_id", "text"])
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, tile_rows: int = 2048
) -> DataFrame:
    """Add ``component_id`` to a DataFrame of ``doc_id`` and ``fingerprint``.

    Buckets with more than ``tile_rows`` index entries or probes are split across tasks for verification.
    """
    fingerprints = materialise(fingerprints.select("doc_id", "fingerprint"))
    distinct_fingerprints = materialise(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges = _find_spanning_edges(
        distinct_fingerprints.select("fingerprint"), max_distance, tile_rows
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    members = materialise(components.join(distinct_fingerprints, "fingerprint"))
    min_ids = materialise(
        members.groupBy("component").agg(F.min("first_id").alias("smallest_id"))
    )
    members = join_lookup(members, min_ids, ["component"], ["fingerprint"]).select(
        "fingerprint", "smallest_id"
    )
    component_ids = distinct_fingerprints.join(members, "fingerprint", "left")
    component_ids = materialise(
        component_ids.select(
            "fingerprint", coalesce("smallest_id", "first_id").alias("component_id")
        )
    )
    return join_lookup(fingerprints, component_ids, ["fingerprint"], ["doc_id"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def _compute_simhash(text: bytes, shingle_words: int, seed: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[n:] for n in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64)
    bit_counts = np.zeros(pigeonhole.FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bit_counts += pigeonhole.to_bit_matrix(
            hashes[start : start + _SHINGLES_PER_BATCH]
        ).sum(axis=0, dtype=np.int32)
    return int(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").view("<i8")[0]
    )


def _find_spanning_edges(
    distinct_fingerprints: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return edges (``node``, ``other``) with the same connected components as all pairs within ``max_distance``."""
    total = distinct_fingerprints.count()
    cooccurrence = _sum_counts(
        distinct_fingerprints,
        _bit_cooccurrence,
        (pigeonhole.FINGERPRINT_BITS, pigeonhole.FINGERPRINT_BITS),
    )
    parts = pigeonhole.group_correlated_bits(
        cooccurrence, total, pigeonhole.choose_part_count(total, max_distance)
    )
    slices = [bits for part in parts for bits in pigeonhole.split_into_slices(part)]
    histograms = iter(
        _sum_counts(
            distinct_fingerprints,
            partial(_slice_histograms, slices),
            (len(slices), 1 << pigeonhole.SLICE_BITS),
        )
    )
    distributions = [
        [
            pigeonhole.distance_distribution(
                next(histograms)[: 1 << len(bits)], max_distance
            )
            for bits in pigeonhole.split_into_slices(part)
        ]
        for part in parts
    ]
    entries = distinct_fingerprints.mapInArrow(
        partial(_generate_entries, parts, distributions, total),
        "part int, value long, fingerprint long, indexed boolean, probing boolean",
    )
    entries = materialise(
        entries.select(
            xxhash64("part", "value").alias("bucket"),
            "fingerprint",
            "indexed",
            "probing",
        )
    )
    buckets = _split_skewed_buckets(entries, max_distance, tile_rows).repartition(
        "bucket"
    )
    return buckets.sortWithinPartitions("bucket").mapInArrow(
        partial(_verify_candidates, max_distance), "node long, other long"
    )


def _sum_counts(
    fingerprints: DataFrame,
    count_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum the fixed-shape count matrices returned by ``count_fn`` over all fingerprints."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            counts += count_fn(
                pigeonhole.to_bit_matrix(batch["fingerprint"].to_numpy())
            )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts.ravel()[cells]})

    partial_sums = fingerprints.mapInArrow(count_partition, "cell long, n long")
    sums = partial_sums.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(shape)
    total.flat[sums["cell"].to_numpy()] = sums["n"].to_numpy()
    return total


def _bit_cooccurrence(bits: np.ndarray) -> np.ndarray:
    bits = bits.astype(np.float64)
    return (bits.T @ bits).astype(np.int64)


def _slice_histograms(slices: list[np.ndarray], bits: np.ndarray) -> np.ndarray:
    n_bins = 1 << pigeonhole.SLICE_BITS
    return np.array(
        [
            np.bincount(pigeonhole.slice_values(bits, bit_slice), minlength=n_bins)
            for bit_slice in slices
        ]
    )


def _generate_entries(
    parts: list[list[int]],
    shares: list[list[np.ndarray]],
    total: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each fingerprint's index entry and probes for every part. An exact-match probe reuses the entry's row."""
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        bits = pigeonhole.to_bit_matrix(fingerprints)
        costs = [
            pigeonhole.estimate_costs(bits, part, distributions, total)
            for part, distributions in zip(parts, shares)
        ]
        for part_id, (part, thresholds) in enumerate(
            zip(parts, pigeonhole.allocate_thresholds(costs))
        ):
            values = fingerprints & np.uint64(sum(1 << bit for bit in part)).astype(
                np.int64
            )
            yield _build_entry_batch(
                part_id, values, fingerprints, True, thresholds >= 0
            )
            flip_masks = pigeonhole.bit_flip_masks(part, thresholds.max())[1:]
            n_probes = np.searchsorted(
                np.bitwise_count(flip_masks), thresholds, side="right"
            )
            for chunk in slice_by_size(n_probes, _PROBES_PER_BATCH):
                row_idx, mask_idx = expand_ranges(0, n_probes[chunk])
                probe_values = values[chunk][row_idx] ^ flip_masks[mask_idx].astype(
                    np.int64
                )
                yield _build_entry_batch(
                    part_id, probe_values, fingerprints[chunk][row_idx], False, True
                )


def _build_entry_batch(
    part_id: int,
    values: np.ndarray,
    fingerprints: np.ndarray,
    indexed: bool,
    probing: np.ndarray | bool,
) -> pa.RecordBatch:
    flags = {
        "indexed": np.full(len(fingerprints), indexed),
        "probing": np.full(len(fingerprints), probing),
    }
    return pa.record_batch(
        {
            "part": np.full(len(fingerprints), part_id, np.int32),
            "value": values,
            "fingerprint": fingerprints,
            **flags,
        }
    )


def _split_skewed_buckets(
    entries: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Split buckets too large for one task by rekeying or tiling, whichever replicates fewer rows. Both are exact."""
    height, width = (
        ceil(count_if(flag) / tile_rows) for flag in ("indexed", "probing")
    )
    for seed in count():
        grid_sizes = entries.groupBy("bucket").agg(
            height.alias("height"), width.alias("width")
        )
        skewed_buckets = materialise(grid_sizes.filter("greatest(height, width) > 1"))
        entries_with_grid = join_lookup(
            entries, skewed_buckets, ["bucket"], ["fingerprint"], "left"
        )
        needs_rekey = least("height", "width") > max_distance + 1
        if seed == _MAX_REKEYINGS or skewed_buckets.filter(needs_rekey).isEmpty():
            return _tile_buckets(entries_with_grid)
        entries = materialise(
            _rekey_buckets(
                entries_with_grid,
                needs_rekey,
                pigeonhole.random_masks(max_distance + 1, seed),
            )
        )


def _rekey_buckets(
    entries: DataFrame, needs_rekey: Column, masks: list[int]
) -> DataFrame:
    """Split buckets by masked fingerprint. By the pigeonhole principle, matches agree under at least one mask."""
    sub_buckets = (
        xxhash64("bucket", lit(mask), col("fingerprint").bitwiseAND(mask))
        for mask in masks
    )
    buckets = when(needs_rekey, array(*sub_buckets)).otherwise(array("bucket"))
    return entries.select(
        explode(buckets).alias("bucket"), "fingerprint", "indexed", "probing"
    )


def _tile_buckets(entries: DataFrame) -> DataFrame:
    """Tile skewed buckets, replicating entries along a row and probes along a column so each pair shares one tile."""
    tiles_sql = """
        CASE WHEN height IS NULL THEN array(struct(bucket, indexed, probing))
             WHEN least(height, width) > 0 THEN filter(concat(
                 transform(sequence(0L, width - 1), x -> struct(
                     xxhash64(bucket, pmod(xxhash64(fingerprint), height), x) AS bucket, indexed, false AS probing)),
                 transform(sequence(0L, height - 1), y -> struct(
                     xxhash64(bucket, y, pmod(xxhash64(fingerprint), width)) AS bucket, false AS indexed, probing))
             ), tile -> tile.indexed OR tile.probing) END
    """
    return entries.select("fingerprint", inline(expr(tiles_sql)))


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare each probe with its bucket's entries, and yield one edge per non-root fingerprint of each component."""
    for batch in rebatch_by_key(batches, "bucket"):
        entries, probes = batch.filter(batch["indexed"]), batch.filter(batch["probing"])
        starts, ends = (
            np.searchsorted(
                entries["bucket"].to_numpy(), probes["bucket"].to_numpy(), side
            )
            for side in ("left", "right")
        )
        nodes = np.unique(batch["fingerprint"].to_numpy())
        entry_nodes, probe_nodes = (
            np.searchsorted(nodes, side["fingerprint"].to_numpy())
            for side in (entries, probes)
        )
        roots = np.arange(len(nodes))
        for chunk in slice_by_size(ends - starts, _PAIRS_PER_BATCH):
            probe_idx, entry_idx = expand_ranges(
                starts[chunk], ends[chunk] - starts[chunk]
            )
            left = probe_nodes[chunk][probe_idx]
            right = entry_nodes[entry_idx]
            # Each edge is found from both endpoints, so one direction is enough.
            is_match = (left < right) & (
                np.bitwise_count((nodes[left] ^ nodes[right]).view(np.uint64))
                <= max_distance
            )
            roots = _merge_components(roots, left[is_match], right[is_match])
        is_non_root = roots != np.arange(len(nodes))
        yield pa.record_batch(
            {"node": nodes[roots[is_non_root]], "other": nodes[is_non_root]}
        )


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge components along new edges (union-find). Each node's root is the smallest node in its component."""
    while (needs_merge := roots[left] != roots[right]).any():
        left = roots[left[needs_merge]]
        right = roots[right[needs_merge]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
