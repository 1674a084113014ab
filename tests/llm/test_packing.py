"""Tests for sequence packing, using exhaustive search on small inputs and document reconstruction."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airshed.llm import packing, queries
from airshed.llm.best_fit import best_fit_decreasing, bin_count_lower_bound
from tests.llm.support import (
    create_df,
    ids_crc32,
    get_documents_with_edge_cases,
    packed_ids,
    collect_sorted_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.llm.test_tokens import compute_expected_ids

PIECE_SCHEMA = "doc_id long, piece int, length long"


def compute_min_bins(
    lengths: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = {
        (*loads[:n], load + first, *loads[n + 1 :])
        for n, load in enumerate((*loads, 0))
        if load + first <= capacity
    }
    return min(compute_min_bins(rest, capacity, candidate) for candidate in candidates)


def collect_validated_sequences(packed_df, capacity: int) -> list[list]:
    """Collect the rows of each sequence, asserting that they are contiguous and fit within the capacity."""
    sequences = defaultdict(list)
    for row in sorted(
        packed_df.collect(), key=lambda row: (row.offset, row.length or 0)
    ):
        sequences[row.sequence_id].append(row)
    for rows in sequences.values():
        *offsets, total = accumulate((row.length or 0 for row in rows), initial=0)
        assert [row.offset for row in rows] == offsets and total <= capacity
    return list(sequences.values())


@settings(max_examples=300, deadline=None)
@given(
    st.integers(1, 30).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=8)
        )
    )
)
def test_optimum_is_between_lower_bound_and_best_fit(case):
    capacity, lengths = case
    loads: list[int] = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    items = np.array(lengths, np.int64)
    assert sorted(
        np.bincount(best_fit_decreasing(items, capacity)[0], items)
    ) == sorted(loads)
    assert (
        -(-sum(lengths) // capacity)
        <= bin_count_lower_bound(items, capacity)
        <= compute_min_bins(lengths, capacity)
        <= len(loads)
    )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert bin_count_lower_bound(np.full(100, 34), 100) == 50
    assert bin_count_lower_bound(np.array([80] * 10 + [25] * 8), 100) == 12


def test_exchanges_reduce_sequence_count_and_preserve_optimal_partitions(spark):
    rng = random.Random(1)
    pieces_df = create_df(
        spark, [(n, 0, rng.randint(15, 70)) for n in range(1200)], PIECE_SCHEMA
    )
    before, after = (
        collect_validated_sequences(
            packing.pack_pieces(pieces_df, 100, partition_rows=30, exchanges=n), 100
        )
        for n in (0, 2)
    )
    assert len(after) < len(before) and sum(map(len, after)) == 1200
    assert all(
        rows in after
        for rows in before
        if rows[0].partition_sequences == rows[0].partition_bound
    )
    for first_row, *_ in after:
        assert (
            first_row.partition_bound
            <= first_row.partition_sequences
            == sum(rows[0].partition == first_row.partition for rows in after)
        )


def test_pieces_reconstruct_documents(spark, tmp_path):
    documents = sorted(get_documents_with_edge_cases())
    sequences = collect_validated_sequences(
        queries.packing_plan(spark, write_corpus(tmp_path, documents=documents)), 2048
    )
    expected = []
    for (doc_id, _), ids in zip(
        documents,
        compute_expected_ids("byte_bpe_50k.json", [text for _, text in documents], 0),
    ):
        ends = range((len(ids) - 1) % 2048 + 1, len(ids) + 1, 2048)
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (doc_id, piece, start, end - start, ids_crc32(ids[start:end]))
            )
    assert sorted(row[:5] for rows in sequences for row in rows) == expected
    assert len(sequences) <= 1.01 * sum(row[3] for row in expected) / 2048


def test_assembles_sequences_from_pieces(spark):
    ids_by_doc = {1: [1, 2, 3, 4, 5], 2: [6, 7, 8], 3: [9] * 4, 4: []}
    tokens_df = create_df(
        spark,
        [
            *((n, packed_ids(token_ids)) for n, token_ids in ids_by_doc.items()),
            (5, None),
        ],
        "doc_id long, ids binary",
    )
    sequences_df = packing.assemble_sequences(
        packing.pack_pieces(packing.split_into_pieces(tokens_df, 4), 4)
    )
    assert collect_sorted_rows(sequences_df, "doc_ids", "offsets", "ids") == [
        ([1], [0], packed_ids([2, 3, 4, 5])),
        ([2, 1], [0, 3], packed_ids([6, 7, 8, 1])),
        ([3], [0], packed_ids([9] * 4)),
    ]


def test_preserves_nulls_duplicates_and_extra_columns(spark):
    rows = [
        (None, None, 5),
        (1, 0, 5),
        (1, 0, 5),
        (2, 0, None),
        (3, 0, 10),
        (3, 0, 10),
        (4, 0, 5),
    ]
    packed_df = packing.pack_pieces(
        with_conflicting_columns(create_df(spark, rows, PIECE_SCHEMA)), 10
    )
    assert collect_sorted_rows(packed_df, "doc_id", "piece", "length", "item") == [
        (*row, "theirs") for row in rows
    ]
    assert len(collect_validated_sequences(packed_df, 10)) == 4


def test_heavily_duplicated_row_does_not_skew_partitions(spark):
    pieces_df = create_df(
        spark, [(n if n % 3 else 0, 0, 25) for n in range(3000)], PIECE_SCHEMA
    )
    sequences = collect_validated_sequences(
        packing.pack_pieces(pieces_df, 100, partition_rows=100), 100
    )
    partition_sizes = Counter(row.partition for rows in sequences for row in rows)
    assert partition_sizes.total() == 3000 and max(partition_sizes.values()) <= 200


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="cut them first"):
        packing.pack_pieces(create_df(spark, [(1, 0, 11)], PIECE_SCHEMA), 10)
