"""Tests for SimHash clustering against bit-by-bit reference fingerprints and an all-pairs comparison."""

import random
import re
from itertools import product

import numpy as np
import pytest
import xxhash

from airshed.llm import pigeonhole, queries, simhash
from tests.llm.support import (
    create_df,
    get_documents_with_edge_cases,
    prose,
    collect_sorted_rows,
    with_conflicting_columns,
    write_corpus,
)


def compute_reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def compute_reference_clusters(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    clusters: dict[int, int] = {}
    for root_id in sorted(fingerprints):
        queue = [] if root_id in clusters else [root_id]
        clusters.setdefault(root_id, root_id)
        for doc_id in queue:
            neighbors = [
                n
                for n in fingerprints
                if n not in clusters
                and (fingerprints[n] ^ fingerprints[doc_id]).bit_count() <= max_distance
            ]
            clusters.update(dict.fromkeys(neighbors, root_id))
            queue += neighbors
    return clusters


def test_fingerprints_and_clusters_match_reference(spark, tmp_path):
    documents = get_documents_with_edge_cases()
    fingerprints = {
        doc_id: compute_reference_fingerprint(text) for doc_id, text in documents
    }
    expected = [
        (n, f"{fingerprints[n]:016x}", cluster_id)
        for n, cluster_id in sorted(compute_reference_clusters(fingerprints, 3).items())
    ]
    assert (
        collect_sorted_rows(
            queries.near_duplicates(spark, write_corpus(tmp_path, documents=documents))
        )
        == expected
    )


@pytest.mark.parametrize(
    ("distance", "n_parts", "tile_rows"), [(3, 4, 16), (3, 2, 2048), (5, 3, 50)]
)
def test_clusters_match_reference_for_skewed_fingerprints(
    spark, monkeypatch, distance, n_parts, tile_rows
):
    monkeypatch.setattr(pigeonhole, "choose_part_count", lambda *_: n_parts)
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(100)] + [
        rng.getrandbits(24) << 40 for _ in range(900)
    ]
    for _ in range(500):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        )
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    clusters_df = simhash.group_fingerprints(
        create_df(
            spark, enumerate(signed_fingerprints), "doc_id long, fingerprint long"
        ),
        distance,
        tile_rows,
    )
    assert dict(
        collect_sorted_rows(clusters_df, "doc_id", "component_id")
    ) == compute_reference_clusters(dict(enumerate(fingerprints)), distance)


def test_thresholds_minimize_cost_with_full_recall():
    costs = list(
        np.pad(
            np.random.default_rng(0).exponential(size=(3, 200, 4)).cumsum(axis=2),
            ((0, 0), (0, 0), (1, 0)),
        )
    )
    valid_allocations = [
        allocation
        for allocation in product(range(-1, 4), repeat=3)
        if sum(allocation) == 3 - 3 + 1
    ]
    for row, thresholds in enumerate(pigeonhole.allocate_thresholds(costs).T):
        assert tuple(thresholds) == min(
            valid_allocations,
            key=lambda allocation: sum(
                cost[row, t + 1] for cost, t in zip(costs, allocation)
            ),
        )


def test_groups_correlated_bits_into_same_part():
    rng = np.random.default_rng(0)
    bits = np.tile(rng.integers(0, 2, (2000, 4)), 16) ^ (rng.random((2000, 64)) < 0.2)
    parts = pigeonhole.group_correlated_bits(bits.T @ bits, 2000, 4)
    assert sorted(map(sorted, parts)) == [
        list(range(first_bit, 64, 4)) for first_bit in range(4)
    ]


def test_part_count_decreases_with_corpus_size():
    assert [pigeonhole.choose_part_count(10**power, 3) for power in (5, 8, 11)] == [
        4,
        3,
        2,
    ]


def test_deduplication_keeps_one_document_per_cluster(spark):
    long_text = prose(1, 3000)
    rows = [
        (5, long_text),
        (3, long_text + " more"),
        (None, long_text),
        (7, "alone"),
        (7, "alone"),
        (8, None),
        (9, " "),
    ]
    documents_df = with_conflicting_columns(
        create_df(spark, rows + [(n, "A crowd of copies.") for n in range(10, 2000)])
    )
    deduplicated_df = simhash.drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "fingerprint") == [
        (n, "theirs") for n in (3, 7, 8, 10)
    ]
