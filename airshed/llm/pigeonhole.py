"""The generalised pigeonhole principle for 64-bit fingerprints (Qin et al., 2018).

Split the bits into ``m`` parts and assign each a threshold of at least -1, such that the thresholds sum to
``distance - m + 1``. Two fingerprints within Hamming distance ``distance`` are then within the threshold on at
least one part. This holds for any such thresholds, so each fingerprint can use those that minimise its candidates.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np

FINGERPRINT_BITS = 64
# Histograms cover slices of a part with at most this many bits, and are combined assuming independence.
SLICE_BITS = 11
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 50


def to_bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit value into a row of 0s and 1s, least significant bit first."""
    return np.unpackbits(
        fingerprints.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, FINGERPRINT_BITS)


def choose_part_count(n_fingerprints: int, max_distance: int) -> int:
    """Return the lowest-cost number of parts, assuming uniform bits. Larger corpora get fewer, wider parts."""

    def estimate_cost(n_parts: int) -> float:
        width = FINGERPRINT_BITS // n_parts
        n_probes = sum(comb(width, unit // n_parts) for unit in range(max_distance + 1))
        return n_probes * (PROBE_COST + n_fingerprints / 2**width)

    return min(range(1, max_distance + 2), key=estimate_cost)


def group_correlated_bits(
    cooccurrence: np.ndarray, n_fingerprints: int, n_parts: int
) -> list[list[int]]:
    """Group bits into parts of near-equal width, using pairwise co-occurrence counts of set bits.

    Each part starts with the most correlated remaining bit and greedily adds the bits most correlated with it.
    This confines skew to a few parts, which a fingerprint in a hot bucket can skip with a threshold of -1.
    """
    joint_probs = cooccurrence / max(n_fingerprints, 1)
    bit_probs = np.diag(joint_probs)
    stddev = np.sqrt(bit_probs * (1 - bit_probs)) + 1e-9
    correlation = np.abs(joint_probs - np.outer(bit_probs, bit_probs)) / np.outer(
        stddev, stddev
    )
    np.fill_diagonal(correlation, 0)
    unassigned = list(range(FINGERPRINT_BITS))
    parts = []
    for width in map(len, np.array_split(unassigned, n_parts)):
        part: list[int] = []
        for _ in range(width):
            part.append(
                unassigned.pop(
                    int(
                        correlation[np.ix_(unassigned, part or unassigned)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        parts.append(part)
    return parts


def random_masks(n_parts: int, seed: int) -> list[int]:
    """Return signed 64-bit masks that randomly split all bits into parts of near-equal width."""
    parts = np.array_split(
        np.random.default_rng(seed).permutation(FINGERPRINT_BITS), n_parts
    )
    return [int(np.bitwise_or.reduce(1 << part)) for part in parts]


def split_into_slices(part: list[int]) -> list[np.ndarray]:
    """Split a part's bit positions into slices of at most ``SLICE_BITS`` bits."""
    return np.array_split(part, -(-len(part) // SLICE_BITS))


def slice_values(bits: np.ndarray, slice_bits: np.ndarray) -> np.ndarray:
    """Return the integer encoded by the ``slice_bits`` columns in each row of a bit matrix."""
    return bits[:, slice_bits] @ (1 << np.arange(len(slice_bits)))


def distance_distribution(histogram: np.ndarray, max_distance: int) -> np.ndarray:
    """Return, per slice value, the fraction of fingerprints at each Hamming distance from 0 to ``max_distance``."""
    values = np.arange(len(histogram))
    width = len(histogram).bit_length() - 1
    counts = np.zeros((len(histogram), max_distance + 1))
    for mask in bit_flip_masks(list(range(width)), max_distance).tolist():
        counts[:, mask.bit_count()] += histogram[values ^ mask]
    return counts / max(histogram.sum(), 1)


def bit_flip_masks(part: list[int], threshold: int) -> np.ndarray:
    """Return every mask with at most ``threshold`` of a part's bits set, starting with the zero mask."""
    masks = [
        sum(1 << bit for bit in bits)
        for size in range(threshold + 1)
        for bits in combinations(part, size)
    ]
    return np.array(masks, np.uint64)


def estimate_costs(
    bits: np.ndarray,
    part: list[int],
    distributions: list[np.ndarray],
    n_fingerprints: int,
) -> np.ndarray:
    """Estimate each fingerprint's cost, measured in candidates, of probing a part at thresholds -1, 0, 1, etc."""
    n_distances = distributions[0].shape[1]
    expected_counts = np.zeros((len(bits), n_distances))
    expected_counts[:, 0] = n_fingerprints
    for slice_bits, distribution in zip(split_into_slices(part), distributions):
        probs = distribution[slice_values(bits, slice_bits)]
        expected_counts = np.stack(
            [
                (expected_counts[:, : d + 1] * probs[:, d::-1]).sum(axis=1)
                for d in range(n_distances)
            ],
            axis=1,
        )
    n_probes = np.array([comb(len(part), d) for d in range(n_distances)])
    return np.pad(
        np.cumsum(expected_counts + PROBE_COST * n_probes, axis=1), ((0, 0), (1, 0))
    )


def allocate_thresholds(costs: list[np.ndarray]) -> np.ndarray:
    """Return the minimum-cost thresholds that guarantee full recall, indexed by part and fingerprint.

    ``costs`` holds each part's ``estimate_costs``. A threshold ``t`` uses ``t + 1`` units of a budget of
    ``distance + 1``. Dynamic programming finds the cheapest allocation of each budget to each prefix of the parts.
    """
    n_rows, n_choices = costs[0].shape
    min_costs = np.full((n_rows, n_choices), np.inf)
    min_costs[:, 0] = 0
    choices = []
    for cost in costs:
        options = [
            cost[:, : units + 1] + min_costs[:, units::-1] for units in range(n_choices)
        ]
        choices.append(np.stack([option.argmin(axis=1) for option in options], axis=1))
        min_costs = np.stack([option.min(axis=1) for option in options], axis=1)
    remaining_units = np.full(n_rows, n_choices - 1)
    thresholds = []
    for choice in reversed(choices):
        allocated_units = choice[np.arange(n_rows), remaining_units]
        thresholds.append(allocated_units - 1)
        remaining_units -= allocated_units
    return np.array(thresholds[::-1])
