"""Bin packing within a single partition, and a lower bound on the number of bins required."""

from __future__ import annotations

import numpy as np

# Maximum steps in the dual-feasible step functions. With more steps, the mapped sizes barely differ from the originals.
MAX_DUAL_FEASIBLE_STEPS = 20


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's zero-based bin index and offset in that bin. Equal-length items are placed in input order."""
    order = np.argsort(-lengths, kind="stable")
    bins_by_free_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    free_space_mask = (
        0  # Bit r is set while some bin has exactly r units of free space.
    )
    n_bins, placements = 0, []
    for length in lengths[order].tolist():
        if candidate_mask := free_space_mask >> length:
            free_space = length + (candidate_mask & -candidate_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        placements.append((bin_id, capacity - free_space))
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    result = np.empty((2, len(lengths)), np.int64)
    result[:, order] = np.array(placements, np.int64).reshape(-1, 2).T
    return result[0], result[1]


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Compute a lower bound on the bin count using dual-feasible functions (Fekete and Schepers, 2001).

    A dual-feasible function maps sizes so that items that fit in a bin still fit, which makes the mapped total
    divided by the mapped capacity a lower bound. Each candidate here applies a threshold, then a step function.
    Threshold ``t`` ignores items smaller than ``t`` and assigns a full bin to those that leave less than ``t``
    free. Step function ``k`` counts ``1 / k`` of a bin for every ``1 / (k + 1)`` that an item exceeds.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    step_functions = [
        np.where(
            (k + 1) * sizes % capacity == 0,
            k * sizes,
            (k + 1) * sizes // capacity * capacity,
        )
        for k in range(1, MAX_DUAL_FEASIBLE_STEPS + 1)
    ]
    thresholds = np.arange(1, (capacity + 1) // 2 + 1)
    n_large = len(lengths) - np.cumsum(counts)[capacity - thresholds]
    bound = 0
    for mapped in (sizes, *step_functions):
        prefix_sums = np.cumsum(counts * mapped)
        medium_total = prefix_sums[capacity - thresholds] - prefix_sums[thresholds - 1]
        bound = max(
            bound,
            int(
                (
                    n_large + (medium_total + mapped[capacity] - 1) // mapped[capacity]
                ).max()
            ),
        )
    return bound
