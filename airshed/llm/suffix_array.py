"""Find substrings shared by multiple token streams using a suffix array."""

from __future__ import annotations

import numpy as np

from airshed.llm.arrays import run_start_mask


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix positions sorted by their first ``depth`` tokens, and a mask of interval starts.

    Suffixes in the same interval share a prefix of at least ``depth`` tokens and are ordered by position.
    Uses prefix doubling (Manber and Myers, 1993), stopping once the prefix length reaches ``depth``.
    """
    ranks, prefix_length = tokens.astype(np.int64), 1
    while prefix_length < depth:
        step = min(prefix_length, depth - prefix_length)
        rank_pairs = ranks << 32
        rank_pairs[:-step] |= ranks[step:] + 1
        ranks = np.unique(rank_pairs, return_inverse=True)[1]
        prefix_length += step
    sorted_keys = np.sort(ranks << 32 | np.arange(len(tokens)))
    return sorted_keys & 0xFFFFFFFF, run_start_mask(sorted_keys >> 32)


def count_shared_runs(
    tokens: np.ndarray, stream_ids: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for the n-gram at each position, how many streams contain it and whether it is the first occurrence.

    ``stream_ids`` gives each token's stream and must be non-decreasing. Longer repeats appear as consecutive n-grams.
    """
    suffixes, is_interval_start = build_suffix_array(tokens, ngram_size)
    interval_ids = np.cumsum(is_interval_start) - 1
    stream_counts = np.bincount(
        interval_ids[is_interval_start | run_start_mask(stream_ids[suffixes])]
    )
    counts = np.empty(len(tokens), np.int64)
    is_first = np.empty(len(tokens), bool)
    counts[suffixes], is_first[suffixes] = (
        stream_counts[interval_ids],
        is_interval_start,
    )
    return counts, is_first
