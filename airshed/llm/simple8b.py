"""Simple-8b codec (Anh and Moffat, 2010): each 64-bit word holds a 4-bit selector and a payload of bit-packed ids.

A slot stores its id plus one. Zero is the escape code, meaning the id is the next value in a separate array, so a
rare large id does not widen the neighbouring slots. Words never span blocks of ``BLOCK_IDS`` ids, and each block's
word and escape offsets are stored, so any range of blocks can be decoded independently.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from airshed.llm.arrays import sizes_to_offsets

# Slots per word and bits per slot, indexed by selector.
SLOTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
PAYLOAD_BITS = 60

BLOCK_IDS = 1024
# Maximum fraction of ids to escape, starting with the largest bit widths.
MAX_ESCAPED_SHARE = 0.1

_BOUNDARY_SENTINEL = 255


class EncodedIds(NamedTuple):
    """Simple-8b encoded ids. Both offset arrays have one entry per block plus a final end offset."""

    word_offsets: np.ndarray
    escape_offsets: np.ndarray
    words: np.ndarray
    escapes: np.ndarray


def encode(ids: np.ndarray) -> EncodedIds:
    """Encode unsigned 32-bit ids, greedily choosing the selector with the most slots for each word."""
    codes = ids.astype(np.uint64) + 1
    bit_widths = np.frexp(codes)[1].astype(np.uint8)
    max_width = next(
        width
        for width in WIDTHS.tolist()
        if np.count_nonzero(bit_widths > width) <= MAX_ESCAPED_SHARE * len(ids)
    )
    escape_idx = np.flatnonzero(bit_widths > max_width)
    codes[escape_idx], bit_widths[escape_idx] = 0, 0

    word_starts, selectors = _choose_words(bit_widths)
    words = selectors.astype("<u8") << PAYLOAD_BITS
    for word_idx, n_slots, width in _group_by_selector(selectors):
        group_starts = word_starts[word_idx]
        payload = words[word_idx]
        for slot in range(n_slots):
            payload |= codes[slot:][group_starts] << (slot * width)
        words[word_idx] = payload

    block_bounds = np.arange(0, len(ids) + BLOCK_IDS, BLOCK_IDS)
    offsets = (
        np.searchsorted(positions, block_bounds).astype("<u4")
        for positions in (word_starts, escape_idx)
    )
    return EncodedIds(
        *offsets, words, ids[escape_idx].astype(np.min_scalar_type(ids.max(initial=0)))
    )


def decode(
    encoded: EncodedIds, start_block: int = 0, end_block: int = -1
) -> np.ndarray:
    """Decode the blocks in ``[start_block, end_block)``, or all blocks by default."""
    words = encoded.words[
        encoded.word_offsets[start_block] : encoded.word_offsets[end_block]
    ]
    escapes = encoded.escapes[
        encoded.escape_offsets[start_block] : encoded.escape_offsets[end_block]
    ]
    selectors = (words >> PAYLOAD_BITS).astype(np.uint8)
    word_starts = sizes_to_offsets(SLOTS[selectors])
    codes = np.zeros(word_starts[-1], np.uint64)
    for word_idx, n_slots, width in _group_by_selector(selectors):
        group_starts = word_starts[word_idx]
        payload = words[word_idx]
        for slot in range(n_slots):
            codes[slot:][group_starts] = (payload >> (slot * width)) & (
                (1 << width) - 1
            )
    ids = codes.astype("<u4") - 1
    ids[codes == 0] = escapes
    return ids


def decode_range(encoded: EncodedIds, start: int, end: int) -> np.ndarray:
    """Return the ids at positions ``[start, end)``, decoding only the blocks that contain them."""
    start_block, offset = divmod(start, BLOCK_IDS)
    return decode(encoded, start_block, -(-end // BLOCK_IDS))[
        offset : offset + end - start
    ]


def _group_by_selector(selectors: np.ndarray) -> list[tuple[np.ndarray, int, int]]:
    """Return (word indices, slot count, bit width) for each selector in use, skipping zero-width selectors."""
    used = np.flatnonzero(
        np.bincount(selectors, minlength=len(WIDTHS)) * WIDTHS
    ).tolist()
    return [
        (
            np.flatnonzero(selectors == selector),
            int(SLOTS[selector]),
            int(WIDTHS[selector]),
        )
        for selector in used
    ]


def _choose_words(bit_widths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the position of each word's first id, and each word's selector."""
    # Insert a sentinel too wide for any slot after each block, so no word crosses a block boundary.
    padded_widths = np.insert(
        bit_widths,
        [*range(BLOCK_IDS, len(bit_widths), BLOCK_IDS), len(bit_widths)],
        _BOUNDARY_SENTINEL,
    )
    best_selectors = np.full(len(padded_widths), len(SLOTS) - 1, np.uint8)
    window_max = padded_widths
    for selector in reversed(range(len(SLOTS) - 1)):
        extra_slots = SLOTS[selector] - SLOTS[selector + 1]
        window_max = np.maximum(window_max[:-extra_slots], window_max[extra_slots:])
        best_selectors[: len(window_max)] -= window_max <= int(WIDTHS[selector])

    # Each word's start depends on the previous word, but the scan can be vectorised across blocks.
    is_word_start = np.zeros(len(padded_widths), bool)
    cursors = np.arange(0, len(padded_widths), BLOCK_IDS + 1)
    while len(cursors := cursors[padded_widths[cursors] != _BOUNDARY_SENTINEL]):
        is_word_start[cursors] = True
        cursors += SLOTS[best_selectors[cursors]]
    positions = np.flatnonzero(is_word_start)
    return positions - positions // (BLOCK_IDS + 1), best_selectors[positions]
