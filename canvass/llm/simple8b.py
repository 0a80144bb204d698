"""Simple-8b encoding: each 64-bit word has a 4-bit selector and as many integers as fit in 60 bits.

Integers are encoded in word-aligned blocks, so each block can be decoded independently. A value
that does not fit in 60 bits, such as a negative label, is *escaped*: its word is set to all ones,
and the value itself is stored in a separate array.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

BLOCK_SIZE = 1024

# Values per word and bits per value, indexed by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint64)

_ESCAPE = (1 << 60) - 1
_COUNT_FOR_BITS = COUNTS[np.searchsorted(WIDTHS[:-1], np.arange(65))].astype(np.uint8)


class PackedBlocks(NamedTuple):
    """Encoded integers. Each offset array has one entry per block, plus a final end offset."""

    word_offsets: np.ndarray
    escape_offsets: np.ndarray
    words: np.ndarray
    escapes: np.ndarray


def pack(numbers: np.ndarray) -> PackedBlocks:
    """Encode signed 64-bit integers, filling each word greedily."""
    numbers = numbers.astype(np.int64, copy=False)
    values = np.minimum(numbers.view(np.uint64), _ESCAPE)
    best_selectors = _choose_selectors(values)
    starts = _find_word_starts(best_selectors)
    selectors = best_selectors[starts]
    words = selectors.astype(np.uint64) << 60
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        value_offsets = starts[word_indices]
        payload = np.zeros(len(word_indices), np.uint64)
        for slot in range(COUNTS[selector]):
            payload |= values[value_offsets + slot] << (slot * WIDTHS[selector])
        words[word_indices] |= payload
    escape_indices = np.flatnonzero(values == _ESCAPE)
    block_offsets = np.append(np.arange(0, len(values), BLOCK_SIZE), len(values))
    return PackedBlocks(
        np.searchsorted(starts, block_offsets),
        np.searchsorted(escape_indices, block_offsets),
        words,
        numbers[escape_indices],
    )


def unpack(
    packed: PackedBlocks, first_block: int = 0, end_block: int = -1
) -> np.ndarray:
    """Decode a range of blocks (all by default), vectorized over words that share a selector."""
    words = packed.words[
        packed.word_offsets[first_block] : packed.word_offsets[end_block]
    ]
    words = words.view(np.uint64)
    selectors = (words >> 60).astype(np.uint8)
    counts = COUNTS[selectors]
    starts = np.cumsum(counts) - counts
    values = np.empty(counts.sum(), np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        value_offsets = starts[word_indices]
        payload = words[word_indices]
        width = WIDTHS[selector]
        for slot in range(COUNTS[selector]):
            values[value_offsets + slot] = payload >> (slot * width) & (
                (1 << width) - 1
            )
    numbers = values.view(np.int64)
    escape_range = slice(
        packed.escape_offsets[first_block], packed.escape_offsets[end_block]
    )
    numbers[numbers == _ESCAPE] = packed.escapes[escape_range]
    return numbers


def _choose_selectors(values: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most values from each position within its block."""
    max_counts = np.zeros(-(-len(values) // BLOCK_SIZE) * BLOCK_SIZE, np.uint8)
    max_counts[: len(values)] = _COUNT_FOR_BITS[np.frexp(values.view(np.int64))[1]]
    max_counts = max_counts.reshape(-1, BLOCK_SIZE)
    selectors = np.full(max_counts.shape, len(COUNTS) - 1, np.uint8)
    # Take a sliding minimum of `max_counts` over growing windows, each merging two smaller ones.
    for prev_count, count in pairwise(COUNTS[::-1].tolist()):
        step = count - prev_count
        max_counts[:, :-step] = np.minimum(max_counts[:, :-step], max_counts[:, step:])
        max_counts[:, -step:] = 0
        selectors -= max_counts >= count
    return selectors.ravel()[: len(values)]


def _find_word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return the index of each word's first value, stepping through all blocks at once."""
    is_start = np.zeros(len(selectors), bool)
    positions = np.arange(0, len(selectors), BLOCK_SIZE)
    while len(positions):
        is_start[positions] = True
        positions = positions + COUNTS[selectors[positions]]
        positions = positions[
            (positions % BLOCK_SIZE > 0) & (positions < len(selectors))
        ]
    return np.flatnonzero(is_start)
