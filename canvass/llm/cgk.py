"""LSH keys sampled from the CGK embedding of edit distance into Hamming distance.

A random walk scans a sequence from left to right. At each step it emits the current symbol and
advances only if a random bit, determined by the step and symbol, is set. Two walks misaligned by an
edit soon resynchronize and then stay aligned. Their outputs therefore differ in few positions, so
a small sample of positions is likely to match in at least one of many repetitions.
"""

import math
from collections.abc import Sequence
from functools import lru_cache

import numpy as np

from canvass.llm.arrays import mix_hashes

_SAMPLES = 3
_COIN_CLASSES = 64
_TRIALS = 300


class Sketcher:
    """LSH key generator that samples repeated CGK random walks over fixed-length sequences."""

    def __init__(self, length: int, repetitions: int):
        self.repetitions = repetitions
        num_steps = 2 * length
        # Draw in repetition order so a sketcher with fewer repetitions is a prefix of a larger one.
        advance_bits = (
            np.random.default_rng([length, 0]).random(
                (repetitions, num_steps, _COIN_CLASSES)
            )
            < 0.5
        )
        advance_bits[:, :, 0] = False
        self._coins = advance_bits.transpose(1, 0, 2).reshape(num_steps, -1)
        sample_positions = (
            np.random.default_rng([length, 1]).random((repetitions, _SAMPLES))
            * num_steps
        )
        self._sampled_at = [
            np.flatnonzero((sample_positions // 1 == step).any(1))
            for step in range(num_steps)
        ]

    def keys(self, sequences: np.ndarray) -> np.ndarray:
        """Return one key per repetition for each row of positive symbols; 0 if none was sampled."""
        num_sequences, length = sequences.shape
        # Pad each sequence with a 0 sentinel that walks never advance past.
        symbols = np.pad(sequences, ((0, 0), (0, 1))).ravel().astype(np.uint64)
        buckets = np.where(
            symbols, mix_hashes(symbols) % (_COIN_CLASSES - 1) + 1, 0
        ).astype(np.intp)
        walk_ids = np.arange(self.repetitions)[:, None]
        positions = np.tile(
            np.arange(num_sequences) * (length + 1), (self.repetitions, 1)
        )
        keys = np.zeros(positions.shape, np.uint64)
        for advance_bits, sampled_walks in zip(self._coins, self._sampled_at):
            emitted = symbols[positions[sampled_walks]]
            prev_keys = keys[sampled_walks]
            salts = walk_ids[sampled_walks].astype(np.uint64) << 32
            keys[sampled_walks] = np.where(
                emitted, mix_hashes(prev_keys ^ emitted ^ salts), prev_keys
            )
            positions += advance_bits.take(
                buckets.take(positions) + walk_ids * _COIN_CLASSES
            )
        return keys.T


@lru_cache
def repetitions_for(length: int, edits: int, recall: float) -> int:
    """Estimate the repetitions needed to reach `recall` for copies with the given number of edits.

    The embedding's theoretical bound is too loose to be useful, so collisions are measured on
    random sequences. Searches also check neighbouring windows, which can only improve recall.
    """
    rng = np.random.default_rng([length, edits])
    originals = rng.integers(1, 1 << 30, (_TRIALS, length))
    copies = np.array(
        [_apply_random_edits(row, edits, rng) for row in originals.tolist()]
    )
    target_matches = math.ceil(recall * _TRIALS)
    required_repetitions = []
    repetitions = 16
    while len(required_repetitions) < target_matches:
        sketcher = Sketcher(length, repetitions)
        keys = sketcher.keys(originals)
        collisions = (keys == sketcher.keys(copies)) & (keys > 0)
        matched = collisions.any(1)
        required_repetitions += (collisions[matched].argmax(1) + 1).tolist()
        originals, copies, repetitions = (
            originals[~matched],
            copies[~matched],
            2 * repetitions,
        )
    return max(16, sorted(required_repetitions)[target_matches - 1])


def find_closest_substring(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int, int]:
    """Return the edit distance, start and end of the substring of `text` closest to `pattern`."""
    distance, end = _find_best_match_end(pattern, text)
    _, length = _find_best_match_end(
        pattern[::-1], text[max(0, end - 2 * len(pattern)) : end][::-1]
    )
    return distance, end - length, end


def _find_best_match_end(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int]:
    """Return the best match's edit distance and end offset using Myers' bit-parallel algorithm.

    Each bit represents one row in the current column of the edit distance matrix.
    """
    symbol_masks: dict[int, int] = {}
    for pos, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << pos
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    vert_plus = full_mask
    vert_minus = 0
    distance = len(pattern)
    best_match = distance, 0
    for end, symbol in enumerate(text, start=1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_plus) + vert_plus) ^ vert_plus)
            | match_mask
            | vert_minus
        )
        horiz_plus = vert_minus | ~(diag_zero | vert_plus)
        horiz_minus = vert_plus & diag_zero
        distance += bool(horiz_plus & high_bit) - bool(horiz_minus & high_bit)
        vert_minus = (horiz_plus << 1) & diag_zero & full_mask
        vert_plus = ((horiz_minus << 1) | ~((horiz_plus << 1) | diag_zero)) & full_mask
        best_match = min(best_match, (distance, end))
    return best_match


def _apply_random_edits(
    symbols: list[int], edits: int, rng: np.random.Generator
) -> list[int]:
    """Apply random insertions, deletions and substitutions; pad or truncate to the input length."""
    length = len(symbols)
    for edit_type, pos, symbol in rng.integers(1, 1 << 30, (edits, 3)).tolist():
        pos %= len(symbols)
        symbols[pos : pos + (edit_type % 3 > 0)] = [symbol] * (edit_type % 3 < 2)
    return (symbols + rng.integers(1, 1 << 30, edits).tolist())[:length]
