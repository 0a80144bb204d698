"""Word-level tokenisation cache. A corpus repeats most words often, so each is encoded once."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from canvass.llm.arrays import as_bytes, unflatten_bytes, flatten_bytes, hash_values


class WordCache:
    """Direct-mapped cache of token IDs for up to `capacity` words, at about 56 bytes per word.

    Each word hashes to one slot, which points to the entry last stored there. A lookup is a hit
    only if that entry's bytes equal the word. Storage uses flat arrays so that batch lookups are
    vectorised. The arrays are allocated lazily and reset when full.
    """

    def __init__(self, capacity: int = 2_500_000):
        self._capacity = capacity
        self._slots = self._words = self._ids = None

    def encode(
        self,
        dictionary: pa.Array,
        indices: np.ndarray,
        encode_misses: Callable[[list[bytes]], pa.Array],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of `dictionary[indices]` and each word's offset.

        `encode_misses` returns the token IDs of each uncached word as packed 32-bit integers.
        """
        if self._slots is None:
            self._start_over()
        words = dictionary.cast(pa.binary())
        slots = hash_values(as_bytes(words)) % len(self._slots)
        entries = self._slots[slots]
        misses = pc.indices_nonzero(
            pc.not_equal(self._words.take(entries), words)
        ).to_numpy()
        new_words = words.take(misses)
        new_ids = encode_misses(as_bytes(new_words))
        ids = pa.concat_arrays([self._ids.take(entries), new_ids])
        positions = np.arange(len(words))
        positions[misses] = len(words) + np.arange(len(misses))
        if self._words.has_room(new_words) and self._ids.has_room(new_ids):
            self._slots[slots[misses]] = self._words.add(new_words)
            self._ids.add(new_ids)
        else:
            self._start_over()
        data, offsets = flatten_bytes(ids.take(positions[indices]))
        return data.view(np.uint32), offsets // 4

    def _start_over(self) -> None:
        self._slots = np.zeros(3 * self._capacity, np.int32)
        self._words, self._ids = _ByteArena(self._capacity, 14), _ByteArena(
            self._capacity, 22
        )


class _ByteArena:
    """Fixed-size, append-only buffer of byte strings. Index 0 is the empty string."""

    def __init__(self, capacity: int, mean_bytes: int):
        self._data = np.empty(capacity * mean_bytes, np.uint8)
        self._offsets = np.zeros(capacity + 2, np.int32)
        self._count = 1

    def take(self, indices: np.ndarray) -> pa.Array:
        """Return the byte strings at the given indices."""
        return unflatten_bytes(self._data, self._offsets[: self._count + 1]).take(
            indices
        )

    def has_room(self, values: pa.Array) -> bool:
        """Return whether `values` fit in the remaining capacity."""
        free_bytes = len(self._data) - self._offsets[self._count]
        free_entries = len(self._offsets) - 1 - self._count
        return (
            len(values) <= free_entries and len(flatten_bytes(values)[0]) <= free_bytes
        )

    def add(self, values: pa.Array) -> np.ndarray:
        """Append `values` and return their indices."""
        data, offsets = flatten_bytes(values)
        start = self._offsets[self._count]
        indices = self._count + np.arange(len(values))
        self._data[start : start + len(data)] = data
        self._offsets[indices + 1] = start + offsets[1:]
        self._count += len(values)
        return indices
