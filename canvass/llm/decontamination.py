"""Detect benchmark contamination in documents, including items with word-level edits.

Items and item-sized document windows are embedded with CGK random walks and looked up by LSH keys
sampled from the embeddings. Every collision is verified by the exact edit distance of the whole
item. An n-gram prefilter skips windows that contain too few of the benchmark's word trigrams to
match. The index is broadcast, so the corpus is scanned without a shuffle.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from canvass.llm.arrays import (
    hash_ngrams,
    find_matching_indices,
    apply_text_udf,
    lookup_vocab_indices,
    split_normalized_words,
    ranges,
    row_offsets,
)
from canvass.llm.cgk import Sketcher, find_closest_substring, repetitions_for
from canvass.llm.corpus import unique_column_name, select_texts, sanitize_text
from canvass.llm.storage import broadcast
from canvass.session import materialize

# Longer items are indexed in chunks; in any match, at least one chunk is within its edit budget.
_CHUNK_WORDS = 64
_WINDOW_BATCH_SIZE = 256
_UNKNOWN_WORD = 1
_LEAKS_TYPE = (
    "array<struct<item_id: bigint, edits: int, first_word: int, end_word: int>>"
)


def find_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return each row's `doc_id` and `leaks`, the benchmark items (`item_id`, `text`) it contains.

    Texts are compared word by word, ignoring case and punctuation. An item matches if inserting,
    deleting or substituting at most `max_edit_rate` (0.2) of its words yields a span of the
    document. Each leak has the `item_id`, the minimum `edits`, and the span's `first_word` and
    `end_word`. There are no false positives and every exact match is found; matches at the maximum
    edit distance are found with probability `recall` (0.98). The benchmark is broadcast in blocks
    of at most `block_bytes` (8 MiB), with one corpus scan per block.

    Null or empty documents and items without words never match. Duplicate items count once. Null
    ids are preserved, duplicate rows get the same result, other columns are ignored, and an empty
    table on either side yields no leaks.
    """
    return _with_leaks(select_texts(docs), benchmark, "leaks", **options).drop("text")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows in which `find_leaks` finds no leaks, preserving all columns."""
    leaks_col = unique_column_name(docs, "leaks")
    return (
        _with_leaks(docs, benchmark, leaks_col, **options)
        .filter(size(leaks_col) == 0)
        .drop(leaks_col)
    )


def _with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    leaks_col: str,
    max_edit_rate: float = 0.2,
    recall: float = 0.98,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    if not (0 <= max_edit_rate <= 0.4 and 0 < recall <= 1):
        raise ValueError(
            "max_edit_rate must be within 0 to 0.4, and recall within 0 to 1"
        )
    items = benchmark.select(
        col("item_id").cast("bigint"), sanitize_text().alias("text")
    ).distinct()
    docs = docs.withColumn(leaks_col, array().cast(_LEAKS_TYPE))
    for block_idx, block in enumerate(_blocks(items, block_bytes)):
        if block_idx:
            docs = materialize(docs)
        index = BenchmarkIndex(
            block, max_edit_rate, partial(repetitions_for, recall=recall)
        )
        docs = docs.withColumn(
            leaks_col, sort_array(concat(leaks_col, _search_leaks(docs, index)))
        )
    return docs


def _search_leaks(docs: DataFrame, index: "BenchmarkIndex") -> Column:
    broadcast_index = broadcast(docs.sparkSession, index)
    return apply_text_udf(
        lambda batch: broadcast_index.value.search(batch), _LEAKS_TYPE, sanitize_text()
    )


def _blocks(items: DataFrame, max_bytes: int, depth: int = 0) -> Iterator[pa.Table]:
    """Collect the items in blocks, splitting until each fits `max_bytes` or has a single item."""
    num_items, total_bytes = items.agg(
        count("*"), F.sum(octet_length("text") + 8)
    ).first()
    if num_items > 1 and total_bytes > max_bytes:
        num_buckets = min(num_items, math.ceil(1.25 * total_bytes / max_bytes))
        bucket = pmod(xxhash64(lit(depth), "item_id", "text"), lit(num_buckets))
        for bucket_id in range(num_buckets):
            yield from _blocks(items.filter(bucket == bucket_id), max_bytes, depth + 1)
    elif num_items:
        yield items.toArrow()


class BenchmarkIndex:
    """LSH index of benchmark items: a table per length, with `repetitions(length, edits)` walks."""

    def __init__(
        self,
        items: pa.Table,
        max_edit_rate: float,
        repetitions: Callable[[int, int], int],
    ):
        words = split_normalized_words(items["text"].combine_chunks())
        self._rate = Fraction(max_edit_rate).limit_denominator(1000)
        self._vocabulary = words.distinct
        self._item_ids = items["item_id"].to_pylist()
        token_ids = words.codes + _UNKNOWN_WORD + 1
        self._items = np.split(token_ids, row_offsets(words.rows, len(items))[1:-1])
        chunks_by_length = defaultdict(list)
        for item_idx, item in enumerate(self._items):
            for chunk in np.array_split(
                item, max(1, math.ceil(len(item) / _CHUNK_WORDS))
            ):
                chunks_by_length[len(chunk)].append((item_idx, chunk))
        chunks_by_length.pop(0, None)
        self._tables = {}
        by_ngram_width = defaultdict(dict)
        for length, chunks in chunks_by_length.items():
            item_indices, sequences = map(np.array, zip(*chunks))
            max_edits = self._allowed(length)
            sketcher = Sketcher(length, repetitions(length, max_edits))
            self._tables[length] = _LshTable(sketcher, sequences, item_indices)
            by_ngram_width[min(3, length // (max_edits + 1))][length] = (
                sequences,
                max_edits,
            )
        self._screens = [
            _NgramPrefilter(width, by_length)
            for width, by_length in by_ngram_width.items()
        ]

    def search(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the leaks found in each text."""
        words = split_normalized_words(texts)
        # Pad between texts with unknown words so that no window spans two texts.
        padding = _CHUNK_WORDS * np.arange(1, len(texts) + 2)
        offsets = row_offsets(words.rows, len(texts)) + padding
        token_ids = np.full(offsets[-1], _UNKNOWN_WORD, np.int32)
        positions = np.arange(len(words.rows)) + padding[words.rows]
        token_ids[positions] = (
            lookup_vocab_indices(words, self._vocabulary) + _UNKNOWN_WORD + 1
        )

        candidates = defaultdict(set)
        for prefilter in self._screens:
            for length, starts, anchors in prefilter.windows(token_ids):
                rows = np.searchsorted(offsets, anchors, "right") - 1
                windows = token_ids[starts[:, None] + np.arange(length)]
                for window, item_idx in self._tables[length].collisions(windows):
                    candidates[rows[window], item_idx].add(
                        starts[window] - offsets[rows[window]]
                    )

        leaks = [[] for _ in range(len(texts))]
        for (row, item_idx), starts in candidates.items():
            text = token_ids[offsets[row] : offsets[row + 1] - _CHUNK_WORDS]
            edits, start, end = _verify_candidates(
                self._items[item_idx], text, np.array(sorted(starts))
            )
            if edits <= self._allowed(len(self._items[item_idx])):
                leaks[row].append((self._item_ids[item_idx], edits, start, end))
        return leaks

    def _allowed(self, length: int) -> int:
        return math.floor(self._rate * length)


class _LshTable:
    def __init__(
        self, sketcher: Sketcher, sequences: np.ndarray, item_indices: np.ndarray
    ):
        keys = sketcher.keys(sequences).ravel()
        order = np.argsort(keys)[np.count_nonzero(keys == 0) :]
        self._sketcher, self._keys = sketcher, keys[order]
        self._owners = item_indices[order // sketcher.repetitions].astype(np.int32)

    def collisions(self, windows: np.ndarray) -> Iterator[tuple[int, int]]:
        """Return the distinct (window, item) index pairs that share a key in any repetition."""
        probes, entries = find_matching_indices(
            self._sketcher.keys(windows).ravel(), self._keys
        )
        pairs = np.unique(
            probes // self._sketcher.repetitions << 32 | self._owners[entries]
        )
        return (divmod(pair, 1 << 32) for pair in pairs.tolist())


class _NgramPrefilter:
    """N-gram count filter with no false negatives, as an edit affects at most `width` n-grams."""

    def __init__(self, width: int, by_length: dict[int, tuple[np.ndarray, int]]):
        self._width = width
        self._needed = np.zeros(_CHUNK_WORDS + 1, np.int64)
        ngrams = {}
        for length, (sequences, max_edits) in by_length.items():
            self._needed[length] = length - width + 1 - max_edits * width
            starts = np.arange(sequences.size).reshape(sequences.shape)[
                :, : length - width + 1
            ]
            ngrams[length] = np.unique(
                hash_ngrams(sequences.ravel(), starts.ravel(), width)
            )
        hashes = np.concatenate(list(ngrams.values()))
        order = np.argsort(hashes)
        self._grams = hashes[order]
        self._lengths = np.repeat(
            list(ngrams), [len(group) for group in ngrams.values()]
        )[order]

    def windows(
        self, token_ids: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield candidate window batches as (length, starts, first matching n-gram positions)."""
        in_vocab = token_ids != _UNKNOWN_WORD
        all_in_vocab = np.logical_and.reduce(
            [np.roll(in_vocab, -shift) for shift in range(self._width)]
        )
        positions = np.flatnonzero(all_in_vocab)
        probes, entries = find_matching_indices(
            hash_ngrams(token_ids, positions, self._width), self._grams
        )
        # Encode (length, position) as one integer so each length's hits occupy a disjoint range.
        hits = np.sort(self._lengths[entries] * len(token_ids) + positions[probes])
        lengths = hits // len(token_ids)
        last_required = np.arange(len(hits)) + self._needed[lengths] - 1
        min_starts = hits.take(last_required, mode="clip") + self._width - lengths
        min_starts[1:] = np.maximum(min_starts[1:], hits[:-1] + 1)
        counts = np.where(
            last_required < len(hits), np.maximum(0, hits - min_starts + 1), 0
        )
        for length in np.unique(lengths[counts > 0]).tolist():
            mask = (lengths == length) & (counts > 0)
            starts = ranges(min_starts[mask], counts[mask]) % len(token_ids)
            anchors = np.repeat(hits[mask], counts[mask]) % len(token_ids)
            for batch_start in range(0, len(starts), _WINDOW_BATCH_SIZE):
                batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
                yield length, starts[batch], anchors[batch]


def _verify_candidates(
    item: np.ndarray, text: np.ndarray, starts: np.ndarray
) -> tuple[int, int, int]:
    """Return (edits, start, end) for the best-matching span around the candidate windows."""
    margin, matches = 2 * len(item), []
    for cluster in np.split(starts, np.flatnonzero(np.diff(starts) > 2 * margin) + 1):
        lo = max(0, cluster[0] - margin)
        hi = cluster[-1] + len(item) + margin
        edits, start, end = find_closest_substring(item.tolist(), text[lo:hi].tolist())
        matches.append((edits, lo + start, lo + end))
    return min(matches)
