"""Cross-document line deduplication, using Bloom filters to reduce the shuffle.

1. Line hashes pass through two Bloom filters: a new hash is added to `seen_once`, and one already
   there is added to `seen_twice`. Tasks build both in slices. A small `seen_twice` is broadcast; a
   large one is probed per slice, and the candidate line numbers are joined back to the documents.
2. Candidate lines (those matching `seen_twice`) are grouped by their full key, and each key is
   assigned to the first document that contains it. A false positive is assigned to the only
   document that contains it, so it does not affect the result.
3. Each document drops the candidate lines that were not assigned to it.

There is no join on the line key, so a line found in most documents shuffles only one row per task.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, collect_set, shiftrightunsigned, struct

from canvass.llm.arrays import as_bytes, hash_values, map_slices
from canvass.llm.corpus import IDENTITY_TYPE, select_identity_and_text
from canvass.llm.storage import Scratch, broadcast
from canvass.session import materialize, get_shuffle_partitions

_SEEN_ONCE_BITS_PER_LINE = 24
_SEEN_TWICE_BITS_PER_LINE = 6
# A task holds one slice in memory at a time, at about 40 bytes per line.
_LINES_PER_SLICE = 2_000_000
_SLICE_SHIFT = 38


class BloomFilter:
    """Blocked Bloom filter that sets three bits in one 64-bit word per hash.

    Each row of `words` is an independent filter slice.
    """

    def __init__(self, words: np.ndarray):
        self.words = words

    @classmethod
    def of_bits(cls, num_bits: int) -> "BloomFilter":
        """Create an empty single-slice filter."""
        return cls(np.zeros((1, max(1, num_bits // 64)), np.uint64))

    def add(self, hashes: np.ndarray) -> None:
        """Add unsigned 64-bit hashes to the filter."""
        np.bitwise_or.at(self.words, *self._probe(hashes))

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership. False positives are possible; false negatives are not."""
        indices, masks = self._probe(hashes)
        return self.words[indices] & masks == masks

    def _probe(self, hashes: np.ndarray) -> tuple[tuple, np.ndarray]:
        num_slices, words_per_slice = self.words.shape
        masks = 1 << (hashes & 63) | 1 << (hashes >> 6 & 63) | 1 << (hashes >> 12 & 63)
        return (
            (hashes >> _SLICE_SHIFT) % num_slices,
            (hashes >> 18) % words_per_slice,
        ), masks


def drop_repeated_lines(
    docs: DataFrame, min_length: int = 10, max_filter_bytes: int = 64 << 20
) -> DataFrame:
    """Deduplicate lines across documents, keeping each in the document with the lowest `doc_id`.

    Texts are split on line feeds, and lines are compared after trimming ASCII whitespace and
    lowercasing A-Z. Lines shorter than `min_length` characters are always kept, as are repeats of a
    line within the document that keeps it. Returns only `doc_id`, the remaining `text`, `n_lines`
    and `n_dropped`.

    A null or empty text counts as one empty line, and null IDs sort last. Rows with the same ID and
    text are treated as one document and get the same result; rows that share only an ID are
    separate documents, ordered by text hash. Empty input returns no rows.

    The filters scale with the corpus, so the false positive rate stays constant. A filter larger
    than `max_filter_bytes` is not broadcast, which changes the query plan but never the result.
    """
    keyed_docs, get_candidates = _prefilter_lines(
        select_identity_and_text(docs), min_length, max_filter_bytes
    )

    def explode_candidates(batch: pa.RecordBatch) -> list:
        return _flatten_keys(batch, get_candidates(batch))

    def deduplicate_batch(batch: pa.RecordBatch) -> list:
        texts = as_bytes(batch["text"])
        candidates = get_candidates(batch)
        line_counts = []
        dropped_counts = []
        for row, line_numbers in enumerate(batch["awarded"].to_pylist()):
            assigned_lines = set(line_numbers or ())
            keys_to_drop = {
                key
                for key, line_no in candidates[row].items()
                if line_no not in assigned_lines
            }
            lines = texts[row].split(b"\n")
            kept_lines = (
                [line for line in lines if line.strip().lower() not in keys_to_drop]
                if keys_to_drop
                else lines
            )
            texts[row] = b"\n".join(kept_lines)
            line_counts.append(len(lines))
            dropped_counts.append(len(lines) - len(kept_lines))
        return [batch["identity"].field("doc_id"), texts, line_counts, dropped_counts]

    first_occurrences = (
        map_slices(
            keyed_docs,
            explode_candidates,
            f"identity {IDENTITY_TYPE}, key binary, line_no int",
        )
        .groupBy("key")
        .agg(F.min(struct("identity", "line_no")).alias("first"))
        .groupBy("first.identity")
        .agg(collect_list("first.line_no").alias("awarded"))
    )
    output_schema = "doc_id bigint, text string, n_lines bigint, n_dropped bigint"
    return map_slices(
        keyed_docs.join(first_occurrences, "identity", "left"),
        deduplicate_batch,
        output_schema,
    )


def _prefilter_lines(
    docs: DataFrame, min_length: int, max_filter_bytes: int
) -> tuple[DataFrame, Callable]:
    """Return the documents and a function that maps a batch of them to per-row candidate keys."""
    with Scratch(docs.sparkSession) as scratch:
        line_hashes = scratch.store(_hash_lines(docs, min_length))
        if _SEEN_TWICE_BITS_PER_LINE * line_hashes.count() <= 8 * max_filter_bytes:
            seen_twice = broadcast(
                docs.sparkSession, _build_duplicate_filter(line_hashes)
            )
            return docs, lambda batch: _get_keys_in_filter(
                seen_twice.value, batch, min_length
            )
        candidates = _find_candidate_lines(line_hashes).groupBy("identity")
        candidates = materialize(
            candidates.agg(collect_set("line_no").alias("suspected"))
        )
    return docs.join(candidates, "identity", "left"), lambda batch: _get_flagged_keys(
        batch, min_length
    )


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the `hash` and a `line_no` for each distinct line key of each document.

    Within a batch, `repeated` flags hashes that occur in multiple rows and `first` flags the first
    occurrence. Only that occurrence is sent to the filters, so a hot key does not skew its slice.
    """

    def hash_keys(batch: pa.RecordBatch) -> list:
        keys_per_row = [_keys(text, min_length) for text in as_bytes(batch["text"])]
        identities, keys, line_numbers = _flatten_keys(batch, keys_per_row)
        hashes = hash_values(keys).view(np.int64)
        distinct = np.unique_all(hashes)
        is_repeated = distinct.counts[distinct.inverse_indices] > 1
        is_first = distinct.indices[distinct.inverse_indices] == np.arange(len(hashes))
        return [identities, line_numbers, hashes, is_repeated, is_first]

    schema = f"identity {IDENTITY_TYPE}, line_no int, hash bigint, repeated boolean, first boolean"
    return map_slices(docs, hash_keys, schema)


def _build_duplicate_filter(line_hashes: DataFrame) -> BloomFilter:
    """Build a single Bloom filter containing every key that occurs in two or more rows."""
    by_slice, num_slices, lines_per_slice = _group_by_slice(
        line_hashes.drop("identity", "line_no")
    )

    def build_slice(entries: pa.Table) -> pa.Table:
        words = _build_slice_filter(entries, lines_per_slice).words.tobytes()
        return pa.table({"slice": entries["slice"][:1], "words": [words]})

    words = np.repeat(
        BloomFilter.of_bits(_SEEN_TWICE_BITS_PER_LINE * lines_per_slice).words,
        num_slices,
        axis=0,
    )
    for slice_id, slice_words in by_slice.applyInArrow(
        build_slice, "slice long, words binary"
    ).collect():
        words[slice_id] = np.frombuffer(slice_words, np.uint64)
    return BloomFilter(words)


def _find_candidate_lines(line_hashes: DataFrame) -> DataFrame:
    """Return each candidate's `identity` and `line_no`, probing each slice where it is built."""
    by_slice, _, lines_per_slice = _group_by_slice(line_hashes)
    output_cols = ["identity", "line_no"]

    def probe_slice(entries: pa.Table) -> pa.Table:
        in_filter = _build_slice_filter(entries, lines_per_slice).contains(
            entries["hash"].to_numpy().view(np.uint64)
        )
        return entries.select(output_cols).filter(
            in_filter & ~entries["repeated"].to_numpy()
        )

    filter_matches = by_slice.applyInArrow(
        probe_slice, f"identity {IDENTITY_TYPE}, line_no int"
    )
    return filter_matches.union(line_hashes.filter("repeated").select(output_cols))


def _group_by_slice(line_hashes: DataFrame) -> tuple[GroupedData, int, int]:
    """Return the hashes grouped by filter `slice`, the slice count and the mean lines per slice."""
    num_lines = line_hashes.count()
    num_slices = max(
        8 * get_shuffle_partitions(line_hashes.sparkSession),
        num_lines // _LINES_PER_SLICE,
    )
    num_slices = max(
        1,
        min(
            num_slices,
            _SEEN_TWICE_BITS_PER_LINE * num_lines // 64,
            1 << (64 - _SLICE_SHIFT),
        ),
    )
    slice_id = shiftrightunsigned("hash", _SLICE_SHIFT) % num_slices
    entries = line_hashes.filter("first").drop("first").withColumn("slice", slice_id)
    return entries.groupBy("slice"), num_slices, num_lines // num_slices


def _build_slice_filter(entries: pa.Table, lines_per_slice: int) -> BloomFilter:
    """Build both filters for one slice, sized for `lines_per_slice`, and return `seen_twice`."""
    seen_once = BloomFilter.of_bits(_SEEN_ONCE_BITS_PER_LINE * lines_per_slice)
    seen_twice = BloomFilter.of_bits(_SEEN_TWICE_BITS_PER_LINE * lines_per_slice)
    for batch in entries.to_batches():
        hashes = batch["hash"].to_numpy().view(np.uint64)
        distinct, counts = np.unique(hashes, return_counts=True)
        seen_twice.add(hashes[batch["repeated"].to_numpy(zero_copy_only=False)])
        seen_twice.add(distinct[seen_once.contains(distinct) | (counts > 1)])
        seen_once.add(distinct)
    return seen_twice


def _keys(text: bytes, min_length: int) -> dict[bytes, int]:
    """Map each normalized line of at least `min_length` characters to its last line number."""
    normalized_lines = map(bytes.strip, text.lower().split(b"\n"))
    return {
        key: line_no
        for line_no, key in enumerate(normalized_lines)
        if len(key) >= 4 * min_length or len(key.decode()) >= min_length
    }


def _flatten_keys(batch: pa.RecordBatch, keys_per_row: list[dict[bytes, int]]) -> list:
    """Flatten a batch's per-row keys into document identity, key and line number columns."""
    row_indices = np.repeat(np.arange(len(batch)), [len(keys) for keys in keys_per_row])
    return [
        batch["identity"].take(row_indices),
        [key for keys in keys_per_row for key in keys],
        [line_no for keys in keys_per_row for line_no in keys.values()],
    ]


def _get_keys_in_filter(
    seen_twice: BloomFilter, batch: pa.RecordBatch, min_length: int
) -> list[dict[bytes, int]]:
    """Return each row's line keys that match the Bloom filter."""
    keys_per_row = [_keys(text, min_length) for text in as_bytes(batch["text"])]
    in_filter = iter(
        seen_twice.contains(
            hash_values(key for keys in keys_per_row for key in keys)
        ).tolist()
    )
    return [
        {key: line_no for key, line_no in keys.items() if next(in_filter)}
        for keys in keys_per_row
    ]


def _get_flagged_keys(batch: pa.RecordBatch, min_length: int) -> list[dict[bytes, int]]:
    """Return each row's line keys whose line numbers appear in its `suspected` column."""
    flagged_per_row = (
        set(line_numbers or ()) for line_numbers in batch["suspected"].to_pylist()
    )
    return [
        {
            key: line_no
            for key, line_no in _keys(text, min_length).items()
            if line_no in flagged_lines
        }
        for text, flagged_lines in zip(as_bytes(batch["text"]), flagged_per_row)
    ]
