"""Arrow and NumPy helpers for vectorized processing on executors."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType
from xxhash import xxh3_64_intdigest

# Slice batches to limit memory use: intermediate arrays are roughly a dozen times the text size.
SLICE_BYTES = 2 << 20


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], list],
    schema: str,
    sized_by: str = "text",
) -> DataFrame:
    """Apply `func` to each batch slice; it must return the `schema` columns as arrays or lists."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch[sized_by]):
                yield pa.record_batch(func(batch[row_slice]), arrow_schema)

    return df.mapInArrow(process_partition, schema)


def apply_text_udf(
    func: Callable[[pa.Array], list], return_type: str, text: Column
) -> Column:
    """Apply `func` to slices of a text column as an Arrow UDF with the given DDL return type."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.array(func(texts[row_slice]), arrow_type)
            for row_slice in iter_slices(texts)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    # Mark as nondeterministic so Spark does not rerun the UDF for each field or filter using it.
    return arrow_udf(process_batch, spark_type).asNondeterministic()(text)


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Yield row slices of about `SLICE_BYTES` each, without splitting a text or ID list."""
    is_list = pa.types.is_list(values.type)
    sizes = pc.list_value_length(values) if is_list else pc.binary_length(values)
    end_offsets = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) * (
        4 if is_list else 1
    )
    for start, stop in pairwise(
        [*run_starts(end_offsets // SLICE_BYTES).tolist(), len(values)]
    ):
        yield slice(start, stop)


class TokenizedWords(NamedTuple):
    """Dictionary-encoded words in order, each with its source row and its index in `distinct`."""

    rows: np.ndarray
    codes: np.ndarray
    distinct: pa.Array


def split_words(texts: pa.Array) -> TokenizedWords:
    """Split texts on ASCII whitespace without normalization."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_nonempty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    return TokenizedWords(
        pc.list_parent_indices(word_lists).to_numpy()[is_nonempty],
        codes[is_nonempty],
        encoded.dictionary,
    )


def split_normalized_words(texts: pa.Array) -> TokenizedWords:
    """Split texts into lowercase alphanumeric words, or characters for scripts without spaces."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pN\pM\s]+", " "
    )
    unspaced_script_pattern = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"
    return split_words(
        pc.replace_substring_regex(normalized, unspaced_script_pattern, r" \0 ")
    )


def lookup_vocab_indices(words: TokenizedWords, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's vocabulary index, or -1 for out-of-vocabulary words."""
    return pc.index_in(words.distinct, vocabulary).fill_null(-1).to_numpy()[words.codes]


def as_bytes(values: pa.Array) -> list[bytes]:
    """Convert an Arrow array of texts to a list of UTF-8 byte strings."""
    return values.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets."""
    _, offsets, data = values.cast(pa.binary()).buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of `flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated list values and the list offsets, treating null lists as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(lengths)


def unflatten_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list array from values and offsets; the inverse of `flatten_lists`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_offsets(row_indices: np.ndarray, row_count: int) -> np.ndarray:
    """Compute row offsets from the sorted row indices of all entries."""
    return np.searchsorted(row_indices, np.arange(row_count + 1))


def run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_matching_indices(
    probes: np.ndarray, sorted_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return index arrays `(i, j)` for all pairs where `probes[i] == sorted_keys[j]`."""
    starts = np.searchsorted(sorted_keys, probes)
    matched = np.flatnonzero(sorted_keys.take(starts, mode="clip") == probes)
    counts = np.searchsorted(sorted_keys, probes[matched], "right") - starts[matched]
    return np.repeat(matched, counts), ranges(starts[matched], counts)


def hash_values(values: Iterable[bytes]) -> np.ndarray:
    """Compute an unsigned 64-bit hash of each value that is stable across processes."""
    return np.fromiter(map(xxh3_64_intdigest, values), np.uint64)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    hashes = hashes + 0x9E3779B97F4A7C15
    hashes = (hashes ^ (hashes >> 30)) * 0xBF58476D1CE4E5B9
    hashes = (hashes ^ (hashes >> 27)) * 0x94D049BB133111EB
    return hashes ^ (hashes >> 31)


def hash_ngrams(symbols: np.ndarray, starts: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram of `ngram_size` symbols at each start index."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(ngram_size):
        hashes = mix_hashes(
            hashes ^ symbols[starts + offset].astype(np.uint64, copy=False)
        )
    return hashes
