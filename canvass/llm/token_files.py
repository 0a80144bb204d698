"""Read and write a corpus as one Simple-8b encoded stream of token ids, ordered by `doc_id`.

Each `doc_id` range partition is a *shard*, tokenised and written by one task. Folder layout:

- `data`: files of *frames*, each containing whole documents. A frame consists of little-endian
  64-bit words: the magic number, the shard id, the frame's token offset within the shard, the
  section lengths, the sections, and a CRC-32 of all of these. The sections are the document ids,
  the indices of null ids, the per-document token counts, and the four fields of
  `simple8b.PackedBlocks`.
- `shards`: a Parquet table with the global token offset of each shard. It is written last and
  serves as the completion marker.
"""

import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id
from tokenizers import Tokenizer

from canvass.llm.arrays import (
    unflatten_bytes,
    unflatten_lists,
    flatten_bytes,
    lengths_to_offsets,
    row_offsets,
    iter_slices,
    split_words,
)
from canvass.llm.corpus import identity_key, sanitize_text
from canvass.llm.simple8b import PackedBlocks, pack, unpack
from canvass.llm.storage import broadcast, write_blobs
from canvass.llm.word_cache import WordCache

_MAGIC = int.from_bytes(b"S8BIDS01", "little")
_SECTIONS = 3 + len(PackedBlocks._fields)
_HEADER_WORDS = 3 + _SECTIONS

# The overhead of a tokenizer call equals the cost of several words, so uncached words are batched.
_WORDS_PER_CALL = 256

# Letters with the same category and lowercase form in every Unicode version, optionally followed
# by a period or comma.
_PLAIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿЀ-џ]+[.,]?$"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    frames_per_file: int = 8,
) -> None:
    """Tokenise each text in full, append `end_id`, and write the token ids to a new folder.

    Null or empty text produces only `end_id`. Null document ids sort last, ties on `doc_id` are
    broken by text hash, and duplicate rows are kept. Other columns are not stored. Empty input
    produces a folder that reads back as an empty DataFrame.
    """
    spark = docs.sparkSession
    broadcast_encoder = broadcast(spark, TextEncoder(tokenizer_file))

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        token_offset = 0
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                ids, offsets = broadcast_encoder.value.encode(batch["text"][row_slice])
                ids = np.insert(ids.astype(np.int64), offsets[1:], end_id)
                lengths = np.diff(offsets) + 1
                frame = Frame(
                    shard, token_offset, batch["doc_id"][row_slice], lengths, pack(ids)
                )
                token_offset += len(ids)
                yield pa.record_batch({"blob": [frame.to_bytes()]})

    sorted_df = (
        docs.select(
            identity_key().alias("identity"),
            spark_partition_id().alias("origin"),
            "text",
        )
        .repartitionByRange("identity", "origin")
        .sortWithinPartitions("identity")
        .select("identity.doc_id", sanitize_text().alias("text"))
    )
    write_blobs(
        sorted_df.mapInArrow(encode_shard, "blob binary"),
        f"{folder}/data",
        frames_per_file,
    )

    def count_tokens(frame: Frame) -> dict:
        return {"shard": [frame.shard], "size": [int(frame.lengths.sum())]}

    sizes_df = _map_frames(spark, folder, count_tokens, "shard bigint, size bigint")
    # One row per write task keeps this unpartitioned window and the reader's broadcast small.
    shard_offset = F.sum(F.sum("size")).over(Window.orderBy("shard")) - F.sum("size")
    sizes_df.groupBy("shard").agg(shard_offset.alias("before")).write.parquet(
        f"{folder}/shards"
    )


def read_token_files(
    spark: SparkSession, folder: str, as_uint32: bool = False
) -> DataFrame:
    """Read each document's `doc_id`, its `start` offset in the token stream, and its token `ids`.

    `ids` is an array or, with `as_uint32`, the little-endian bytes that training data loaders
    expect. A corrupt frame fails the read.
    """

    def decode_frame(frame: Frame) -> dict:
        ids = unpack(frame.packed)
        offsets = lengths_to_offsets(frame.lengths)
        ids_per_doc = (
            unflatten_bytes(ids.astype("<u4"), 4 * offsets)
            if as_uint32
            else unflatten_lists(ids, offsets)
        )
        return {
            "shard": np.full(len(frame.lengths), frame.shard),
            "doc_id": frame.doc_ids,
            "start": frame.start + offsets[:-1],
            "ids": ids_per_doc,
        }

    id_type = "binary" if as_uint32 else "array<bigint>"
    schema = f"shard bigint, doc_id bigint, start bigint, ids {id_type}"
    return (
        _map_frames(spark, folder, decode_frame, schema)
        .join(F.broadcast(spark.read.parquet(f"{folder}/shards")), "shard")
        .select("doc_id", (col("before") + col("start")).alias("start"), "ids")
    )


class Frame(NamedTuple):
    """A block of consecutive tokenised documents from one shard."""

    shard: int
    start: int
    doc_ids: pa.Array
    lengths: np.ndarray
    packed: PackedBlocks

    def to_bytes(self) -> bytes:
        """Serialize the frame to its on-disk format."""
        null_indices = np.flatnonzero(
            self.doc_ids.is_null().to_numpy(zero_copy_only=False)
        )
        sections = [
            self.doc_ids.fill_null(0).to_numpy(),
            null_indices,
            self.lengths,
            *self.packed,
        ]
        header = np.array([_MAGIC, self.shard, self.start, *map(len, sections)])
        body = b"".join(part.astype("<i8").tobytes() for part in (header, *sections))
        return body + zlib.crc32(body).to_bytes(8, "little")


def read_frames(content: bytes | pa.Buffer) -> Iterator[Frame]:
    """Yield the frames in a file, validating the CRC of each."""
    words = np.frombuffer(content, "<i8")
    while len(words):
        if len(words) <= _HEADER_WORDS or words[0] != _MAGIC:
            raise ValueError("Not a token file, or a damaged one")
        section_offsets = _HEADER_WORDS + lengths_to_offsets(words[3:_HEADER_WORDS])
        end = section_offsets[-1]
        if not 0 < end < len(words) or zlib.crc32(words[:end]) != words[end]:
            raise ValueError("A frame of a token file is damaged")
        doc_ids, null_indices, lengths, *packed = np.split(
            words[:end], section_offsets[:-1]
        )[1:]
        doc_ids = pa.array(doc_ids, mask=np.isin(np.arange(len(doc_ids)), null_indices))
        yield Frame(
            int(words[1]), int(words[2]), doc_ids, lengths, PackedBlocks(*packed)
        )
        words = words[end + 1 :]


def _map_frames(
    spark: SparkSession,
    folder: str,
    frame_to_columns: Callable[[Frame], dict],
    schema: str,
) -> DataFrame:
    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                for frame in read_frames(content.as_buffer()):
                    yield pa.record_batch(frame_to_columns(frame))

    files_df = spark.read.load(f"{folder}/data", "binaryFile")
    return files_df.select("content").mapInArrow(parse_partition, schema)


class TextEncoder:
    """Encoder for any tokenizer file; caches words if it is uncased with an end-of-word suffix."""

    def __init__(self, tokenizer_file: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = WordCache()
        probe = " Of the  2 .\n\nit's\t\v\f\r\N{COMBINING ACUTE ACCENT}e ÉTÉ, Да. "
        parts = [
            part.as_py()
            for pair in zip(*_split_trailing_punctuation(pa.array(probe.split())))
            for part in pair
        ]
        probe_ids, *part_ids = (
            _ids(self._tokenizer, text).tolist() for text in [probe, *parts]
        )
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        added_are_single_words = all([token] == token.split() for token in self._added)
        self._by_word = (
            bool(suffix) and added_are_single_words and probe_ids == sum(part_ids, [])
        )
        vocabulary = self._tokenizer.get_vocab()
        self._widths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._widths[list(vocabulary.values())] = [
            len(token.removesuffix(suffix or "")) for token in vocabulary
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offset of each text."""
        if not self._by_word:
            return self._one_by_one(texts.to_pylist())
        words = split_words(texts)
        packed = pc.binary_join_element_wise(
            *map(self._looked_up, _split_trailing_punctuation(words.distinct)), b""
        )
        data, offsets = flatten_bytes(packed.take(words.codes))
        return data.view(np.uint32), offsets[row_offsets(words.rows, len(texts))] // 4

    def _looked_up(self, words: pa.Array) -> pa.Array:
        dict_encoded = words.dictionary_encode()
        codes = dict_encoded.indices.to_numpy()
        ids, offsets = self._cache.encode(
            dict_encoded.dictionary, codes, self._packed_ids
        )
        return unflatten_bytes(ids, 4 * offsets)

    @cached_property
    def _after_normalising(self) -> Tokenizer:
        """A tokenizer that shares the model and pre-tokenizer but skips normalization."""
        tokenizer = Tokenizer(self._tokenizer.model)
        tokenizer.pre_tokenizer = self._tokenizer.pre_tokenizer
        return tokenizer

    def _packed_ids(self, words: list[bytes]) -> pa.Array:
        chunks = [pa.array([], pa.binary())]
        for start in range(0, len(words), _WORDS_PER_CALL):
            text = b" ".join(words[start : start + _WORDS_PER_CALL]).decode()
            ids, offsets = self._together(text) or self._one_by_one(text.split(" "))
            chunks.append(unflatten_bytes(ids, 4 * offsets))
        return pa.concat_arrays(chunks)

    def _together(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Encode space-separated words in one call, deriving word offsets from token byte lengths.

        Return None if that is unsafe: a word contains a special token, normalization changes more
        than its case, or its tokens do not cover it completely.
        """
        normalizer = self._tokenizer.normalizer
        normalized = normalizer.normalize_str(text) if normalizer is not None else text
        if normalized.lower() != text.lower() or any(
            token in text for token in self._added
        ):
            return None
        ids = _ids(self._after_normalising, normalized)
        token_ends = lengths_to_offsets(self._widths[ids])
        word_ends = lengths_to_offsets(
            np.fromiter(map(len, normalized.encode().split(b" ")), np.int64)
        )
        offsets = np.searchsorted(token_ends, word_ends)
        is_aligned = offsets[-1] == len(ids) and np.array_equal(
            token_ends[offsets], word_ends
        )
        return (ids, offsets) if is_aligned else None

    def _one_by_one(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = [_ids(self._tokenizer, text) for text in texts]
        return np.concatenate(ids_per_text), lengths_to_offsets(
            [len(ids) for ids in ids_per_text]
        )


def _split_trailing_punctuation(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Lowercase plain words and split off trailing punctuation so variants share a cache entry."""
    is_plain = pc.match_substring_regex(words, _PLAIN_WORD)
    stripped = pc.if_else(is_plain, pc.ascii_rtrim(words, ".,"), words)
    punctuation = pc.if_else(
        pc.equal(stripped, words), "", pc.utf8_slice_codeunits(words, -1)
    )
    return pc.if_else(is_plain, pc.utf8_lower(stripped), words), punctuation


def _ids(tokenizer: Tokenizer, text: str) -> np.ndarray:
    # Encode one text per call so that the tokenizers library stays on the task's thread.
    [encoding] = tokenizer.encode_batch_fast([text], add_special_tokens=False)
    return np.frombuffer(array("I", encoding.ids), np.uint32)
