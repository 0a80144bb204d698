"""Byte-level BPE that encodes with a priority queue of merges and decodes by concatenation.

Documents are independent, so encoding and decoding each take one scan and no shuffle. The
vocabulary is broadcast, as its size is fixed by the tokenizer file.
"""

import json
import re
from array import array
from hashlib import sha256
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers.pre_tokenizers import ByteLevel

from canvass.llm.arrays import (
    as_bytes,
    unflatten_bytes,
    unflatten_lists,
    flatten_bytes,
    map_slices,
    lengths_to_offsets,
)
from canvass.llm.corpus import select_texts
from canvass.llm.storage import broadcast
from canvass.llm.word_cache import WordCache

# Vocabularies map these bytes to their Latin-1 characters, and the rest to code points from U+0100.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# The UTF-8 encoding of every whitespace character starts with one of these bytes.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]


def encode_documents(
    docs: DataFrame, tokenizer_file: str, verify: bool = False
) -> DataFrame:
    """Tokenize each document in full, returning `doc_id`, `n_tokens` and the token `ids`.

    No special tokens are added, but those already in the text are encoded as their IDs. With
    `verify`, the output also includes the checksums `ids_sha256` (of the IDs as little-endian
    32-bit integers) and `decoded_sha256` (of the decoded text). Null or empty text has no tokens.
    Null document IDs and duplicate rows are preserved, other columns are ignored, and empty input
    produces no rows.
    """
    broadcast_coder = broadcast(
        docs.sparkSession, BytePairCoder.from_file(tokenizer_file)
    )

    def encode(batch: pa.RecordBatch) -> list:
        ids, offsets = broadcast_coder.value.encode(batch["text"])
        columns = [batch["doc_id"], np.diff(offsets)]
        if verify:
            packed = ids.astype("<u4", copy=False)
            columns.append(
                [sha256(packed[a:b]).hexdigest() for a, b in pairwise(offsets)]
            )
            decoded = broadcast_coder.value.decode(ids, offsets)
            columns.append([sha256(text.encode()).hexdigest() for text in decoded])
        return [*columns, unflatten_lists(ids.view(np.int32), offsets)]

    checksum_fields = "ids_sha256 string, decoded_sha256 string," if verify else ""
    return map_slices(
        select_texts(docs),
        encode,
        f"doc_id long, n_tokens long, {checksum_fields} ids array<int>",
    )


def decode_documents(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode rows of `doc_id` and `ids` into `doc_id` and `text`.

    Null lists decode to empty strings, null and unknown token IDs are skipped, and invalid UTF-8
    bytes are replaced with U+FFFD.
    """
    broadcast_coder = broadcast(
        encoded_df.sparkSession, BytePairCoder.from_file(tokenizer_file)
    )

    def decode(batch: pa.RecordBatch) -> list:
        ids = pc.list_flatten(batch["ids"]).fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(
            pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
        )
        return [batch["doc_id"], broadcast_coder.value.decode(ids, offsets)]

    token_ids_df = encoded_df.select(col("doc_id").cast("bigint"), "ids")
    return map_slices(
        token_ids_df, decode, "doc_id bigint, text string", sized_by="ids"
    )


class BytePairCoder:
    """Byte-level BPE tokenizer defined by a vocabulary, ranked merges and special tokens."""

    def __init__(
        self,
        vocabulary: dict[str, int],
        merges: list[tuple[str, str]],
        special_tokens: dict[str, int],
    ):
        remapped_bytes = [byte for byte in range(256) if byte not in _VISIBLE_BYTES]
        char_to_byte = {chr(byte): byte for byte in _VISIBLE_BYTES}
        char_to_byte |= {
            chr(0x100 + index): byte for index, byte in enumerate(remapped_bytes)
        }
        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocabulary.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in special_tokens.items()
        }
        # Append an empty entry as the fallback for unknown IDs.
        self._strings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)]
        )
        self._symbols = {symbol: vocabulary[symbol] for symbol in char_to_byte}
        self._ranks = {
            (vocabulary[left], vocabulary[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._merged = [vocabulary[left + right] for left, right in merges]
        self._specials = special_tokens
        longest_first = sorted(map(re.escape, special_tokens), key=len, reverse=True)
        self._special_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._starts_word = np.ones(256, bool)
        self._starts_word[
            _WHITESPACE_LEAD_BYTES + [token.encode()[0] for token in special_tokens]
        ] = False
        # Use the reference pre-tokenizer, since letter classification varies by Unicode version.
        self._splitter = ByteLevel(add_prefix_space=False)
        self._cache = WordCache()

    @classmethod
    def from_file(cls, path: str) -> "BytePairCoder":
        """Load a tokenizer JSON file, rejecting unsupported settings that would change the IDs."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            (model["type"], pre_tokenizer.get("type"), config["normalizer"])
            != ("BPE", "ByteLevel", None)
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(model.get(name) for name in unsupported_options)
            or any(
                token[name]
                for token in added_tokens
                for name in ("single_word", "lstrip", "rstrip")
            )
            or any(" " in token["content"] for token in added_tokens)
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        return cls(
            model["vocab"],
            merges,
            {token["content"]: token["id"] for token in added_tokens},
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into a flat array of token IDs and per-text offsets.

        Tokens never cross the boundary before a word's leading space, so texts are split there
        and each distinct piece is encoded only once.
        """
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & self._starts_word[data[1:]]
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        pieces = unflatten_bytes(data, piece_offsets).dictionary_encode()
        codes = pieces.indices.to_numpy()
        ids, token_offsets = self._cache.encode(
            pieces.dictionary, codes, self._encode_pieces
        )
        return ids, token_offsets[np.searchsorted(piece_offsets, text_offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode a flat array of token IDs into texts, using `offsets` as the text boundaries."""
        unknown_id = len(self._strings) - 1
        lookup_ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        data, byte_offsets = flatten_bytes(self._strings.take(lookup_ids))
        text_bytes = unflatten_bytes(data, byte_offsets[offsets])
        return [text.decode(errors="replace") for text in as_bytes(text_bytes)]

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply BPE merges to a word's IDs, lowest rank first and then leftmost, in O(n log n).

        Symbols form a doubly linked list with a sentinel at each end. A heap entry is skipped as
        stale if its rank no longer matches the pair at its position.
        """
        get_rank = self._ranks.get
        merged_ids = self._merged
        symbols = [None, *symbols, None]
        prev_pos = list(range(-1, len(symbols) - 1))
        next_pos = list(range(1, len(symbols) + 1))
        heap = [
            (rank, pos)
            for pos, rank in enumerate(map(get_rank, pairwise(symbols)))
            if rank is not None
        ]
        heapify(heap)
        while heap:
            rank, pos = heappop(heap)
            second_pos = next_pos[pos]
            if get_rank((symbols[pos], symbols[second_pos])) != rank:
                continue
            left, right, symbol = prev_pos[pos], next_pos[second_pos], merged_ids[rank]
            symbols[pos], symbols[second_pos] = symbol, None
            next_pos[pos], prev_pos[right] = right, pos
            if (rank := get_rank((symbols[left], symbol))) is not None:
                heappush(heap, (rank, left))
            if (rank := get_rank((symbol, symbols[right]))) is not None:
                heappush(heap, (rank, pos))
        return [symbol for symbol in symbols if symbol is not None]

    def _encode_pieces(self, pieces: list[bytes]) -> pa.Array:
        return pa.array(map(self._encode_piece, pieces), pa.binary())

    def _encode_piece(self, piece: bytes) -> bytes:
        ids = array("I")
        for part in self._special_pattern.split(piece.decode()):
            if part in self._specials:
                ids.append(self._specials[part])
                continue
            for word, _ in self._splitter.pre_tokenize_str(part):
                ids.extend(self.merge([self._symbols[symbol] for symbol in word]))
        return ids.tobytes()
