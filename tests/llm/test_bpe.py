import struct
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from canvass.llm import jobs
from canvass.llm.bpe import BytePairCoder, decode_documents, encode_documents
from canvass.llm.word_cache import WordCache
from canvass.sources.stores import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents
from tests.support.compare import assert_same_rows, to_sorted_tuples
from tests.support.folders import read_rows

EDGE_CASE_FRAGMENTS = [
    *" \n\t\x1c\x85\xa0 　'.<1aé中📣՘",
    "  ",
    "'s",
    "aaa",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=20
).map("".join)


@pytest.fixture(scope="module")
def coder(byte_tokenizer):
    return BytePairCoder.from_file(byte_tokenizer)


@pytest.fixture(scope="module")
def library(byte_tokenizer):
    return Tokenizer.from_file(byte_tokenizer)


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_encoding_matches_reference_and_round_trips(coder, library, texts):
    ids, offsets = coder.encode(pa.array(texts))
    ids_per_text = [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]
    assert ids_per_text == [reference_token_ids(library, text) for text in texts]
    assert coder.decode(ids, offsets) == texts


def test_sample_corpus_digests_match_reference(spark, sample_dir, library):
    expected = []
    for row in read_rows(sample_dir, "documents"):
        ids = reference_token_ids(library, row["text"])
        decoded = library.decode(ids, skip_special_tokens=False).encode()
        packed = struct.pack(f"<{len(ids)}I", *ids)
        digests = sha256(packed).hexdigest(), sha256(decoded).hexdigest()
        expected.append((row["doc_id"], len(ids), *digests))
    assert_same_rows(jobs.bpe_round_trip(spark, sample_dir), expected)


def test_edge_case_rows_round_trip(spark, byte_tokenizer, library):
    encoded = encode_documents(make_documents(spark, EDGE_CASE_ROWS), byte_tokenizer)
    expected = [
        (doc_id, reference_token_ids(library, text)) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(encoded.select("doc_id", "ids"), expected)
    decoded = decode_documents(encoded, byte_tokenizer)
    assert_same_rows(decoded, [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS])


def test_decode_handles_missing_invalid_and_truncated_ids(
    spark, byte_tokenizer, library
):
    truncated_ids = reference_token_ids(library, "a📣")[:-1]
    rows = [
        (1, None),
        (2, []),
        (3, [None, -1, 10**6, *reference_token_ids(library, "b")]),
        (4, truncated_ids),
    ]
    encoded = create_small_dataframe(spark, rows, "doc_id int, ids array<int>")
    decoded = decode_documents(encoded, byte_tokenizer)
    assert to_sorted_tuples(decoded) == [
        (1, ""),
        (2, ""),
        (3, "b"),
        (4, library.decode(truncated_ids)),
    ]


def test_empty_input_returns_no_rows(spark, byte_tokenizer):
    assert (
        to_sorted_tuples(encode_documents(make_documents(spark, []), byte_tokenizer))
        == []
    )


def test_rejects_unsupported_tokenizer(word_tokenizer):
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        BytePairCoder.from_file(word_tokenizer)


def test_word_cache_resets_when_full():
    cache_misses, cache = [], WordCache(capacity=2)

    def encode_uncached(words):
        cache_misses.extend(words)
        return pa.array([word * 4 for word in words], pa.binary())

    for word in "aabca":
        ids, _ = cache.encode(pa.array([word]), np.array([0, 0]), encode_uncached)
        assert ids.tobytes() == word.encode() * 8
    assert cache_misses == [b"a", b"b", b"c", b"a"]
