import random
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from canvass.llm import jobs
from canvass.llm.simple8b import BLOCK_SIZE, COUNTS, WIDTHS, pack, unpack
from canvass.llm.token_files import (
    TextEncoder,
    read_frames,
    read_token_files,
    write_token_files,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, id_order
from tests.support.compare import assert_same_rows, to_sorted_tuples
from tests.support.folders import read_rows
from tests.support.folders import settings as session_settings

NUMBERS = st.integers(0, 60).flatmap(
    lambda bits: st.integers(0, 2**bits)
) | st.sampled_from([-100, 2**60 - 2, 2**60 - 1, 2**63 - 1, -(2**63)])


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(runs=st.lists(st.tuples(NUMBERS, st.integers(1, 700)), max_size=12))
def test_packing_round_trips_in_full_and_per_block(runs):
    values = np.array(
        [value for value, run_length in runs for _ in range(run_length)], np.int64
    )
    packed = pack(values)
    assert np.array_equal(unpack(packed), values)
    for block in range(len(packed.word_offsets) - 1):
        assert np.array_equal(
            unpack(packed, block, block + 1), values[block * BLOCK_SIZE :][:BLOCK_SIZE]
        )


def test_every_selector_fills_one_word():
    for selector, (count, width) in enumerate(zip(COUNTS.tolist(), WIDTHS.tolist())):
        [word] = pack(np.full(count, 2**width // 2)).words.tolist()
        assert word >> 60 == selector


def test_packed_word_and_escape_layout():
    packed = pack(np.array([1, 2, 3, 32_767, 32_768, -100]))
    first_word = 12 << 60 | 1 | 2 << 15 | 3 << 30 | 32_767 << 45
    assert packed.words.tolist() == [first_word, 15 << 60 | 32_768, 2**64 - 1]
    assert packed.escapes.tolist() == [-100]


def test_batch_encoding_matches_reference_tokenizer(word_tokenizer):
    hf_tokenizer = Tokenizer.from_file(word_tokenizer)
    encoder = TextEncoder(word_tokenizer)
    basic_chars = [*"abJT19.,'s   \n", "é", "Ж", "語", "🙂", "\0", "\x1f"]
    combining_marks = ["\N{COMBINING CARON}", "\N{COMBINING LONG SOLIDUS OVERLAY}"]
    special_cases = [
        *"İΣȺẞ\xa0\x85\u2003\u212a",
        *combining_marks,
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    rng = random.Random(1)
    for alphabet in [basic_chars, basic_chars + special_cases] * 500:
        texts = ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(3)]
        ids, offsets = encoder.encode(pa.array(texts))
        actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
        assert actual == [hf_tokenizer.encode(text).ids for text in texts], texts


def test_splitting_trailing_punctuation_preserves_token_ids(word_tokenizer):
    text = " ".join(f"{char}. a{char}, {char}A" for char in map(chr, range(0x530)))
    ids, _ = TextEncoder(word_tokenizer).encode(pa.array([text]))
    assert ids.tolist() == Tokenizer.from_file(word_tokenizer).encode(text).ids


def test_sample_corpus_export_matches_reference_tokenizer(
    spark, sample_dir, word_tokenizer
):
    hf_tokenizer = Tokenizer.from_file(word_tokenizer)
    offset = 0
    expected = []
    for row in sorted(
        read_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = [*hf_tokenizer.encode(row["text"], add_special_tokens=False).ids, 1]
        checksum = zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        expected.append((row["doc_id"], offset, len(ids), checksum))
        offset += len(ids)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_same_rows(jobs.token_export(spark, sample_dir), expected)


@pytest.mark.parametrize("tokenizer", ["word_tokenizer", "byte_tokenizer"])
def test_edge_case_rows_are_stored_contiguously_in_id_order(
    spark, tmp_path, request, tokenizer
):
    tokenizer_path = request.getfixturevalue(tokenizer)
    output_dir = str(tmp_path / "tokens")
    edge_case_text = (
        "ΟΔΟΣ ~ a~b <|endoftext|> a<|startoftext|>b \N{COMBINING ACUTE ACCENT}"
    )
    rows = [*EDGE_CASE_ROWS, (20, edge_case_text)]
    write_token_files(
        make_documents(spark, rows),
        output_dir,
        tokenizer_path,
        end_id=-100,
        frames_per_file=1,
    )
    stored_rows = sorted(
        to_sorted_tuples(read_token_files(spark, output_dir)), key=lambda row: row[1]
    )
    hf_tokenizer = Tokenizer.from_file(tokenizer_path)
    assert_same_rows(
        [(doc_id, ids) for doc_id, _, ids in stored_rows],
        [
            (doc_id, [*hf_tokenizer.encode(text or "").ids, -100])
            for doc_id, text in rows
        ],
    )
    doc_ids, offsets, sequences = zip(*stored_rows)
    assert list(doc_ids) == sorted(doc_ids, key=id_order)
    assert list(offsets) == [0, *np.cumsum([len(ids) for ids in sequences[:-1]])]


def test_rejects_corrupted_file(spark, tmp_path, word_tokenizer):
    write_token_files(
        make_documents(spark, [(1, "some words")]), f"{tmp_path}/out", word_tokenizer, 1
    )
    content = b"".join(file.read_bytes() for file in tmp_path.glob("out/data/part-*"))
    assert [frame.lengths.tolist() for frame in read_frames(content)] == [[3]]
    # Corrupt the file in two ways: truncation and a single bit flip.
    for corrupted in (
        content[:-8],
        content[:-9] + bytes([content[-9] ^ 1]) + content[-8:],
    ):
        with pytest.raises(ValueError, match="damaged"):
            list(read_frames(corrupted))


def test_empty_input_round_trips(spark, tmp_path, word_tokenizer):
    write_token_files(make_documents(spark, []), f"{tmp_path}/out", word_tokenizer, 1)
    assert to_sorted_tuples(read_token_files(spark, f"{tmp_path}/out")) == []
