"""Fixtures that provide paths to the tokenizer files in TOKENIZER_DIR."""

import os

import pytest

from canvass.llm.settings import BYTE_TOKENIZER, WORD_TOKENIZER, tokenizer_path


def _tokenizer(name):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return tokenizer_path(name)


@pytest.fixture(scope="session")
def byte_tokenizer():
    return _tokenizer(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer():
    return _tokenizer(WORD_TOKENIZER)
