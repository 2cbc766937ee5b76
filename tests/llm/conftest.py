"""Fixtures that provide paths to the public tokenizer files."""

import pytest

from swipewatch.llm.queries import (
    PACKING_TOKENIZER,
    SENTENCEPIECE_MODEL,
    tokenizer_path,
)


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return tokenizer_path(PACKING_TOKENIZER)


@pytest.fixture(scope="session")
def model_file() -> str:
    return tokenizer_path(SENTENCEPIECE_MODEL)
