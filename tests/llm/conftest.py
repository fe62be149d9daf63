"""Fixtures for the corpus operators."""

import os

import pytest
from tokenizers import Tokenizer

from forecourt.llm.byte_bpe import DEFAULT_FILE


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
