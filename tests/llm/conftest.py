from __future__ import annotations

import os

import pytest
import tiktoken

from wickwork.llm.bpe import SPLIT_PATTERN
from wickwork.llm.queries import load_default_tokenizer


@pytest.fixture(scope="session")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of the vocabularies.")
    return load_default_tokenizer()


@pytest.fixture(scope="session")
def library_encoding(tokenizer):
    """Build a tiktoken encoding with the same vocabulary, as an independent reference implementation."""
    ranks = {token: rank for rank, token in enumerate(tokenizer.tokens.to_pylist())}
    return tiktoken.Encoding(
        "standard", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
