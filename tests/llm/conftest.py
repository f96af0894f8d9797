"""Fixtures for the external corpora and tokenizer vocabularies."""

import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def folder(exports):
    """Return the directory of the 1,000-document sample corpus."""
    return exports["sf0.01"]


@pytest.fixture(scope="session")
def vocabularies():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder of the vocabulary files")
    return Path(os.environ["TOKENIZER_DIR"])
