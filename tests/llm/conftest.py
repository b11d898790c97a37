"""Small tables of documents for the corpus operators."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, lines int, component string"


@pytest.fixture(scope="session")
def table(spark):
    """Makes a documents table with extra columns whose names the operators use themselves."""

    def make(texts: dict | list):
        pairs = texts.items() if isinstance(texts, dict) else texts
        return spark.createDataFrame(
            [(i, t, "en", "s", len(t or ""), "kept as it is", 7, None) for i, t in pairs], SCHEMA)

    return make


@pytest.fixture
def prose():
    """Random sentences over a small vocabulary, the same for the same seed."""

    def make(seed: int, words: int, vocabulary: int = 4000) -> str:
        rng = random.Random(seed)
        return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))

    return make
