"""Helpers for the tests of the training-data operators."""

from __future__ import annotations

import random

import pytest


@pytest.fixture
def prose():
    """Made-up texts of random words; the same seed gives the same text."""

    def make(n_words: int, seed: int, vocabulary: int = 5000) -> str:
        rng = random.Random(seed)
        return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))

    return make
