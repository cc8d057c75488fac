"""Token counts, ids and decoded texts against the tokenizers library."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from wirelake.llm.bpe import tokenizer_text
from wirelake.llm.bpe_automaton import decode, encode
from wirelake.llm.token_count import count_tokens

ALPHABET = "aaaabthe  \n\t\x1c\x85 　'sσΣİßéÉÅÅ1२٣你好🙂.,!<|>HTn"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up texts: random characters, odd blanks, special strings, one very long word."""
    rng = random.Random(4)
    texts = ["".join(rng.choices(ALPHABET, k=rng.randrange(60))) for _ in range(3000)]
    texts += ["a<|endoftext|>b <|endoftext|> <|startoftext|>", "aaaaaaa aaa aa", " x ", "  x", "x  ", "The 's 'S", "ab" * 5000, "word " * 20000, "", None, None]
    return [(i // 2, t, b"x", 1) for i, t in enumerate(texts)]  # ids repeat


SCHEMA = "doc_id long, text string, ids binary, row int"


def test_counts_as_the_library(spark, rows):
    library = Tokenizer.from_str(tokenizer_text("byte_bpe_50k.json"))
    expected = sorted((i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t, *_ in rows)
    found = count_tokens(spark.createDataFrame(rows, SCHEMA))
    assert sorted(tuple(r) for r in found.collect()) == expected


def test_ids_and_text_as_the_library(spark, rows):
    library = Tokenizer.from_str(tokenizer_text("word_bpe_49k.json"))
    expected = []
    for i, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append((i, np.array(ids, "<u4").tobytes(), library.decode(ids, skip_special_tokens=False)))
    found = decode(encode(spark.createDataFrame(rows, SCHEMA)))
    assert sorted((r.doc_id, bytes(r.ids), r.decoded) for r in found.collect()) == sorted(expected)


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert count_tokens(empty).count() == 0
    assert decode(encode(empty)).count() == 0
