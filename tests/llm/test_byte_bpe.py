"""Byte-level ids against the tiktoken library, and ids kept through edits."""

from __future__ import annotations

import random

import numpy as np
import pytest
import tiktoken

from wirelake.llm.byte_bpe import PrefixTokens, Vocabulary, decode, encode, read_ranks

ALPHABET = "aaaabthe  \n\t\x1c\x85 　'sσΣİßéÉÅÅ1२٣你好🙂.,!<|>HTn"
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return read_ranks("byte_bpe_50k.tiktoken")


def library(ranks: dict[bytes, int], pattern: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def test_ids_and_bytes_as_the_library(spark, ranks):
    # Made-up texts: random characters, odd blanks, special strings, very long words.
    rng = random.Random(3)
    texts = ["".join(rng.choices(ALPHABET, k=rng.randrange(60))) for _ in range(3000)]
    texts += ["a<|endoftext|>b", " x ", "x \n\n  y", "ab" * 100_000, "word  " * 300_000, "", None, None]
    rows = [(i // 2, t, b"x") for i, t in enumerate(texts)]  # ids repeat
    expected = library(ranks, WORDS)
    found = decode(encode(spark.createDataFrame(rows, "doc_id long, text string, ids binary"))).collect()
    assert sorted((r.doc_id, bytes(r.ids), bytes(r.decoded)) for r in found) == sorted(
        (i, np.array(expected.encode_ordinary(t or ""), "<u4").tobytes(), (t or "").encode()) for i, t, _ in rows
    )


def test_appends_and_edits_keep_the_only_encoding(ranks):
    vocabulary, expected, rng = Vocabulary(ranks), library(ranks, r"(?s).+"), random.Random(8)
    for _ in range(500):
        text = "".join(rng.choices(ALPHABET[:9], k=rng.randrange(2, 600)))
        found = PrefixTokens(vocabulary, text.encode())
        at, new = rng.randrange(len(text)), "".join(rng.choices("ath ", k=rng.randrange(4)))
        found.replace(at, at + 1, new.encode())
        found.append(b"the end")
        text = text[:at] + new + text[at + 1 :] + "the end"
        assert found.ids() == expected.encode_ordinary(text)


def test_no_rows(spark):
    assert decode(encode(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
