"""The columns that the training-data jobs add, worked out anew in Python."""

from __future__ import annotations

import hashlib
import re
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from wirelake.llm import jobs
from wirelake.llm.bpe import tokenizer_text
from wirelake.llm.byte_bpe import read_ranks

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LINE_END = "\u2028"


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    passage = " ".join(f"word{k}" for k in range(60))  # made up
    return {1: f" {passage}\n", 2: f"Before {passage} after {LINE_END}", 3: None, 4: "", 5: "one\x85", 6: "Two  words " * 400, 7: f"{LINE_END} a \x0b b"}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    path = f"file://{tmp_path_factory.mktemp('dataset')}"
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    return path


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_repeated_passages(spark, folder, texts):
    expected = {i: WORD.findall(t or "") for i, t in texts.items()}
    left = expected | {2: ["Before", "after", LINE_END], 6: expected[6]}
    found = {r.doc_id: tuple(r)[1:] for r in jobs.repeated_passages(spark, folder).collect()}
    assert found == {i: (len(w), len(w) - len(left[i]), sha(" ".join(left[i]).encode())) for i, w in expected.items()}


def test_token_columns(spark, folder, texts):
    words, count = (Tokenizer.from_str(tokenizer_text(name)) for name in ("word_bpe_49k.json", "byte_bpe_50k.json"))
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    ranked = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=read_ranks("byte_bpe_50k.tiktoken"), special_tokens={})
    encoded, ranks, counts, packed = {}, {}, {}, {}
    for i, text in ((i, t or "") for i, t in texts.items()):
        ids = words.encode(text, add_special_tokens=False).ids
        encoded[i] = (len(ids), sha(np.array(ids, "<u4").tobytes()), sha(words.decode(ids, skip_special_tokens=False).encode()))
        packed[i] = (0, 0, len(ids) + 1, zlib.crc32(np.array([*ids, 1], "<u4").tobytes()))
        ids = ranked.encode_ordinary(text)
        ranks[i] = (len(ids), sha(np.array(ids, "<u4").tobytes()), sha(text.encode()))
        n = len(count.encode(text, add_special_tokens=False).ids)
        counts[i] = (len(text.encode()), n, n > 512)
    for job, expected in ((jobs.encoded_documents, encoded), (jobs.byte_encoded_documents, ranks), (jobs.document_token_counts, counts)):
        assert {r[0]: tuple(r)[1:] for r in job(spark, folder).collect()} == expected
    assert {r.doc_id: tuple(r)[1:5] for r in jobs.packed_sequences(spark, folder).collect()} == packed


def test_groups_and_lines(spark, folder, texts):
    near = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in jobs.near_duplicate_documents(spark, folder).collect()}
    assert near[1] == (56, 1, True) and near[2] == (59, 1, False) and near[3] == (0, 3, True) and near[6] == (2, 6, True)
    lines = {r.doc_id: r.text for r in jobs.documents_without_repeated_lines(spark, folder).collect()}
    assert lines == texts
