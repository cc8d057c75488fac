"""Packed sequences hold every token once, without gaps, and are few."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from wirelake.llm.bpe import tokenizer_text
from wirelake.llm.packing import pack, packed_documents

SCHEMA = "doc_id long, text string, length string, sequence_id int"


def filled(rows: list) -> dict[int, int]:
    """Tokens per sequence, once no gap or overlap is found."""
    by = defaultdict(list)
    for r in rows:
        by[r.sequence_id].append((r.offset, r.length))
    for parts in by.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
    return {s: sum(n for _, n in parts) for s, parts in by.items()}


def test_every_token_has_one_place(spark, prose):
    library = Tokenizer.from_str(tokenizer_text("word_bpe_49k.json"))
    texts = [prose(n, n) for n in (1, 5, 300, 900, 7000)] + ["same text"] * 40 + ["", None]
    found = packed_documents(spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)).collect()
    by_document = defaultdict(list)
    for r in sorted(found, key=lambda r: (r.doc_id, r.piece)):
        by_document[r.doc_id].append(r)
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        parts = [ids[a : a + 4096] for a in range(0, len(ids), 4096)]
        assert [(r.piece, r.start, r.length, bytes(r.ids)) for r in by_document[i]] == [
            (k, k * 4096, len(p), p.tobytes()) for k, p in enumerate(parts)
        ]
    assert max(filled(found).values()) <= 4096


def test_close_to_the_least_number_of_sequences(spark):
    rng = random.Random(1)
    lengths = [min(4096, int(rng.lognormvariate(6.5, 1)) + 1) for _ in range(5000)] + [700] * 2500 + [4096] * 3
    found = pack(spark.createDataFrame([(n, "x") for n in lengths], "length long, row string")).collect()
    assert len(found) == len(lengths)
    used = filled(found)
    assert max(used.values()) <= 4096
    assert len(used) <= 1.005 * math.ceil(sum(lengths) / 4096) + 1


def test_no_rows(spark):
    assert packed_documents(spark.createDataFrame([], SCHEMA)).count() == 0
