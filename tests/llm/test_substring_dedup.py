"""Repeated passages against a comparison of every window."""

from __future__ import annotations

import random
import re

from wirelake.llm import substring_dedup
from wirelake.llm.substring_dedup import cut_passages, without_repeated_passages

SCHEMA = "doc_id long, text string, start int, key string"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def expected(rows: list[tuple], window: int = 50) -> list[tuple]:
    first: dict[tuple, int] = {}
    for i, text, *_ in rows:
        w = words(text)
        for k in range(len(w) - window + 1):
            part = tuple(w[k : k + window])
            first[part] = min(first.get(part, i), i)
    out = []
    for i, text, *_ in rows:
        w = words(text)
        gone = {k + d for k in range(len(w) - window + 1) if first[tuple(w[k : k + window])] < i for d in range(window)}
        out.append((i, [x for k, x in enumerate(w) if k not in gone], len(w), len(gone)))
    return sorted(out)


def made_rows(prose) -> list[tuple]:
    rng = random.Random(3)
    shared = [prose(n, 900 + n) for n in (49, 50, 51, 70, 200)]
    texts = []
    for k in range(80):
        parts = [prose(rng.randrange(60), k), rng.choice(shared), prose(rng.randrange(60), 100 + k), rng.choice(shared)]
        texts.append(rng.choice([" ", "\n", "\t  "]).join(parts))
    texts += [texts[0]] * 3 + ["", None, " \n", "la " * 300, "la " * 120, prose(30, 1), prose(8000, 4), prose(8000, 4) + " é"]
    rng.shuffle(texts)
    return [(i, t, 1, "x") for i, t in enumerate(texts)]


def found(df) -> list[tuple]:
    return sorted((r.doc_id, words(r.text), r.n_words, r.n_removed) for r in df.collect())


def test_same_words_as_every_window(spark, prose):
    rows = made_rows(prose)
    assert found(cut_passages(spark.createDataFrame(rows, SCHEMA).repartition(5))) == expected(rows)


def test_lengthened_keys_change_nothing(spark, prose, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_frequent_keys", lambda rows, window: every)
    rows = made_rows(prose)
    import numpy as np
    import pyarrow as pa

    suffixes = substring_dedup.Suffixes(pa.array([r[1] for r in rows]), 50)
    every = np.unique(suffixes.key)[::2].view(np.int64).tolist()
    assert found(cut_passages(spark.createDataFrame(rows, SCHEMA).repartition(5))) == expected(rows)


def test_rows_with_one_id_keep_their_words(spark, prose):
    text = prose(60, 1)
    rows = [(1, text, 1, "a"), (1, text, 2, "b"), (None, text, 3, "c"), (None, None, 4, None)]
    left = without_repeated_passages(spark.createDataFrame(rows, SCHEMA))
    assert left.columns == ["doc_id", "text", "start", "key"]
    assert {r.start: len(words(r.text)) for r in left.collect()} == {1: 60, 2: 60, 3: 0, 4: 0}


def test_no_rows(spark):
    assert cut_passages(spark.createDataFrame([], SCHEMA)).count() == 0
