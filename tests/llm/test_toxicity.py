"""Toxicity: accuracy on texts not learned from, spellings and exceptions."""

from __future__ import annotations

import random

import pytest

from wirelake.llm.toxicity import Lexicon, score, train

SCHEMA = "doc_id long, text string, score string, row int"


@pytest.fixture(scope="module")
def corpus():
    """Made-up texts; toxic ones hold mild insults, clean ones at most one."""
    rng = random.Random(2)
    words = [f"{a}{b}" for a in ("lor", "mip", "dosa", "tem", "quil") for b in ("em", "sum", "lor", "por", "tis", "ban")]
    rows, labels = [], []
    for i in range(900):
        toxic = i % 5 == 0
        text = rng.choices(words, k=rng.randrange(20, 200))
        for _ in range(len(text) // 15 + 1 if toxic else rng.random() < 0.1 and len(text) > 100):
            text[rng.randrange(len(text))] = rng.choice(["moron", "idiot", "loser"])
        rows.append((i, " ".join(text), "x", 1))
        labels.append((i, int(toxic)))
    return rows, labels


def test_accuracy_on_held_out_texts(spark, corpus):
    rows, labels = corpus
    documents = spark.createDataFrame(rows, SCHEMA)
    known = spark.createDataFrame([x for x in labels if x[0] % 3] + [(None, 1), (4, None), (4, 7)], "doc_id long, toxic int")
    lexicon = train(documents, known)
    found = {r.doc_id: r.score for r in score(documents, lexicon).collect()}
    right = [(found[i] >= 0.5) == bool(y) for i, y in labels if i % 3 == 0]
    assert sum(right) / len(right) > 0.97


def test_spellings_and_exceptions(spark):
    lexicon = Lexicon({"idiot": 5.0, "clown": 5.0, "idio": 1.0}, slope=3.0, offset=-3.0)
    texts = ["an idiot here", "an 1d10t here", "an іdіоt here", "an id​iot here", "an idiot-proof plan", "a clown fish", "notidiot here", "", None]
    found = score(spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA), lexicon)
    assert found.columns == ["doc_id", "text", "row", "score"]
    assert [r.score > 0.5 for r in found.orderBy("doc_id").collect()] == [True] * 4 + [False] * 5


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], SCHEMA)
    lexicon = train(none, spark.createDataFrame([], "doc_id long, toxic int"))
    assert score(none, lexicon).count() == 0
