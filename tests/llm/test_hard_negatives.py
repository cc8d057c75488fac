"""Hard negatives against a comparison of all pairs."""

from __future__ import annotations

import numpy as np

from wirelake.llm import hard_negatives as operator

SCHEMA = "vec_id long, embedding array<double>, label int, id string, part int"


def compare_all(ids: np.ndarray, x: np.ndarray, labels: np.ndarray, step: int) -> list[tuple]:
    x, out = np.floor(256 * x).astype(int), []
    for a in np.flatnonzero(ids % step == 0):
        score = x @ x[a]
        order = [i for i in np.lexsort((ids, -score)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            out += [tuple(map(int, (ids[a], ids[p], k + 1, ids[i], score[p], score[i]))) for k, i in enumerate(fits[:5])]
    return sorted(out)


def test_same_as_all_pairs(spark, monkeypatch):
    # Small blocks and windows, so that many of them are combined and skipped.
    for name, value in {"BLOCK_VECTORS": 400, "BLOCK_ANCHORS": 30, "WINDOW": 16}.items():
        monkeypatch.setattr(operator, name, value)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 8)) * rng.uniform(0.1, 4, (12, 1))
    x = centres[rng.integers(0, 12, 900)] + rng.normal(size=(900, 8)) * 0.2
    x[100:160] = x[100]  # ties
    x[7] = 0
    labels, ids = rng.integers(0, 3, 900), rng.permutation(900)
    rows = [(int(i), v.tolist(), int(n), "x", 1) for i, v, n in zip(ids, x, labels)]
    odd = [(None, [1.0] * 8, 1), (1000, None, 1), (1010, [1.0] * 8, None), (1020, [float("nan")] * 8, 1), (1030, [], 1), (1040, [1.0] * 7 + [None], 1), (1050, [1.0], 1)]
    rows += [(*r, "x", 1) for r in odd] + rows[:20]  # some rows repeat
    found = operator.hard_negatives(spark.createDataFrame(rows, SCHEMA), "vec_id % 10 = 0").collect()
    assert sorted(tuple(r) for r in found) == compare_all(ids, x, labels, 10)


def test_bounds_hold_and_exclude():
    rng = np.random.default_rng(4)
    references = np.eye(6)[:3]
    x = np.array([5, 1, 0, 0, 0, 0]) + rng.normal(size=(50, 6)) * 0.1
    anchors = rng.normal(size=(200, 6)) * 10
    norm, anchor_norm = np.linalg.norm(x, axis=1), np.linalg.norm(anchors, axis=1)
    angle = operator.angles(x, norm, references)
    low, high = operator.score_bounds(operator.angles(anchors, anchor_norm, references), anchor_norm, (angle.min(0), angle.max(0)), (norm.min(), norm.max()))
    score = anchors @ x.T
    assert (score >= low[:, None]).all() and (score <= high[:, None]).all()
    assert (high < 0).any() and (low > 0).any()


def test_no_rows(spark):
    assert operator.hard_negatives(spark.createDataFrame([], SCHEMA), "vec_id % 10 = 0").count() == 0
