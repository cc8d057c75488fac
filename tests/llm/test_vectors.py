"""Vector search and near-duplicates against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from wirelake.llm import top_k, vector_dedup
from wirelake.llm.top_k import top_inner_products
from wirelake.llm.vector_dedup import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, score string, node int"
ODD = [None, [], [0.0] * 64, [float("nan")] * 64, [float("inf")] + [1.0] * 63, [None] + [1.0] * 63, [1.0, 2.0]]


def made_rows(size: int = 64) -> list[tuple]:
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(250, size))
    near = centres[:120] + rng.normal(size=(120, size)) * 0.45
    crowd = centres[0] + rng.normal(size=(200, size)) * 0.3
    vectors = np.concatenate((centres, near, crowd, centres[:20], centres[5:6].repeat(40, 0), centres[:10] * 3)).astype(np.float32)
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(vectors[rng.permutation(len(vectors))] / 8)]
    return rows + [(len(rows) + i, v, "x", 1) for i, v in enumerate(ODD)]


@pytest.mark.parametrize("tile", [1500, 60])
def test_same_links_as_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(vector_dedup, "TILE", tile)
    monkeypatch.setattr(vector_dedup.Caps, "for_table", classmethod(lambda cls, size, rows, least_cosine: cls(size, 24, 8, 2.7)))
    rows = made_rows()
    x = np.array([v for _, v, *_ in rows[: -len(ODD)]], np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.9
    root = np.arange(len(x))
    while True:
        new = np.where(linked, root, len(x)).min(1)
        if (new == root).all():
            break
        root = new
    found = sorted(near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect())
    links = np.array([r.n_links for r in found])
    expected = np.concatenate((linked.sum(1) - 1, np.zeros(len(ODD), int)))
    assert (links <= expected).all()
    assert links.sum() >= 0.995 * expected.sum()
    same = np.array([r.component_id for r in found]) == np.concatenate((root, np.arange(len(x), len(rows))))
    assert same.mean() >= 0.99


@pytest.mark.parametrize("size, rows", [(64, 1000), (64, 20_000_000), (64, 100_000_000), (3, 1000)])
def test_pairs_meet_in_tables_of_any_size(size, rows):
    caps = vector_dedup.Caps.for_table(size, rows, 0.9)
    rng = np.random.default_rng(5)
    x, y = rng.normal(size=(2, 1000, size))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y -= (x * y).sum(1, keepdims=True) * x
    y = 0.9 * x + 0.19**0.5 * y / np.linalg.norm(y, axis=1, keepdims=True)
    codes = caps.codes()
    met = 0
    for k in range(0, 1000, 100):
        (a, f), (b, g) = (vector_dedup.decode_filters(v[k : k + 100], caps, codes) for v in (x, y))
        met += len({i for i, _ in set(zip(a.tolist(), f.tolist())) & set(zip(b.tolist(), g.tolist()))})
    assert met >= 995


def test_same_best_as_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(top_k, "BLOCK_VECTORS", 150)
    monkeypatch.setattr(top_k, "BLOCK_QUERIES", 20)
    rows = made_rows()
    whole = {i: np.floor(np.array(v, np.float32).astype(float) * 256).astype(int) for i, v, *_ in rows if v and len(v) == 64 and None not in v and np.isfinite(v).all()}
    expected = []
    for q in [i for i in whole if i % 10 == 0]:
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    found = top_inner_products(spark.createDataFrame([*rows, (None, rows[0][1], "x", 1)], SCHEMA), "vec_id % 10 = 0")
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)


def test_few_and_no_rows(spark):
    rows = [(50, [1.0, 0.5], "x", 1), (51, [-1.0, 0.5], "x", 1), (51, [-1.0, 0.5], "x", 1)]
    found = top_inner_products(spark.createDataFrame(rows, SCHEMA), "vec_id % 50 = 0")
    assert [tuple(r) for r in found.collect()] == [(50, 1, 51, -49152)]
    none = spark.createDataFrame([], SCHEMA)
    assert top_inner_products(none, "vec_id % 50 = 0").count() == 0
    assert near_duplicate_vectors(none).count() == 0
