"""Hard negatives for contrastive training, by angular triangle filtering.

The angles of every vector to a few reference directions are stored.  By the
triangle inequality they bound the angle between any two vectors, and so, with
their norms, the inner product.  Vectors are searched in windows of neighbours;
only windows whose bounds reach into the wanted range of scores are scored.

All scores are whole numbers.  The search runs twice over the same blocks: once
for each anchor's positives, then for the negatives just below each of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wirelake.llm.scratch import stored
from wirelake.session import ship_package

#: Reference directions: this many vectors of the table, whatever its size.
REFERENCES = 16
#: Vectors and anchors that one task holds at once, and vectors in a window.
BLOCK_VECTORS, BLOCK_ANCHORS, WINDOW = 32_768, 16_384, 512
#: Relative room for rounding in bounds worked out from angles.
ROUNDING = 1e-6


def angles(x: np.ndarray, norms: np.ndarray, references: np.ndarray) -> np.ndarray:
    """The angle of each row to each unit-length reference; a right one for zero rows."""
    cosine = (x @ references.T) / np.where(norms > 0, norms, 1)[:, None]
    return np.arccos(np.clip(cosine, -1, 1))


def score_bounds(
    angle: np.ndarray, norm: np.ndarray, window_angles: tuple[np.ndarray, np.ndarray], window_norms: tuple[float, float]
) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product each anchor can have with a vector whose
    angles and norm lie within the window's."""
    near, far = window_angles
    least = np.maximum(np.maximum(angle - far, near - angle), 0).max(1)
    most = np.minimum(np.minimum(angle + far, 2 * np.pi - angle - near), np.pi).min(1)
    high, low = np.cos(least), np.cos(np.maximum(most, least))
    small, large = window_norms
    room = ROUNDING * (norm * large + 1)
    return norm * low * np.where(low < 0, large, small) - room, norm * high * np.where(high > 0, large, small) + room


class Windows:
    """Vectors of one block, sorted so that neighbours point the same way."""

    def __init__(self, table: pa.Table, references: np.ndarray) -> None:
        self.ids, self.x, self.labels = whole(table)
        norms = np.sqrt((self.x**2).sum(1))
        angle = angles(self.x, norms, references)
        order = np.lexsort((angle.min(1), angle.argmin(1)))
        self.parts = []
        for start in range(0, len(order), WINDOW):
            rows = order[start : start + WINDOW]
            rows = rows[np.argsort(self.ids[rows])]
            near, far = angle[rows].min(0), angle[rows].max(0)
            self.parts.append((rows, (near, far), (norms[rows].min(), norms[rows].max())))


def whole(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, vectors and labels of a block."""
    table = table.combine_chunks()
    values = table.column("vector").chunk(0).flatten().to_numpy()
    return table.column("id").to_numpy(), values.reshape(table.num_rows, -1), table.column("label").to_numpy()


def best_in_windows(
    windows: Windows, anchors: pa.Table, references: np.ndarray, floor: np.ndarray, ceiling: np.ndarray, same_label: bool, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each anchor row the block's ``k`` best vectors whose score lies from
    ``floor`` to ``ceiling``: anchor row, id and score.

    Ties go to the smaller id.  An anchor is no partner of itself.
    """
    ids, x, labels = whole(anchors)
    norms = np.sqrt((x**2).sum(1))
    angle = angles(x, norms, references)
    best = np.full((len(x), k), -np.inf)
    best_ids = np.full((len(x), k), np.iinfo(np.int64).max)
    for rows, window_angles, window_norms in windows.parts:
        low, high = score_bounds(angle, norms, window_angles, window_norms)
        open_ = np.flatnonzero((low <= ceiling) & (high >= np.maximum(floor, best[:, -1])))
        for start in range(0, len(open_), 4096):
            a = open_[start : start + 4096]
            score = x[a] @ windows.x[rows].T
            fits = (labels[a, None] == windows.labels[rows]) == same_label
            fits &= (ids[a, None] != windows.ids[rows]) & (score >= floor[a, None]) & (score <= ceiling[a, None])
            score[~fits] = -np.inf
            better = (score >= np.maximum(best[a, -1:], -np.finfo(np.float64).max)).any(1)
            a, score = a[better], score[better]
            found = score.shape[1] - 1 - np.argsort(score[:, ::-1], axis=1, kind="stable")[:, ::-1][:, :k]
            both = np.hstack((best[a], np.take_along_axis(score, found, 1)))
            both_ids = np.hstack((best_ids[a], windows.ids[rows][found]))
            order = np.lexsort((both_ids, -both))[:, :k]
            best[a], best_ids[a] = np.take_along_axis(both, order, 1), np.take_along_axis(both_ids, order, 1)
    row, place = np.nonzero(np.isfinite(best))
    return row, best_ids[row, place], best[row, place]


def _positives(references: np.ndarray, k: int):
    def run(_: tuple, vectors: pa.Table, anchors: pa.Table) -> pa.Table:
        row, ids, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        if vectors.num_rows and anchors.num_rows:
            everything = np.full(anchors.num_rows, np.inf)
            row, ids, score = best_in_windows(Windows(vectors, references), anchors, references, -everything, everything, True, k)
        return pa.table({"anchor_id": anchors.column("id").take(pa.array(row)), "vec_id": ids, "score": score.astype(np.int64)})

    return run


def _negatives(references: np.ndarray, k: int, percent: int):
    def run(_: tuple, vectors: pa.Table, anchors: pa.Table) -> pa.Table:
        row, ids, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        if vectors.num_rows and anchors.num_rows:
            ceiling = anchors.column("positive_score").to_numpy()
            floor = -((-percent * ceiling) // 100)  # rounded up, in whole numbers
            row, ids, score = best_in_windows(Windows(vectors, references), anchors, references, floor, ceiling, False, k)
        picked = anchors.select(["id", "positive_id", "positive_score"]).take(pa.array(row))
        return pa.table([*picked.columns, pa.array(ids), pa.array(score.astype(np.int64))], ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    return run


def _each_block(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def _ranked(found: DataFrame, key: list[str], score: str, partner: str, k: int) -> DataFrame:
    order = Window.partitionBy(*key).orderBy(F.desc(score), partner)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: str,
    positives: int = 5,
    negatives: int = 5,
    percent: int = 80,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels
    that score no more than the positive and at least ``percent`` of it.

    The SQL condition ``is_anchor`` picks the anchors.  A score is the inner
    product with the anchor, of components turned into ``floor(scale * x)``;
    it is exact while scores stay under 2^53.  An anchor's positives are the
    ``positives`` best other rows of its label.  Returns ``anchor_id,
    positive_id, rank`` (from 1, at most ``negatives``), ``negative_id,
    positive_score, negative_score``; ties go to the smaller id.

    Rows take no part if their id, label or vector is null, the vector is
    empty or holds a null, NaN or infinite component, or its size differs from
    the table's largest.  Of rows that repeat an id, one is used.  A positive
    with a negative score has no negatives.
    """
    ship_package(vectors.sparkSession)
    x = F.col(vector_column)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    rows = vectors.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & finite & (F.size(x) > 0)).select(
        F.col(id_column).cast("long").alias("id"),
        F.struct(
            F.xxhash64(x, F.col(label_column)).alias("order"),
            F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("double")).alias("vector"),
            F.xxhash64(F.col(label_column)).alias("label"),
            F.coalesce(F.expr(is_anchor), F.lit(False)).alias("is_anchor"),
        ).alias("row"),
    )
    rows = stored(rows.groupBy("id").agg(F.min_by("row", "row.order").alias("row")).select("id", "row.vector", "row.label", "row.is_anchor"), "vectors")
    size, count, n_anchors = rows.agg(F.max(F.size("vector")), F.count("*"), F.count_if("is_anchor")).first()
    rows = rows.where(F.size("vector") == (size or 0))
    parts = -(-count // BLOCK_VECTORS) or 1

    sample = np.array([r.vector for r in rows.orderBy(F.xxhash64("id")).select("vector").limit(REFERENCES).collect()]).reshape(-1, size or 1)
    norms = np.sqrt((sample**2).sum(1))
    references = np.vstack((np.eye(1, size or 1), sample[norms > 0] / norms[norms > 0, None]))

    def blocks(anchors: DataFrame, n: int) -> tuple:
        """Every block of anchors meets every part of the vectors once, each pair in its own task."""
        block_count = -(-n // BLOCK_ANCHORS) or 1
        part, block = (F.pmod(F.xxhash64("id"), F.lit(m)).cast("int") for m in (parts, block_count))
        left = rows.select("id", "vector", "label", part.alias("part"), _each_block(block_count).alias("block"))
        right = anchors.select(*[F.col(c).alias(c) for c in anchors.columns], block.alias("block"), _each_block(parts).alias("part"))
        return left.groupBy("part", "block").cogroup(right.groupBy("part", "block"))

    anchors = rows.where("is_anchor").select("id", "vector", "label")
    found = blocks(anchors, n_anchors).applyInArrow(_positives(references, positives), "anchor_id long, vec_id long, score long")
    found = stored(_ranked(found, ["anchor_id"], "score", "vec_id", positives), "positives")
    pairs = anchors.join(found.where("score >= 0").select(F.col("anchor_id").alias("id"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "id")
    found = blocks(pairs, n_anchors * positives).applyInArrow(
        _negatives(references, negatives, percent), "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    )
    ranked = _ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
