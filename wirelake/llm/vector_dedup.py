"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction; it takes in every vector that points into the cap
around it.  Directions come from product codes: after one of several random
rotations, each part of a vector meets a small book of codewords, and all
combinations whose summed agreement exceeds a threshold are decoded at once.
Vectors that share a filter are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirelake.llm import arrays
from wirelake.llm.components import connected_components
from wirelake.llm.scratch import stored
from wirelake.session import ship_package

PARTS = 3
#: Vectors compared at once; fuller filters are compared tile by tile.
TILE = 1500
#: Share of the pairs at the least cosine that may go unseen.
MISSED = 0.001
#: Caps that would need more rotations than this are widened instead.
MOST_ROTATIONS = 400


@dataclass(frozen=True)
class Caps:
    """``rotations`` product codes of ``words`` codewords per part."""

    size: int
    rotations: int
    words: int
    threshold: float

    @classmethod
    def for_table(cls, size: int, rows: int, least_cosine: float) -> Caps:
        """Caps so narrow that a filter takes in about ``TILE`` vectors at
        most, in as many rotations as it takes to find all but ``MISSED`` of
        the pairs at the least cosine.

        The narrower the caps, the more rotations.  In few dimensions narrow
        caps can't hold both ends of a pair and get wider, hence fuller."""
        share = min(0.0035, TILE / max(rows, 1))
        while True:
            caps = cls(size, 20, math.ceil((1.6 / share) ** (1 / PARTS)), _cap_threshold(size, share))
            met = caps.meeting_share(least_cosine)
            if met > 0 and (rotations := math.ceil(math.log(MISSED) / math.log1p(-min(met, 0.99)))) <= MOST_ROTATIONS:
                return replace(caps, rotations=rotations)
            share = min(0.5, share * 1.5)

    def meeting_share(self, cosine: float, pairs: int = 500) -> float:
        """The share of random pairs at ``cosine`` that pass a common filter of
        one rotation, less two standard errors of the trial."""
        rng = np.random.default_rng(11)
        x, y = rng.normal(size=(2, pairs, self.size))
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        y -= (x * y).sum(1, keepdims=True) * x
        y *= math.sqrt(max(0.0, 1 - cosine**2)) / np.maximum(np.linalg.norm(y, axis=1, keepdims=True), 1e-12)
        row, found = decode_filters(_unit(np.concatenate((x, cosine * x + y))), self, self.codes())
        one = self.words**PARTS
        both, times = np.unique(row % pairs * (self.rotations * one) + found, return_counts=True)
        trials = pairs * self.rotations
        met = len(np.unique(both[times == 2] // one)) / trials
        return met - 2 * math.sqrt(met * (1 - met) / trials)

    def codes(self) -> list[tuple[np.ndarray, list[np.ndarray]]]:
        rng = np.random.default_rng(7)
        widths = [len(x) for x in np.array_split(np.arange(self.size), PARTS)]
        out = []
        for _ in range(self.rotations):
            rotation = np.linalg.qr(rng.normal(size=(self.size, self.size)))[0]
            books = [rng.normal(size=(self.words, w)) for w in widths]
            out.append((rotation, [b / np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-12) * math.sqrt(b.shape[1]) for b in books]))
        return out


def _cap_threshold(size: int, share: float) -> float:
    """The agreement with a direction of length sqrt(size) that ``share`` of
    all unit vectors exceed."""
    angle = (np.arange(200_000) + 0.5) * (math.pi / 200_000)
    within = np.cumsum(np.sin(angle) ** max(size - 2, 0))
    return math.sqrt(size) * math.cos(angle[np.searchsorted(within, share * within[-1])])


def decode_filters(vectors: np.ndarray, caps: Caps, codes: list[tuple[np.ndarray, list[np.ndarray]]]) -> tuple[np.ndarray, np.ndarray]:
    """All filters each unit vector passes: vector numbers and filters."""
    rows, filters = [], []
    for r, (rotation, books) in enumerate(codes):
        parts = np.array_split(vectors @ rotation, PARTS, axis=1)
        a, b, c = (p @ book.T for p, book in zip(parts, books))
        pair = a[:, :, None] + b[:, None, :]
        v, i, j = np.nonzero(pair >= (caps.threshold - c.max(1))[:, None, None])
        k, word = np.nonzero(pair[v, i, j][:, None] + c[v] >= caps.threshold)
        rows.append(v[k])
        filters.append((((r * caps.words + i[k]) * caps.words + j[k]) * caps.words) + word)
    row, found = np.concatenate(rows), np.concatenate(filters)
    order = np.lexsort((found, row))
    return row[order], found[order]


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # keeps squares in range
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def _pass_filters(caps: Caps):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = caps.codes()
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                row, found = decode_filters(_unit(_matrix(batch.column("vector"), caps.size)), caps, codes)
                at = np.searchsorted(row, np.arange(batch.num_rows + 1))
                yield pa.record_batch([batch.column("node"), pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(found))], ["node", "filters"])

    return run


def _local_roots(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """The least member number of each one's component, from pairs."""
    root = np.arange(size)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _first_shared(lists: pa.Array, rows: np.ndarray, a: np.ndarray, b: np.ndarray, current: int) -> np.ndarray:
    """Whether no filter before ``current`` takes in both ends of each pair."""
    taken = lists.take(pa.array(rows))
    owner = np.repeat(np.arange(len(rows)), np.diff(taken.offsets.to_numpy()))
    found = taken.flatten().to_numpy()
    earlier = found < current
    names, column = np.unique(found[earlier], return_inverse=True)
    member = np.zeros((len(rows), len(names)), np.float32)
    member[owner[earlier], column] = 1
    number = np.full(int(rows.max()) + 1, -1)
    number[rows] = np.arange(len(rows))
    return (member @ member.T)[number[a], number[b]] == 0


def _compare(size: int, least_cosine: float):
    """Links inside one tile of one filter: per vector how many links no
    earlier filter has shown, and the root of its local component."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        node, copies, side = (table.column(c).to_numpy() for c in ("node", "copies", "side"))
        vectors = _unit(_matrix(table.column("vector").chunk(0), size))
        left, right = np.flatnonzero(side != 1), np.flatnonzero(side != 0)  # side 2: both
        a, b = np.nonzero(vectors[left] @ vectors[right].T >= least_cosine)
        a, b = left[a], right[b]
        if side[0] == 2:
            a, b = a[a < b], b[a < b]
        if not len(a):
            return table.schema.empty_table().select(["node"]).append_column("links", pa.array([], pa.int64())).append_column("root", pa.array([], pa.int64()))
        rows = np.unique(np.concatenate((a, b)))
        new = _first_shared(table.column("filters").chunk(0), rows, a, b, table.column("filter")[0].as_py())
        links = np.bincount(a[new], copies[b[new]], len(node)) + np.bincount(b[new], copies[a[new]], len(node))
        root = _local_roots(a, b, len(node))
        return pa.table({"node": node[rows], "links": links[rows].astype(np.int64), "root": node[root[rows]]})

    return run


def near_duplicate_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", least_cosine: float = 0.9) -> DataFrame:
    """Link vectors with a cosine of ``least_cosine`` or more.

    Returns per row its id, ``n_links`` (other rows linked directly),
    ``component_id`` (the least id reachable) and ``kept``.  Equal vectors are
    compared once and counted as often as they occur.  A vector that is null,
    empty, zero or holds a null, NaN or infinite component links with nothing,
    and so does one whose size differs from the table's largest.  A null id
    never names a component.  About 1 link in 1000 at the least cosine is
    missed, in tables of any size; closer pairs are missed less.  Other columns are not read.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    x = F.col(vector_column)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.when(finite & F.exists(x, lambda v: v != 0), x.cast("array<double>")).alias("vector")
    )
    rows = rows.withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
    size, count = rows.agg(F.max(F.size("vector")), F.count("vector")).first()
    if not count:
        return rows.select(F.col("id").alias(id_column), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    caps = Caps.for_table(size, count, least_cosine)
    distinct = stored(
        rows.where(F.size("vector") == size).groupBy("node").agg(F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("id").alias("least_id")), "vectors"
    )
    passed = stored(distinct.repartition("node").mapInArrow(_pass_filters(caps), "node long, filters array<long>"), "filters")
    members = passed.select("node", "filters", F.explode("filters").alias("filter"))
    full = members.groupBy("filter").count().where("count > 1").select("filter", F.ceil(F.col("count") / TILE).cast("int").alias("tiles"))

    # A vector in part p of a filter meets parts p and after on the left, those before on the right.
    part = F.pmod(F.col("node"), F.col("tiles")).cast("int")
    tile = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    tiles = (
        members.join(full, "filter")
        .withColumn("part", part)
        .withColumn("other", tile)
        .select(
            "node",
            "filters",
            "filter",
            F.least("part", "other").alias("low"),
            F.greatest("part", "other").alias("high"),
            F.when(F.col("part") == F.col("other"), 2).when(F.col("part") < F.col("other"), 0).otherwise(1).alias("side"),
        )
    )
    found = stored(
        tiles.join(distinct.select("node", "vector", "copies"), "node")
        .groupBy("filter", "low", "high")
        .applyInArrow(_compare(size, least_cosine), "node long, links long, root long"),
        "links",
    )
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("node").alias("u"), F.col("root").alias("v")))
    groups = distinct.select("node", "copies", "least_id").join(roots, "node", "left").join(links, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = groups.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = groups.join(names, "root").select("node", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return (
        rows.join(named, "node", "left")
        .select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.when(F.col("n_links").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))
        .withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id")))
    )
