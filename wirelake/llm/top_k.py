"""Exact top-k inner products by vector-approximation files.

Vectors are stored twice: as whole numbers, and as coarse cells of them.  A
scan of the cells bounds each score from both sides.  Exact vectors are then
read in the order of their upper bounds, until no bound left can beat the kth
exact score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wirelake.llm.scratch import stored
from wirelake.session import ship_package

#: Width of a cell.
CELL = 4
#: Vectors and queries that one task holds at once.
BLOCK_VECTORS, BLOCK_QUERIES = 16_384, 4_096


def best_of_block(ids: np.ndarray, vectors: np.ndarray, query_id: int, query: np.ndarray, upper: np.ndarray, k: int) -> list[tuple[int, int]]:
    """The block's ``k`` best ids and exact scores for one query, ties to the
    smaller id, reading exact vectors by upper bound."""
    order = np.argsort(-upper, kind="stable")
    read, found_ids, found = 0, np.zeros(0, np.int64), np.zeros(0, np.int64)
    step = 4 * k + 16
    while read < len(order):
        rows = order[read : read + step]
        read, step = read + len(rows), step * 2
        found_ids, found = np.concatenate((found_ids, ids[rows])), np.concatenate((found, vectors[rows] @ query))
        other = found_ids != query_id
        best = np.lexsort((found_ids[other], -found[other]))[:k]
        found_ids, found = found_ids[other][best], found[other][best]
        if len(found) == k and read < len(order) and upper[order[read]] < found[-1]:
            break
    return list(zip(found_ids.tolist(), found.tolist()))


def _search(k: int):
    def run(_: tuple, vectors: pa.Table, queries: pa.Table) -> pa.Table:
        out: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if vectors.num_rows and queries.num_rows:
            ids, x = _whole(vectors)
            query_ids, q = _whole(queries)
            cells = np.floor_divide(x, CELL).astype(np.float64)
            # A component lies between CELL * cell and CELL * cell + CELL - 1.
            slack = (CELL - 1) * np.maximum(q, 0).sum(1)
            for start in range(0, len(q), 128):
                bounds = CELL * (q[start : start + 128].astype(np.float64) @ cells.T)
                for i, row in enumerate(bounds, start):
                    for vec_id, score in best_of_block(ids, x, query_ids[i], q[i], row + slack[i], k):
                        out["query_id"].append(int(query_ids[i])), out["vec_id"].append(vec_id), out["score"].append(score)
        return pa.table({name: pa.array(values, pa.int64()) for name, values in out.items()})

    return run


def _whole(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.combine_chunks()
    values = table.column("vector").chunk(0).flatten().to_numpy()
    return table.column("id").to_numpy(), values.reshape(table.num_rows, -1)


def top_inner_products(vectors: DataFrame, is_query: str, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding", scale: int = 256) -> DataFrame:
    """For each row that the SQL condition ``is_query`` picks, the ``k`` rows
    with other ids that have the highest inner product.

    Components become ``floor(scale * x)``, so scores are exact whole numbers
    while they stay under 2^53.  Returns ``query_id, rank`` (from 1),
    ``vec_id, score``; ties go to the smaller id, and there are fewer rows if
    fewer candidates exist.  Rows take no part if their id or vector is null,
    the vector holds a null, NaN or infinite component, or its size differs
    from the table's largest.  Of rows that repeat an id, one is used.
    """
    ship_package(vectors.sparkSession)
    x = F.col(vector_column)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    rows = vectors.where(F.col(id_column).isNotNull() & finite & (F.size(x) > 0)).select(
        F.col(id_column).cast("long").alias("id"),
        F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("long")).alias("vector"),
        F.expr(is_query).alias("is_query"),
    )
    rows = stored(rows.groupBy("id").agg(F.min_by("vector", F.xxhash64("vector")).alias("vector"), F.max("is_query").alias("is_query")), "vectors")
    size, count, n_queries = rows.agg(F.max(F.size("vector")), F.count("*"), F.count_if("is_query")).first()
    rows = rows.where(F.size("vector") == (size or 0))
    parts, blocks = -(-count // BLOCK_VECTORS) or 1, -(-n_queries // BLOCK_QUERIES) or 1

    # Every block of queries meets every part of the vectors once, each pair in its own task.
    def numbers(n: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    candidates = rows.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part"), numbers(blocks).alias("block"))
    queries = rows.where("is_query").select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), numbers(parts).alias("part"))
    found = candidates.groupBy("part", "block").cogroup(queries.groupBy("part", "block")).applyInArrow(_search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
