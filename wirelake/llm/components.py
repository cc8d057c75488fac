"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirelake.llm.scratch import stored


def _hook(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the least of the neighbourhood."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
    return both.join(least, "u").where("v > u and v != least").select(F.col("v").alias("u"), F.col("least").alias("v"))


def _contract(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the least of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("least"))
    moved = edges.join(least, "u").where("v != least").select(F.col("v").alias("u"), F.col("least").alias("v"))
    return moved.unionByName(least.select("u", F.col("least").alias("v"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for every node of ``edges`` (columns ``u, v``).

    ``root`` is the least node reachable.  Ids may be of any type that can be
    ordered; edges with a null end and loops are left out.  Alternates two
    star contractions, so the number of passes grows with the logarithm of
    the component size.  Each pass is written to the shared folder.
    """
    edges = stored(
        edges.where("u is not null and v is not null and u != v")
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct(),
        "edges",
    )
    before = None
    while True:
        edges = stored(_contract(_hook(edges)), "edges")
        # A graph of stars is a fixed point: no root is itself a leaf.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
            )
        before = now
