"""Approximate aggregates for traffic too large to total exactly.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``) and
quantiles its Greenwald-Khanna summary (``percentile_approx``); both are
mergeable partial aggregates.  Heavy hitters use mergeable Misra-Gries
summaries: each partition keeps at most ``counters`` weighted hosts, losing
at most ``partition weight / (counters + 1)`` per host, and the summaries
are summed per host.  The total under-count of any host is therefore at most
``total weight / (counters + 1)``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wirelake.functions.timebins import floor_div
from wirelake.operators.traffic import FLOW_KEY, host_traffic, protocol_or_other

NS_PER_MINUTE = 60 * 1_000_000_000


def approx_distinct_hosts_per_minute(packets: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct addresses (source or destination) per minute."""
    p = packets.filter(F.col("src").isNotNull()).select(
        floor_div("ts_ns", NS_PER_MINUTE).alias("minute"), F.explode(F.array_compact(F.array("src", "dst"))).alias("host")
    )
    return p.groupBy("minute").agg(F.approx_count_distinct("host", rsd).cast("double").alias("hosts"))


def approx_distinct_flows_per_sensor(packets: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct directed flow keys per sensor."""
    p = packets.filter(F.col("protocol").isNotNull())
    return p.groupBy("sensor").agg(
        F.approx_count_distinct(F.struct(*FLOW_KEY), rsd).cast("double").alias("flows")
    )


def approx_packet_size_quantiles(packets: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of ``record_len`` per protocol; each
    an observed value whose rank is within ``1 / accuracy`` of the count."""
    q = F.percentile_approx("record_len", [0.5, 0.9, 0.99], accuracy)
    out = packets.groupBy(protocol_or_other().alias("protocol")).agg(
        F.count(F.lit(1)).alias("packets"), q.alias("q")
    )
    return out.select(
        "protocol", "packets",
        *[F.col("q")[i].cast("long").alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )


def _misra_gries(weights: pd.Series, counters: int) -> pd.Series:
    """Reduce a host → weight table to at most ``counters`` entries."""
    if len(weights) <= counters:
        return weights
    ordered = weights.sort_values(ascending=False)
    cut = ordered.iloc[counters]
    kept = ordered.iloc[:counters] - cut
    return kept[kept > 0]


def heavy_hitter_summaries(rows: Iterator[pd.DataFrame], counters: int) -> Iterator[pd.DataFrame]:
    """Per partition: a Misra-Gries summary of ``host, weight`` rows."""
    table = pd.Series(dtype="float64")
    for batch in rows:
        part = batch.groupby("host")["weight"].sum()
        table = table.add(part, fill_value=0.0)
        if len(table) > 4 * counters:
            table = _misra_gries(table, counters)
    table = _misra_gries(table, counters)
    yield pd.DataFrame({"host": table.index.astype(str), "weight": table.values.astype("float64")})


def approx_top_talkers(packets: DataFrame, k: int = 20, counters: int = 2000) -> DataFrame:
    """Up to ``k`` heavy-hitter hosts by bytes with estimated bytes.

    Each packet weighs its ``record_len`` for its source and, when
    different, its destination.  Estimates are lower bounds within
    ``total / (counters + 1)`` of the exact value.
    """
    weighted = (
        packets.filter(F.col("src").isNotNull())
        .select(F.explode(F.array_distinct(F.array_compact(F.array("src", "dst")))).alias("host"),
                F.col("record_len").cast("double").alias("weight"))
    )
    summaries = weighted.mapInPandas(
        lambda it: heavy_hitter_summaries(it, counters), "host string, weight double"
    )
    merged = summaries.groupBy("host").agg(F.sum("weight").alias("bytes"))
    order = [F.col("bytes").desc(), F.col("host").asc()]
    top = merged.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "host", "bytes")
