"""Approximate aggregates stay within their stated error."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from wirelake.operators import sketches
from wirelake.operators.traffic import host_traffic
from wirelake.plans.dataset import packets


def test_heavy_hitters_within_bound(spark, data_dir):
    p = packets(spark, f"{data_dir}/sf0.01")
    exact = {r.host: r.bytes for r in host_traffic(p).collect()}
    total = sum(exact.values())
    approx = sketches.approx_top_talkers(p.repartition(6), 20, counters=50).collect()
    bound = 6 * total / 51
    for r in approx:
        assert exact[r.host] - bound <= r.bytes <= exact[r.host]
    heavy = {h for h, b in exact.items() if b > total / 100}
    assert heavy <= {r.host for r in approx} or len(heavy) > 20


def test_quantiles_and_distinct(spark, data_dir):
    p = packets(spark, f"{data_dir}/sf0.01")
    q = {r.protocol: r for r in sketches.approx_packet_size_quantiles(p).collect()}
    tcp = sorted(r.record_len for r in p.filter("protocol = 'TCP'").select("record_len").collect())
    n = len(tcp)
    for frac, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
        value = getattr(q["TCP"], col)
        lo, hi = tcp.index(value) + 1, n - tcp[::-1].index(value)
        target = math.ceil(frac * n)
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
    est = {r.sensor: r.flows for r in sketches.approx_distinct_flows_per_sensor(p).collect()}
    exact = {r.sensor: r.n for r in p.filter("protocol is not null").groupBy("sensor").agg(
        F.countDistinct(F.struct("src", "src_port", "dst", "dst_port", "protocol")).alias("n")).collect()}
    assert all(abs(est[s] - exact[s]) <= 0.05 * exact[s] for s in exact)
