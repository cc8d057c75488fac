"""Throughput and retransmission reports on a hand-worked minute."""

from __future__ import annotations

import os

import pytest

from wirelake.operators import traffic
from wirelake.plans.reports import (
    retransmission_report,
    throughput_report,
    write_matrix_csv,
    write_series_csv,
)

BASE = 1_704_067_200  # 2024-01-01 00:00:00 UTC
SCHEMA = "ts_ns long, protocol string, src string, dst string, src_port int, dst_port int, tcp_seq long, len int, record_len long"
WINDOW = ("2024-01-01 00:00:00", "2024-01-02 00:00:00")


def ns(seconds: float) -> int:
    return BASE * 10**9 + round(seconds * 1000) * 10**6


@pytest.fixture
def minute(spark):
    rows = [
        (7.150, "TCP", 1000, 10, 80), (7.160, "TCP", 1000, 10, 80), (7.190, "TCP", 1010, 10, 80),
        (7.420, "TCP", 1000, 10, 80), (7.450, "UDP", None, 2, 60), (8.950, "TCP", 1020, 0, 70),
    ]
    data = [(ns(s), p, "10.0.0.1", "10.0.0.2", 40000, 80, seq, n, rl) for s, p, seq, n, rl in rows]
    return spark.createDataFrame(data, SCHEMA)


def test_bins(minute):
    assert sorted(map(tuple, traffic.throughput_per_bin(minute, "100ms").collect())) == [
        (BASE * 10 + 71, 240, 3), (BASE * 10 + 74, 140, 2), (BASE * 10 + 89, 70, 1)]
    assert sorted(map(tuple, traffic.throughput_per_bin(minute, "1s").collect())) == [
        (BASE + 7, 380, 5), (BASE + 8, 70, 1)]
    rates = {r.bin: (r.duplicate_packets, r.tcp_packets, r.rate_pct) for r in traffic.retransmission_rate(minute, "1s").collect()}
    assert rates == {BASE + 7: (3, 4, 75.0), BASE + 8: (0, 1, 0.0)}
    rates = {r.bin % 100: r.rate_pct for r in traffic.retransmission_rate(minute, "100ms").collect()}
    assert rates == {71: 66.67, 74: 0.0, 89: 0.0}


def test_filled_series(minute):
    r100 = throughput_report(minute, "100ms", WINDOW).orderBy("bin").collect()
    assert len(r100) == 20 and r100[0].label == "00:00:07.0" and r100[-1].label == "00:00:08.9"
    r1 = throughput_report(minute, "1s", WINDOW).orderBy("bin").collect()
    assert len(r1) == 9 and r1[0].label == "00:00:00" and r1[7].bytes == 380


def test_half_even_rounding(spark):
    rows = [(ns(1.0), "TCP", "a", "b", 1, 2, 7, 1, 60)] * 2 + [
        (ns(1.0), "TCP", "a", "b", 1, 2, i, 1, 60) for i in range(100, 162)
    ]
    r = traffic.retransmission_rate(spark.createDataFrame(rows, SCHEMA), "1s").collect()[0]
    assert (r.duplicate_packets, r.tcp_packets, r.rate_pct) == (2, 64, 3.12)


def read_text(folder: str) -> str:
    name = next(f for f in os.listdir(folder) if f.startswith("part-"))
    with open(os.path.join(folder, name), newline="") as fh:
        return fh.read()


def test_matrix_files(minute, scratch):
    rep = throughput_report(minute, "100ms", WINDOW)
    write_matrix_csv(rep, "bytes", "100ms", f"{scratch}/bytes")
    header = ",0-100,100-200,200-300,300-400,400-500,500-600,600-700,700-800,800-900,900-1000"
    assert read_text(f"{scratch}/bytes").splitlines() == [
        header, "00:00:07,0,240,0,0,140,0,0,0,0,0", "00:00:08,0,0,0,0,0,0,0,0,0,70"]
    rate = retransmission_report(minute, "100ms", WINDOW)
    write_matrix_csv(rate, "cell", "100ms", f"{scratch}/rate")
    assert read_text(f"{scratch}/rate").splitlines() == [
        header, "00:00:07,0,66.67%,0,0,0.00%,0,0,0,0,0", "00:00:08,0,0,0,0,0,0,0,0,0,0.00%"]
    write_series_csv(throughput_report(minute, "1s", WINDOW), "bytes", "1s", f"{scratch}/series", legacy=True)
    text = read_text(f"{scratch}/series")
    assert text.startswith(",time_s\r00:00:00,0\r") and "00:00:07,380\r" in text


def test_empty_input_writes_header_only(spark, scratch):
    empty = spark.createDataFrame([], SCHEMA)
    rep = throughput_report(empty, "1s", WINDOW)
    assert rep.count() == 0
    write_matrix_csv(rep, "bytes", "1s", f"{scratch}/m")
    assert read_text(f"{scratch}/m").splitlines() == ["," + ",".join(f"{i}-{i + 1}s" for i in range(60))]


def test_bins_sum_to_total(spark, data_dir):
    from wirelake.plans.dataset import packets

    p = packets(spark, f"{data_dir}/sf0.01")
    total = p.agg({"record_len": "sum"}).collect()[0][0]
    for width in ("100ms", "1s"):
        assert traffic.bytes_per_bin(p, width).agg({"bytes": "sum"}).collect()[0][0] == total
