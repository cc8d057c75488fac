"""Searches over a few made-up packets."""

from __future__ import annotations

import pytest

from tests.frames import ACK, ethernet, ipv4_header, record, tcp_frame, udp_datagram
from wirelake.operators.decode import decode_packets
from wirelake.operators.filters import filter_conversation
from wirelake.sources.sequence import read_sequence_records

T0 = 1_709_539_200 * 10**9  # 2024-03-04 08:00:00
SECOND = 10**9


@pytest.fixture(scope="module")
def packets(spark):
    frames = [
        (0, tcp_frame("10.0.0.1", "10.0.0.2", 4000, 80, 1, ACK, b"ab")),
        (1, tcp_frame("10.0.0.2", "10.0.0.1", 80, 4000, 1, ACK)),
        (1, tcp_frame("10.0.0.2", "10.0.0.1", 80, 4000, 1, ACK)),
        (2, tcp_frame("10.0.0.1", "10.0.0.2", 4001, 80, 1, ACK)),
        (3, ethernet(ipv4_header("10.0.0.1", "10.0.0.2", 17, 9) + udp_datagram(4000, 80, b"x"))),
        (4, tcp_frame("110.0.0.15", "10.0.0.2", 4000, 80, 1, ACK)),
    ]
    rows = [("s", "f", k, bytearray(record(T0 + at * SECOND, f))) for k, (at, f) in enumerate(frames)]
    sensors = spark.createDataFrame([("s", 1, "ns")], "sensor string, link_type int, ts_unit string")
    return decode_packets(read_sequence_records(spark.createDataFrame(rows, "sensor string, file_path string, key int, value binary"), sensors)).persist()


def test_both_directions_of_a_conversation(packets):
    def kept(**options):
        found = filter_conversation(packets, "10.0.0.1", "10.0.0.2", 4000, 80, **options)
        return sorted(r.record_pos for r in found.collect())

    assert kept() == [0, 1, 2, 4, 5]  # as a pattern, the address also fits 110.0.0.15
    assert kept(match="exact") == [0, 1, 2, 4]
