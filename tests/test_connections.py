"""Connections and access-log lines of small made-up conversations."""

from __future__ import annotations

import pytest

from tests.frames import ACK, FIN, RST, SYN, record, tcp_frame
from wirelake.operators import connections, streams
from wirelake.operators.access_log import http_access_log
from wirelake.operators.decode import decode_packets
from wirelake.sources.sequence import read_sequence_records

RAW = "sensor string, file_path string, key int, value binary"
T0 = 1_709_539_200 * 10**9
CLIENT, SERVER = ("10.0.0.9", 40000), ("10.0.0.2", 80)


def packets_of(spark, sent):
    """Packets of (nanoseconds, sender, sequence number, flags, payload); servers may name their client."""
    rows = []
    for k, (at, sender, seq, flags, data) in enumerate(sent):
        to = SERVER if sender[:2] != SERVER else sender[2] if len(sender) > 2 else CLIENT
        rows.append(("s1", "f", k, bytearray(record(T0 + at, tcp_frame(sender[0], to[0], sender[1], to[1], seq, flags, data)))))
    sensors = spark.createDataFrame([("s1", 1, "ns")], "sensor string, link_type int, ts_unit string")
    return decode_packets(read_sequence_records(spark.createDataFrame(rows, RAW), sensors))


@pytest.mark.parametrize("slice_ns", [10, 10**10])
def test_each_new_opening_starts_a_connection(spark, monkeypatch, slice_ns):
    monkeypatch.setattr(connections, "SLICE_NS", slice_ns)
    sent = [
        (0, SERVER, 5, ACK, b"late"),  # the pair's first packet, from a connection opened before
        (20, CLIENT, 100, SYN, b""),
        (25, CLIENT, 100, SYN, b""),  # sent again
        (31, SERVER, 900, SYN | ACK, b""),
        (40, SERVER, 900, SYN | ACK, b""),
        (45, CLIENT, 101, ACK, b"abc"),
        (46, CLIENT, 101, ACK, b"abc"),
        (50, SERVER, 901, FIN | ACK, b"xy"),
        (60, CLIENT, 700, SYN, b""),
        (61, SERVER, 1, RST, b""),
        (70, SERVER, 44, SYN, b""),  # the same pair, opened from the other end
        (80, CLIENT, 100, SYN, b""),  # the first one's number, but not a repetition
    ]
    found = connections.tcp_connections(packets_of(spark, sent)).orderBy("number").collect()
    assert [(r.client, r.number, r.start_ts_ns - T0, r.end_ts_ns - T0, r.handshake_ns, r.outcome) for r in found] == [
        (SERVER[0], 0, 0, 0, None, "open"),
        (CLIENT[0], 1, 20, 50, 11, "finished"),
        (CLIENT[0], 2, 60, 61, None, "reset"),
        (SERVER[0], 3, 70, 70, None, "open"),
        (CLIENT[0], 4, 80, 80, None, "open"),
    ]
    assert [(r.packets_out, r.bytes_out, r.packets_in, r.bytes_in) for r in found] == [(1, 4, 0, 0), (4, 6, 3, 2), (1, 0, 1, 0), (1, 0, 0, 0), (1, 0, 0, 0)]


REQUEST = b"GET /a HTTP/1.1\r\nhost : one\r\nHost:\ttwo \r\n\r\nHost: body"

#: What each side sent, as (place in its stream, bytes) in order of arrival, and the log line.
LOGGED = [
    ([(20, REQUEST[20:]), (0, REQUEST[:9]), (5, b"XXXX" + REQUEST[9:25]), (0, b"PUT")], [(0, b"HTTP/1.1 404 Not Found\r\nA: b")], ("GET", "/a", "two", 404)),
    ([(0, REQUEST[:40]), (41, REQUEST[41:])], [(1, b"TTP/1.1 200 OK\r\n")], ("GET", "/a", None, None)),
    ([(0, b"GET  /a HTTP/1.1\r\n\r\n")], [(0, b"HTTP/1.1 20x OK\r\n")], (None, None, None, None)),
    ([(0, b"\r\nHost: a\r\n\r\n")], [], (None, None, None, None)),
    ([(0, b"GET /a HTTP/1.1")], [(0, b"HTTP/1.1 204 \r\n")], (None, None, None, 204)),
    ([(1, b"ET /a HTTP/1.1\r\n")], [], None),
]


@pytest.mark.parametrize("block", [8, 1 << 14])
def test_access_log_lines(spark, monkeypatch, block):
    monkeypatch.setattr(streams, "BLOCK_BYTES", block)
    sent, first = [], 2**32 - 10
    for n, (asked, answered, _) in enumerate(LOGGED):
        client = ("10.0.0.9", 1000 + n)
        sent += [(0, client, first, SYN, b""), (1, (*SERVER, client), 50, SYN | ACK, b"")]
        sent += [(2 + k, client, (first + 1 + at) % 2**32, ACK, data) for k, (at, data) in enumerate(asked)]
        sent += [(100 + k, (*SERVER, client), 51 + at, ACK, data) for k, (at, data) in enumerate(answered)]
    found = {r.client_port - 1000: (r.method, r.target, r.host, r.status) for r in http_access_log(packets_of(spark, sent)).collect()}
    assert found == {n: line for n, (_, _, line) in enumerate(LOGGED) if line}
