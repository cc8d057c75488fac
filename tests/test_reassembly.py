"""Datagram and stream reassembly and HTTP headers on small worked cases."""

from __future__ import annotations

import pytest

from tests.frames import ACK, FIN, PSH, RST, fragment_frame, record, tcp_frame
from wirelake.operators.decode import decode_packets
from wirelake.operators.http import http_headers
from wirelake.operators.reassembly import reassemble_datagrams, reassemble_tcp
from wirelake.sources.sequence import read_sequence_records
from wirelake.streaming.pipelines import close_batch

RAW = "sensor string, file_path string, key int, value binary"
T0 = 1_709_539_200 * 10**9


def packets_of(spark, frames):
    raw = spark.createDataFrame(
        [("s1", "f", i, bytearray(record(T0 + i * 1000, fr))) for i, fr in enumerate(frames)], RAW
    )
    sensors = spark.createDataFrame([("s1", 1, "ns")], "sensor string, link_type int, ts_unit string")
    return decode_packets(read_sequence_records(raw, sensors))


def seg(seq, data, flags=ACK):
    return tcp_frame("10.0.0.1", "10.0.0.2", 40000, 80, seq, flags, data)


def frag(offset, more):
    return fragment_frame("10.0.0.1", "10.0.0.2", 9, offset, bytes([offset]) * 8, more)


def test_fragments_out_of_order(spark):
    rows = reassemble_datagrams(packets_of(spark, [frag(8, True), frag(0, True), frag(16, False)])).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.status, r.fragments, len(r.payload), r.first_record_pos) == ("complete", 3, 24, 0)
    assert r.payload == bytes([0]) * 8 + bytes([8]) * 8 + bytes([16]) * 8
    assert r.protocol == "UDP" and r.src_port == 0


def test_last_fragment_first_breaks_the_batch(spark):
    rows = reassemble_datagrams(packets_of(spark, [frag(0, True), frag(16, False), frag(8, True)])).orderBy("first_record_pos").collect()
    assert [(r.status, r.fragments, r.protocol) for r in rows] == [("broken", 2, "Fragment"), ("open", 1, "Fragment")]
    assert all(r.payload is None and r.src_port is None for r in rows)


def test_fragments_without_addresses_keep_their_batch(spark):
    # IPv6 frames cut off before the addresses end, but named fragments by their next header.
    cut = bytes(12) + bytes.fromhex("86dd6000000000102c40") + bytes(10)
    rows = reassemble_datagrams(packets_of(spark, [cut, cut])).collect()
    assert [(r.src, r.dst, r.status, r.fragments, r.first_record_pos) for r in rows] == [(None, None, "open", 1, 0)]


CASES = [
    ([seg(102, b"cd"), seg(100, b"ab"), seg(100, b"XY"), seg(104, b"", FIN | ACK)], ("complete", 2, b"abcd")),
    ([seg(100, b"ab"), seg(103, b"d"), seg(104, b"", FIN | ACK)], ("broken", 2, b"")),
    ([seg(100, b"ab"), seg(100, b"abc"), seg(103, b"", FIN | ACK)], ("broken", 2, b"")),
    ([seg(100, b"ab"), seg(102, b"", RST)], ("open", 1, None)),
    ([seg(4294967294, b"ab"), seg(0, b"cd"), seg(2, b"", FIN | ACK)], ("complete", 2, b"abcd")),
]


@pytest.mark.parametrize("frames,expected", CASES)
def test_tcp_batches(spark, frames, expected):
    rows = reassemble_tcp(packets_of(spark, frames)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.status, r.segments, r.payload if r.payload is None else bytes(r.payload)) == expected
    assert r.batch == 0


@pytest.mark.parametrize("frames,expected", [c for c in CASES if c[1][0] != "open"])
def test_streaming_batch_close_agrees(frames, expected):
    rows = []
    for pos, fr in enumerate(frames):
        tcp = fr[34:]
        seq = int.from_bytes(tcp[4:8], "big")
        rows.append((pos, seq, len(tcp) - 20, tcp[20:]))
    _, segments, status, payload = close_batch(rows)
    assert (status, segments, payload) == expected


def test_push_splits_batches(spark):
    frames = [seg(100, b"ab", ACK | PSH), seg(102, b"cd", ACK | PSH), seg(104, b"", FIN | ACK)]
    pushed = reassemble_tcp(packets_of(spark, frames), flush_on_push=True).orderBy("batch").collect()
    assert [(r.batch, bytes(r.payload)) for r in pushed] == [(0, b"ab"), (1, b"cd")]
    whole = reassemble_tcp(packets_of(spark, frames)).collect()
    assert bytes(whole[0].payload) == b"abcd"


def test_http_headers(spark):
    # A made-up request for the test.
    request = b"GET / HTTP/1.1\r\nHost: a\r\nX: 1\r\nx: 2\r\n\r\nbody"
    frames = [seg(100, request), seg(100 + len(request), b"", FIN | ACK)]
    rows = http_headers(reassemble_tcp(packets_of(spark, frames))).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.kind == "request" and r.http_headers == "header_host,header_x,header_x"
    assert r.headers == {"header_host": "a", "header_x": "2"}


def test_http_without_blank_line(spark):
    request = b"GET / HTTP/1.1\r\nHost: a\r\n"
    frames = [seg(100, request), seg(100 + len(request), b"", FIN | ACK)]
    r = http_headers(reassemble_tcp(packets_of(spark, frames))).collect()[0]
    assert r.headers is None and r.http_headers is None
