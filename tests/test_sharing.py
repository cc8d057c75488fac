"""Merged archives and anonymized packets, on small made-up captures."""

from __future__ import annotations

import random
import struct

import pytest

from tests.frames import ACK, ethernet, fragment_frame, ipv4_header, record, tcp_frame, tcp_segment, udp_datagram
from wirelake.operators.anonymize import address_mapping, anonymized
from wirelake.operators.decode import decode_packets
from wirelake.plans.merge_archive import merge_archive
from wirelake.sources.captures import MAGIC_MICROS, file_header, read_capture_dir, capture_inventory
from wirelake.sources.sequence import read_sequence_records

T0 = 1_709_539_200 * 10**9
MINUTE = 60 * 10**9


def test_archive_by_minute(spark, scratch):
    first = file_header(65536, 1) + record(T0 + MINUTE, b"later") + record(T0 + 5, b"five") + record(T0 + 5, b"five")
    second = struct.pack(">IHHiIII", MAGIC_MICROS, 2, 4, 0, 0, 128, 1) + struct.pack(">IIII", T0 // 10**9, 0, 9, 70) + b"cut"
    files = {"b": first, "a": first, "c": second, "d": file_header(9, 101) + record(T0, b"raw") + b"half a header", "e": b"", "f": b"no capture file, but longer"}
    listing = spark.createDataFrame([(k, len(v), bytearray(v)) for k, v in files.items()], "path string, length long, content binary")
    found = merge_archive(listing, f"{scratch}/out").collect()

    def minute(r) -> int:
        return int(r.minute.timestamp()) - T0 // 10**9

    assert sorted((r.link_type, minute(r), r.position, r.ts_ns - T0, r.cap_len, r.orig_len, bytes(r.frame)) for r in found) == [
        (1, 0, 0, 0, 3, 70, b"cut"), (1, 0, 1, 5, 4, 4, b"five"), (1, 0, 2, 5, 4, 4, b"five"), (1, 60, 0, MINUTE, 5, 5, b"later"), (101, 0, 0, 0, 3, 3, b"raw"),
    ]
    assert [r.status for r in capture_inventory(read_capture_dir(spark, f"{scratch}/out")).collect()] == ["ok"] * 3


def shared_bits(a: bytes, b: bytes) -> int:
    return 8 * len(a) - (int.from_bytes(a) ^ int.from_bytes(b)).bit_length()


@pytest.mark.parametrize("size", [4, 16])
def test_new_addresses_share_prefixes(size):
    rng, new, other = random.Random(size), address_mapping("made up"), address_mapping("another")
    known = [rng.randbytes(size) for _ in range(20)]
    known += [(int.from_bytes(a) ^ 1 << rng.randrange(8 * size)).to_bytes(size) for a in known]
    assert all(shared_bits(a, b) == shared_bits(new(a), new(b)) for a in known for b in known)
    assert sum(new(a) == other(a) for a in known) < 3 and [address_mapping("made up")(a) for a in known] == [new(a) for a in known]


def ones_sum(header: bytes) -> int:
    total = sum(struct.unpack(f">{len(header) // 2}H", header))
    while total > 0xFFFF:
        total = (total & 0xFFFF) + (total >> 16)
    return total


def test_frames_keep_headers_only(spark):
    tcp = tcp_segment(4000, 80, 7, ACK, b"private")[:16] + b"\xab\xcd" + tcp_segment(4000, 80, 7, ACK, b"private")[18:]
    options = bytearray(ipv4_header("10.0.0.1", "10.0.0.2", 6, len(tcp), ihl_words=7))
    options[20:28] = b"\x07trackme"
    v6 = bytes.fromhex("600000000010" "1140" "20010db8000000000000000000000001" "20010db8000000000000000000000002")
    udp = udp_datagram(5, 6, b"private!", 0x1234)
    frames = [
        tcp_frame("10.0.0.1", "10.0.0.2", 4000, 80, 7, ACK, b"private"),
        ethernet(bytes(options) + tcp, vlan=3),
        ethernet(v6 + udp, 0x86DD),
        fragment_frame("10.0.0.2", "10.0.0.1", 5, 0, b"private!", True),
        ethernet(bytes(options) + tcp)[:40],  # cut off inside the options
        ethernet(b"not IP", 0x0806),
    ]
    raw = spark.createDataFrame([("s", "f", k, bytearray(record(T0, f, 999))) for k, f in enumerate(frames)], "sensor string, file_path string, key int, value binary")
    packets = decode_packets(read_sequence_records(raw, spark.createDataFrame([("s", 1, "ns")], "sensor string, link_type int, ts_unit string")))
    found = {r.record_pos: r for r in anonymized(packets, "made up").collect()}
    assert {k: len(r.frame) for k, r in found.items()} == {0: 54, 1: 66, 2: 62, 3: 34, 4: 40}
    new = address_mapping("made up")
    a, b = (new(bytes((10, 0, 0, k))) for k in (1, 2))
    for k, (start, size) in {0: (14, 20), 1: (18, 28), 3: (14, 20)}.items():
        frame = bytes(found[k].frame)
        header = frame[start : start + size]
        assert frame[:12] == bytes(12) and frame[12:start] == frames[k][12:start]
        assert ones_sum(header) == 0xFFFF and header[:10] == frames[k][start : start + 10] and not any(header[20:])
        assert (header[12:16], header[16:20]) == ((b, a) if k == 3 else (a, b))
    assert found[0].src == ".".join(map(str, a)) == found[3].dst
    assert bytes(found[1].frame)[46:] == tcp[:16] + b"\0\0" + tcp[18:20]
    assert bytes(found[2].frame)[54:] == udp[:6] + b"\0\0" and bytes(found[2].frame)[22:38] == new(v6[8:24])
    assert all(r.orig_len == 999 and r.ts_ns == T0 and b"private" not in bytes(r.frame) for r in found.values())
