"""Builders of synthetic Ethernet/IPv4/IPv6 frames and capture records for
tests.  All addresses and payloads are made up for the tests."""

from __future__ import annotations

import struct


def ipv4_header(src: str, dst: str, proto: int, payload_len: int, ip_id: int = 1, flags: int = 0x40,
                frag_offset: int = 0, ttl: int = 64, total: int | None = None, ihl_words: int = 5) -> bytes:
    total = 4 * ihl_words + payload_len if total is None else total
    word = (flags << 8) | (frag_offset // 8)
    head = struct.pack(">BBHHHBBH4s4s", 0x40 | ihl_words, 0, total, ip_id, word, ttl, proto, 0,
                       bytes(map(int, src.split("."))), bytes(map(int, dst.split("."))))
    return head + b"\x00" * (4 * ihl_words - 20)


def tcp_segment(sport: int, dport: int, seq: int, flags: int, payload: bytes = b"", ack: int = 0) -> bytes:
    return struct.pack(">HHIIBBHHH", sport, dport, seq, ack, 5 << 4, flags, 0xFFFF, 0, 0) + payload


def udp_datagram(sport: int, dport: int, payload: bytes, checksum: int = 0) -> bytes:
    return struct.pack(">HHHH", sport, dport, 8 + len(payload), checksum) + payload


def ethernet(payload: bytes, ether_type: int = 0x0800, vlan: int | None = None) -> bytes:
    head = b"\x02\x00\x00\x00\x00\x02" + b"\x02\x00\x00\x00\x00\x01"
    if vlan is not None:
        head += struct.pack(">HH", 0x8100, vlan)
    return head + struct.pack(">H", ether_type) + payload


def tcp_frame(src: str, dst: str, sport: int, dport: int, seq: int, flags: int, payload: bytes = b"",
              ip_id: int = 1) -> bytes:
    seg = tcp_segment(sport, dport, seq, flags, payload)
    return ethernet(ipv4_header(src, dst, 6, len(seg), ip_id=ip_id) + seg)


def fragment_frame(src: str, dst: str, ip_id: int, offset: int, data: bytes, more: bool, proto: int = 17) -> bytes:
    flags = 0x20 if more else 0x00
    return ethernet(ipv4_header(src, dst, proto, len(data), ip_id=ip_id, flags=flags, frag_offset=offset) + data)


def record(ts_ns: int, frame: bytes, orig_len: int | None = None) -> bytes:
    """A SequenceFile record value with a nanosecond fraction."""
    sec, frac = divmod(ts_ns, 1_000_000_000)
    return struct.pack("<IIII", sec, frac, len(frame), len(frame) if orig_len is None else orig_len) + frame


FIN, SYN, RST, PSH, ACK = 0x01, 0x02, 0x04, 0x08, 0x10
