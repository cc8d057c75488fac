"""Hosts and response times of small made-up captures."""

from __future__ import annotations

import pytest

from tests.frames import ACK, SYN, ethernet, record, tcp_frame
from wirelake.operators import services
from wirelake.operators.decode import decode_packets
from wirelake.sources.sequence import read_sequence_records

T0 = 1_709_539_200 * 10**9
CLIENT, SERVER = ("10.0.0.9", 4000), ("10.0.0.2", 80)


def packets_of(spark, values):
    raw = spark.createDataFrame([("s1", "f", k, bytearray(v)) for k, v in enumerate(values)], "sensor string, file_path string, key int, value binary")
    return decode_packets(read_sequence_records(raw, spark.createDataFrame([("s1", 1, "ns")], "sensor string, link_type int, ts_unit string")))


def sent(at, sender, seq, data=b"x", flags=ACK):
    to = SERVER if sender == CLIENT else CLIENT
    return record(T0 + at, tcp_frame(sender[0], to[0], sender[1], to[1], seq, flags, data))


@pytest.mark.parametrize("slice_ns", [10, 10**12])
def test_response_times(spark, monkeypatch, slice_ns):
    monkeypatch.setattr(services, "SLICE_NS", slice_ns)
    values = [
        sent(0, CLIENT, 0, b"", SYN),
        sent(1, SERVER, 1),  # before anything was asked
        sent(5, CLIENT, 1), sent(8, CLIENT, 2), sent(20, SERVER, 2), sent(25, SERVER, 3),  # 12
        sent(26, CLIENT, 2),  # sent again: no new exchange
        sent(27, SERVER, 4),
        sent(40, CLIENT, 3), sent(41, CLIENT, 3, b""), sent(90, SERVER, 5),  # 50
        sent(100, CLIENT, 4),  # no answer
    ]
    found = services.response_times(packets_of(spark, values)).collect()
    assert [(r.server, r.server_port, r.exchanges, r.unanswered, r.p50_ns, r.p95_ns, r.max_ns) for r in found] == [(*SERVER, 3, 1, 12, 50, 50)]


def test_hosts(spark):
    def arp(sender: str, kind: str = "0001080006040001") -> bytes:
        return bytes.fromhex(kind + "0a0b0c0d0e0f" + sender + "00" * 6 + "0a000002")

    frames = [ethernet(arp("0a000007"), 0x0806), ethernet(arp("0a000007"), 0x0806, vlan=4), ethernet(arp("00000000"), 0x0806)]
    frames += [ethernet(arp("0a000008"), 0x0806)[:41], ethernet(arp("0a000008", "0006080006040001"), 0x0806)]  # cut off; not Ethernet
    values = [record(T0 + k, f) for k, f in enumerate(frames)] + [sent(50, SERVER, 1, b"", SYN | ACK), sent(60, SERVER, 2), sent(70, CLIENT, 1)]
    found = {r.host: (r.macs, r.services, r.sensors, r.packets, r.first_ts_ns - T0, r.last_ts_ns - T0) for r in services.host_inventory(packets_of(spark, values)).collect()}
    mac = ["02:00:00:00:00:01"]
    assert found == {
        "10.0.0.7": (["0a:0b:0c:0d:0e:0f"], [], ["s1"], 2, 0, 1), SERVER[0]: (mac, [80], ["s1"], 2, 50, 60), CLIENT[0]: (mac, [], ["s1"], 1, 70, 70),
    }
