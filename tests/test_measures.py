"""Conversation measures, causes of repeated segments, packet-count report files
and exports read back, on small made-up captures."""

from __future__ import annotations

import pytest

from tests.frames import ACK, FIN, SYN, ethernet, fragment_frame, record, tcp_frame
from wirelake.operators import retransmissions
from wirelake.operators.decode import decode_packets
from wirelake.operators.traffic import conversation_measures
from wirelake.plans.reports import read_report_lines, throughput_report, write_matrix_csv, write_series_csv
from wirelake.plans.round_trip import export_and_read_back
from wirelake.sources.sequence import read_sequence_records

RAW = "sensor string, file_path string, key int, value binary"
T0 = 1_709_539_200 * 10**9  # 08:00:00
SECOND = 10**9
A, B = ("10.0.0.1", 4000), ("10.0.0.2", 80)


def packets_of(spark, values):
    raw = spark.createDataFrame([("s1", "f", k, bytearray(v)) for k, v in enumerate(values)], RAW)
    sensors = spark.createDataFrame([("s1", 1, "ns")], "sensor string, link_type int, ts_unit string")
    return decode_packets(read_sequence_records(raw, sensors))


def sent(at, sender, receiver, seq, flags=ACK, data=b"", ip_id=1):
    return record(T0 + at, tcp_frame(sender[0], receiver[0], sender[1], receiver[1], seq, flags, data, ip_id))


@pytest.mark.parametrize("slice_ns", [10, 10**12])
def test_causes_of_copies(spark, monkeypatch, slice_ns):
    monkeypatch.setattr(retransmissions, "SLICE_NS", slice_ns)
    values = [
        sent(0, A, B, 7, data=b"x", ip_id=5),
        sent(3, A, B, 7, data=b"x", ip_id=5),
        sent(30, A, B, 7, data=b"x", ip_id=6),
        sent(31, A, B, 7, data=b"x", ip_id=0),
        sent(70, A, B, 7, data=b"x", ip_id=5),
        sent(71, A, B, 7, data=b"xy", ip_id=5),  # another length, another segment
        sent(72, B, A, 7, data=b"x", ip_id=5),
        sent(80, A, B, 9), sent(81, A, B, 9),  # empty acknowledgements
        sent(90, A, B, 9, SYN), sent(95, A, B, 9, SYN, ip_id=2), sent(96, A, B, 9, FIN),
    ]
    found = retransmissions.retransmission_causes(packets_of(spark, values)).orderBy("record_pos").collect()
    assert [(r.record_pos, r.delay_ns, r.cause) for r in found] == [
        (1, 3, "captured_twice"), (2, 27, "sent_again"), (3, 1, "unknown"), (4, 39, "captured_twice"), (10, 5, "sent_again")
    ]


def test_measures_of_a_conversation_and_its_mirror_image(spark):
    udp = record(T0, ethernet(bytes.fromhex("4500001c000100004011000014000001140000020005000600080000")))
    there = [sent(0, A, B, 7, data=b"x"), sent(1, A, B, 7, data=b"x"), sent(2, B, A, 7, data=b"x"), sent(SECOND, A, B, 8), udp]
    back = [sent(0, B, A, 7, data=b"x"), sent(1, B, A, 7, data=b"x"), sent(2, A, B, 7, data=b"x"), sent(SECOND, B, A, 8), udp]
    expected = [
        (*A, *B, T0 // SECOND, 3 * 71, 3, 3, 2, 66.67),
        (*A, *B, T0 // SECOND + 1, 70, 1, 1, 0, 0.0),
        ("20.0.0.1", 5, "20.0.0.2", 6, T0 // SECOND, 58, 1, 0, 0, None),
    ]
    for values in (there, back):
        assert sorted(map(tuple, conversation_measures(packets_of(spark, values)).collect())) == expected


def test_packet_count_files(spark, scratch):
    packets = packets_of(spark, [sent(200_000_000, A, B, 1), sent(SECOND, A, B, 2), sent(SECOND + 1, A, B, 3)])

    def lines(write, rows, name):
        write(throughput_report(rows, "100ms", None), "packets", "100ms", f"{scratch}/{name}")
        found = read_report_lines(spark, f"{scratch}/{name}").orderBy("line_no").collect()
        assert [r.line_no for r in found] == list(range(1, len(found) + 1))
        return [r.line for r in found]

    series = lines(write_series_csv, packets, "series")
    assert series[:4] == [",time_100ms", "08:00:00.0,0", "08:00:00.1,0", "08:00:00.2,1"] and series[-1] == "08:00:01.0,2"
    matrix = lines(write_matrix_csv, packets, "matrix")
    assert matrix[1:] == ["08:00:00,0,0,1,0,0,0,0,0,0,0", "08:00:01,2,0,0,0,0,0,0,0,0,0"]
    assert lines(write_series_csv, packets.limit(0), "none") == [",time_100ms"]


def test_exports_read_back_whole(spark, scratch):
    values = [sent(5, A, B, 1, data=b"late"), sent(1, A, B, 2), sent(1, A, B, 2), record(T0, fragment_frame("10.0.0.1", "10.0.0.2", 3, 0, b"12345678", True)), b"short"]
    values.append(sent(9, A, B, 3)[:40])  # fewer bytes than its header says
    packets = packets_of(spark, values)
    found = export_and_read_back(packets, f"{scratch}/all").orderBy("ts_ns", "file", "position").collect()
    assert sorted((r.ts_ns - T0, r.cap_len, r.orig_len, bytes(r.frame)) for r in found) == sorted(
        (t, len(v) - 16, n - 16, v[16:]) for t, n, v in zip((5, 1, 1, 0, 9), (74, 70, 70, 58, 70), [*values[:4], values[5]])
    )
    assert export_and_read_back(packets.limit(0), f"{scratch}/none").count() == 0
    assert spark.read.format("binaryFile").load(f"{scratch}/none/*.pcap").count() == 1  # a header without records
