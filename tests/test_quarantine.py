"""What ingest sets aside, counted by hand.  All records are made up."""

from __future__ import annotations

import struct

from tests.frames import ACK, record, tcp_frame
from wirelake.plans import jobs
from wirelake.sources.sequence import RAW_RECORD_SCHEMA

NOON = 1_709_553_600 * 10**9  # 2024-03-04 12:00:00 UTC
DAY = 86_400 * 10**9
FRAME = tcp_frame("10.0.0.1", "10.0.0.2", 1000, 80, 1, ACK, b"hello")


def capture(magic: int, link: int, seconds: int) -> bytes:
    header = struct.pack("<IHHiIII", magic, 2, 4, 0, 0, 65535, link)
    return header + struct.pack("<IIII", seconds, 0, len(FRAME), len(FRAME)) + FRAME


def test_counts_per_reason(spark, scratch):
    rows = [
        {"sensor": "a", "file_path": "f1", "key": 0, "value": record(NOON, FRAME)},
        {"sensor": "a", "file_path": "f1", "key": 1, "value": record(NOON + DAY, FRAME)},
        {"sensor": "a", "file_path": "f1", "key": 1, "value": record(NOON + DAY, FRAME)},
        {"sensor": "a", "file_path": "f2", "key": 0, "value": b"short"},
        {"sensor": "a", "file_path": "f2", "key": 1, "value": record(NOON + DAY // 2, FRAME)},  # the end is outside
        {"sensor": "A", "file_path": "f3", "key": 0, "value": record(NOON + DAY, FRAME)},
        {"sensor": "b", "file_path": "f3", "key": 1, "value": record(NOON, FRAME)},
    ]
    spark.createDataFrame(rows, RAW_RECORD_SCHEMA).write.parquet(f"{scratch}/capture_records.parquet")
    spark.createDataFrame([("a", 1, "ns", 65535)], "sensor string, link_type int, ts_unit string, snaplen int").write.parquet(f"{scratch}/sensors.parquet")
    files = [
        ("good", capture(0xA1B2C3D4, 1, NOON // 10**9)),
        ("old", capture(0xA1B2C3D4, 1, 5)),
        ("magic", capture(0x12345678, 1, 5)),
        ("link", capture(0xA1B2C3D4, 250, 5)),
        ("short", b"\xd4\xc3"),
        ("empty", b""),
    ]
    spark.createDataFrame(files, "path string, content binary").write.parquet(f"{scratch}/capture_files.parquet")
    expected = {
        ("unregistered_sensor", 2, 1),
        ("out_of_range_time", 4, 3),
        ("bad_magic", None, 1),
        ("unsupported_link", None, 1),
        ("short_header", None, 1),
    }
    for _ in range(2):  # counting again changes nothing
        found = [tuple(r) for r in jobs.quarantine_summary(spark, scratch).collect()]
        assert len(found) == len(expected)
        assert set(found) == expected
