"""Capture files: header audit, framing of both byte orders and time units,
and the write-then-read round trip."""

from __future__ import annotations

import os
import struct

import pyarrow as pa
from pyspark.sql import functions as F

from tests.frames import ACK, tcp_frame
from wirelake.session import apply_job_conf
from wirelake.sources.captures import (
    capture_inventory,
    file_header,
    frame_chunks,
    index_files,
    read_capture_files,
    write_captures,
)

FILES = "path string, content binary"


def pcap(order: str, magic: int, link: int, records: list[tuple[int, int, bytes]], snap: int = 65535) -> bytes:
    out = struct.pack(order + "IHHiIII", magic, 2, 4, 0, 0, snap, link)
    for sec, frac, frame in records:
        out += struct.pack(order + "IIII", sec, frac, len(frame), len(frame)) + frame
    return out


FRAME = tcp_frame("10.0.0.1", "10.0.0.2", 1000, 80, 1, ACK, b"hello")


def listing(spark):
    good_le = pcap("<", 0xA1B2C3D4, 1, [(100, 5, FRAME), (101, 6, FRAME)])
    good_be = pcap(">", 0xA1B23C4D, 1, [(100, 7, FRAME)])
    cut = pcap("<", 0xA1B2C3D4, 1, [(100, 5, FRAME), (102, 0, FRAME)])[:-10]
    files = [
        ("le.pcap", good_le), ("be.pcap", good_be), ("empty.pcap", b""), ("short.pcap", good_le[:10]),
        ("header.pcap", good_le[:24]), ("magic.pcap", b"\x0a\x0d\x0d\x0a" + good_le[4:]),
        ("wifi.pcap", pcap("<", 0xA1B2C3D4, 105, [(1, 1, FRAME)])), ("cut.pcap", cut),
    ]
    return spark.createDataFrame([(p, bytearray(c)) for p, c in files], FILES)


def test_inventory(spark):
    inv = {r.path: r for r in capture_inventory(listing(spark)).collect()}
    assert {p: r.status for p, r in inv.items()} == {
        "le.pcap": "ok", "be.pcap": "ok", "empty.pcap": "empty", "short.pcap": "short_header",
        "header.pcap": "ok", "magic.pcap": "bad_magic", "wifi.pcap": "unsupported_link", "cut.pcap": "cut_record",
    }
    assert (inv["be.pcap"].byte_order, inv["be.pcap"].ts_unit, inv["be.pcap"].records) == ("big", "ns", 1)
    assert inv["le.pcap"].first_ts_ns == 100 * 10**9 + 5000 and inv["le.pcap"].last_ts_ns == 101 * 10**9 + 6000
    assert inv["wifi.pcap"].link_type == 105 and inv["wifi.pcap"].records is None
    assert inv["header.pcap"].records == 0 and inv["header.pcap"].first_ts_ns is None


def test_framing(spark):
    rows = read_capture_files(listing(spark)).orderBy("capture_id", "record_pos").collect()
    got = [(r.capture_id, r.record_pos, r.ts_ns, r.cut) for r in rows]
    assert got == [
        ("be.pcap", 0, 100 * 10**9 + 7, False),
        ("cut.pcap", 0, 100 * 10**9 + 5000, False),
        ("cut.pcap", 1, 102 * 10**9, True),
        ("le.pcap", 0, 100 * 10**9 + 5000, False),
        ("le.pcap", 1, 101 * 10**9 + 6000, False),
    ]
    assert all(bytes(r.frame) == FRAME for r in rows if not r.cut)
    assert rows[2].cap_len == len(FRAME) - 10


def test_large_files_split_into_chunks(spark):
    records = [(1000 + i, i, FRAME) for i in range(500)]
    files = spark.createDataFrame([("big.pcap", bytearray(pcap("<", 0xA1B23C4D, 1, records)))], FILES)
    rows = read_capture_files(files, chunk_bytes=4096).orderBy("record_pos").collect()
    assert [r.record_pos for r in rows] == list(range(500))
    assert [r.ts_ns for r in rows] == [(1000 + i) * 10**9 + i for i in range(500)]


def test_empty_export_writes_header_only(spark, scratch):
    empty = spark.createDataFrame([], "capture_id string, record_pos long, ts_ns long, link_type int, record binary")
    write_captures(empty, f"{scratch}/none")
    names = [f for f in os.listdir(f"{scratch}/none") if f.endswith(".pcap")]
    assert len(names) == 1 and os.path.getsize(f"{scratch}/none/{names[0]}") == 24


def test_python_workers_hand_on_large_files_one_by_one():
    """Three made-up files of one 9 MB record each."""
    size = 9 << 20
    content = file_header(size, 1) + struct.pack("<IIII", 1, 2, size, size) + bytes(size)
    files = pa.record_batch([pa.array(["a", "b", "c"]), pa.array([content] * 3)], ["path", "content"])
    chunks = list(index_files(iter([files])))
    assert [c.column("capture_id").to_pylist() for c in chunks] == [["a"], ["b"], ["c"]]
    whole = pa.Table.from_batches(chunks).combine_chunks().to_batches()
    assert [(f.num_rows, len(f.column("frame")[0].as_py())) for f in frame_chunks(iter(whole))] == [(1, size)] * 3


def test_python_workers_get_few_large_rows_at_once(spark):
    apply_job_conf(spark)
    rows = spark.range(0, 8, 1, 1).select(F.encode(F.repeat(F.lit("x"), 10 << 20), "utf-8").alias("content"))

    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.nbytes])], ["n"])

    found = [r.n for r in rows.mapInArrow(sizes, "n long").collect()]
    assert sum(found) >= 80 << 20 and max(found) <= 48 << 20
