"""The packet table keeps every record once through repeated ingests and
merges, and small exact answers over it."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.frames import ACK, ethernet, ipv4_header, record, tcp_frame
from wirelake.operators.decode import decode_packets
from wirelake.operators.http import http_headers
from wirelake.operators.traffic import rate_pct, top_server_ports
from wirelake.plans import versions
from wirelake.plans.ingest import ingest_packets, ingest_records, path_fingerprint
from wirelake.sources.captures import write_captures
from wirelake.sources.sequence import read_sequence_records

RAW = "sensor string, file_path string, key int, value binary"
DAY = 86_400 * 10**9
T0 = 1_709_539_200 * 10**9


def packets_of(spark, values: dict[int, bytes]):
    raw = spark.createDataFrame([("s1", "f", key, bytearray(v)) for key, v in values.items()], RAW)
    sensors = spark.createDataFrame([("s1", 1, "ns")], "sensor string, link_type int, ts_unit string")
    return decode_packets(read_sequence_records(raw, sensors))


def frames(spark, times: dict[int, int]):
    return packets_of(spark, {k: record(t, tcp_frame("10.0.0.1", "10.0.0.2", 4000, 80, k, ACK)) for k, t in times.items()})


@pytest.fixture(params=["true", "false"])
def success_marks(spark, request):
    """Writers with and without a ``_SUCCESS`` file."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", request.param)
    yield
    conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")


def times(table) -> dict[int, int]:
    rows = table.collect()
    assert len({r.record_pos for r in rows}) == len(rows)
    return {r.record_pos: r.ts_ns for r in rows}


def test_merges_keep_other_rows(spark, scratch, success_marks):
    first = {k: T0 + k * 1000 for k in range(20)} | {50: T0 + DAY}
    versions.merge_packets(spark, frames(spark, first), f"{scratch}/t")
    new = {3: T0 + 7, 30: T0 + 8}
    assert times(versions.merge_packets(spark, frames(spark, new), f"{scratch}/t")) == first | new
    moved = {50: T0 + 2 * DAY, 4: T0 + DAY * 3}  # the only row of its date, and one of many
    assert times(versions.merge_packets(spark, frames(spark, moved), f"{scratch}/t")) == first | new | moved
    assert times(versions.read_table(spark, f"{scratch}/t", 1)) == first


def test_a_stopped_merge_changes_nothing(spark, scratch, monkeypatch):
    first, table = {k: T0 + k for k in range(5)} | {9: T0 + DAY}, f"{scratch}/t"
    versions.merge_packets(spark, frames(spark, first), table)
    files = set(versions.read_table(spark, table).inputFiles())

    def stop(*_):
        raise KeyboardInterrupt

    for step in ("_write", "_publish"):
        with monkeypatch.context() as broken, pytest.raises(KeyboardInterrupt):
            broken.setattr(versions, step, stop)
            versions.merge_packets(spark, frames(spark, {2: T0 + 99}), table)
        assert times(versions.read_table(spark, table)) == first
    merged = versions.merge_packets(spark, frames(spark, {2: T0 + 99}), table)
    assert times(merged) == first | {2: T0 + 99}
    assert len(files & set(merged.inputFiles())) == 1  # the other date keeps its file
    assert times(versions.merge_packets(spark, frames(spark, {2: T0, 7: T0 + 3}), table, replace=False)) == first | {2: T0 + 99, 7: T0 + 3}


def test_of_two_writers_one_fails(spark, scratch, monkeypatch):
    table = f"{scratch}/t"
    versions.merge_packets(spark, frames(spark, {1: T0}), table)
    with monkeypatch.context() as late:
        late.setattr(versions, "newest_version", lambda *_: 0)
        with pytest.raises(Exception, match="exist"):
            versions.merge_packets(spark, frames(spark, {2: T0}), table)
    assert times(versions.read_table(spark, table)) == {1: T0}


def test_new_files_change_an_inputs_fingerprint(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/in")
    before = path_fingerprint(spark, f"file://{scratch}/in")
    assert before == path_fingerprint(spark, f"file://{scratch}/in")
    spark.range(3).write.mode("append").parquet(f"{scratch}/in")
    assert before != path_fingerprint(spark, f"file://{scratch}/in")


def test_repeated_ingest_adds_only_new_records(spark, scratch, success_marks):
    first = {k: T0 + k for k in range(10)}
    assert times(ingest_packets(spark, frames(spark, first), f"{scratch}/t")) == first
    more = first | {k: T0 + k for k in range(10, 15)}
    assert times(ingest_packets(spark, frames(spark, more), f"{scratch}/t")) == more


def test_exports_do_not_mix(spark, scratch):
    rows = spark.createDataFrame([("c", 0, T0, 1, bytearray(16))], "capture_id string, record_pos long, ts_ns long, link_type int, record binary")
    write_captures(rows, f"{scratch}/out")
    with pytest.raises(FileExistsError):
        write_captures(rows, f"{scratch}/out")
    assert len([f for f in os.listdir(f"{scratch}/out") if f.endswith(".pcap")]) == 1


def test_short_values_have_no_header(spark):
    full = record(T0, b"")
    rows = packets_of(spark, {n: full[:n] for n in range(17)}).collect()
    assert {r.record_pos for r in rows if r.ts_ns is not None} == {16}
    assert all(r.cap_len is None for r in rows if r.record_pos < 16)


@pytest.mark.parametrize("part,total,rate", [(1667, 10003, 16.67), (1, 800, 0.12), (3, 800, 0.38), (0, 7, 0.0), (7, 7, 100.0), (0, 0, None)])
def test_rates_round_half_to_even(spark, part, total, rate):
    row = spark.createDataFrame([(part, total)], "part long, total long")
    assert row.select(rate_pct(F.col("part"), F.col("total"))).first()[0] == rate


def test_hosts_of_packets_with_cut_off_ports(spark):
    cut = ethernet(ipv4_header("10.0.0.1", "10.0.0.2", 6, 20) + b"\x00")
    found = top_server_ports(packets_of(spark, {0: record(T0, cut)})).collect()
    assert [(r.service_port, r.packets, r.hosts) for r in found] == [(None, 1, 2)]


def test_tabs_around_header_values_are_trimmed(spark):
    payload = b"GET / HTTP/1.1\r\nHost:\t site.test \t\r\nX-Part : a:b\r\n\r\n"  # made up for the test
    stream = spark.createDataFrame(
        [("c", "10.0.0.1", "10.0.0.2", 4000, 80, 0, bytearray(payload))],
        "capture_id string, src string, dst string, src_port int, dst_port int, batch long, payload binary",
    )
    assert http_headers(stream).first().headers == {"header_host": "site.test", "header_x-part": "a:b"}


def test_each_record_is_decoded_once(spark, scratch):
    decoded = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            decoded.add(batch.num_rows)
            yield batch

    def counted(records):
        return decode_packets(records.mapInArrow(count, records.schema))

    raw = spark.createDataFrame(
        [("s1", "f", k, record(k * 10**9, tcp_frame("10.0.0.1", "10.0.0.2", 1000, 80, k, ACK))) for k in range(50)],
        "sensor string, file_path string, key int, value binary",
    )
    records = read_sequence_records(raw, spark.createDataFrame([("s1", 1, "ns")], "sensor string, link_type int, ts_unit string"))
    assert ingest_records(spark, records, f"{scratch}/t", counted).count() == 50
    assert decoded.value == 50
    ingest_records(spark, records, f"{scratch}/t", counted)
    assert decoded.value == 50
