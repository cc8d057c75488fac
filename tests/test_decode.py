"""Decode: literal byte vectors, agreement with the SQL decode, and bytes
that must never fail the job."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import duck
from tests.frames import ACK, FIN, PSH, ethernet, ipv4_header, record, tcp_frame, udp_datagram
from wirelake.operators.checksum import udp_checksum_audit
from wirelake.operators.decode import decode_packets
from wirelake.plans import jobs
from wirelake.plans.reference_sql import DECODED_PACKETS_COLUMNS_SQL
from wirelake.sources.sequence import read_sequence_records

RAW = "sensor string, file_path string, key int, value binary"

# Literal nanosecond records: record header, Ethernet, IPv4, transport.
TCP_VECTOR = bytes.fromhex(
    "87009265d818b40a3800000038000000" "0200000000020200000000010800"
    "4500002a0001400040066ecb0a000001c0000201" "9c400050fffffffe000000015018ffff000000006869"
)
UDP_VECTOR = bytes.fromhex(
    "87009265d818b40a2c0000002c000000" "0200000000020200000000010800"
    "4500001e0001400040116ecc0a000001c0000201" "9c400035000a2ef96869"
)


def sensors_df(spark, unit="ns"):
    return spark.createDataFrame([("s1", 1, unit)], "sensor string, link_type int, ts_unit string")


def decode_values(spark, values, unit="ns"):
    raw = spark.createDataFrame([("s1", "f", i, bytearray(v)) for i, v in enumerate(values)], RAW)
    return decode_packets(read_sequence_records(raw, sensors_df(spark, unit))).orderBy("record_pos")


def test_headers_are_read_once_by_compiled_code(spark):
    raw = spark.createDataFrame([("s1", "f", 0, bytearray(TCP_VECTOR))], RAW)
    shown = spark.conf.get("spark.sql.debug.maxToStringFields")
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    plan = decode_packets(read_sequence_records(raw, sensors_df(spark)))._jdf.queryExecution().optimizedPlan().toString()
    spark.conf.set("spark.sql.debug.maxToStringFields", shown)
    assert plan.count("conv(") < 80
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000  # the JVM interprets longer methods


def test_tcp_vector(spark):
    r = decode_values(spark, [TCP_VECTOR]).collect()[0]
    assert r.ts_ns == 1704067207179575000
    assert (r.src, r.dst, r.src_port, r.dst_port) == ("10.0.0.1", "192.0.2.1", 40000, 80)
    assert (r.ip_id, r.ttl, r.ip_flags_df, r.tcp_seq, r.tcp_ack) == (1, 64, True, 4294967294, 1)
    assert r.tcp_flags == ACK | PSH
    assert (r.len, r.protocol, r.decode_status, r.record_len) == (2, "TCP", "ok", 72)


def test_udp_vector_and_checksum(spark):
    p = decode_values(spark, [UDP_VECTOR])
    r = p.collect()[0]
    assert (r.protocol, r.dst_port, r.udp_length, r.len, r.record_len) == ("UDP", 53, 10, 2, 60)
    audit = udp_checksum_audit(p).collect()[0]
    assert audit.udpsum == 0 and audit.valid is True


def test_ipv6_addresses(spark):
    mapped, plain, near = (bytes.fromhex(h) for h in ("00" * 10 + "ffff0a000001", "20010db8" + "00" * 11 + "01", "00" * 9 + "01ffff0a000001"))
    frames = [ethernet(bytes.fromhex("6000000000003b40") + a + mapped, 0x86DD) for a in (plain, near)]
    rows = decode_values(spark, [record(10**18, f) for f in frames]).collect()
    assert [(r.src, r.dst) for r in rows] == [("2001:db8:0:0:0:0:0:1", "10.0.0.1"), ("0:0:0:0:1:ffff:a00:1", "10.0.0.1")]


def test_wrong_and_absent_udp_checksum(spark):
    frame = ethernet(ipv4_header("10.0.0.1", "192.0.2.1", 17, 10) + udp_datagram(40000, 53, b"hi", 0x1234))
    none = ethernet(ipv4_header("10.0.0.1", "192.0.2.1", 17, 10) + udp_datagram(40000, 53, b"hi", 0))
    rows = udp_checksum_audit(decode_values(spark, [record(10**18, frame), record(10**18, none)])).orderBy("record_pos").collect()
    assert rows[0].valid is False and rows[0].udpsum != 0
    assert rows[1].udpsum is None and rows[1].valid is None


def test_microsecond_unit(spark):
    r = decode_values(spark, [TCP_VECTOR], unit="US").collect()[0]
    sec, frac = 1704067207, int.from_bytes(TCP_VECTOR[4:8], "little")
    assert r.ts_ns == sec * 10**9 + frac * 1000


def test_statuses(spark):
    ts = 1_709_539_200 * 10**9
    good = tcp_frame("10.0.0.1", "10.0.0.2", 1000, 80, 5, ACK, b"abc")
    cut = good[:40]
    arp = ethernet(b"\x00" * 28, ether_type=0x0806)
    bad_total = ethernet(ipv4_header("10.0.0.1", "10.0.0.2", 6, 0, total=10) + b"\x00" * 20)
    vlan = ethernet(good[14:], vlan=7)
    rows = decode_values(spark, [record(ts, f) for f in (good, cut, arp, bad_total, vlan, b"")]).collect()
    assert [r.decode_status for r in rows] == ["ok", "truncated", "non_ip", "malformed", "ok", "truncated"]
    assert rows[2].src is None and rows[2].len is None
    assert rows[4].src == "10.0.0.1" and rows[4].len == 3
    assert rows[0].tcp_flags & FIN == 0


def test_short_values_keep_a_row(spark):
    rows = decode_values(spark, [b"", b"\x01\x02\x03"]).collect()
    assert len(rows) == 2 and all(r.ts_ns is None for r in rows)


def test_random_bytes_never_fail(spark):
    rng = random.Random(7)
    base = tcp_frame("10.0.0.1", "10.0.0.2", 1000, 80, 5, ACK, b"payload")
    values = []
    for _ in range(300):
        frame = bytearray(base)
        for _ in range(rng.randint(1, 12)):
            frame[rng.randrange(len(frame))] = rng.randrange(256)
        frame = bytes(frame[: rng.randint(0, len(frame))])
        values.append(record(rng.randrange(1 << 32) * 10**9 + rng.randrange(10**9), frame))
    values += [bytes(rng.randrange(256) for _ in range(rng.randint(0, 80))) for _ in range(100)]
    assert decode_values(spark, values).count() == len(values)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_decode_matches_sql(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    want = duck(folder).sql(DECODED_PACKETS_COLUMNS_SQL).df()
    got = jobs.decode_packets(spark, folder).toPandas()
    assert len(want) == len(got)
    merged = want.merge(got, on=["capture_id", "record_pos"], suffixes=("_w", "_g"))
    assert len(merged) == len(want)
    for col in want.columns:
        if col in ("capture_id", "record_pos"):
            continue
        a, b = merged[f"{col}_w"], merged[f"{col}_g"]
        same = (a == b) | (a.isna() & b.isna())
        assert same.all(), (col, merged.loc[~same, ["capture_id", "record_pos", f"{col}_w", f"{col}_g"]].head())


def test_decode_plan_stays_in_jvm(spark, data_dir):
    plan = jobs.decode_packets(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_time_filter_reaches_the_scan(spark, data_dir):
    plan = jobs.filter_time(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ts_ns), GreaterThanOrEqual(ts_ns" in plan
    assert "PartitionFilters" in plan and "capture_date" in plan


def test_ingest_is_idempotent(spark, data_dir, scratch):
    from wirelake.plans.ingest import ingest_sequence_records
    from wirelake.plans.dataset import raw_records, sensors

    folder = f"{data_dir}/sf0.001"
    table = f"{scratch}/packets"
    raw, reg = raw_records(spark, folder), sensors(spark, folder)
    first = ingest_sequence_records(spark, raw.filter(F.col("key") % 2 == 0), reg, table, f"{scratch}/q").count()
    total = ingest_sequence_records(spark, raw, reg, table, f"{scratch}/q").count()
    again = ingest_sequence_records(spark, raw, reg, table, f"{scratch}/q")
    assert 0 < first < total == again.count()
    assert again.select("capture_id", "record_pos").distinct().count() == total
    assert spark.read.parquet(f"{scratch}/q").count() == raw.join(reg, "sensor", "left_anti").dropDuplicates(["file_path", "key"]).count()
