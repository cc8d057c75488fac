"""SequenceFile ingest, and the ``src`` table across sessions and catalogs."""

from __future__ import annotations

import uuid

import pytest

from tests.frames import ACK, record, tcp_frame
from wirelake.operators.decode import decode_packets
from wirelake.plans.sequence_ingest import ingest_sequence_files
from wirelake.plans.src_table import create_src, load_src
from wirelake.sources.sequence import load_sequence_files, read_sequence_records

T0 = 1_709_539_200 * 10**9


def value(k: int, data: bytes) -> bytearray:
    return bytearray(record(T0 + k, tcp_frame("10.0.0.1", "10.0.0.2", 4000, 80, k, ACK, data)))


@pytest.fixture
def sensors(spark):
    return spark.createDataFrame([("s 1", 1, "ns")], "sensor string, link_type int, ts_unit string")


def save(spark, folder: str, sensor: str, file: str, values: list[bytearray]) -> None:
    spark.sparkContext.parallelize(list(enumerate(values)), 2).saveAsNewAPIHadoopFile(
        f"{folder}/sensor={sensor}/file={file}", "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat",
        "org.apache.hadoop.io.IntWritable", "org.apache.hadoop.io.BytesWritable",
    )


def test_sequence_files_are_ingested_once(spark, scratch, sensors):
    values = [value(0, b"a" * 900), value(1, b"b"), bytearray(b"short")]
    save(spark, f"{scratch}/in", "s%201", "%2Fday%2Fone+.seq", values)
    save(spark, f"{scratch}/in", "unknown", "x", values[:1])
    found = load_sequence_files(spark, f"{scratch}/in/sensor=*/file=*/*").collect()
    assert sorted((r.key, bytes(r.value)) for r in found if "unknown" not in r.path) == [(k, bytes(v)) for k, v in enumerate(values)]

    def ingest():
        table = ingest_sequence_files(spark, f"{scratch}/in", sensors, f"{scratch}/t", f"{scratch}/q")
        return sorted((r.capture_id, r.record_pos, r.sensor, len(r.frame)) for r in table.collect())

    first = [("/day/one+.seq", k, "s 1", max(len(v) - 16, 0)) for k, v in enumerate(values)]
    assert ingest() == first
    save(spark, f"{scratch}/in", "s%201", "two", values[1:2])
    assert ingest() == ingest() == [*first, ("two", 0, "s 1", len(values[1]) - 16)]
    assert [(r.sensor, r.reason) for r in spark.read.parquet(f"{scratch}/q").collect()] == [("unknown", "unregistered_sensor")]


def test_src_outlives_its_session(spark, scratch, sensors):
    rows = [("s 1", file, k, value(k, b"x")) for file in "ab" for k in range(3)]
    packets = decode_packets(read_sequence_records(spark.createDataFrame(rows, "sensor string, file_path string, key int, value binary"), sensors))
    name = f"captures_{uuid.uuid4().hex[:8]}"
    create_src(spark, scratch, name)
    assert spark.table(f"{name}.src").count() == 0
    for part in (packets.where("capture_id = 'a'"), packets, packets):  # loads overlap and repeat
        load_src(spark, part, scratch, name)
    later = spark.newSession()
    later.catalog.setCurrentDatabase(name)
    assert later.sql("SELECT ts, len FROM src WHERE dst = '10.0.0.2'").count() == 6
    assert len(later.table("src").columns) == 18
    create_src(spark, scratch, f"{name}_again")  # as with a catalog that was lost
    assert spark.table(f"{name}_again.src").count() == 6
