"""Streaming jobs end equal to their batch versions."""

from __future__ import annotations

from tests.frames import ACK, record, tcp_frame
from wirelake.plans import jobs
from wirelake.sources.sequence import RAW_RECORD_SCHEMA
from wirelake.streaming import pipelines


def rows(df, order):
    return sorted(map(tuple, df.select(*order).collect()), key=repr)


def test_stream_ingest_equals_batch(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    cols = ["capture_id", "record_pos", "ts_ns", "protocol", "len", "decode_status"]
    assert rows(jobs.stream_ingest_records(spark, folder), cols) == rows(jobs.ingest_sequence_records(spark, folder), cols)


def test_stream_throughput_equals_batch(spark, data_dir):
    from wirelake.plans.dataset import packets
    from wirelake.plans.reports import window_predicate
    from wirelake.operators.traffic import throughput_per_bin

    folder = f"{data_dir}/sf0.01"
    batch = throughput_per_bin(packets(spark, folder).filter(window_predicate(jobs.REPORT_WINDOW)), "1s")
    assert rows(jobs.stream_throughput(spark, folder), ["bin", "bytes", "packets"]) == rows(batch, ["bin", "bytes", "packets"])


def test_stream_reassembly_emits_closed_batches(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    cols = ["capture_id", "src", "dst", "src_port", "dst_port", "batch", "segments", "status", "payload"]
    batch = jobs.reassemble_tcp(spark, folder).filter("status <> 'open'")
    assert rows(jobs.stream_tcp_reassembly(spark, folder), cols) == rows(batch, cols)


def split_dataset(spark, folder: str) -> str:
    """A dataset whose records are one table of three part files: made-up
    packets of two closed requests in one second, one segment sent twice."""
    second = 1_709_553_600 * 10**9
    frames = [tcp_frame("10.0.0.1", "10.0.0.2", port, 80, seq, flags, data)
              for port in (1000, 1001) for seq, flags, data in ((7, ACK, b"ab"), (7, ACK, b"ab"), (9, ACK | 1, b"c"))]
    rows = [{"sensor": "a", "file_path": "f", "key": k, "value": record(second, frame)} for k, frame in enumerate(frames)]
    spark.createDataFrame(rows, RAW_RECORD_SCHEMA).repartition(3).write.parquet(f"{folder}/capture_records.parquet")
    sensors = spark.createDataFrame([("a", 1, "ns", 65535)], "sensor string, link_type int, ts_unit string, snaplen int")
    sensors.write.parquet(f"{folder}/sensors.parquet")
    return folder


def test_stream_ingest_reads_tables_of_part_files(spark, scratch):
    found = jobs.stream_ingest_records(spark, split_dataset(spark, scratch))
    assert sorted(r.record_pos for r in found.collect()) == [0, 1, 2, 3, 4, 5]


def test_stream_retransmission_reads_tables_of_part_files(spark, scratch):
    found = jobs.stream_retransmission_rate(spark, split_dataset(spark, scratch)).collect()
    assert [(r.bin, r.duplicate_packets, r.tcp_packets) for r in found] == [(1_709_553_600, 4, 6)]


def test_stream_reassembly_reads_tables_of_part_files(spark, scratch):
    found = jobs.stream_tcp_reassembly(spark, split_dataset(spark, scratch)).collect()
    assert sorted((r.src_port, r.segments, r.status, bytes(r.payload)) for r in found) == [(1000, 2, "complete", b"abc"), (1001, 2, "complete", b"abc")]


def test_stream_throughput_reads_tables_of_part_files(spark, scratch):
    found = jobs.stream_throughput(spark, split_dataset(spark, scratch)).collect()
    assert [(r.bin, r.packets) for r in found] == [(1_709_553_600, 6)]


def test_late_and_repeated_records_count_once(spark, scratch):
    """Made-up packets in three files, the newest first, with a restart."""
    noon = 1_709_553_600
    sensors = spark.createDataFrame([("a", 1, "ns", 65535)], "sensor string, link_type int, ts_unit string, snaplen int")

    def arrive(name: str, packets: list[tuple[int, int]]) -> None:
        rows = [
            {"sensor": "a", "file_path": "f", "key": key, "value": record(second * 10**9, tcp_frame("10.0.0.1", "10.0.0.2", 1000, 80, 7, ACK, b"x"))}
            for key, second in packets
        ]
        spark.createDataFrame(rows, RAW_RECORD_SCHEMA).coalesce(1).write.parquet(f"{scratch}/in/capture_records-{name}.parquet")

    def run() -> None:
        stream = pipelines.record_stream(spark, f"{scratch}/in/*", "*.parquet", max_files=1)
        window = ("2024-03-04 00:00:00", "2024-03-05 00:00:00")
        pipelines.stream_throughput(spark, stream, sensors, window, f"{scratch}/t", f"{scratch}/t-state")
        pipelines.stream_retransmission(spark, stream, sensors, window, f"{scratch}/r", f"{scratch}/r-state")

    arrive("1", [(0, noon + 3600), (1, noon + 3600)])
    run()
    arrive("2", [(2, noon), (1, noon + 3600)])  # an hour late, and a copy
    arrive("3", [(3, noon), (3, noon)])
    run()
    counts = {r.bin: r.packets for r in pipelines.throughput_result(spark, f"{scratch}/t").collect()}
    assert counts == {noon: 2, noon + 3600: 2}
    rates = {r.bin: (r.tcp_packets, r.duplicate_packets) for r in pipelines.retransmission_result(spark, f"{scratch}/r").collect()}
    assert rates == {noon: (2, 2), noon + 3600: (2, 2)}
