"""Continuous versions of the ingest, throughput, retransmission and TCP
reassembly jobs, as Structured Streaming queries over arriving records.

Every query keeps its progress in a checkpoint folder, so a stopped query
restarted with the same folder resumes where it left off.  Sinks are
written per micro-batch into ``batch_id=<n>`` folders with overwrite, so a
micro-batch replayed after a failure replaces its own output instead of
adding to it.

* ``ingest`` appends decoded records to the packet table; the table itself
  is the de-duplication state (keys already there are skipped).
* ``throughput`` and ``retransmission`` log each new packet once, with the
  second it belongs to, and count per second from that log.  However late a
  record arrives, it counts; a record seen in an earlier micro-batch does not.
* ``tcp_reassembly`` keeps each flow's open batch in checkpointed state
  (``applyInPandasWithState``) and emits a batch as soon as its FIN arrives.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wirelake.functions.timebins import NS_PER_SECOND
from wirelake.operators.decode import decode_packets, tcp_flag, tcp_header_complete
from wirelake.operators.reassembly import FLOW, payload_bytes
from wirelake.operators.traffic import SEGMENT_KEY, rate_pct, retransmission_counts
from wirelake.plans.ingest import ingest_records, table_exists
from wirelake.plans.reports import window_predicate
from wirelake.session import ship_package
from wirelake.sources.sequence import RAW_RECORD_SCHEMA, split_registered, typed_records

KEY = ["capture_id", "record_pos"]


def record_stream(spark: SparkSession, folder: str, pattern: str = "capture_records*.parquet", max_files: int | None = None) -> DataFrame:
    """Raw records arriving in ``folder`` (declared schema), as Parquet files or
    as tables of many part files whose names match ``pattern``."""
    reader = spark.readStream.schema(RAW_RECORD_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def _batch_sink(path: str):
    """A foreachBatch sink writing each micro-batch to its own folder."""

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def _run(writer, checkpoint: str, once: bool):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


# --- ingest ------------------------------------------------------------------


def stream_ingest(spark: SparkSession, stream: DataFrame, sensors: DataFrame, table_path: str,
                  quarantine_path: str, checkpoint: str, once: bool = True):
    """Decode arriving records into the packet table, exactly once per key."""

    def ingest(batch: DataFrame, batch_id: int) -> None:
        registered, rejected = split_registered(batch.dropDuplicates(["file_path", "key"]), sensors)
        ingest_records(spark, typed_records(registered), table_path)
        rejected.select(
            F.col("file_path").alias("capture_id"), F.col("key").cast("long").alias("record_pos"), "sensor", "reason"
        ).write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")

    return _run(stream.writeStream.foreachBatch(ingest), checkpoint, once)


# --- counts per second -----------------------------------------------------------


def _packets_and_rejects(stream: DataFrame, sensors: DataFrame, window) -> tuple[DataFrame, DataFrame]:
    """(packets in the window with their second as ``bin``, out-of-range or
    unregistered records to quarantine)."""
    registered, unregistered = split_registered(stream, sensors)
    packets = decode_packets(typed_records(registered))
    in_range = window_predicate(window)
    binned = packets.filter(in_range).withColumn("bin", F.expr(f"ts_ns div {NS_PER_SECOND}"))
    outside = packets.filter(~F.coalesce(in_range, F.lit(False))).select(*KEY, F.lit("out_of_range").alias("reason"))
    unknown = unregistered.select(
        F.col("file_path").alias("capture_id"), F.col("key").cast("long").alias("record_pos"), "reason"
    )
    return binned, outside.unionByName(unknown)


def _new_packets_sink(log: str):
    """A foreachBatch sink that logs the packets no earlier micro-batch had.

    Copies of a record have the same time, so only logged packets within the
    micro-batch's own time span are looked up.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.dropDuplicates(KEY).persist()
        first, last = new.agg(F.min("bin"), F.max("bin")).first()
        rows = new
        if first is not None and table_exists(batch.sparkSession, log):
            logged = batch.sparkSession.read.parquet(log)
            seen = logged.where((F.col("batch_id") < batch_id) & F.col("bin").between(first, last))
            rows = new.join(seen.select(*KEY), KEY, "left_anti")
        rows.write.mode("overwrite").parquet(f"{log}/batch_id={batch_id}")
        new.unpersist()

    return write


def stream_throughput(spark: SparkSession, stream: DataFrame, sensors: DataFrame, window, out: str,
                      checkpoint: str, once: bool = True):
    """Log arriving packets for :func:`throughput_result`."""
    packets, rejected = _packets_and_rejects(stream, sensors, window)
    rows = packets.select(*KEY, "bin", "record_len")
    q = _run(rows.writeStream.foreachBatch(_new_packets_sink(f"{out}/log")), f"{checkpoint}/log", once)
    _run(rejected.writeStream.foreachBatch(_batch_sink(f"{out}/quarantine")), f"{checkpoint}/quarantine", once)
    return q


def stream_retransmission(spark: SparkSession, stream: DataFrame, sensors: DataFrame, window, out: str,
                          checkpoint: str, once: bool = True):
    """Log arriving TCP packets for :func:`retransmission_result`."""
    packets, _ = _packets_and_rejects(stream, sensors, window)
    rows = packets.filter(F.col("protocol") == "TCP").select(*KEY, "bin", *SEGMENT_KEY)
    return _run(rows.writeStream.foreachBatch(_new_packets_sink(f"{out}/log")), f"{checkpoint}/log", once)


def throughput_result(spark: SparkSession, out: str) -> DataFrame:
    """Bytes and packets per second of all packets logged so far."""
    log = spark.read.parquet(f"{out}/log")
    return log.groupBy("bin").agg(F.sum("record_len").alias("bytes"), F.count(F.lit(1)).alias("packets"))


def retransmission_result(spark: SparkSession, out: str) -> DataFrame:
    """Retransmission rate per second of all TCP packets logged so far."""
    segments = spark.read.parquet(f"{out}/log").groupBy("bin", *SEGMENT_KEY).agg(F.count(F.lit(1)).alias("n"))
    counts = retransmission_counts(segments)
    return counts.withColumn("rate_pct", rate_pct(F.col("duplicate_packets"), F.col("tcp_packets")))


# --- TCP reassembly with per-flow state ---------------------------------------

STREAM_OUTPUT = (
    "capture_id string, src string, dst string, src_port int, dst_port int, batch int, "
    "first_record_pos long, segments int, status string, payload binary"
)
STATE_SCHEMA = "next_batch int, max_pos long, pending binary"


def close_batch(rows: list[tuple]) -> tuple[int, int, str, bytes] | None:
    """Close one batch of ``(record_pos, tcp_seq, len, payload)`` rows:
    ``(first_record_pos, segments, status, payload)``, or None when it holds
    no payload.  The first of equal ``(tcp_seq, len)`` is kept; segments are
    ordered by sequence number modulo 2^32 from the first-arriving one."""
    kept: dict[tuple[int, int], tuple[int, bytes]] = {}
    for pos, seq, n, data in sorted(rows):
        if n > 0 and (seq, n) not in kept:
            kept[(seq, n)] = (pos, data)
    if not kept:
        return None
    first = min(kept.items(), key=lambda kv: kv[1][0])
    base = first[0][0]

    def rel(seq: int) -> int:
        d = (seq - base) % (1 << 32)
        return d - (1 << 32) if d >= (1 << 31) else d

    ordered = sorted(((rel(seq), n, pos, data) for (seq, n), (pos, data) in kept.items()), key=lambda t: (t[0], t[1]))
    contiguous = all(ordered[i][0] == ordered[i - 1][0] + ordered[i - 1][1] for i in range(1, len(ordered)))
    payload = b"".join(t[3] for t in ordered) if contiguous else b""
    return min(t[2] for t in ordered), len(ordered), ("complete" if contiguous else "broken"), payload


def _reassemble_flow(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    next_batch, max_pos, pending = 0, -1, []
    if state.exists:
        next_batch, max_pos, blob = state.get
        pending = pickle.loads(blob) if blob else []
    new = pd.concat(list(frames), ignore_index=True).sort_values("record_pos")
    out = []
    for r in new.itertuples(index=False):
        if r.record_pos <= max_pos:
            continue
        max_pos = r.record_pos
        pending.append((int(r.record_pos), int(r.tcp_seq), int(r.len), bytes(r.payload)))
        if r.flush:
            closed = close_batch(pending)
            if closed is not None:
                out.append((*key, next_batch, *closed))
            next_batch += 1
            pending = []
    state.update((next_batch, max_pos, pickle.dumps(pending)))
    cols = ["capture_id", "src", "dst", "src_port", "dst_port", "batch", "first_record_pos", "segments", "status", "payload"]
    yield pd.DataFrame(out, columns=cols)


def stream_tcp_reassembly(spark: SparkSession, stream: DataFrame, sensors: DataFrame, out: str,
                          checkpoint: str, once: bool = True):
    """Emit each TCP batch (complete or broken) when its FIN arrives; open
    batches wait in state."""
    ship_package(spark)
    registered, _ = split_registered(stream, sensors)
    packets = decode_packets(typed_records(registered))
    tcp = packets.filter((F.col("protocol") == "TCP") & tcp_header_complete()).select(
        *FLOW, "record_pos", "tcp_seq", "len", payload_bytes().alias("payload"),
        F.coalesce(tcp_flag("fin"), F.lit(False)).alias("flush"),
    )
    emitted = tcp.groupBy(*FLOW).applyInPandasWithState(
        _reassemble_flow, STREAM_OUTPUT, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    return _run(emitted.writeStream.outputMode("append").foreachBatch(_batch_sink(out)), checkpoint, once)
