"""IP datagram and TCP stream reassembly as grouped Spark jobs.

A capture reader would buffer fragments or segments per key until a flush
flag arrives (the last fragment, a FIN, optionally a PSH).  Here the buffer
becomes a **batch number**: the number of flush flags on earlier packets of
the same key in arrival order (``record_pos``).  The flushing packet belongs
to the batch it closes; a batch with no flush flag is still open.

Batch numbers come from a chunked exclusive running sum (see
``operators.scan``), so even a flow holding a large share of all packets is
scanned across many tasks.  Duplicates are dropped with a plain aggregation
(first arrival of each ``(offset, length)``).  Only the final per-batch
check and concatenation see a whole batch, which is inherent: a batch's
payload is one value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wirelake.functions.binary import u16
from wirelake.operators.decode import PROTOCOL_NAMES, tcp_flag, tcp_header_complete
from wirelake.operators.scan import exclusive_running

FLOW = ["capture_id", "src", "dst", "src_port", "dst_port"]
DATAGRAM = ["capture_id", "src", "dst", "ip_id", "ip_protocol"]

TWO_32 = 1 << 32
TWO_31 = 1 << 31


def payload_bytes() -> Column:
    """Transport (or IP, for fragments) payload bytes of a packet row."""
    return F.when(F.col("len") > 0, F.substring("frame", F.col("payload_offset") + 1, F.col("len"))).otherwise(
        F.lit(b"").cast("binary")
    )


def with_batches(df: DataFrame, key: list[str], flush: Column) -> DataFrame:
    """Add ``flush`` (0/1) and ``batch``: flush flags on earlier rows of the
    key, in ``record_pos`` order."""
    df = df.withColumn("flush", F.coalesce(flush, F.lit(False)).cast("int"))
    return exclusive_running(df, key, "record_pos", F.col("flush"), "sum", "batch").withColumn(
        "batch", F.col("batch").cast("int")
    )


def _batches(pieces: DataFrame, packets: DataFrame, key: list[str], start: str, keep: dict[str, Column]) -> DataFrame:
    """One row per batch of kept pieces, which carry ``key``, ``capture_id``,
    ``record_pos``, ``start`` and their batch's ``status``.

    Payloads are looked up and joined, in order of ``start``, for complete
    batches only; those of open and broken ones are never moved.
    """
    counts = {"first_record_pos": F.min("record_pos"), "pieces": F.count(F.lit(1)).cast("int"), "status": F.first("status"), **keep}
    totals = [column.alias(name) for name, column in counts.items()]
    payloads = packets.select("capture_id", "record_pos", payload_bytes().alias("payload"))
    whole = pieces.where("status = 'complete'").join(payloads, ["capture_id", "record_pos"])
    joined = F.expr(f"listagg(payload, X'') WITHIN GROUP (ORDER BY `{start}`)").alias("payload")
    return whole.groupBy(*key).agg(*totals, joined).unionByName(pieces.where("status != 'complete'").groupBy(*key).agg(*totals), allowMissingColumns=True)


# --- TCP -------------------------------------------------------------------


def reassemble_tcp(packets: DataFrame, flush_on_push: bool = False) -> DataFrame:
    """One row per batch of each directed TCP flow with at least one
    non-empty payload.

    A batch runs to and includes the next FIN (or PSH when
    ``flush_on_push``); RST does not end it.  The first of equal
    ``(tcp_seq, len)`` is kept; segments are ordered by sequence number
    modulo 2^32 relative to the first-arriving kept segment.  ``complete``
    when each segment starts where the previous ends (payload = their
    concatenation), ``broken`` on a gap or overlap (empty payload), ``open``
    when no flush came (NULL payload).
    """
    tcp = packets.filter((F.col("protocol") == "TCP") & tcp_header_complete())
    flush = tcp_flag("fin") | tcp_flag("psh") if flush_on_push else tcp_flag("fin")
    rows = with_batches(tcp.select(*FLOW, "record_pos", "tcp_seq", "len", "tcp_flags"), FLOW, flush)
    bkey = [*FLOW, "batch"]
    closed = rows.groupBy(*bkey).agg(F.max("flush").alias("closed"), F.min_by("tcp_seq", F.when(F.col("len") > 0, F.col("record_pos"))).alias("base"))
    segs = rows.filter(F.col("len") > 0).groupBy(*bkey, "tcp_seq", "len").agg(F.min("record_pos").alias("record_pos")).join(closed, bkey)
    rel = F.pmod(F.col("tcp_seq") - F.col("base"), F.lit(TWO_32))
    segs = segs.withColumn("start", F.when(rel >= TWO_31, rel - TWO_32).otherwise(rel))
    batch = Window.partitionBy(*bkey)
    segs = segs.withColumn("prev_end", F.lag(F.col("start") + F.col("len")).over(batch.orderBy("start", "len")))
    breaks = F.max(F.coalesce(F.col("prev_end") != F.col("start"), F.lit(False))).over(batch)
    status = F.when(F.col("closed") == 0, "open").when(breaks, "broken").otherwise("complete")
    found = _batches(segs.withColumn("status", status), tcp, bkey, "start", {})
    payload = F.when(F.col("status") == "broken", F.lit(b"").cast("binary")).otherwise(F.col("payload"))
    return found.select(*bkey, "first_record_pos", F.col("pieces").alias("segments"), "status", payload.alias("payload"))


# --- IP datagrams -------------------------------------------------------------


def reassemble_datagrams(packets: DataFrame) -> DataFrame:
    """One row per batch of fragments of each datagram key.

    A batch ends at, and includes, a last fragment (more-flag clear, offset
    ≠ 0).  The first of equal ``(offset, length)`` is kept.  ``complete``
    when the kept fragments start at offset 0 and are contiguous through the
    last fragment; the joined payload's transport header then gives the
    protocol and ports.  Otherwise ``broken`` (ended) or ``open`` (no last
    fragment), named ``Fragment`` with no ports.
    """
    # A cut-off header may lack addresses; as one struct, null parts of a key are equal.
    frags = packets.filter(F.coalesce(F.col("fragment"), F.lit(False))).withColumn("key", F.struct(*DATAGRAM))
    rows = with_batches(frags.select("key", "sensor", "record_pos", "fragment_offset", "len", "last_fragment"), ["key"], F.col("last_fragment"))
    bkey = ["key", "batch"]
    ends = rows.groupBy(*bkey).agg(
        F.max("flush").alias("closed"), F.max(F.when(F.col("flush") == 1, F.col("fragment_offset") + F.col("len"))).alias("last_end")
    )
    kept = rows.groupBy(*bkey, "fragment_offset", "len").agg(F.min("record_pos").alias("record_pos"), F.first("sensor").alias("sensor")).join(ends, bkey)
    batch = Window.partitionBy(*bkey)
    end = F.col("fragment_offset") + F.col("len")
    kept = kept.withColumn("prev_end", F.lag(end).over(batch.orderBy("fragment_offset", "len")))
    breaks = F.max(F.coalesce(F.coalesce("prev_end", F.lit(0)) != F.col("fragment_offset"), F.lit(True))).over(batch)
    status = F.when(F.col("closed") == 0, "open").when(breaks | (F.max(end).over(batch) != F.col("last_end")), "broken").otherwise("complete")
    kept = kept.withColumns({"status": status, "capture_id": F.col("key.capture_id")})
    out = _batches(kept, frags, bkey, "fragment_offset", {"sensor": F.first("sensor")})
    out = out.select("key.*", F.col("pieces").alias("fragments"), "first_record_pos", "status", "sensor", F.col("payload").alias("joined"))
    h = F.hex(F.substring("joined", 1, 4))
    p = F.col("ip_protocol")
    name = F.lit(None).cast("string")
    for number, label in PROTOCOL_NAMES.items():
        name = F.when(p == number, F.lit(label)).otherwise(name)
    done = F.col("status") == "complete"
    ported = done & p.isin(6, 17)
    return out.select(
        "capture_id", "first_record_pos", "src", "dst", "ip_id", "ip_protocol", "fragments", "status",
        F.when(done, F.col("joined")).alias("payload"),
        F.when(done, name).otherwise(F.lit("Fragment")).alias("protocol"),
        F.when(ported, u16(h, 0)).alias("src_port"),
        F.when(ported, u16(h, 2)).alias("dst_port"),
        "sensor",
    )
