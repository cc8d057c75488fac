"""Traffic aggregations over the packet table.

All of these are hash aggregations with map-side partial aggregation, so a
hot bin, host or port only ever ships partial sums across the network.  None
collects a group into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wirelake.functions.timebins import seconds_of, time_bin

#: Segment key of a TCP packet within a bin: the same bytes of the same
#: directed flow.
SEGMENT_KEY = ["src", "dst", "src_port", "dst_port", "tcp_seq", "len"]

#: Directed flow key; NULL ports form their own group.
FLOW_KEY = ["src", "src_port", "dst", "dst_port", "protocol"]


def with_bin(packets: DataFrame, width: str | int) -> DataFrame:
    """Add ``bin`` for the given width."""
    return packets.withColumn("bin", time_bin(width))


def protocol_or_other() -> Column:
    """Decoded protocol, ``other`` when NULL (non-IP or unknown)."""
    return F.coalesce(F.col("protocol"), F.lit("other"))


def throughput_per_bin(packets: DataFrame, width: str | int) -> DataFrame:
    """``bin, bytes, packets`` for every occupied bin.  ``bytes`` sums
    ``record_len`` (16-byte record header included): bytes per bin, not bits
    and not per second."""
    return (
        with_bin(packets, width)
        .groupBy("bin")
        .agg(F.sum("record_len").alias("bytes"), F.count(F.lit(1)).alias("packets"))
    )


def bytes_per_bin(packets: DataFrame, width: str | int) -> DataFrame:
    return throughput_per_bin(packets, width).select("bin", "bytes")


def packets_per_bin(packets: DataFrame, width: str | int) -> DataFrame:
    return throughput_per_bin(packets, width).select("bin", "packets")


def tcp_packets(packets: DataFrame) -> DataFrame:
    """Packets named TCP; fragments and unknown protocols drop out."""
    return packets.filter(F.col("protocol") == "TCP")


def segment_counts(packets: DataFrame, width: str | int) -> DataFrame:
    """Copies ``n`` of each directed TCP segment key in each bin."""
    return (
        with_bin(tcp_packets(packets), width)
        .groupBy("bin", *SEGMENT_KEY)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def rate_pct(duplicates: Column, total: Column) -> Column:
    """``100 × duplicates / total`` rounded half-even to 2 decimals, in whole
    numbers throughout; NULL when total is 0."""
    scaled = duplicates.cast("long") * 10_000
    rest = scaled % total
    down = ((scaled - rest) / total).cast("long")
    up = (rest * 2 > total) | ((rest * 2 == total) & (down % 2 == 1))
    return F.when(total > 0, (down + up.cast("long")) / 100)


def rate_cell(rate: Column, total: Column) -> Column:
    """Report cell: ``0`` for an empty bin, else the rate with two decimals
    and a percent sign (``3.12%``)."""
    return F.when((total == 0) | total.isNull(), F.lit("0")).otherwise(
        F.concat(F.format_string("%.2f", rate), F.lit("%"))
    )


def retransmission_counts(segments: DataFrame) -> DataFrame:
    """Per bin: ``duplicate_packets`` (copies of segments seen more than once,
    originals included) and ``tcp_packets``."""
    return segments.groupBy("bin").agg(
        F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(F.lit(0))).alias("duplicate_packets"),
        F.sum("n").alias("tcp_packets"),
    )


def retransmission_rate(packets: DataFrame, width: str | int) -> DataFrame:
    """Per occupied bin, the share of TCP packets whose segment key occurs
    more than once in that bin."""
    counts = retransmission_counts(segment_counts(packets, width))
    return counts.withColumn("rate_pct", rate_pct(F.col("duplicate_packets"), F.col("tcp_packets")))


def heavy_retransmissions(packets: DataFrame, width: str | int, threshold: int) -> DataFrame:
    """Segment keys seen more than ``threshold`` times within one bin."""
    return segment_counts(packets, width).filter(F.col("n") > threshold)


def time_extent(packets: DataFrame, width: str | int) -> DataFrame:
    """One row: first and last packet time, their bins, and the count."""
    return packets.agg(
        F.min("ts_ns").alias("first_ts_ns"),
        F.max("ts_ns").alias("last_ts_ns"),
        F.count(F.lit(1)).alias("packets"),
    ).select(
        "first_ts_ns",
        "last_ts_ns",
        time_bin(width, "first_ts_ns").alias("first_bin"),
        time_bin(width, "last_ts_ns").alias("last_bin"),
        "packets",
    )


def protocol_mix_per_bin(packets: DataFrame, width: str | int = "1s") -> DataFrame:
    """Packets and bytes per protocol (``other`` for NULL) per bin."""
    return (
        with_bin(packets, width)
        .withColumn("protocol", protocol_or_other())
        .groupBy("bin", "protocol")
        .agg(F.count(F.lit(1)).alias("packets"), F.sum("record_len").alias("bytes"))
    )


def sensor_throughput(packets: DataFrame, width: str | int = "1s") -> DataFrame:
    """Packets and bytes per sensor per bin; no gap filling."""
    return (
        with_bin(packets, width)
        .groupBy("sensor", "bin")
        .agg(F.count(F.lit(1)).alias("packets"), F.sum("record_len").alias("bytes"))
    )


def packet_count(packets: DataFrame) -> DataFrame:
    """One row: all records, clean ones, and IP ones."""
    return packets.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("decode_status") == "ok").alias("ok_records"),
        F.count_if(F.col("decode_status") != "non_ip").alias("ip_records"),
    )


def largest_packets(packets: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` longest records, ties toward later capture and position.

    ``limit`` after ``orderBy`` plans as a top-k: each task keeps its own
    best ``k`` and only those reach the final merge.
    """
    order = [F.col("record_len").desc(), F.col("capture_id").desc(), F.col("record_pos").desc()]
    top = packets.select("capture_id", "record_pos", "record_len").orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "capture_id", "record_pos", "record_len",
    )


def flow_summary(packets: DataFrame) -> DataFrame:
    """One row per directed flow key of packets with a protocol."""
    return (
        packets.filter(F.col("protocol").isNotNull())
        .groupBy(*FLOW_KEY)
        .agg(
            F.count(F.lit(1)).alias("packets"),
            F.sum("record_len").alias("bytes"),
            F.sum("len").cast("long").alias("payload_bytes"),
            F.min("ts_ns").alias("first_ts_ns"),
            F.max("ts_ns").alias("last_ts_ns"),
            F.countDistinct("capture_id").alias("captures"),
        )
    )


def conversation_summary(packets: DataFrame) -> DataFrame:
    """One row per undirected TCP or UDP conversation.

    Side ``a`` is the endpoint that sorts first by address text, then port;
    ``_ab`` columns count packets from a to b, ``_ba`` the reverse.
    """
    p = packets.filter(F.col("protocol").isin("TCP", "UDP"))
    src_first = (F.col("src") < F.col("dst")) | (
        (F.col("src") == F.col("dst")) & (F.col("src_port") <= F.col("dst_port"))
    )
    forward = F.coalesce(src_first, F.lit(False))
    p = p.select(
        "protocol", "record_len", "ts_ns",
        forward.alias("ab"),
        F.when(forward, F.col("src")).otherwise(F.col("dst")).alias("a"),
        F.when(forward, F.col("src_port")).otherwise(F.col("dst_port")).alias("a_port"),
        F.when(forward, F.col("dst")).otherwise(F.col("src")).alias("b"),
        F.when(forward, F.col("dst_port")).otherwise(F.col("src_port")).alias("b_port"),
    )
    ab = F.col("ab")
    return p.groupBy("protocol", "a", "a_port", "b", "b_port").agg(
        F.count_if(ab).alias("packets_ab"),
        F.coalesce(F.sum(F.when(ab, F.col("record_len"))), F.lit(0)).cast("long").alias("bytes_ab"),
        F.count_if(~ab).alias("packets_ba"),
        F.coalesce(F.sum(F.when(~ab, F.col("record_len"))), F.lit(0)).cast("long").alias("bytes_ba"),
        F.min("ts_ns").alias("first_ts_ns"),
        F.max("ts_ns").alias("last_ts_ns"),
    )


def host_traffic(packets: DataFrame) -> DataFrame:
    """Bytes and packets per host; a packet counts for its source and, when
    different, its destination."""
    hosts = F.array_distinct(F.array_compact(F.array(F.col("src"), F.col("dst"))))
    return (
        packets.filter(F.col("src").isNotNull())
        .select(F.explode(hosts).alias("host"), "record_len")
        .groupBy("host")
        .agg(F.sum("record_len").alias("bytes"), F.count(F.lit(1)).alias("packets"))
    )


def top_talkers(packets: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` hosts with the most bytes, ties by host text."""
    order = [F.col("bytes").desc(), F.col("host").asc()]
    top = host_traffic(packets).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "host", "bytes", "packets"
    )


def service_port() -> Column:
    """The lesser of the two ports."""
    return F.least(F.col("src_port"), F.col("dst_port"))


def top_server_ports(packets: DataFrame) -> DataFrame:
    """Traffic per (protocol, service port) of TCP and UDP packets.

    Distinct hosts are counted by a second aggregation over distinct
    (group, host) pairs, so a busy port never holds its host set in memory."""
    p = packets.filter(F.col("protocol").isin("TCP", "UDP")).withColumn("service_port", service_port())
    totals = p.groupBy("protocol", "service_port").agg(
        F.count(F.lit(1)).alias("packets"), F.sum("record_len").alias("bytes")
    )
    hosts = (
        p.select("protocol", "service_port", F.explode(F.array_compact(F.array("src", "dst"))).alias("host"))
        .distinct()
        .groupBy(F.col("protocol").alias("host_protocol"), F.col("service_port").alias("host_port"))
        .agg(F.count(F.lit(1)).alias("hosts"))
    )
    same = (F.col("protocol") == F.col("host_protocol")) & F.col("service_port").eqNullSafe(F.col("host_port"))
    return totals.join(hosts, same, "left").select(
        "protocol", "service_port", "packets", "bytes", F.coalesce("hosts", F.lit(0)).alias("hosts")
    )


def packet_size_histogram(packets: DataFrame, bucket_bytes: int = 64) -> DataFrame:
    """Packets per (protocol, size bucket); a bucket is named by its lower
    bound in bytes."""
    bucket = F.expr(f"(record_len div {int(bucket_bytes)}) * {int(bucket_bytes)}")
    return (
        packets.select(protocol_or_other().alias("protocol"), bucket.alias("bucket"))
        .groupBy("protocol", "bucket")
        .agg(F.count(F.lit(1)).alias("packets"))
    )


def decode_status_summary(packets: DataFrame) -> DataFrame:
    """Records and bytes per (sensor, decode status)."""
    return packets.groupBy("sensor", "decode_status").agg(
        F.count(F.lit(1)).alias("records"), F.sum("record_len").alias("bytes")
    )


def per_second(packets: DataFrame) -> DataFrame:
    """Packets with whole seconds in ``sec``."""
    return packets.withColumn("sec", seconds_of())


def conversation_measures(packets: DataFrame, width: str | int = "1s") -> DataFrame:
    """Bytes, packets and retransmission rate of every conversation in each bin.

    A conversation is an unordered pair of endpoints (address, port), whatever
    the protocol; ``a`` is the one that sorts first.  Copies of a TCP segment
    are counted first, so a busy conversation sends partial counts only.
    """
    sender, receiver = (F.struct(F.col(x).alias("host"), F.col(f"{x}_port").alias("port")) for x in ("src", "dst"))
    tcp = F.col("protocol") == "TCP"
    ported = with_bin(packets, width).where("src is not null and dst is not null and src_port is not null and dst_port is not null")
    segments = ported.groupBy(
        "bin", F.least(sender, receiver).alias("a"), F.greatest(sender, receiver).alias("b"), F.coalesce(tcp, F.lit(False)).alias("tcp"),
        F.when(tcp, sender).alias("sender"), F.when(tcp, F.col("tcp_seq")).alias("seq"), F.when(tcp, F.col("len")).alias("size"),
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("record_len").alias("bytes"))
    found = segments.groupBy("a", "b", "bin").agg(
        F.sum("bytes").alias("bytes"), F.sum("n").alias("packets"),
        F.sum(F.when(F.col("tcp"), F.col("n")).otherwise(0)).alias("tcp_packets"),
        F.sum(F.when(F.col("tcp") & (F.col("n") > 1), F.col("n")).otherwise(0)).alias("duplicate_packets"),
    )
    return found.select(
        F.col("a.host").alias("a"), F.col("a.port").alias("a_port"), F.col("b.host").alias("b"), F.col("b.port").alias("b_port"), "bin",
        "bytes", "packets", "tcp_packets", "duplicate_packets", rate_pct(F.col("duplicate_packets"), F.col("tcp_packets")).alias("rate_pct"),
    )
