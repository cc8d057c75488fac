"""What each side of a TCP connection sent, put together from its packets.

A stream starts with the byte after the side's first SYN and ends before the
first byte that was not captured, so it needs no FIN.  Of bytes sent twice, the
earliest packet's count.  Streams are kept in blocks of fixed size, each put
together by itself, so that no task holds a long one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wirelake.operators.connections import CONNECTION, packet_order
from wirelake.operators.decode import tcp_flag
from wirelake.operators.reassembly import TWO_31, TWO_32

BLOCK_BYTES = 1 << 14

#: Bytes of the next block that each block also holds, so that a short mark
#: on the border of two is found in the first.
OVERLAP = 3

STREAM = [*CONNECTION, "from_a"]


def _reach(parts: Column) -> Column:
    """The first byte that no part covers, from 0."""
    by_place = F.sort_array(F.transform(parts, lambda p: F.struct(p["place"], (p["place"] + F.length(p["data"])).alias("end"))))
    return F.aggregate(by_place, F.lit(0), lambda reach, p: F.when(p["place"] <= reach, F.greatest(reach, p["end"])).otherwise(reach))


def _painted(parts: Column) -> Column:
    """All parts laid over each other, the earliest packet on top."""
    empty = F.expr(f"unhex(repeat('00', {BLOCK_BYTES + OVERLAP}))")
    latest_first = F.sort_array(parts, asc=False)
    return F.aggregate(latest_first, empty, lambda data, p: F.overlay(data, p["data"], p["place"] + 1))


def stream_blocks(packets: DataFrame) -> DataFrame:
    """The streams of packets from ``in_connections`` that also carry their
    ``payload``: one row per stream and ``block`` (from 0) with its ``data``
    and up to ``OVERLAP`` bytes more, ``data_ahead``.

    Streams without a SYN or without a first byte have no row.
    """
    syn = tcp_flag("syn")
    starts = packets.where(syn).groupBy(*STREAM).agg(F.min_by("tcp_seq", packet_order()).alias("syn_seq"))
    ahead = F.pmod(F.col("tcp_seq") + syn.cast("int") - F.col("syn_seq") - 1, F.lit(TWO_32))
    parts = (
        packets.where("len > 0")
        .join(starts, STREAM)
        .withColumn("start", F.when(ahead >= TWO_31, ahead - TWO_32).otherwise(ahead))
        .where("start + len > 0")
        .groupBy(*STREAM, "start", "len")  # most repeats are of a whole segment
        .agg(F.min(packet_order()).alias("order"), F.min_by("payload", packet_order()).alias("payload"))
    )
    block = F.explode(F.sequence(F.expr(f"greatest(start - {OVERLAP}, 0) div {BLOCK_BYTES}"), F.expr(f"(start + len - 1) div {BLOCK_BYTES}")))
    parts = parts.withColumn("block", block)
    begin = F.col("block") * BLOCK_BYTES
    place = F.greatest(F.col("start") - begin, F.lit(0))
    skip = F.greatest(begin - F.col("start"), F.lit(0))
    data = F.substring("payload", (skip + 1).cast("int"), (F.lit(BLOCK_BYTES + OVERLAP) - place).cast("int"))
    blocks = (
        parts.select(*STREAM, "block", F.struct("order", place.cast("int").alias("place"), data.alias("data")).alias("part"))
        .where("length(part.data) > 0")
        .groupBy(*STREAM, "block")
        .agg(F.collect_list("part").alias("parts"))
        .withColumn("reach", _reach(F.col("parts")))
        .where("reach > 0")
        .select(*STREAM, "block", "reach", F.substring(_painted(F.col("parts")), F.lit(1), F.col("reach")).alias("data_ahead"))
    )
    # Blocks count while all before them are there and whole.
    order = Window.partitionBy(*STREAM).orderBy("block")
    whole = F.min((F.col("reach") >= BLOCK_BYTES).cast("int")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    kept = blocks.select(*STREAM, "block", "reach").withColumn("whole", F.coalesce(whole, F.lit(1))).withColumn("n", F.row_number().over(order))
    kept = kept.where("whole = 1 and block = n - 1").select(*STREAM, "block")
    return blocks.join(kept, [*STREAM, "block"]).select(*STREAM, "block", F.substring("data_ahead", 1, BLOCK_BYTES).alias("data"), "data_ahead")


def stream_heads(blocks: DataFrame) -> DataFrame:
    """Each stream's text to the end of its first message head (an empty line),
    or of its first line if no head ends; empty text if neither does.

    Text is read as ISO-8859-1, one character a byte.
    """
    text = F.decode("data_ahead", "ISO-8859-1")
    ends = blocks.groupBy(*STREAM).agg(
        F.min(F.when(F.instr(text, "\r\n\r\n") > 0, F.col("block"))).alias("head_end"), F.min(F.when(F.instr(text, "\r\n") > 0, F.col("block"))).alias("line_end")
    )
    ends = ends.select(*STREAM, F.coalesce("head_end", "line_end").alias("end"))
    parts = blocks.join(ends, STREAM).where("end is null or block <= end").where("end is not null or block = 0")
    piece = F.when(F.col("end").isNull(), F.lit("")).when(F.col("block") == F.col("end"), text).otherwise(F.decode("data", "ISO-8859-1"))
    return parts.select(*STREAM, "block", piece.alias("piece")).groupBy(*STREAM).agg(F.expr("listagg(piece, '') within group (order by block)").alias("head"))
