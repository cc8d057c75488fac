"""Copies of TCP segments: sent again, or one packet captured twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wirelake.operators.connections import SLICE_NS
from wirelake.operators.decode import tcp_flag, tcp_header_complete

#: What copies of a segment have in common.
SEGMENT = ["sensor", "src", "dst", "src_port", "dst_port", "tcp_seq", "len", "syn", "fin"]


def retransmission_causes(packets: DataFrame) -> DataFrame:
    """One row for each copy of a TCP segment after its first.

    Segments have payload, SYN or FIN; empty acknowledgements repeat without
    loss.  ``delay_ns`` is the time since the copy just before.  A host numbers
    the IPv4 packets it sends, so a copy that has the number of an earlier one
    was ``captured_twice`` and any other was ``sent_again``.  The cause is
    ``unknown`` without such a number (IPv6) and where it is 0.

    A looping packet can make up a large share of a capture.  Its copies are
    compared in slices of time, and slices by one summary row each.
    """
    order = ["ts_ns", "capture_id", "record_pos"]
    rows = packets.where((F.col("protocol") == "TCP") & tcp_header_complete() & F.col("ts_ns").isNotNull()).select(
        "sensor", "src", "dst", "src_port", "dst_port", "tcp_seq", "len", tcp_flag("syn").alias("syn"), tcp_flag("fin").alias("fin"), *order,
        F.when(F.col("ip_version") == 4, F.col("ip_id")).otherwise(0).alias("ip_id"), F.expr(f"ts_ns div {SLICE_NS}").alias("slice"),
    ).where("len > 0 or syn or fin")
    copies = Window.partitionBy(*SEGMENT, "slice").orderBy(*order)
    twins = Window.partitionBy(*SEGMENT, "slice", "ip_id").orderBy(*order)
    rows_in_slice = rows.withColumn("before", F.lag("ts_ns").over(copies)).withColumn("is_twin", F.row_number().over(twins) > 1)

    # Few segments have copies in several slices, so these two are small.
    slices = rows.groupBy(*SEGMENT, "slice").agg(F.max("ts_ns").alias("last_ts_ns"))
    slices = slices.withColumn("slice_before", F.lag("last_ts_ns").over(Window.partitionBy(*SEGMENT).orderBy("slice"))).where("slice_before is not null")
    numbers = rows.groupBy(*SEGMENT, "ip_id").agg(F.min("slice").alias("first_slice"), F.max("slice").alias("last_slice")).where("first_slice < last_slice")
    found = (
        rows_in_slice.join(slices.drop("last_ts_ns"), [*SEGMENT, "slice"], "left")
        .join(numbers.drop("last_slice"), [*SEGMENT, "ip_id"], "left")
        .withColumn("before", F.coalesce("before", "slice_before"))
        .where("before is not null")
    )
    cause = F.when(F.col("ip_id") == 0, "unknown").when(F.col("is_twin") | (F.col("slice") > F.col("first_slice")), "captured_twice").otherwise("sent_again")
    return found.select("capture_id", "record_pos", "sensor", "src", "dst", (F.col("ts_ns") - F.col("before")).alias("delay_ns"), cause.alias("cause"))
