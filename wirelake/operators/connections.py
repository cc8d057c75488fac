"""TCP connections: both directions of a conversation, split at each opening.

Packets of one sensor and one unordered pair of endpoints belong together.
They are ordered by time, then by place in the capture.  A connection begins
with the pair's first packet and with each SYN without ACK, unless that only
repeats the SYN which began the current one.  As every other SYN begins a
connection, a SYN repeats exactly if its sender and number are those of the
SYN before it.

A busy pair may hold a large share of all packets.  Its packets are therefore
scanned in slices of time: within each slice first, then over one summary row
per slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wirelake.operators.decode import tcp_flag, tcp_header_complete

#: Length of a slice of time.  A day has 8,640.
SLICE_NS = 10 * 10**9

PAIR = ["sensor", "a", "b"]
CONNECTION = [*PAIR, "number"]


def packet_order() -> Column:
    return F.struct("ts_ns", "capture_id", "record_pos")


def in_connections(packets: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """Each TCP packet with a whole header and the connection it belongs to.

    ``a`` and ``b`` are the pair's endpoints (address, port), the lesser first,
    and ``number`` counts the pair's connections from 0.  ``from_a`` tells who
    sent the packet, ``opens`` marks a SYN without ACK.  ``extra`` columns are
    worked out from the packet and carried along.
    """
    sender, receiver = (F.struct(F.col(x).alias("address"), F.col(f"{x}_port").alias("port")) for x in ("src", "dst"))
    opens = tcp_flag("syn") & ~tcp_flag("ack")
    rows = packets.where((F.col("protocol") == "TCP") & tcp_header_complete() & F.col("ts_ns").isNotNull()).select(
        "sensor", F.least(sender, receiver).alias("a"), F.greatest(sender, receiver).alias("b"), (sender <= receiver).alias("from_a"),
        "ts_ns", "capture_id", "record_pos", "tcp_seq", "tcp_flags", F.col("len").cast("long").alias("len"), opens.alias("opens"),
        F.when(opens, F.struct(sender.alias("sender"), F.col("tcp_seq").alias("seq"))).alias("syn"),
        F.expr(f"ts_ns div {SLICE_NS}").alias("slice"),
        *[column.alias(name) for name, column in (extra or {}).items()],
    )
    part = [*PAIR, "slice"]
    within = Window.partitionBy(*part).orderBy("ts_ns", "capture_id", "record_pos")
    rows = rows.withColumn("last_syn", F.last("syn", ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, -1)))

    begins = F.col("opens") & ~F.col("syn").eqNullSafe(F.col("last_syn"))
    slices = rows.groupBy(*part).agg(
        F.count_if(begins).alias("found"),
        F.min_by("syn", F.when(F.col("opens"), packet_order())).alias("first_syn"),
        F.max_by("syn", F.when(F.col("opens"), packet_order())).alias("end_syn"),
        F.min_by("opens", packet_order()).alias("starts_open"),
    )
    earlier = Window.partitionBy(*PAIR).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("syn_before", F.last("end_syn", ignorenulls=True).over(earlier))
    repeats = F.col("first_syn").isNotNull() & F.col("first_syn").eqNullSafe(F.col("syn_before"))
    slices = slices.withColumn("found", F.col("found") - repeats.cast("int"))
    # A pair whose first packet is no SYN has begun its connection 0 without one.
    first = F.first("starts_open").over(Window.partitionBy(*PAIR).orderBy("slice").rowsBetween(Window.unboundedPreceding, 0))
    base = F.coalesce(F.sum("found").over(earlier), F.lit(0)) - first.cast("int")
    rows = rows.join(slices.select(*part, "syn_before", base.alias("base")), part)

    begins = F.col("opens") & ~F.col("syn").eqNullSafe(F.coalesce("last_syn", "syn_before"))
    number = F.col("base") + F.sum(begins.cast("int")).over(within.rowsBetween(Window.unboundedPreceding, 0))
    return rows.withColumn("number", number.cast("long")).drop("slice", "syn", "last_syn", "syn_before", "base")


def client_is_a() -> Column:
    """Whether endpoint ``a`` sent a connection's first packet (an aggregate)."""
    return F.min_by("from_a", packet_order())


def tcp_connections(packets: DataFrame) -> DataFrame:
    """One row per connection: who opened it, how it went and what each side sent.

    ``client`` sent the first packet.  ``handshake_ns`` runs from the opening
    SYN to the server's first SYN with ACK; it is null if either is missing.
    ``outcome`` is ``reset`` after any RST, else ``finished`` after any FIN,
    else ``open``.  Counts include packets captured or sent twice, and packets
    of all connections add up to those of the input.
    """
    answer = tcp_flag("syn") & tcp_flag("ack")
    sides = {"a": F.col("from_a"), "b": ~F.col("from_a")}
    found = in_connections(packets).groupBy(*CONNECTION).agg(
        client_is_a().alias("a_first"),
        F.min_by("opens", packet_order()).alias("opened"),
        F.min("ts_ns").alias("start_ts_ns"),
        F.max("ts_ns").alias("end_ts_ns"),
        F.max(tcp_flag("rst")).alias("reset"),
        F.max(tcp_flag("fin")).alias("finished"),
        *[F.count_if(sent).alias(f"packets_{side}") for side, sent in sides.items()],
        *[F.sum(F.when(sent, F.col("len")).otherwise(0)).alias(f"bytes_{side}") for side, sent in sides.items()],
        *[F.min(F.when(sent & answer, F.col("ts_ns"))).alias(f"answer_{side}") for side, sent in sides.items()],
    )

    def of(client: bool, name: str) -> Column:
        mine, other = ("a", "b") if client else ("b", "a")
        return F.when(F.col("a_first"), F.col(name.format(mine))).otherwise(F.col(name.format(other)))

    return found.select(
        "sensor",
        of(True, "{}.address").alias("client"), of(True, "{}.port").alias("client_port"),
        of(False, "{}.address").alias("server"), of(False, "{}.port").alias("server_port"),
        "number", "start_ts_ns", "end_ts_ns",
        F.when(F.col("opened"), of(False, "answer_{}") - F.col("start_ts_ns")).alias("handshake_ns"),
        F.when(F.col("reset"), "reset").when(F.col("finished"), "finished").otherwise("open").alias("outcome"),
        of(True, "packets_{}").alias("packets_out"), of(True, "bytes_{}").alias("bytes_out"),
        of(False, "packets_{}").alias("packets_in"), of(False, "bytes_{}").alias("bytes_in"),
    )
