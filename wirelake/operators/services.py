"""What hosts are on the network, and how fast their TCP services answer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wirelake.functions.binary import ipv4_text, u16
from wirelake.operators.connections import CONNECTION, SLICE_NS, client_is_a, in_connections, packet_order
from wirelake.operators.decode import ETHERTYPE_VLAN, tcp_flag

ETHERTYPE_ARP = 0x0806
#: ARP for IPv4 over Ethernet: hardware type 1, protocol type 0x0800.
ARP_KIND = "00010800"
NO_ADDRESS = ("0.0.0.0", "0:0:0:0:0:0:0:0")


def host_inventory(packets: DataFrame) -> DataFrame:
    """One row per address that an IP packet or ARP frame came from.

    ``macs``, ``services`` (source ports of SYN with ACK) and ``sensors`` are
    distinct and ascending.  The all-zero address is no host.
    """
    def mac(begin):
        return F.regexp_replace(F.lower(F.hex(F.substr("frame", begin, F.lit(6)))), r"(..)(?=.)", "$1:")

    ethernet = F.col("link_type") == 1
    offers = F.when(tcp_flag("syn") & tcp_flag("ack"), F.col("src_port"))
    sent = packets.where("src is not null").select("sensor", "ts_ns", F.col("src").alias("host"), F.when(ethernet, mac(F.lit(7))).alias("mac"), offers.alias("service"))
    head = F.hex(F.substring("frame", 1, 46))
    body = F.when(u16(head, 12) == ETHERTYPE_VLAN, 18).otherwise(14)
    arp = packets.where(ethernet & F.col("src").isNull()).select("sensor", "ts_ns", "frame", head.alias("head"), body.alias("body"))
    arp = arp.where((u16(F.col("head"), F.col("body") - 2) == ETHERTYPE_ARP) & (F.length("frame") >= F.col("body") + 28) & (F.substr("head", F.col("body") * 2 + 1, F.lit(8)) == ARP_KIND))
    told = arp.select("sensor", "ts_ns", ipv4_text(F.col("head"), F.col("body") + 14).alias("host"), mac(F.col("body") + 9).alias("mac"), F.lit(None).cast("int").alias("service"))
    found = sent.unionByName(told).where(~F.col("host").isin(*NO_ADDRESS)).groupBy("host")
    lists = [F.sort_array(F.collect_set(one)).alias(many) for one, many in (("mac", "macs"), ("service", "services"), ("sensor", "sensors"))]
    return found.agg(*lists, F.count(F.lit(1)).alias("packets"), F.min("ts_ns").alias("first_ts_ns"), F.max("ts_ns").alias("last_ts_ns"))


def response_times(packets: DataFrame) -> DataFrame:
    """How long each TCP service takes to answer, per minute.

    Within a connection, packets with payload form runs of one sender; later
    copies of a packet do not count.  An exchange is a run of the client with the
    server's run after it, if any.  Its time runs from the last packet of the one
    to the first of the other, and its minute is that of the client's last packet.
    ``p50_ns`` and ``p95_ns`` are the least times that half and 95% of all answers
    do not exceed.
    """
    rows = in_connections(packets)
    clients = rows.groupBy(*CONNECTION).agg(client_is_a().alias("a_first"))
    data = rows.where("len > 0").groupBy(*CONNECTION, "from_a", "tcp_seq", "len").agg(F.min(packet_order()).alias("place")).join(clients, CONNECTION)
    data = data.select(*CONNECTION, "a_first", (F.col("from_a") == F.col("a_first")).alias("asks"), "place", F.expr(f"place.ts_ns div {SLICE_NS}").alias("slice"))
    packet = F.struct("asks", "place.ts_ns")
    # The next packet may lie in a later slice of time, whose first one is looked up.
    slices = data.groupBy(*CONNECTION, "slice").agg(F.min_by(packet, "place").alias("first"))
    slices = slices.withColumn("later", F.lead("first").over(Window.partitionBy(*CONNECTION).orderBy("slice"))).drop("first")
    data = data.withColumn("next", F.lead(packet).over(Window.partitionBy(*CONNECTION, "slice").orderBy("place")))
    data = data.join(slices, [*CONNECTION, "slice"]).withColumn("next", F.coalesce("next", "later"))
    server = F.when(F.col("a_first"), F.col("b")).otherwise(F.col("a"))
    exchanges = data.where("asks and (next is null or not next.asks)").select(
        "sensor", server["address"].alias("server"), server["port"].alias("server_port"),
        F.timestamp_seconds(F.expr("place.ts_ns div 60000000000 * 60")).alias("minute"), (F.col("next.ts_ns") - F.col("place.ts_ns")).alias("time"),
    )
    key = ["sensor", "server", "server_port", "minute"]
    each = Window.partitionBy(*key)
    ranked = exchanges.withColumns({"n": F.count("time").over(each), "rank": F.row_number().over(each.orderBy(F.col("time").asc_nulls_last()))})

    def at(percent: int):
        return F.max(F.when(F.col("rank") == F.expr(f"({percent} * n + 99) div 100"), F.col("time")))

    return ranked.groupBy(*key).agg(
        F.count(F.lit(1)).alias("exchanges"), F.count_if(F.col("time").isNull()).alias("unanswered"), at(50).alias("p50_ns"), at(95).alias("p95_ns"), F.max("time").alias("max_ns")
    )
