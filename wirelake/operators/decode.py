"""Decode captured frames into link, IP and transport fields.

The decode is one narrow Spark job: every stage adds columns with native
expressions, so it runs inside whole-stage code generation with no shuffle
and no Python.  Header fields are read from the hex text of the first
``HEADER_BYTES`` bytes of the frame; payload bytes are only ever sliced.

Stages (each a plain ``DataFrame -> DataFrame`` function):

``with_link_layer``  finds where the IP header starts for the link type.
``with_ip``          IPv4 and IPv6 fields, fragments and the IPv6 fragment header.
``with_transport``   protocol name, ports, TCP and UDP header fields.
``with_payload``     payload offset, ``len`` and ``decode_status``.

``decode_status`` is ``ok``, ``non_ip`` (not an IP frame; IP fields NULL),
``truncated`` (captured bytes end before the IP datagram or its headers do)
or ``malformed`` (IP total length below the header length).  No byte content
fails the job.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirelake.functions.binary import byte_at, hex_prefix, ipv4_text, ipv6_text, u16, u32

#: Bytes of every frame that header fields are read from.  Covers a 16-byte
#: link header, a 60-byte IPv4 header or a 48-byte IPv6 header, and the
#: first 14 bytes of TCP with room to spare.
HEADER_BYTES = 160

#: Link types that decode: 0 and 108 BSD loopback, 1 Ethernet, 101 raw IP,
#: 113 Linux cooked capture.
SUPPORTED_LINK_TYPES = (0, 1, 101, 108, 113)

ETHERTYPE_IPV4 = 0x0800
ETHERTYPE_IPV6 = 0x86DD
ETHERTYPE_VLAN = 0x8100

#: IP protocol numbers and the names the packet table uses for them.
PROTOCOL_NAMES = {1: "ICMP", 6: "TCP", 17: "UDP"}
IPV6_FRAGMENT_HEADER = 44

#: TCP flag masks within the 16-bit word at TCP byte 12.
TCP_FLAGS = {
    "ns": 0x100, "cwr": 0x80, "ece": 0x40, "urg": 0x20, "ack": 0x10,
    "psh": 0x08, "rst": 0x04, "syn": 0x02, "fin": 0x01,
}

#: Columns of a decoded packet, in table order.
PACKET_COLUMNS = [
    "capture_id", "record_pos", "sensor", "link_type", "ts_ns", "cap_len", "orig_len", "record_len",
    "ip_version", "ip_header_length", "ip_id", "ip_flags_df", "ip_flags_mf", "fragment_offset",
    "fragment", "last_fragment", "ttl", "ip_protocol", "protocol", "src", "dst",
    "src_port", "dst_port", "tcp_seq", "tcp_ack", "tcp_header_length", "tcp_flags", "udp_length",
    "len", "l4_offset", "payload_offset", "decode_status", "frame",
]


def with_link_layer(df: DataFrame) -> DataFrame:
    """Add ``hdr`` (hex of the frame's first bytes), ``cap_bytes`` and
    ``ip_off``, the 0-based offset of the IP header (NULL when the frame does
    not carry IP)."""
    h = hex_prefix(F.col("frame"), HEADER_BYTES)
    cap = F.coalesce(F.length("frame"), F.lit(0))
    df = df.withColumns({"hdr": h, "cap_bytes": cap})
    h = F.col("hdr")
    df = df.withColumn("outer_type", u16(h, 12))
    outer_type = F.col("outer_type")
    tagged = outer_type == ETHERTYPE_VLAN
    ether_type = F.when(tagged, u16(h, 16)).otherwise(outer_type)
    ether_off = F.when(tagged, F.lit(18)).otherwise(F.lit(14))
    link = F.col("link_type")
    ip_off = (
        F.when(link == 1, F.when(ether_type.isin(ETHERTYPE_IPV4, ETHERTYPE_IPV6), ether_off))
        .when(link.isin(0, 108), F.lit(4))
        .when(link == 101, F.lit(0))
        .when(link == 113, F.lit(16))
    )
    # A frame too short to hold its link header is cut short, not non-IP.
    link_cut = F.when(link == 1, (cap < 14) | (tagged & (cap < 18))).otherwise(
        F.when(link.isin(0, 108), cap < 4).when(link == 113, cap < 16).otherwise(F.lit(False))
    )
    return df.withColumns({"ip_off": ip_off.cast("int"), "link_cut": link_cut})


def with_ip(df: DataFrame) -> DataFrame:
    """IPv4 and IPv6 header fields.

    IPv4: header length, id, DF and MF flags, fragment offset in bytes, TTL,
    protocol and dotted addresses.  IPv6: hop limit, addresses as eight hex
    groups, and a fragment header when it directly follows the fixed header
    (its next header becomes ``ip_protocol``).

    What several fields depend on is read into a column of its own first, so
    that it is worked out once for each packet.
    """
    h = F.col("hdr")
    o = F.col("ip_off")
    df = df.withColumn("first_byte", byte_at(h, o))
    version = F.shiftright("first_byte", 4)
    df = df.withColumn("ip_version", F.when(version.isin(4, 6), version))
    is4 = F.col("ip_version") == 4
    is6 = F.col("ip_version") == 6
    df = df.withColumns({"v4_flags_word": F.when(is4, u16(h, o + 6)), "v6_next": F.when(is6, byte_at(h, o + 6))})
    v6_next = F.col("v6_next")
    df = df.withColumn("v6_frag", F.coalesce(v6_next == IPV6_FRAGMENT_HEADER, F.lit(False)))
    v6_frag = F.col("v6_frag")
    df = df.withColumn("v6_frag_word", F.when(v6_frag, u16(h, o + 42)))
    flags_word, v6_frag_word = F.col("v4_flags_word"), F.col("v6_frag_word")
    return df.withColumns(
        {
            "ip_header_length": F.when(is4, F.col("first_byte").bitwiseAND(0x0F) * 4).when(v6_frag, F.lit(48)).when(is6, F.lit(40)),
            "ip_total_length": F.when(is4, u16(h, o + 2)).when(is6, u16(h, o + 4) + 40),
            "ip_id": F.when(is4, u16(h, o + 4).cast("long")).when(v6_frag, u32(h, o + 44)),
            "ip_flags_df": F.when(is4, flags_word.bitwiseAND(0x4000) != 0),
            "ip_flags_mf": F.when(is4, flags_word.bitwiseAND(0x2000) != 0).when(
                v6_frag, v6_frag_word.bitwiseAND(1) != 0
            ),
            "fragment_offset": F.when(is4, flags_word.bitwiseAND(0x1FFF) * 8).when(
                v6_frag, v6_frag_word.bitwiseAND(0xFFF8)
            ).cast("long"),
            "ttl": F.when(is4, byte_at(h, o + 8)).when(is6, byte_at(h, o + 7)),
            "ip_protocol": F.when(is4, byte_at(h, o + 9)).when(v6_frag, byte_at(h, o + 40)).when(is6, v6_next),
            "src": F.when(is4, ipv4_text(h, o + 12)).when(is6, ipv6_text(h, o + 8)),
            "dst": F.when(is4, ipv4_text(h, o + 16)).when(is6, ipv6_text(h, o + 24)),
        }
    )


def with_transport(df: DataFrame) -> DataFrame:
    """Fragment flags, protocol name, ports and TCP/UDP header fields.

    Every fragment, the first one included, is named ``Fragment`` and has no
    ports.  Ports and sequence numbers are read only for TCP and UDP.
    """
    h = F.col("hdr")
    mf = F.coalesce(F.col("ip_flags_mf"), F.lit(False))
    off = F.coalesce(F.col("fragment_offset"), F.lit(0))
    fragment = F.when(F.col("ip_version") == 4, mf | (off != 0)).when(
        F.col("ip_version") == 6, F.col("v6_frag")
    )
    p = F.col("ip_protocol")
    name = F.when(fragment, F.lit("Fragment"))
    for number, label in PROTOCOL_NAMES.items():
        name = name.when(p == number, F.lit(label))
    df = df.withColumns(
        {
            "fragment": fragment,
            "last_fragment": F.when(fragment, ~mf & (off != 0)),
            "protocol": name,
            "l4_off": F.col("ip_off") + F.col("ip_header_length"),
        }
    )
    t = F.col("l4_off")
    tcp = F.col("protocol") == "TCP"
    udp = F.col("protocol") == "UDP"
    ported = tcp | udp
    return df.withColumns(
        {
            "src_port": F.when(ported, u16(h, t)),
            "dst_port": F.when(ported, u16(h, t + 2)),
            "tcp_seq": F.when(tcp, u32(h, t + 4)),
            "tcp_ack": F.when(tcp, u32(h, t + 8)),
            "tcp_header_length": F.when(tcp, F.shiftright(byte_at(h, t + 12), 4) * 4),
            "tcp_flags": F.when(tcp, u16(h, t + 12).bitwiseAND(0x1FF)),
            "udp_length": F.when(udp, u16(h, t + 4)),
        }
    )


def with_payload(df: DataFrame) -> DataFrame:
    """``payload_offset``, ``len``, ``record_len`` and ``decode_status``.

    ``len`` counts the TCP or UDP payload, else the IP payload, bounded by
    the IP total length and by the bytes captured, and never below 0.
    """
    cap = F.col("cap_bytes")
    ip_end = F.col("ip_off") + F.col("ip_total_length")
    data_end = F.least(ip_end, cap)
    start = (
        F.when(F.col("protocol") == "TCP", F.col("l4_off") + F.coalesce(F.col("tcp_header_length"), F.lit(20)))
        .when(F.col("protocol") == "UDP", F.col("l4_off") + 8)
        .otherwise(F.col("l4_off"))
    )
    is_ip = F.col("ip_version").isNotNull()
    malformed = (F.col("ip_total_length") < F.col("ip_header_length")) | (
        (F.col("ip_version") == 4) & (F.col("ip_header_length") < 20)
    )
    header_cut = F.col("ip_total_length").isNull() | (cap < F.col("l4_off"))
    status = (
        F.when(F.col("link_cut"), F.lit("truncated"))
        .when(F.col("ip_off").isNull(), F.lit("non_ip"))
        .when(cap <= F.col("ip_off"), F.lit("truncated"))
        .when(~is_ip, F.lit("non_ip"))
        .when(F.coalesce(malformed, F.lit(False)), F.lit("malformed"))
        .when(header_cut | (cap < ip_end), F.lit("truncated"))
        .otherwise(F.lit("ok"))
    )
    return df.withColumns(
        {
            "l4_offset": F.when(is_ip, F.col("l4_off")).cast("int"),
            "payload_offset": F.when(is_ip, start).cast("int"),
            "len": F.when(is_ip, F.greatest(F.coalesce(data_end - start, F.lit(0)), F.lit(0))).cast("int"),
            "record_len": F.col("cap_len") + 16,
            "decode_status": status,
        }
    )


def decode_frames(records: DataFrame) -> DataFrame:
    """All decode stages over a records DataFrame (needs ``link_type`` and
    ``frame``); keeps the input columns and adds the decoded ones."""
    df = records
    for stage in (with_link_layer, with_ip, with_transport, with_payload):
        df = stage(df)
    return df


def decode_packets(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decoded packets with the packet table's columns (``PACKET_COLUMNS``).

    The result ends in an observation of decode counts (records, clean
    records).  Besides reporting progress, the observation keeps later
    filters on decoded columns from being pushed back into the decode, where
    Catalyst would inline the whole chain of offset expressions into the
    filter condition.  Input columns named in ``keep`` are carried along.
    """
    df = decode_frames(records)
    if "sensor" not in df.columns:
        df = df.withColumn("sensor", F.lit(None).cast("string"))
    name = f"decode_{uuid.uuid4().hex[:12]}"
    return df.select(*PACKET_COLUMNS, *keep).observe(
        name,
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("decode_status") == "ok").alias("ok_records"),
    )


def tcp_flag(name: str) -> Column:
    """True when the named TCP flag is set (NULL for non-TCP rows)."""
    return F.col("tcp_flags").bitwiseAND(TCP_FLAGS[name]) != 0


def tcp_header_complete() -> Column:
    """True when the whole TCP header (options included) was captured."""
    need = F.greatest(F.lit(20), F.coalesce(F.col("tcp_header_length"), F.lit(20)))
    return F.length("frame") >= F.col("l4_offset") + need
