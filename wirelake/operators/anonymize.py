"""Packets made fit for sharing: new addresses, no payload.

An address is replaced bit by bit: whether a bit flips depends on a secret and
on the bits before it.  Two addresses that share a prefix therefore share one of
the same length afterwards, and subnets stay recognisable.  Each address is
worked out where its packet is, so nothing is shuffled for it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirelake.functions.binary import ipv4_text, ipv6_text, u16
from wirelake.session import ship_package

#: Addresses that a worker remembers.
ADDRESSES_KNOWN = 100_000


def address_mapping(secret: str) -> Callable[[bytes], bytes]:
    """The replacement of each 4- or 16-byte address under ``secret``."""
    key = hashlib.sha256(secret.encode()).digest()

    @lru_cache(maxsize=ADDRESSES_KNOWN)
    def replaced(address: bytes) -> bytes:
        size = 8 * len(address)
        number, flips = int.from_bytes(address), 0
        for bit in range(size):
            before = (number >> (size - bit)).to_bytes(16)
            flips = flips << 1 | hashlib.blake2b(bytes((size, bit)) + before, digest_size=1, key=key).digest()[0] & 1
        return (number ^ flips).to_bytes(len(address))

    return replaced


def _with_new_addresses(packets: DataFrame, secret: str) -> DataFrame:
    """Add ``new_src`` and ``new_dst`` for the addresses in ``old_src`` and ``old_dst``."""
    ship_package(packets.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replaced = address_mapping(secret)
        for batch in batches:
            new = [pa.array([replaced(a) for a in batch.column(c).to_pylist()], pa.binary()) for c in ("old_src", "old_dst")]
            yield pa.record_batch([*batch.columns, *new], [*batch.schema.names, "new_src", "new_dst"])

    schema = packets.select("*", F.lit(b"").alias("new_src"), F.lit(b"").alias("new_dst")).schema
    return packets.mapInArrow(run, schema)


def _with_checksum(rows: DataFrame, header: Column) -> DataFrame:
    """Add ``checksum``, of a 20-byte IPv4 header whose checksum field is left out.

    Each step is a column of its own, so that the next ones do not repeat it.
    """
    rows = rows.withColumn("sum", F.hex(header))
    rows = rows.withColumn("sum", sum((u16(F.col("sum"), k) for k in range(2, 18, 2)), u16(F.col("sum"), 0)))
    for _ in range(2):
        rows = rows.withColumn("sum", F.col("sum").bitwiseAND(0xFFFF) + F.shiftright("sum", 16))
    return rows.withColumn("checksum", F.unhex(F.lpad(F.hex(F.lit(0xFFFF) - F.col("sum")), 4, "0"))).drop("sum")


def anonymized(packets: DataFrame, secret: str) -> DataFrame:
    """Decoded Ethernet packets with both addresses, made fit for sharing.

    ``frame`` ends with the TCP or UDP header, for other protocols and fragments
    with the IP header, or where the capture was cut.  Hardware addresses, IPv4
    options and TCP and UDP checksums are zero, and the IPv4 checksum is right
    again.  ``src`` and ``dst`` are the new addresses.  Times and original
    lengths stay.
    """
    is4 = F.col("ip_version") == 4
    start = F.col("l4_offset") - F.col("ip_header_length")

    def cut(begin: Column, size: Column | int) -> Column:
        return F.substring("frame", (begin + 1).cast("int"), size if isinstance(size, Column) else F.lit(size))

    size = F.when(is4, 4).otherwise(16)
    rows = packets.where("src is not null and dst is not null").withColumns(
        {"start": start, "old_src": cut(start + F.when(is4, 12).otherwise(8), size), "old_dst": cut(start + F.when(is4, 16).otherwise(24), size)}
    )
    columns = ["capture_id", "record_pos", "ts_ns", "orig_len", "link_type", "ip_version", "ip_header_length", "protocol", "l4_offset", "payload_offset", "start", "old_src", "old_dst"]
    end = F.least(F.col("payload_offset"), F.length("frame"))
    rows = _with_new_addresses(rows.select(*columns, F.substring("frame", F.lit(1), end).alias("frame")), secret)

    zeros = F.unhex(F.repeat(F.lit("00"), F.greatest(F.col("ip_header_length") - 20, F.lit(0))))
    rows = _with_checksum(rows, F.concat(cut(F.col("start"), 10), F.col("new_src"), F.col("new_dst")))
    ipv4 = F.concat(cut(F.col("start"), 10), F.col("checksum"), F.col("new_src"), F.col("new_dst"), zeros)
    ipv6 = F.concat(cut(F.col("start"), 8), F.col("new_src"), F.col("new_dst"), cut(F.col("start") + 40, F.col("ip_header_length") - 40))
    transport = cut(F.col("l4_offset"), 2**16)
    place = F.when(F.col("protocol") == "TCP", 17).when(F.col("protocol") == "UDP", 7)
    blank = F.when(F.length(transport) >= place, F.overlay(transport, F.unhex(F.lit("0000")), place)).otherwise(transport)
    link = F.concat(F.unhex(F.lit("00" * 12)), cut(F.lit(12), F.col("start") - 12))
    frame = F.substring(F.concat(link, F.when(is4, ipv4).otherwise(ipv6), blank), F.lit(1), F.length("frame"))
    text = {c: F.when(is4, ipv4_text(F.hex(f"new_{c}"), 0)).otherwise(ipv6_text(F.hex(f"new_{c}"), 0)) for c in ("src", "dst")}
    return rows.select("capture_id", "record_pos", "ts_ns", "orig_len", "link_type", text["src"].alias("src"), text["dst"].alias("dst"), frame.alias("frame"))
