"""UDP checksum verification for IPv4 packets.

The one's-complement sum runs over the pseudo-header (source, destination,
a zero byte, protocol 17, UDP length) and the first ``udp_length`` bytes of
the datagram, checksum field included, an odd last byte padded with zero.
``udpsum = 0xFFFF - folded sum``; 0 means the checksum is right.

Words are summed with NumPy over Arrow batches, so the cost grows with the
datagram's length.  Only UDP packets with a checksum reach that step.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from wirelake.functions.binary import u16
from wirelake.session import ship_package


@F.pandas_udf(LongType())
def _word_sum(data: pd.Series) -> pd.Series:
    """Sum of the big-endian 16-bit words of each value, an odd last byte
    padded with zero."""

    def total(value: bytes | None) -> int | None:
        if value is None:
            return None
        words = np.frombuffer(value + b"\0" if len(value) % 2 else value, ">u2")
        return int(words.sum(dtype=np.int64))

    return data.map(total).astype("Int64")


def _fold(total: Column) -> Column:
    once = total.bitwiseAND(0xFFFF) + F.shiftright(total, 16)
    return once.bitwiseAND(0xFFFF) + F.shiftright(once, 16)


def udp_checksum_audit(packets: DataFrame) -> DataFrame:
    """IPv4 UDP packets with ``udp_length``, ``udpsum`` and ``valid``.

    ``udpsum`` is NULL when no checksum was sent (wire value 0) or fewer than
    ``udp_length`` bytes were captured; ``valid`` is ``udpsum = 0``.
    """
    ship_package(packets.sparkSession)
    udp = packets.filter((F.col("ip_version") == 4) & (F.col("protocol") == "UDP"))
    l4 = F.col("l4_offset")
    ip_off = l4 - F.col("ip_header_length")
    datagram = F.substring("frame", l4 + 1, F.col("udp_length"))
    addresses = F.substring("frame", ip_off + 13, F.lit(8))
    complete = (F.length(datagram) == F.col("udp_length")) & (F.length(addresses) == 8)
    sent = u16(F.hex(F.substring("frame", l4 + 7, F.lit(2))), 0) != 0
    udp = udp.withColumn("summed", _word_sum(F.when(complete & sent, F.concat(addresses, datagram))))
    total = F.col("summed") + 17 + F.col("udp_length").cast("long")
    udp = udp.withColumn("udpsum", (F.lit(0xFFFF) - _fold(total)).cast("int")).drop("summed")
    return udp.withColumn("valid", F.col("udpsum") == 0)


def checksum_failures_by_host(audit: DataFrame) -> DataFrame:
    """Per source address: packets with a right, wrong or unchecked sum."""
    return audit.groupBy("src").agg(
        F.count_if(F.col("valid")).alias("valid"),
        F.count_if(~F.col("valid")).alias("invalid"),
        F.count_if(F.col("valid").isNull()).alias("unchecked"),
    )
