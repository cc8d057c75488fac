"""Packet selections: time, host, direction, conversation, protocol, bytes.

Every predicate is built from Column values, never by pasting user text into
SQL.  Exact host matches and time ranges are plain comparisons, so on the
packet table they reach the Parquet scan as pushed filters (and the time
range also prunes date partitions); regular expressions cannot be pushed
down and are evaluated after the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirelake.functions.timebins import NS_PER_SECOND, seconds_of

TIME_FORMAT = "%Y-%m-%d %H:%M:%S"


def parse_utc(value: str | dt.datetime) -> dt.datetime:
    """A ``yyyy-MM-dd HH:mm:ss`` text or a datetime as an aware UTC datetime."""
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    return dt.datetime.strptime(value.strip(), TIME_FORMAT).replace(tzinfo=dt.timezone.utc)


def unix_seconds(value: str | dt.datetime) -> int:
    return int(parse_utc(value).timestamp())


def time_predicate(start: str | dt.datetime, end: str | dt.datetime) -> Column:
    """``start < whole second of ts_ns < end``, both ends exclusive.

    Written as a range on ``ts_ns`` itself so it is pushed to the scan:
    ``sec > a`` is ``ts_ns >= (a + 1) × 10^9`` and ``sec < b`` is
    ``ts_ns < b × 10^9``.  A date predicate on ``capture_date`` is added when
    the column exists, for partition pruning.
    """
    a, b = unix_seconds(start), unix_seconds(end)
    return (F.col("ts_ns") >= F.lit((a + 1) * NS_PER_SECOND)) & (F.col("ts_ns") < F.lit(b * NS_PER_SECOND))


def filter_time(packets: DataFrame, start: str | dt.datetime, end: str | dt.datetime) -> DataFrame:
    """Packets whose whole-second time lies strictly between the bounds."""
    cond = time_predicate(start, end)
    if "capture_date" in packets.columns:
        first = parse_utc(start).date()
        last = parse_utc(end).date()
        cond = cond & F.col("capture_date").between(F.lit(first), F.lit(last))
    return packets.filter(cond)


def regex_match(column: str, pattern: str) -> Column:
    """True when the column contains a match of ``pattern`` anywhere
    (unanchored); NULL text never matches."""
    return F.coalesce(F.col(column).rlike(pattern), F.lit(False))


def host_predicate(pattern: str, match: str = "regex") -> Column:
    """Source or destination matches the host pattern.

    ``regex`` is an unanchored regular expression, so ``10.20.0.5`` also
    matches ``10.20.0.59``; ``exact`` compares the address text.
    """
    if match == "exact":
        return F.coalesce((F.col("src") == pattern) | (F.col("dst") == pattern), F.lit(False))
    if match == "regex":
        return regex_match("src", pattern) | regex_match("dst", pattern)
    raise ValueError("match must be 'regex' or 'exact'")


def filter_host(packets: DataFrame, pattern: str, match: str = "regex") -> DataFrame:
    return packets.filter(host_predicate(pattern, match))


def filter_direction(packets: DataFrame, src_pattern: str, dst_pattern: str, match: str = "regex") -> DataFrame:
    """One direction: source matches one pattern and destination another."""
    if match == "exact":
        cond = F.coalesce((F.col("src") == src_pattern) & (F.col("dst") == dst_pattern), F.lit(False))
    else:
        cond = regex_match("src", src_pattern) & regex_match("dst", dst_pattern)
    return packets.filter(cond)


def conversation_predicate(a: str, b: str, a_port: int, b_port: int, match: str = "regex") -> Column:
    """A:a_port → B:b_port or B:b_port → A:a_port.  Hosts by pattern, ports
    by equality; there is no protocol test, and NULL ports never match."""

    def host(column: str, pattern: str) -> Column:
        if match == "exact":
            return F.coalesce(F.col(column) == pattern, F.lit(False))
        return regex_match(column, pattern)

    forward = host("src", a) & host("dst", b) & (F.col("src_port") == a_port) & (F.col("dst_port") == b_port)
    backward = host("src", b) & host("dst", a) & (F.col("src_port") == b_port) & (F.col("dst_port") == a_port)
    return F.coalesce(forward, F.lit(False)) | F.coalesce(backward, F.lit(False))


def filter_conversation(packets: DataFrame, a: str, b: str, a_port: int, b_port: int, match: str = "regex") -> DataFrame:
    return packets.filter(conversation_predicate(a, b, int(a_port), int(b_port), match))


def filter_protocol(packets: DataFrame, name: str = "TCP") -> DataFrame:
    """Packets whose protocol name equals ``name`` exactly."""
    return packets.filter(F.col("protocol") == name)


def bytes_predicate(offset: int, pattern: bytes) -> Column:
    """The frame holds ``pattern`` at 0-based ``offset`` (counted from the
    start of the frame, not the record header)."""
    n = len(pattern)
    return (F.length("frame") >= offset + n) & (F.substring("frame", offset + 1, n) == F.lit(bytes(pattern)))


def filter_bytes(records: DataFrame, offset: int, pattern: bytes) -> DataFrame:
    return records.filter(bytes_predicate(int(offset), bytes(pattern)))
