"""Column expressions that read fixed-width fields out of binary columns.

Every reader here is a native Spark expression (substring, hex, conv), so a
decode stays inside whole-stage code generation and never leaves the JVM.

Two conventions hold throughout:

* Offsets are 0-based byte offsets and may be Columns, so a field whose
  position depends on an earlier header (VLAN tags, IP options) is read the
  same way as a fixed one.
* A read that would run past the end of the bytes gives NULL.  Spark's
  ``substring`` quietly returns a shorter slice when a range is partly past
  the end, which would decode to a wrong number, so every reader checks the
  length first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrInt = Column | int


def _lit(value: ColumnOrInt) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def _digits(hex_text: Column, start: Column, n: int) -> Column:
    """``n`` digits of hex text from the 0-based ``start``.

    Digits are single bytes, so they are sliced as such; slicing text counts
    its characters from the beginning each time.
    """
    return F.substring(hex_text.cast("binary"), start.cast("int") + 1, F.lit(n)).cast("string")


def _n_digits(hex_text: Column) -> Column:
    return F.length(hex_text.cast("binary"))


def hex_prefix(data: Column, n_bytes: int) -> Column:
    """Upper-case hex text of the first ``n_bytes`` bytes (fewer if shorter).

    Header fields are then read from this short string, so the hex work is
    bounded by the header size and never touches the payload.
    """
    return F.hex(F.substring(data, 1, n_bytes))


def hex_uint(hex_text: Column, offset: ColumnOrInt, n_bytes: int) -> Column:
    """Big-endian unsigned integer of ``n_bytes`` (at most 7) at byte ``offset``
    of the bytes whose hex text is ``hex_text``; NULL when out of range."""
    off = _lit(offset)
    end_chars = (off + n_bytes) * 2
    value = F.conv(_digits(hex_text, off * 2, n_bytes * 2), 16, 10).cast("long")
    return F.when(off.isNotNull() & (off >= 0) & (_n_digits(hex_text) >= end_chars), value)


def hex_uint_le(hex_text: Column, offset: ColumnOrInt, n_bytes: int) -> Column:
    """Little-endian unsigned integer of ``n_bytes`` at byte ``offset``.

    The byte order is reversed on the hex text, two characters per byte,
    because ``reverse`` on binary treats the bytes as UTF-8 text.
    """
    off = _lit(offset)
    parts = [_digits(hex_text, (off + i) * 2, 2) for i in reversed(range(n_bytes))]
    value = F.conv(F.concat(*parts), 16, 10).cast("long")
    return F.when(off.isNotNull() & (off >= 0) & (_n_digits(hex_text) >= (off + n_bytes) * 2), value)


def byte_at(hex_text: Column, offset: ColumnOrInt) -> Column:
    """Unsigned byte at ``offset`` as an int."""
    return hex_uint(hex_text, offset, 1).cast("int")


def u16(hex_text: Column, offset: ColumnOrInt) -> Column:
    """Big-endian unsigned 16-bit value at ``offset`` as an int."""
    return hex_uint(hex_text, offset, 2).cast("int")


def u32(hex_text: Column, offset: ColumnOrInt) -> Column:
    """Big-endian unsigned 32-bit value at ``offset`` as a long."""
    return hex_uint(hex_text, offset, 4)


def ipv4_text(hex_text: Column, offset: ColumnOrInt) -> Column:
    """Dotted-quad text of the 4 bytes at ``offset``; NULL when cut short."""
    off = _lit(offset)
    octets = [F.conv(_digits(hex_text, (off + i) * 2, 2), 16, 10) for i in range(4)]
    return F.when(_n_digits(hex_text) >= (off + 4) * 2, F.concat_ws(".", *octets))


def ipv6_text(hex_text: Column, offset: ColumnOrInt) -> Column:
    """IPv6 text of the 16 bytes at ``offset``: eight lower-case hex groups
    without leading zeros and without ``::`` compression, e.g.
    ``2001:db8:0:0:0:0:0:1``, or dotted if it stands for an IPv4 address;
    NULL when cut short."""
    off = _lit(offset)
    groups = [F.conv(_digits(hex_text, (off + 2 * i) * 2, 4), 16, 16) for i in range(8)]
    mapped = _digits(hex_text, off * 2, 24) == "0" * 20 + "FFFF"
    text = F.when(mapped, ipv4_text(hex_text, off + 12)).otherwise(F.lower(F.concat_ws(":", *groups)))
    return F.when(_n_digits(hex_text) >= (off + 16) * 2, text)


def to_hex_lower(data: Column) -> Column:
    """Two lower-case hex digits per byte, leading zeros kept."""
    return F.lower(F.hex(data))


def u32_le_bytes(value: Column) -> Column:
    """A value in [0, 2^32) as 4 little-endian bytes."""
    h = F.lpad(F.hex(value.cast("long")), 8, "0")
    return F.unhex(
        F.concat(F.substring(h, 7, 2), F.substring(h, 5, 2), F.substring(h, 3, 2), F.substring(h, 1, 2))
    )
