"""Time bins over nanosecond timestamps.

Bins are epoch-aligned and half-open: ``bin = floor(ts_ns / width_ns)``.
Integer division is done in SQL (``div``) because nanosecond times exceed
the 53 bits a double holds exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NS_PER_SECOND = 1_000_000_000

#: Bin widths the reports support, by name.
WIDTHS = {"100ms": 100_000_000, "1s": NS_PER_SECOND}


def width_ns(width: str | int) -> int:
    """Width in nanoseconds from a name (``100ms``, ``1s``), a report mode
    (0 is 100 ms, 1 is 1 s) or a number of nanoseconds."""
    if isinstance(width, str):
        if width not in WIDTHS:
            raise ValueError(f"unknown bin width {width!r}; use one of {sorted(WIDTHS)}")
        return WIDTHS[width]
    if width in (0, 1):
        return (WIDTHS["100ms"], WIDTHS["1s"])[width]
    if width <= 0:
        raise ValueError("bin width must be positive")
    return int(width)


def floor_div(column: str, divisor: int) -> Column:
    """``floor(column / divisor)`` in exact integer arithmetic for a
    non-negative long column given by name."""
    return F.expr(f"`{column}` div {int(divisor)}")


def time_bin(width: str | int, column: str = "ts_ns") -> Column:
    """The bin number of each row's time."""
    return floor_div(column, width_ns(width))


def seconds_of(column: str = "ts_ns") -> Column:
    """Whole seconds of a nanosecond time."""
    return floor_div(column, NS_PER_SECOND)


def bin_start(bin_col: Column, width: str | int) -> Column:
    """Start of a bin as a UTC timestamp (microsecond precision)."""
    micros = bin_col * F.lit(width_ns(width) // 1000)
    return F.timestamp_micros(micros)


def bin_label(bin_col: Column, width: str | int) -> Column:
    """``HH:mm:ss.S`` for 100 ms bins, ``HH:mm:ss`` for 1 s bins (session
    time zone, which the jobs pin to UTC)."""
    pattern = "HH:mm:ss.S" if width_ns(width) < NS_PER_SECOND else "HH:mm:ss"
    return F.date_format(bin_start(bin_col, width), pattern)
