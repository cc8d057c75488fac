"""Throughput and retransmission reports with gap filling and CSV output.

A report is a DataFrame with one row per bin from the start of the second
(100 ms bins) or minute (1 s bins) holding the earliest packet through the
last occupied bin, zeros in empty bins.  The bin range is generated in
chunks: a single row explodes into chunk numbers, the chunks are spread over
tasks, and each task explodes its own bins, so no task ever generates the
whole range.

Reports are bounded by their time window (a day is 864,000 bins of 100 ms),
so the CSV writers may put each report in one file, written by one task in
bin order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wirelake.functions.timebins import NS_PER_SECOND, bin_label, bin_start, width_ns
from wirelake.operators.filters import parse_utc
from wirelake.operators.traffic import (
    rate_cell,
    rate_pct,
    retransmission_counts,
    segment_counts,
    throughput_per_bin,
)
from wirelake.session import stored

#: Bins per generated chunk when filling gaps.
FILL_CHUNK_BINS = 36_000

Window = tuple[str | dt.datetime, str | dt.datetime]


def window_predicate(window: Window | None) -> Column:
    """``ts_ns`` within the half-open UTC window (TRUE when no window)."""
    if window is None:
        return F.lit(True)
    start = int(parse_utc(window[0]).timestamp()) * NS_PER_SECOND
    end = int(parse_utc(window[1]).timestamp()) * NS_PER_SECOND
    return (F.col("ts_ns") >= F.lit(start)) & (F.col("ts_ns") < F.lit(end))


def fill_alignment(width: str | int) -> int:
    """Bins from the start of the fill unit: a second for sub-second bins,
    a minute for 1 s bins and wider."""
    w = width_ns(width)
    unit = NS_PER_SECOND if w < NS_PER_SECOND else 60 * NS_PER_SECOND
    return max(unit // w, 1)


def fill_bins(series: DataFrame, width: str | int, defaults: dict[str, object]) -> DataFrame:
    """Every bin of the filled range joined to ``series`` (``bin`` plus value
    columns), with ``defaults`` in empty bins.  Empty series, empty result."""
    series = stored(series, "series")  # small, and read more than once from here on
    align = fill_alignment(width)
    chunk = FILL_CHUNK_BINS
    extent = series.agg(F.min("bin").alias("lo"), F.max("bin").alias("hi")).filter(F.col("lo").isNotNull())
    extent = extent.select(F.expr(f"(lo div {align}) * {align}").alias("lo"), "hi")
    chunks = extent.select(
        "lo", "hi", F.explode(F.sequence(F.expr(f"lo div {chunk}"), F.expr(f"hi div {chunk}"))).alias("c")
    ).repartition("c")
    bins = chunks.select(
        F.explode(
            F.sequence(
                F.greatest(F.col("c") * chunk, F.col("lo")),
                F.least(F.col("c") * chunk + (chunk - 1), F.col("hi")),
            )
        ).alias("bin")
    )
    full = bins.join(series, "bin", "left")
    return full.select(
        "bin", *[F.coalesce(F.col(name), F.lit(value)).alias(name) for name, value in defaults.items()]
    )


def with_labels(df: DataFrame, width: str | int) -> DataFrame:
    return df.withColumns({"bin_start": bin_start(F.col("bin"), width), "label": bin_label(F.col("bin"), width)})


def throughput_report(packets: DataFrame, width: str | int, window: Window | None) -> DataFrame:
    """``bin, bin_start, label, bytes, packets`` with empty bins filled."""
    series = throughput_per_bin(packets.filter(window_predicate(window)), width)
    filled = fill_bins(series, width, {"bytes": 0, "packets": 0})
    return with_labels(filled, width).select(
        "bin", "bin_start", "label", F.col("bytes").cast("long"), F.col("packets").cast("long")
    )


def retransmission_report(packets: DataFrame, width: str | int, window: Window | None) -> DataFrame:
    """``bin, bin_start, label, duplicate_packets, tcp_packets, rate_pct, cell``
    over TCP packets, with empty bins filled (``cell`` is ``0`` there)."""
    tcp = packets.filter(window_predicate(window))
    counts = retransmission_counts(segment_counts(tcp, width))
    filled = fill_bins(counts, width, {"duplicate_packets": 0, "tcp_packets": 0})
    rate = rate_pct(F.col("duplicate_packets"), F.col("tcp_packets"))
    return (
        with_labels(filled, width)
        .withColumn("rate_pct", rate)
        .select(
            "bin", "bin_start", "label",
            F.col("duplicate_packets").cast("long"), F.col("tcp_packets").cast("long"), "rate_pct",
            rate_cell(F.col("rate_pct"), F.col("tcp_packets")).alias("cell"),
        )
    )


def _write_lines(lines: DataFrame, header: str, path: str, legacy: bool) -> None:
    """Write ``order, line`` rows as one text file: header first, then lines
    in order.  ``legacy`` ends lines with a bare CR, as old reports did."""
    spark = lines.sparkSession
    head = spark.createDataFrame([(-1, header)], "order long, line string")
    out = head.unionByName(lines.select(F.col("order").cast("long"), "line")).orderBy("order").coalesce(1)
    writer = out.select("line").write.mode("overwrite")
    if legacy:
        writer = writer.option("lineSep", "\r")
    writer.text(path)


def series_header(width: str | int) -> str:
    return ",time_100ms" if width_ns(width) < NS_PER_SECOND else ",time_s"


def write_series_csv(report: DataFrame, value: str, width: str | int, path: str, legacy: bool = False) -> None:
    """Long layout: ``label,value`` per filled bin under ``,time_100ms`` or
    ``,time_s``."""
    lines = report.select(
        F.col("bin").alias("order"), F.concat_ws(",", F.col("label"), F.col(value).cast("string")).alias("line")
    )
    _write_lines(lines, series_header(width), path, legacy)


def matrix_layout(width: str | int) -> tuple[int, list[str], str]:
    """Slots per row, slot column names, and the row label pattern."""
    if width_ns(width) < NS_PER_SECOND:
        return 10, [f"{i * 100}-{(i + 1) * 100}" for i in range(10)], "HH:mm:ss"
    return 60, [f"{i}-{i + 1}s" for i in range(60)], "HH:mm"


def matrix_report(report: DataFrame, value: str, width: str | int) -> DataFrame:
    """Reshape a filled report into one row per second (100 ms bins, 10
    slots) or per minute (1 s bins, 60 slots).  Slots after the last bin are
    ``0``.  Columns: ``row, label`` and one string column per slot."""
    slots, names, pattern = matrix_layout(width)
    w = width_ns(width)
    keyed = report.select(
        F.expr(f"bin div {slots}").alias("row"),
        F.expr(f"pmod(bin, {slots})").cast("int").alias("slot"),
        F.col(value).cast("string").alias("v"),
    )
    wide = keyed.groupBy("row").pivot("slot", list(range(slots))).agg(F.first("v"))
    label = F.date_format(F.timestamp_micros(F.col("row") * F.lit(slots * w // 1000)), pattern)
    return wide.select(
        "row", label.alias("label"),
        *[F.coalesce(F.col(str(i)), F.lit("0")).alias(names[i]) for i in range(slots)],
    )


def write_matrix_csv(report: DataFrame, value: str, width: str | int, path: str, legacy: bool = False) -> None:
    """Matrix layout CSV: header ``,0-100,…`` or ``,0-1s,…``, a row per
    second or minute, the last row kept and zero-padded."""
    _, names, _ = matrix_layout(width)
    wide = matrix_report(report, value, width)
    lines = wide.select(F.col("row").alias("order"), F.concat_ws(",", "label", *names).alias("line"))
    _write_lines(lines, "," + ",".join(names), path, legacy)


def read_report_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line_no`` (from 1) and ``line`` of a report written by this module.

    A report is bounded by its time window and is one file, read whole.
    """
    lines = F.split(F.regexp_replace("value", r"\n\z", ""), "\n")
    found = spark.read.text(path, wholetext=True).where("value != ''").select(F.posexplode(lines).alias("n", "line"))
    return found.select((F.col("n") + 1).cast("long").alias("line_no"), "line")
