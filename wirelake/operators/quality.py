"""Data-quality audits of capture records and archives."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirelake.operators.scan import exclusive_running
from wirelake.operators.filters import parse_utc
from wirelake.functions.timebins import NS_PER_SECOND

#: Seconds values a capture clock can plausibly write: from 1 up to (but not
#: including) 2^31, where signed 32-bit clocks wrap.
SECONDS_LIMIT = 1 << 31


def valid_seconds() -> F.Column:
    return (F.col("ts_sec") >= 1) & (F.col("ts_sec") < SECONDS_LIMIT)


def duplicate_records(raw: DataFrame) -> DataFrame:
    """``(file_path, key)`` pairs loaded more than once, with the number of
    copies and whether all copies are equal in every column.  Equality is
    tested with min = max per column, a plain aggregation with no sets."""
    return (
        raw.groupBy("file_path", "key")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            (
                (F.min("sensor") == F.max("sensor"))
                & (F.min("value") == F.max("value"))
                & (F.count("sensor") == F.count(F.lit(1)))
                & (F.count("value") == F.count(F.lit(1)))
            ).alias("identical"),
        )
        .filter(F.col("copies") > 1)
    )


def late_records(records: DataFrame, threshold_ns: int = NS_PER_SECOND) -> DataFrame:
    """Records that arrive in their file after a record timestamped more
    than ``threshold_ns`` later.  Records with implausible seconds are ignored
    both as earlier records and as candidates."""
    ok = records.filter(valid_seconds()).select("capture_id", "record_pos", "ts_ns")
    scanned = exclusive_running(ok, ["capture_id"], "record_pos", F.col("ts_ns"), "max", "prior_max")
    return (
        scanned.withColumn("lateness_ns", F.col("prior_max") - F.col("ts_ns"))
        .filter(F.col("lateness_ns") > threshold_ns)
        .select("capture_id", "record_pos", "ts_ns", "lateness_ns")
    )


def capture_time_coverage(records: DataFrame) -> DataFrame:
    """Per capture file: record count, time span of plausible times, and the
    number of records older than the record just before them.

    The predecessor is found with an equi-join on ``record_pos - 1``, which
    spreads over tasks by key however large one file is.
    """
    cur = records.select("capture_id", "sensor", "record_pos", "ts_ns", "ts_sec")
    prev = records.select(
        "capture_id", (F.col("record_pos") + 1).alias("record_pos"), F.col("ts_ns").alias("prev_ts_ns")
    )
    joined = cur.join(prev, ["capture_id", "record_pos"], "left")
    plausible = valid_seconds()
    return joined.groupBy("capture_id").agg(
        F.first("sensor").alias("sensor"),
        F.count(F.lit(1)).alias("records"),
        F.min(F.when(plausible, F.col("ts_ns"))).alias("first_ts_ns"),
        F.max(F.when(plausible, F.col("ts_ns"))).alias("last_ts_ns"),
        F.count_if(F.col("ts_ns") < F.col("prev_ts_ns")).alias("out_of_order"),
    )


def timestamp_anomalies(records: DataFrame, start: str | dt.datetime, end: str | dt.datetime) -> DataFrame:
    """Records whose seconds field lies outside ``[start, end)`` UTC, with a
    reason: ``zero``, ``beyond_2038`` (seconds ≥ 2^31) or ``out_of_range``."""
    lo = int(parse_utc(start).timestamp())
    hi = int(parse_utc(end).timestamp())
    s = F.col("ts_sec")
    reason = (
        F.when(s == 0, F.lit("zero")).when(s >= SECONDS_LIMIT, F.lit("beyond_2038")).otherwise(F.lit("out_of_range"))
    )
    return records.filter((s < lo) | (s >= hi)).select(
        "capture_id", "record_pos", "sensor", s.alias("seconds"), reason.alias("reason")
    )


def truncated_capture_audit(records: DataFrame, sensors: DataFrame) -> DataFrame:
    """Per registered sensor: records cut by the snap length and bytes lost."""
    cut = F.col("cap_len") < F.col("orig_len")
    per_sensor = records.groupBy("sensor").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(cut).alias("truncated"),
        F.coalesce(F.sum(F.when(cut, F.col("orig_len") - F.col("cap_len"))), F.lit(0)).cast("long").alias("lost_bytes"),
        F.max("cap_len").alias("max_cap_len"),
    )
    return per_sensor.join(sensors.select("sensor", "snaplen"), "sensor", "inner")
