"""Exports proved by reading the written capture files back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirelake.plans.search import export_rows
from wirelake.sources.captures import capture_inventory, read_capture_dir, read_capture_files, write_captures


def checked_files(spark: SparkSession, path: str) -> DataFrame:
    """The capture files under ``path``, once all their headers prove right:
    nanosecond magic, Ethernet, and a snap length no frame exceeds."""
    files = read_capture_dir(spark, path)
    longest = read_capture_files(files).groupBy(F.col("capture_id").alias("path")).agg(F.max("cap_len").alias("longest"))
    right = (F.col("status") == "ok") & (F.col("ts_unit") == "ns") & (F.col("link_type") == 1) & (F.col("snaplen") >= F.coalesce("longest", F.lit(0)))
    wrong = capture_inventory(files).join(longest, "path", "left").where(~F.coalesce(right, F.lit(False))).select("path").take(5)
    if wrong:
        raise ValueError(f"damaged capture files: {[r.path for r in wrong]}")
    return files


def export_and_read_back(packets: DataFrame, path: str) -> DataFrame:
    """Write packets as capture files under the new folder ``path`` and return
    what those files hold: ``file, position, ts_ns, cap_len, orig_len, frame``.

    Packets without a whole record header are left out.
    """
    write_captures(export_rows(packets.where("ts_ns is not null and cap_len is not null")), path)
    found = read_capture_files(checked_files(packets.sparkSession, path))
    return found.select(F.col("capture_id").alias("file"), F.col("record_pos").alias("position"), "ts_ns", "cap_len", "orig_len", "frame")
