"""Many overlapping capture files → one file per link type and minute."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirelake.operators.views import capture_record
from wirelake.sources.captures import read_capture_dir, read_capture_files, write_named_captures

MINUTE_NS = 60 * 10**9


def without_stored_twice(files: DataFrame) -> DataFrame:
    """Of capture files with equal content, the one whose path sorts first.

    Only digests are compared across the cluster.
    """
    digests = files.select("path", F.sha2("content", 256).alias("digest"), "length")
    return files.join(digests.groupBy("digest", "length").agg(F.min("path").alias("path")).select("path"), "path", "left_semi")


def merge_archive(files: DataFrame, path: str) -> DataFrame:
    """Write the records of a capture-file listing to the new folder ``path`` and
    return what the new files hold.

    Each file holds one link type and one UTC minute, in order of time, old path
    and old place, so the order of reading does not matter.  Equal records of
    different files all stay.  Returns ``link_type, minute, position`` (from 0 in
    the new file), ``ts_ns, cap_len, orig_len`` and ``frame``.  The old files are
    only read.
    """
    records = read_capture_files(without_stored_twice(files))
    name = F.format_string("link%d-minute%d", F.col("link_type"), F.expr(f"ts_ns div {MINUTE_NS}"))
    write_named_captures(records.select("capture_id", "record_pos", "ts_ns", "link_type", "cap_len", capture_record().alias("record"), name.alias("file")), path)
    found = read_capture_files(read_capture_dir(files.sparkSession, path))
    minute = F.regexp_extract("capture_id", r"minute(\d+)\.pcap$", 1).cast("long")
    return found.where("capture_id like '%/link%'").select(
        "link_type", F.timestamp_seconds(minute * 60).alias("minute"), F.col("record_pos").alias("position"), "ts_ns", "cap_len", "orig_len", "frame"
    )
