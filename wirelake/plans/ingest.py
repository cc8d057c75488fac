"""Ingest jobs: raw captures → the decoded packet table.

The packet table is Parquet, partitioned by the UTC date of ``ts_ns``
(``capture_date``) and sorted by time within files, so time filters prune
partitions and skip row groups.  Every analytics job reads this table rather
than decoding raw bytes again.

Ingest is idempotent: a run appends only records whose
``(capture_id, record_pos)`` is not in the table yet, so running again on the
same or overlapping input, or after a stop, leaves each record once.  Spark
commits an append as a whole job, so a stopped run leaves nothing behind and
a rerun finishes the work.  Inputs are only read, never moved or changed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirelake.operators.decode import PACKET_COLUMNS, decode_packets
from wirelake.sources.sequence import quarantined_records, read_sequence_records

#: Partition column of the packet table.
DATE_COLUMN = "capture_date"

#: Most distinct dates an append looks up one by one; beyond it the key
#: check reads the whole table's keys.
MAX_PRUNED_DATES = 10_000

KEY = ["capture_id", "record_pos"]


def with_capture_date(df: DataFrame) -> DataFrame:
    """Add the UTC date of ``ts_ns`` (NULL when the time is unknown)."""
    seconds = F.expr("ts_ns div 1000000000")
    return df.withColumn(DATE_COLUMN, F.to_date(F.timestamp_seconds(seconds)))


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds data, whether or not a job marked its end.

    A writer that was stopped, or leaves no ``_SUCCESS`` file, still left
    rows that later runs must keep and not load again.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return False
    return any(s.getPath().getName()[0] not in "_." for s in fs.listStatus(hadoop_path))


def new_rows(rows: DataFrame, table: DataFrame) -> DataFrame:
    """The rows of ``rows`` whose key is not yet in ``table``.

    Only the key columns of the table are read, and only from the date
    partitions the new rows fall in.
    """
    existing = table.select(DATE_COLUMN, *KEY)
    dates = rows.select(DATE_COLUMN).distinct().limit(MAX_PRUNED_DATES + 1).collect()
    if len(dates) <= MAX_PRUNED_DATES:
        values = [r[0] for r in dates if r[0] is not None]
        keep = F.col(DATE_COLUMN).isin(values)
        if any(r[0] is None for r in dates):
            keep = keep | F.col(DATE_COLUMN).isNull()
        existing = existing.filter(keep)
    return rows.join(existing.select(*KEY), KEY, "left_anti")


def placed_by_time(rows: DataFrame, sort_column: str = "ts_ns") -> DataFrame:
    """Rows (with ``capture_date``) spread by date and time, so that files hold
    contiguous time ranges whatever the skew of sensors or files."""
    return rows.repartitionByRange(DATE_COLUMN, sort_column)


def write_placed(placed: DataFrame, table_path: str, sort_column: str = "ts_ns") -> None:
    """Append rows that are already spread, sorted by time within each file."""
    placed.sortWithinPartitions(DATE_COLUMN, sort_column).write.mode("append").partitionBy(DATE_COLUMN).parquet(table_path)


def append_table(spark: SparkSession, rows: DataFrame, table_path: str, sort_column: str = "ts_ns") -> None:
    """Append ``rows`` (with ``capture_date``) to the table at ``table_path``."""
    write_placed(placed_by_time(rows, sort_column), table_path, sort_column)


def _missing(spark: SparkSession, rows: DataFrame, table_path: str) -> DataFrame:
    """The rows, with their date, that the table at ``table_path`` lacks."""
    rows = with_capture_date(rows)
    return new_rows(rows, spark.read.parquet(table_path)) if table_exists(spark, table_path) else rows


def ingest_packets(spark: SparkSession, packets: DataFrame, table_path: str) -> DataFrame:
    """Append decoded packets to the packet table, skipping records already
    there, and return the table."""
    append_table(spark, _missing(spark, packets, table_path), table_path)
    return spark.read.parquet(table_path)


def ingest_records(
    spark: SparkSession, records: DataFrame, table_path: str, decode: Callable[[DataFrame], DataFrame] = decode_packets
) -> DataFrame:
    """Decode typed records and append them as :func:`ingest_packets` does.

    Records are looked up and spread by time before they are decoded.  To find
    even time ranges Spark reads its input an extra time; this way each new
    record is decoded only once, and known ones never.
    """
    placed = placed_by_time(_missing(spark, records, table_path))
    write_placed(with_capture_date(decode(placed.drop(DATE_COLUMN))), table_path)
    return spark.read.parquet(table_path)


def ingest_sequence_records(
    spark: SparkSession, raw: DataFrame, sensors: DataFrame, table_path: str, quarantine_path: str | None = None
) -> DataFrame:
    """Decode SequenceFile records and append them to the packet table.

    Records of sensors missing from the registry are written to
    ``quarantine_path`` (when given) with a reason instead of the table.
    Returns the packet table.
    """
    table = ingest_records(spark, read_sequence_records(raw, sensors), table_path)
    if quarantine_path:
        add_to_quarantine(spark, quarantined_records(raw, sensors), quarantine_path)
    return table


def add_to_quarantine(spark: SparkSession, rejected: DataFrame, path: str) -> None:
    """Append records set aside, with their reason, that ``path`` lacks."""
    if table_exists(spark, path):
        rejected = rejected.join(spark.read.parquet(path).select(*KEY), KEY, "left_anti")
    rejected.write.mode("append").parquet(path)


def publish_table(spark: SparkSession, build, table_path: str) -> DataFrame:
    """Build a table once and publish it atomically at ``table_path``.

    ``build(staging_path)`` writes the table to a fresh staging folder beside
    the target, which is then renamed into place.  When another run has
    already published the table, the staging copy is removed and the
    published one is used.
    """
    if not table_exists(spark, table_path):
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        target = jvm.org.apache.hadoop.fs.Path(table_path)
        fs = target.getFileSystem(conf)
        fs.mkdirs(target.getParent())
        staging_path = f"{table_path}.staging-{uuid.uuid4().hex[:12]}"
        build(staging_path)
        staging = jvm.org.apache.hadoop.fs.Path(staging_path)
        # Some file systems move the staging folder into a target that appeared meanwhile.
        nested = jvm.org.apache.hadoop.fs.Path(target, staging.getName())
        if not fs.rename(staging, target):
            fs.delete(staging, True)
        elif fs.exists(nested):
            fs.delete(nested, True)
    return spark.read.parquet(table_path)


def path_fingerprint(spark: SparkSession, path: str) -> str:
    """Path, size and newest time of an input's files, on any file system, so
    that a changed input gets a new derived table."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return path
    files, newest, size, count = fs.listFiles(root, True), 0, 0, 0
    while files.hasNext():
        status = files.next()
        newest, size, count = max(newest, status.getModificationTime()), size + status.getLen(), count + 1
    return f"{path}:{count}:{size}:{newest}"


def decode_capture_records(records: DataFrame) -> DataFrame:
    """Decode framed capture-file records; a cut last record is
    ``truncated`` whatever its bytes decode to."""
    packets = decode_packets(records, keep=("cut",))
    status = F.when(F.col("cut"), F.lit("truncated")).otherwise(F.col("decode_status"))
    return packets.withColumn("decode_status", status).drop("cut")


def ingest_capture_files(
    spark: SparkSession, files: DataFrame, table_path: str, rejected_path: str | None = None
) -> DataFrame:
    """Validate, frame and decode a capture-file listing and append the
    packets to the packet table; rejected files are written with a reason to
    ``rejected_path`` when given.  Returns the table."""
    from wirelake.sources.captures import read_capture_files, rejected_files

    table = ingest_records(spark, read_capture_files(files), table_path, decode_capture_records)
    if rejected_path:
        rejected_files(files).write.mode("overwrite").parquet(rejected_path)
    return table
