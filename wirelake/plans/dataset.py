"""Access to a capture dataset: the raw tables in one folder and the packet
table derived from them.

A dataset folder holds ``capture_records``, ``capture_files``, ``sensors``,
``search_requests`` and ``report_files`` as Parquet.  The packet table is
built from ``capture_records`` once, under the session's shared folder
(``spark.checkpoint.dir``), and every analytics job reads that table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wirelake.plans.ingest import ingest_sequence_records, path_fingerprint, publish_table
from wirelake.session import apply_job_conf, job_dir
from wirelake.sources.captures import rejected_files
from wirelake.sources.reports import quarantined_lines
from wirelake.sources.sequence import load_raw_records, quarantined_records, read_sequence_records


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def raw_records(spark: SparkSession, folder: str) -> DataFrame:
    """``capture_records`` read with its declared schema."""
    return load_raw_records(spark, table_path(folder, "capture_records"))


def sensors(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "sensors")


def records(spark: SparkSession, folder: str) -> DataFrame:
    """The typed records table of registered sensors (not decoded)."""
    apply_job_conf(spark)
    return read_sequence_records(raw_records(spark, folder), sensors(spark, folder))


def packet_table_path(spark: SparkSession, folder: str) -> str:
    inputs = [path_fingerprint(spark, table_path(folder, n)) for n in ("capture_records", "sensors")]
    return job_dir(spark, "packets", *inputs)


def set_aside(spark: SparkSession, folder: str, name: str, tables: tuple[str, ...], build: Callable[[], DataFrame]) -> DataFrame:
    """Rows that a job over ``tables`` does not use, with a ``reason``.

    They are written once for each input, as ``quarantine_<name>`` in the
    shared folder.
    """
    path = job_dir(spark, f"quarantine_{name}", *[path_fingerprint(spark, table_path(folder, t)) for t in tables])
    return publish_table(spark, lambda staging: build().write.parquet(staging), path)


def unregistered_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records of sensors that the registry lacks."""
    return set_aside(spark, folder, "records", ("capture_records", "sensors"), lambda: quarantined_records(raw_records(spark, folder), sensors(spark, folder)))


def rejected_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Capture files that cannot be read."""
    return set_aside(spark, folder, "captures", ("capture_files",), lambda: rejected_files(capture_files(spark, folder)))


def damaged_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of old reports that do not fit their header."""
    return set_aside(spark, folder, "report_lines", ("report_files",), lambda: quarantined_lines(load(spark, folder, "report_files")))


def packets(spark: SparkSession, folder: str) -> DataFrame:
    """The decoded packet table of the dataset, built on first use."""
    apply_job_conf(spark)
    path = packet_table_path(spark, folder)

    def build(staging: str) -> None:
        ingest_sequence_records(spark, raw_records(spark, folder), sensors(spark, folder), staging)

    return publish_table(spark, build, path)


def quarantine(spark: SparkSession, folder: str, window: tuple[str, str]) -> DataFrame:
    """Every record and file of the dataset that ingest sets aside, with its
    reason; written once per input, so later jobs find the same rows."""
    from wirelake.plans.quarantine import set_aside

    apply_job_conf(spark)
    inputs = [path_fingerprint(spark, table_path(folder, n)) for n in ("capture_records", "sensors", "capture_files")]

    def build(staging: str) -> None:
        rows = set_aside(raw_records(spark, folder), sensors(spark, folder), capture_files(spark, folder), window)
        rows.write.parquet(staging)

    return publish_table(spark, build, job_dir(spark, "quarantine", *inputs, *window))


def capture_files(spark: SparkSession, folder: str) -> DataFrame:
    """The capture-file archive listing (``path``, ``content``, ...)."""
    return load(spark, folder, "capture_files")


def capture_packet_table_path(spark: SparkSession, folder: str) -> str:
    return job_dir(spark, "capture_packets", path_fingerprint(spark, table_path(folder, "capture_files")))


def capture_packets(spark: SparkSession, folder: str) -> DataFrame:
    """The decoded packet table of the capture-file archive, built on first
    use."""
    from wirelake.plans.ingest import ingest_capture_files

    apply_job_conf(spark)
    path = capture_packet_table_path(spark, folder)

    def build(staging: str) -> None:
        ingest_capture_files(spark, capture_files(spark, folder), staging)

    return publish_table(spark, build, path)
