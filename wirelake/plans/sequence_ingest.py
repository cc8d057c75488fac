"""SequenceFiles on shared storage → the versioned packet table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wirelake.operators.decode import decode_packets
from wirelake.plans.ingest import add_to_quarantine
from wirelake.plans.versions import merge_packets
from wirelake.session import stored
from wirelake.sources.sequence import load_sequence_files, located_records, quarantined_records, read_sequence_records


def ingest_sequence_files(spark: SparkSession, folder: str, sensors: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Append the records of all SequenceFiles under ``folder`` that the packet
    table lacks, and return the table.

    Files lie in ``sensor=<name>/file=<name>`` folders and are only read.
    Records of unregistered sensors go to ``quarantine_path`` with a reason.
    Running again, also after new files came or a run was stopped, leaves each
    record once.
    """
    raw = stored(located_records(load_sequence_files(spark, f"{folder}/sensor=*/file=*/*")), "sequence_records")
    add_to_quarantine(spark, quarantined_records(raw, sensors), quarantine_path)
    return merge_packets(spark, decode_packets(read_sequence_records(raw, sensors)), table_path, replace=False)
