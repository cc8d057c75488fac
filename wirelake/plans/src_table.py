"""``src`` as a lasting table that later sessions search by name.

The rows lie in a folder of date partitions.  The catalog holds a table over
that folder, which also keeps each record's key, and the 18-column view ``src``
over the table.  With a lasting catalog both names outlive the session.  With a
catalog in memory, ``create_src`` declares them again over the same folder, and
the rows are there without loading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wirelake.operators.views import SRC_COLUMNS, src_view
from wirelake.plans.ingest import DATE_COLUMN, KEY, append_table, new_rows, table_exists, with_capture_date


def create_src(spark: SparkSession, location: str, database: str = "default") -> None:
    """Declare ``src`` and its table in ``database`` unless they exist.

    Rows already under ``location`` belong to it.  A database is made if it is
    missing, and has its own folder there.
    """
    columns = ", ".join(f"{name} {kind}" for name, kind in SRC_COLUMNS)
    records = f"{database}.src_records"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}/database'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {records} ({columns}, capture_id string, record_pos bigint, {DATE_COLUMN} date) "
        f"USING parquet PARTITIONED BY ({DATE_COLUMN}) LOCATION '{location}/records'"
    )
    if table_exists(spark, f"{location}/records"):
        spark.catalog.recoverPartitions(records)
    spark.sql(f"CREATE VIEW IF NOT EXISTS {database}.src AS SELECT {', '.join(name for name, _ in SRC_COLUMNS)} FROM {records}")


def load_src(spark: SparkSession, packets: DataFrame, location: str, database: str = "default") -> None:
    """Add the packets that ``src`` lacks, by capture and place in it."""
    create_src(spark, location, database)
    records = f"{database}.src_records"
    rows = src_view(with_capture_date(packets), (*KEY, DATE_COLUMN))
    append_table(spark, new_rows(rows, spark.table(records)), f"{location}/records", "ts_usec")
    spark.catalog.recoverPartitions(records)
    spark.catalog.refreshTable(records)
