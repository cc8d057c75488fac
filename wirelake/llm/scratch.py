"""Tables that jobs write between their steps, in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from wirelake.session import shared_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A new path for one run's intermediate table."""
    return f"{shared_dir(spark)}/wirelake/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, which cuts lineage
    and lets a lost executor's work be read again instead of redone."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
