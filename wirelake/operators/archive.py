"""Archive-level checks over capture-file listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_files(files: DataFrame) -> DataFrame:
    """Paths whose content equals that of at least one other path (empty
    files excepted): ``path, group_path, copies, bytes``.

    Files are grouped by the SHA-256 digest of their content plus its
    length, so only digests, not contents, cross the network.
    """
    keyed = files.filter(F.col("length") > 0).select(
        "path", F.col("length").alias("bytes"), F.sha2(F.col("content"), 256).alias("digest")
    )
    groups = keyed.groupBy("digest", "bytes").agg(
        F.count(F.lit(1)).alias("copies"), F.min("path").alias("group_path")
    ).filter(F.col("copies") > 1)
    return keyed.join(groups, ["digest", "bytes"]).select("path", "group_path", "copies", "bytes")
