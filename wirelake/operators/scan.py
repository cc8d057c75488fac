"""Ordered scans within very long partitions, split across tasks.

A running aggregate over a whole capture file (the latest time seen so far,
the number of flush flags so far) is naturally a window partitioned by file.
A single file, however, may hold a large share of all records, and a window
puts a whole partition into one task.  These helpers split each partition
into fixed-size chunks of the ordering column and scan in two levels:

1. per chunk, one aggregate value (a tiny table: rows / chunk size);
2. an exclusive running aggregate over the chunks of each partition;
3. a running aggregate within each chunk, combined with the prefix of (2).

Every window then holds at most one chunk of rows, or the chunk summaries
of one partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of the ordering column per chunk.
DEFAULT_CHUNK = 1 << 16

_COMBINE = {"max": F.max, "sum": F.sum, "min": F.min}


def exclusive_running(
    df: DataFrame,
    partition_by: list[str],
    order_by: str,
    value: Column,
    how: str,
    out: str,
    chunk: int = DEFAULT_CHUNK,
) -> DataFrame:
    """Add ``out``: the ``how`` (``max``, ``min`` or ``sum``) of ``value`` over
    all earlier rows of the partition in ``order_by`` order (NULL, or 0 for
    sums, when there are none).  ``order_by`` must be a non-negative integer
    column that is unique within each partition."""
    agg = _COMBINE[how]
    tmp_chunk, tmp_value = "__chunk", "__value"
    rows = df.withColumns({tmp_chunk: F.expr(f"`{order_by}` div {int(chunk)}"), tmp_value: value})
    per_chunk = rows.groupBy(*partition_by, tmp_chunk).agg(agg(tmp_value).alias("__chunk_value"))
    over_chunks = Window.partitionBy(*partition_by).orderBy(tmp_chunk).rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_chunk.select(
        *partition_by, tmp_chunk, agg("__chunk_value").over(over_chunks).alias("__prefix")
    )
    within = Window.partitionBy(*partition_by, tmp_chunk).orderBy(order_by).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("__local", agg(tmp_value).over(within))
    joined = rows.join(prefix, [*partition_by, tmp_chunk], "left")
    if how == "sum":
        combined = F.coalesce(F.col("__prefix"), F.lit(0)) + F.coalesce(F.col("__local"), F.lit(0))
    elif how == "max":
        combined = F.greatest(F.col("__prefix"), F.col("__local"))
    else:
        combined = F.least(F.col("__prefix"), F.col("__local"))
    return joined.withColumn(out, combined).drop(tmp_chunk, tmp_value, "__local", "__prefix")
