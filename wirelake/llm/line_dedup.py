"""Repeated runs of lines, by winnowing over line hashes.

Each window of consecutive lines is marked by the least of its line hashes, so
equal windows always have equal fingerprints and neighbouring windows mostly
share one.  Only windows whose fingerprint recurs are compared.  Joined to the
first place of the same window, every later one is a repeat; windows that
overlap or touch extend each other both ways into one run, which is deleted.
A line long enough to be told from chance is compared by itself as well.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wirelake.llm.scratch import stored

LAST_ID = (1 << 63) - 1


def _windows(rows: DataFrame, size: int, least_chars: int) -> DataFrame:
    """The windows of ``size`` lines from each non-blank line on: fingerprint,
    hash and place; ``last`` is null where too few lines follow.  ``line`` is
    the first line's hash if it has ``least_chars`` characters."""
    line = F.btrim(F.regexp_replace("line", r"\s+", " "))
    lines = (
        rows.select("id", "hash", F.posexplode(F.split("text", "\n")).alias("at", "line"))
        .select("id", "hash", "at", F.when(line != "", F.xxhash64(line)).alias("value"), (F.char_length(line) >= least_chars).alias("long"))
        .where("value is not null")
    )
    # Rows that repeat id and text rank equal, and look ahead by rank.
    text = Window.partitionBy("id", "hash").orderBy("at")
    ranked = lines.withColumn("rank", F.dense_rank().over(text))
    ahead = [Window.partitionBy("id", "hash").orderBy("rank").rangeBetween(k, k) for k in range(size)]
    values = [F.min("value").over(w) for w in ahead]
    spread = ranked.select("id", "hash", F.col("at").alias("first"), F.when(F.col("long"), F.col("value")).alias("line"), F.min("at").over(ahead[-1]).alias("last"), *(v.alias(f"value{k}") for k, v in enumerate(values)))
    names = [f"value{k}" for k in range(size)]
    return spread.select(
        reduce(F.least, [F.col(n) for n in names]).alias("fingerprint") if size > 1 else F.col("value0").alias("fingerprint"),
        F.xxhash64(*names).alias("window"),
        F.struct("id", "hash", "first").alias("place"),
        "last",
        "line",
    )


def _later(windows: DataFrame, *keys: str) -> DataFrame:
    """First and last line of each window that has an equal one before it."""
    first = windows.groupBy(*keys).agg(F.min("place").alias("origin"), F.max("place").alias("latest")).where("origin != latest").drop("latest")
    return windows.join(first, list(keys)).where("place > origin").select("place.*", "last")


def _repeated_runs(rows: DataFrame, size: int, least_chars: int) -> DataFrame:
    """Per text the first and last line of each run to delete, in order."""
    found = stored(_windows(rows, size, least_chars), "windows")
    windows = found.where("last is not null").drop("line")
    recurring = windows.groupBy("fingerprint").agg(F.min("place").alias("a"), F.max("place").alias("b")).where("a != b").select("fingerprint")
    known = windows.join(recurring, "fingerprint", "left_semi")
    repeats = _later(known, "fingerprint", "window")
    if size > 1:
        repeats = repeats.unionByName(_later(found.where("line is not null").select("line", "place", F.col("place.first").alias("last")), "line"))
    text = Window.partitionBy("id", "hash").orderBy("first", "last")
    reached = F.max("last").over(text.rowsBetween(Window.unboundedPreceding, 0))
    repeats = repeats.withColumn("reached", reached)
    begins = F.coalesce(F.col("first") > F.lag("reached").over(text) + 1, F.lit(True))
    ends = F.coalesce(F.lead("first").over(text) > F.col("reached") + 1, F.lit(True))
    edges = repeats.withColumn("begins", begins).withColumn("ends", ends).where("begins or ends")
    return edges.groupBy("id", "hash").agg(
        F.array_sort(F.collect_list(F.when(F.col("begins"), F.col("first")))).alias("from"),
        F.array_sort(F.collect_list(F.when(F.col("ends"), F.col("reached")))).alias("to"),
    )


def without_repeated_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 3, least_chars: int = 20) -> DataFrame:
    """``documents`` without the lines that occurred before, in a document with
    a smaller id or earlier in the same text.

    A line of fewer than ``least_chars`` characters, such as a closing bracket
    or a one-word answer, may recur by chance: it goes only as part of a run
    of ``size`` or more lines that all occurred before in that order.
    Lines end at a line feed and are compared with white space folded; blank
    lines don't count and go only inside a run.  All rows and columns stay; a
    null text stays null, and one whose lines all go becomes empty.  Rows that
    repeat an id and its text are cleaned alike; a null id counts as the
    largest.
    """
    row_id = F.coalesce(F.col(id_column).cast("long"), F.lit(LAST_ID))
    rows = documents.select(row_id.alias("id"), F.xxhash64(text_column).alias("hash"), F.col(text_column).alias("text"), F.struct("*").alias("row"))
    runs = _repeated_runs(rows.select("id", "hash", "text"), size, least_chars)
    lines = F.split("text", "\n")
    kept = F.zip_with(
        F.concat(F.array(F.lit(-1)), "to"),
        F.concat("from", F.array(F.size(lines))),
        lambda before, after: F.slice(lines, before + 2, after - before - 1),
    )
    cleaned = F.when(F.col("from").isNull(), F.col("text")).otherwise(F.array_join(F.flatten(kept), "\n"))
    joined = rows.join(runs, ["id", "hash"], "left").select("row", cleaned.alias("cleaned"))
    return joined.select(*(F.col("cleaned").alias(c) if c == text_column else F.col(f"row.`{c}`") for c in documents.columns))
