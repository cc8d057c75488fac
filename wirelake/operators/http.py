"""HTTP header tables from reassembled port-80 TCP streams.

Only the first message of each reassembled batch is read: the start line is
dropped and header lines run to the first empty line.  Each line splits at
its first colon; names are lower-cased with a ``header_`` prefix.  The
comma-joined name list keeps repeats in wire order; the map keeps the last
value of each name.  A block with no terminating empty line, or a header
line without a colon, gives NULL headers.

All of it is native string and array expressions over the payload read as
ISO-8859-1 (every byte is a character, so no input fails to decode).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STREAM_KEY = ["capture_id", "src", "dst", "src_port", "dst_port", "batch"]


def http_headers(streams: DataFrame, port: int = 80) -> DataFrame:
    """``kind`` (``response`` from ``port``, ``request`` to it),
    ``http_headers`` and ``headers`` per non-empty reassembled batch."""
    df = streams.filter(F.length("payload") > 0)
    kind = F.when(F.col("src_port") == port, F.lit("response")).when(F.col("dst_port") == port, F.lit("request"))
    df = df.withColumn("kind", kind).filter(F.col("kind").isNotNull())
    text = F.decode(F.col("payload"), "ISO-8859-1")
    block = F.regexp_extract(text, r"(?s)^(.*?)\r?\n\r?\n", 1)
    has_end = text.rlike(r"(?s)^.*?\r?\n\r?\n")
    df = df.withColumns({"block": F.when(has_end, block), "text_ok": has_end})
    lines = F.split(F.col("block"), r"\r?\n")
    header_lines = F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0)))
    df = df.withColumn("hl", F.when(F.col("text_ok"), header_lines))
    names = F.transform(
        "hl", lambda line: F.concat(F.lit("header_"), F.lower(F.btrim(F.substring_index(line, ":", 1), F.lit(" \t"))))
    )
    values = F.transform("hl", lambda line: F.btrim(F.substr(line, F.instr(line, ":") + 1), F.lit(" \t")))
    df = df.withColumns(
        {
            "names": names,
            "values": values,
            "all_colon": F.forall("hl", lambda line: F.instr(line, ":") > 0),
        }
    )
    entries = F.arrays_zip(F.col("names").alias("k"), F.col("values").alias("v"))
    last_only = F.filter(
        entries,
        lambda e, i: ~F.array_contains(F.slice(F.col("names"), i + 2, F.greatest(F.size("names"), F.lit(1))), e["k"]),
    )
    ok = F.col("text_ok") & F.col("all_colon")
    return df.select(
        *STREAM_KEY,
        "kind",
        F.when(ok, F.array_join("names", ",")).alias("http_headers"),
        F.when(ok, F.map_from_entries(last_only)).alias("headers"),
    )


def http_host_counts(headers: DataFrame) -> DataFrame:
    """Requests per Host value (case folded; NULL when absent) and the
    number of distinct servers they went to."""
    req = headers.filter((F.col("kind") == "request") & F.col("headers").isNotNull())
    host = F.lower(F.element_at(F.col("headers"), F.lit("header_host")))
    return req.groupBy(host.alias("host")).agg(
        F.count(F.lit(1)).alias("requests"), F.countDistinct("dst").alias("servers")
    )


def http_header_names(headers: DataFrame) -> DataFrame:
    """Per (kind, header name): messages carrying it and total occurrences."""
    named = headers.filter(F.col("http_headers").isNotNull()).select(
        *STREAM_KEY, "kind", F.explode(F.split("http_headers", ",")).alias("name")
    )
    per_message = named.groupBy(*STREAM_KEY, "kind", "name").agg(F.count(F.lit(1)).alias("n"))
    return per_message.groupBy("kind", "name").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("n").alias("occurrences")
    )


def tcp_stream_status_summary(streams: DataFrame) -> DataFrame:
    """Per (service port, status): batches, segments and rebuilt bytes."""
    return (
        streams.withColumn("service_port", F.least("src_port", "dst_port"))
        .groupBy("service_port", "status")
        .agg(
            F.count(F.lit(1)).alias("batches"),
            F.sum("segments").cast("long").alias("segments"),
            F.coalesce(F.sum(F.coalesce(F.length("payload"), F.lit(0))), F.lit(0)).cast("long").alias("bytes"),
        )
    )


def fragment_status_summary(datagrams: DataFrame) -> DataFrame:
    """Per (sensor, status): datagrams and fragments."""
    return datagrams.groupBy("sensor", "status").agg(
        F.count(F.lit(1)).alias("datagrams"), F.sum("fragments").cast("long").alias("fragments")
    )
