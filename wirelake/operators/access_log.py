"""Access log of web servers, read from captured traffic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirelake.operators.connections import CONNECTION, client_is_a, in_connections
from wirelake.operators.reassembly import payload_bytes
from wirelake.operators.streams import stream_blocks, stream_heads
from wirelake.session import stored

LINE_END = "\r\n"
BLANKS = " \t"


def _fields(head: str) -> Column:
    """The first line's parts between single spaces; null if the line has no end."""
    return F.when(F.instr(head, LINE_END) > 0, F.split(F.substring_index(head, LINE_END, 1), " "))


def _host(head: str) -> Column:
    """The last Host header's value before the first empty line."""
    has_end = ~F.startswith(F.col(head), F.lit(LINE_END)) & (F.instr(head, LINE_END * 2) > 0)
    lines = F.split(F.when(has_end, F.substring_index(head, LINE_END * 2, 1)), LINE_END)
    hosts = F.filter(F.slice(lines, 2, F.size(lines)), lambda x: (F.instr(x, ":") > 0) & (F.lower(F.btrim(F.substring_index(x, ":", 1), F.lit(BLANKS))) == "host"))
    last = F.try_element_at(hosts, F.lit(-1))
    return F.btrim(F.substr(last, F.instr(last, ":") + 1), F.lit(BLANKS))


def http_access_log(packets: DataFrame, port: int = 80) -> DataFrame:
    """The first request of each connection to ``port`` and the answer it got.

    Connections count from their opening, finished or not, if either side's
    first byte was captured.  ``method`` and ``target`` are null unless the
    client's first line is a request line, ``status`` unless the server's is a
    status line, ``host`` without a whole message head that names one.  Times
    are those of each side's first packet with payload.
    """
    web = packets.where((F.col("src_port") == port) | (F.col("dst_port") == port))
    rows = stored(in_connections(web, {"payload": payload_bytes()}), "web_packets")
    sides = {"a": F.col("from_a"), "b": ~F.col("from_a")}
    found = rows.groupBy(*CONNECTION).agg(
        client_is_a().alias("a_first"), *[F.min(F.when(sent & (F.col("len") > 0), F.col("ts_ns"))).alias(f"data_{side}") for side, sent in sides.items()]
    )
    heads = stream_heads(stream_blocks(rows)).groupBy(*CONNECTION).agg(*[F.max(F.when(sent, F.col("head"))).alias(f"head_{side}") for side, sent in sides.items()])

    def of(client: bool, name: str) -> Column:
        mine, other = ("a", "b") if client else ("b", "a")
        return F.when(F.col("a_first"), F.col(name.format(mine))).otherwise(F.col(name.format(other)))

    log = found.join(heads, CONNECTION).select(
        "sensor", of(True, "{}.address").alias("client"), of(True, "{}.port").alias("client_port"),
        of(False, "{}.address").alias("server"), of(False, "{}.port").alias("server_port"), "number",
        of(True, "data_{}").alias("request_ts_ns"), of(False, "data_{}").alias("response_ts_ns"),
        of(True, "head_{}").alias("request"), of(False, "head_{}").alias("response"),
    ).where(F.col("server_port") == port)
    log = log.withColumns({"asked": _fields("request"), "answered": _fields("response"), "host": _host("request")})
    is_request = (F.size("asked") == 3) & F.startswith(F.get("asked", F.lit(2)), F.lit("HTTP/")) & (F.get("asked", F.lit(0)) != "") & (F.get("asked", F.lit(1)) != "")
    code = F.get("answered", F.lit(1))
    is_answer = F.startswith(F.get("answered", F.lit(0)), F.lit("HTTP/")) & code.rlike(r"^[0-9]{3}\z")
    return log.select(
        "sensor", "client", "client_port", "server", "number", "request_ts_ns",
        F.when(is_request, F.get("asked", F.lit(0))).alias("method"),
        F.when(is_request, F.get("asked", F.lit(1))).alias("target"),
        "host", "response_ts_ns",
        F.when(is_answer, F.expr("try_cast(answered[1] AS int)")).alias("status"),
    )
