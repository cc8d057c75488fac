"""Runnable jobs over a capture dataset folder.

Each job takes ``(spark, folder)``, where ``folder`` holds the dataset's
Parquet tables, and returns a DataFrame with the job's documented columns.
Jobs that also write files (capture exports, CSV reports, tables) put them
under the session's shared folder and return the rows they wrote.

Parameters that a job needs beyond the folder are module constants below, so
each job is also a plain function of the library that can be called with
other values.
"""

from __future__ import annotations

import secrets
import uuid
from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirelake.operators import access_log, anonymize, archive, checksum, connections, filters, http, quality, reassembly, retransmissions, services, sketches, traffic
from wirelake.operators.decode import tcp_flag, tcp_header_complete
from wirelake.operators.views import hex_dump as render_hex
from wirelake.operators.views import src_view as build_src_view
from wirelake.plans import dataset, merge_archive, quarantine, round_trip, search, src_table, versions
from wirelake.plans.reports import (
    retransmission_report as build_retransmission_report,
)
from wirelake.plans.reports import (
    throughput_report as build_throughput_report,
)
from wirelake.plans.reports import read_report_lines, window_predicate, write_matrix_csv, write_series_csv
from wirelake.session import job_dir, ship_package, stored
from wirelake.sources import captures, requests
from wirelake.streaming import pipelines
from wirelake.sources import reports as report_files
from wirelake.sources.sequence import all_records_header, distinct_records

#: Report window: the capture day, half-open, in UTC.
REPORT_WINDOW = ("2024-03-04 00:00:00", "2024-03-05 00:00:00")

#: The busy web server that host searches look at.
WEB_SERVER = "10.20.0.5"

PACKET_KEY = ["capture_id", "record_pos"]


def _packets(spark: SparkSession, folder: str) -> DataFrame:
    return dataset.packets(spark, folder)


# --- decoded packets ---------------------------------------------------------

INGEST_COLUMNS = [
    "capture_id", "record_pos", "sensor", "ts_ns", "cap_len", "orig_len", "record_len", "ip_version",
    "protocol", "src", "dst", "src_port", "dst_port", "tcp_seq", "len", "ttl", "decode_status",
]


def ingest_sequence_records(spark: SparkSession, folder: str) -> DataFrame:
    """Build (or resume) the packet table of the dataset and return it.

    Records of unregistered sensors are set aside, and ``src`` is there to search.
    """
    dataset.unregistered_records(spark, folder)
    src_view(spark, folder)
    return _packets(spark, folder).select(*INGEST_COLUMNS)


def read_sequence_records(spark: SparkSession, folder: str) -> DataFrame:
    """Typed records; those of unregistered sensors are set aside."""
    dataset.unregistered_records(spark, folder)
    return dataset.records(spark, folder).select(
        "capture_id", "record_pos", "sensor", "link_type", "ts_ns", "cap_len", "orig_len", "frame"
    )


def decode_packets(spark: SparkSession, folder: str) -> DataFrame:
    return _packets(spark, folder).select(
        "capture_id", "record_pos", "ip_version", "ip_protocol", "fragment", "protocol", "src", "dst",
        "src_port", "dst_port", "tcp_seq", "ttl", "len", "decode_status",
    )


def decode_tcp_details(spark: SparkSession, folder: str) -> DataFrame:
    p = traffic.tcp_packets(_packets(spark, folder)).filter(tcp_header_complete())
    return p.select(
        "capture_id", "record_pos", "tcp_ack", "tcp_header_length",
        *[tcp_flag(name).alias(f"flag_{name}") for name in ("ns", "cwr", "ece", "urg", "ack", "psh", "rst", "syn", "fin")],
    )


def src_view(spark: SparkSession, folder: str) -> DataFrame:
    view = build_src_view(_packets(spark, folder))
    view.createOrReplaceTempView("src")
    return view


def hex_dump(spark: SparkSession, folder: str) -> DataFrame:
    raw = distinct_records(dataset.raw_records(spark, folder))
    return render_hex(raw).select(
        F.col("file_path").alias("capture_id"), F.col("key").cast("long").alias("record_pos"), "hex"
    )


def packet_count(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.packet_count(_packets(spark, folder))


def decode_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per (sensor, status), registered records by decode status and records
    of unknown sensors as ``unregistered`` (not decoded)."""
    decoded = _packets(spark, folder).select("sensor", "decode_status", "record_len")
    raw = dataset.raw_records(spark, folder)
    unknown = all_records_header(raw).join(
        dataset.sensors(spark, folder).select("sensor"), "sensor", "left_anti"
    ).select("sensor", F.lit("unregistered").alias("decode_status"), (F.col("cap_len") + 16).alias("record_len"))
    return traffic.decode_status_summary(decoded.unionByName(unknown))


def malformed_packets(spark: SparkSession, folder: str) -> DataFrame:
    p = _packets(spark, folder).filter(F.col("decode_status").isin("malformed", "truncated"))
    return p.select(
        "capture_id", "record_pos", "decode_status", "cap_len", "orig_len",
        F.lower(F.hex(F.substring("frame", 1, 64))).alias("frame_hex"),
    )


# --- filters -----------------------------------------------------------------


def filter_time(spark: SparkSession, folder: str) -> DataFrame:
    p = filters.filter_time(_packets(spark, folder), "2024-03-04 08:10:00", "2024-03-04 08:20:00")
    return p.select("capture_id", "record_pos", "ts_ns")


def filter_host_regex(spark: SparkSession, folder: str) -> DataFrame:
    return filters.filter_host(_packets(spark, folder), WEB_SERVER, "regex").select(*PACKET_KEY, "src", "dst")


def filter_host_exact(spark: SparkSession, folder: str) -> DataFrame:
    return filters.filter_host(_packets(spark, folder), WEB_SERVER, "exact").select(*PACKET_KEY, "src", "dst")


def filter_direction(spark: SparkSession, folder: str) -> DataFrame:
    p = filters.filter_direction(_packets(spark, folder), r"^10\.2\.", r"^10\.20\.0\.5$")
    return p.select(*PACKET_KEY, "src", "dst")


def sample_conversation(packets: DataFrame) -> tuple[str, str, int, int] | None:
    """Endpoints of one existing TCP packet to port 80 of the web server:
    the least such packet by (capture_id, record_pos)."""
    row = (
        packets.filter((F.col("protocol") == "TCP") & (F.col("dst") == WEB_SERVER) & (F.col("dst_port") == 80))
        .select("src", "dst", "src_port", "dst_port", *PACKET_KEY)
        .orderBy(*PACKET_KEY)
        .limit(1)
        .collect()
    )
    if not row:
        return None
    r = row[0]
    return r["src"], r["dst"], int(r["src_port"]), int(r["dst_port"])


def _conversation(packets: DataFrame) -> DataFrame:
    ends = sample_conversation(packets)
    if ends is None:
        return packets.limit(0)
    a, b, a_port, b_port = ends
    return filters.filter_conversation(packets, a, b, a_port, b_port)


def filter_conversation(spark: SparkSession, folder: str) -> DataFrame:
    return _conversation(_packets(spark, folder)).select(*PACKET_KEY, "protocol")


def filter_protocol(spark: SparkSession, folder: str) -> DataFrame:
    return filters.filter_protocol(_packets(spark, folder), "TCP").select(*PACKET_KEY, "protocol")


def filter_bytes(spark: SparkSession, folder: str) -> DataFrame:
    recs = dataset.records(spark, folder)
    return filters.filter_bytes(recs, 26, bytes([0x0A, 0x14, 0x00, 0x05])).select(*PACKET_KEY)


def packet_query(spark: SparkSession, folder: str) -> DataFrame:
    """Example search over ``src``: protocol mix of the web server's traffic."""
    src_view(spark, folder)
    return spark.sql(
        "SELECT protocol, count(*) AS packets, sum(len) AS payload_bytes FROM src "
        "WHERE src = :host OR dst = :host GROUP BY protocol",
        args={"host": WEB_SERVER},
    )


# --- aggregations ------------------------------------------------------------


def bytes_per_bin_100ms(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.bytes_per_bin(_packets(spark, folder), "100ms")


def bytes_per_bin_1s(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.bytes_per_bin(_packets(spark, folder), "1s")


def packets_per_bin_100ms(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.packets_per_bin(_packets(spark, folder), "100ms")


def packets_per_bin_1s(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.packets_per_bin(_packets(spark, folder), "1s")


def segment_counts_100ms(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.segment_counts(_packets(spark, folder), "100ms")


def segment_counts_1s(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.segment_counts(_packets(spark, folder), "1s")


def retransmission_rate_100ms(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.retransmission_rate(_packets(spark, folder), "100ms")


def retransmission_rate_1s(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.retransmission_rate(_packets(spark, folder), "1s")


def heavy_retransmissions(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.heavy_retransmissions(_packets(spark, folder), "1s", 1)


def time_extent_100ms(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.time_extent(_packets(spark, folder), "100ms")


def time_extent_1s(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.time_extent(_packets(spark, folder), "1s")


def protocol_mix_per_bin(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.protocol_mix_per_bin(_packets(spark, folder), "1s")


def sensor_throughput(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.sensor_throughput(_packets(spark, folder), "1s")


def largest_packets(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.largest_packets(_packets(spark, folder), 10)


def flow_summary(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.flow_summary(_packets(spark, folder))


def conversation_summary(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.conversation_summary(_packets(spark, folder))


def top_talkers(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.top_talkers(_packets(spark, folder), 20)


def top_server_ports(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.top_server_ports(_packets(spark, folder))


def packet_size_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.packet_size_histogram(_packets(spark, folder), 64)


def tcp_flag_counts(spark: SparkSession, folder: str) -> DataFrame:
    p = traffic.tcp_packets(_packets(spark, folder)).filter(tcp_header_complete())
    syn, ack, fin, rst = tcp_flag("syn"), tcp_flag("ack"), tcp_flag("fin"), tcp_flag("rst")
    return (
        p.withColumn("service_port", traffic.service_port())
        .groupBy("service_port")
        .agg(
            F.count(F.lit(1)).alias("packets"),
            F.count_if(syn & ~ack).alias("syn"),
            F.count_if(syn & ack).alias("syn_ack"),
            F.count_if(fin).alias("fin"),
            F.count_if(rst).alias("rst"),
            F.count_if((F.col("tcp_flags") == 0x10) & (F.col("len") == 0)).alias("pure_acks"),
        )
    )


# --- reports -------------------------------------------------------------------


def _report_dir(spark: SparkSession, name: str, folder: str) -> str:
    return job_dir(spark, name, folder)


def throughput_report_100ms(spark: SparkSession, folder: str) -> DataFrame:
    return _throughput_report(spark, folder, "100ms")


def throughput_report_1s(spark: SparkSession, folder: str) -> DataFrame:
    return _throughput_report(spark, folder, "1s")


def _throughput_report(spark: SparkSession, folder: str, width: str) -> DataFrame:
    report = build_throughput_report(_packets(spark, folder), width, REPORT_WINDOW)
    out = _report_dir(spark, f"throughput_{width}", folder)
    write_series_csv(report, "bytes", width, f"{out}/series.csv")
    write_matrix_csv(report, "bytes", width, f"{out}/matrix.csv")
    return report


def retransmission_report_100ms(spark: SparkSession, folder: str) -> DataFrame:
    return _retransmission_report(spark, folder, "100ms")


def retransmission_report_1s(spark: SparkSession, folder: str) -> DataFrame:
    return _retransmission_report(spark, folder, "1s")


def _retransmission_report(spark: SparkSession, folder: str, width: str) -> DataFrame:
    report = build_retransmission_report(_packets(spark, folder), width, REPORT_WINDOW)
    out = _report_dir(spark, f"retransmission_{width}", folder)
    write_matrix_csv(report, "cell", width, f"{out}/matrix.csv")
    return report


def packet_count_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write packets per bin as a series and a matrix file for each bin width,
    and return the lines of all four files."""
    run, lines = _new_run(spark, "packet_counts", folder), []
    for width in ("100ms", "1s"):
        report = build_throughput_report(_packets(spark, folder), width, REPORT_WINDOW)
        for kind, write in (("series", write_series_csv), ("matrix", write_matrix_csv)):
            write(report, "packets", width, f"{run}/{kind}_{width}.csv")
            lines.append(read_report_lines(spark, f"{run}/{kind}_{width}.csv").select(F.lit(f"{kind}_{width}").alias("file"), "line_no", "line"))
    return reduce(DataFrame.unionByName, lines)


def measure_all_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic and retransmission rate of every conversation in each second."""
    return traffic.conversation_measures(_packets(spark, folder).where(window_predicate(REPORT_WINDOW)), "1s")


def retransmission_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each repeated TCP segment was sent again or captured twice."""
    return retransmissions.retransmission_causes(_packets(spark, folder).where(window_predicate(REPORT_WINDOW)))


def host_traffic_per_second(spark: SparkSession, folder: str) -> DataFrame:
    p = filters.filter_host(_packets(spark, folder), WEB_SERVER, "exact")
    return build_throughput_report(p, "1s", REPORT_WINDOW)


def host_traffic_per_second_regex(spark: SparkSession, folder: str) -> DataFrame:
    p = filters.filter_host(_packets(spark, folder), WEB_SERVER, "regex")
    return build_throughput_report(p, "1s", REPORT_WINDOW)


def host_retransmission_rate(spark: SparkSession, folder: str) -> DataFrame:
    p = filters.filter_host(_packets(spark, folder), WEB_SERVER, "exact")
    return build_retransmission_report(p, "1s", REPORT_WINDOW)


def conversation_throughput(spark: SparkSession, folder: str) -> DataFrame:
    p = _conversation(_packets(spark, folder))
    return build_throughput_report(p, "100ms", REPORT_WINDOW)


def _new_run(spark: SparkSession, name: str, folder: str) -> str:
    """A new folder under the job's own, so that runs never mix their files."""
    return f"{job_dir(spark, name, folder)}/{uuid.uuid4().hex[:12]}"


# --- exports -------------------------------------------------------------------

EXPORT_RANGE = ("2024-03-04 08:30:00", "2024-03-04 08:45:00")
SQL_SEARCH = "SELECT pcapByte FROM src WHERE src regexp '10.20.0.5' or dst regexp '10.20.0.5'"


def time_range_export(spark: SparkSession, folder: str) -> DataFrame:
    out = _new_run(spark, "time_range_export", folder)
    return search.time_range_export(_packets(spark, folder), *EXPORT_RANGE, out)


def host_export(spark: SparkSession, folder: str) -> DataFrame:
    out = _new_run(spark, "host_export", folder)
    return search.host_export(_packets(spark, folder), WEB_SERVER, out, "regex")


def conversation_export(spark: SparkSession, folder: str) -> DataFrame:
    packets = _packets(spark, folder)
    ends = sample_conversation(packets)
    out = _new_run(spark, "conversation_export", folder)
    if ends is None:
        return search.export_captures(packets.limit(0), out)
    return search.conversation_export(packets, *ends, out)


def sql_search_export(spark: SparkSession, folder: str) -> DataFrame:
    out = _new_run(spark, "sql_search_export", folder)
    return search.sql_search_export(spark, _packets(spark, folder), SQL_SEARCH, out)


def search_and_measure(spark: SparkSession, folder: str) -> DataFrame:
    searches = [
        {"kind": "host", "pattern": WEB_SERVER, "match": "regex"},
        {"kind": "time", "start": "2024-03-04 08:00:00", "end": "2024-03-04 09:00:00"},
    ]
    return search.search_and_measure(_packets(spark, folder), searches, "bytes", "1s", REPORT_WINDOW)


@cache
def _random_secret() -> str:
    return secrets.token_hex(32)


def anonymized_export(spark: SparkSession, folder: str, secret: str | None = None) -> DataFrame:
    """Export all IP packets without payload and under new addresses.

    Without a ``secret``, all exports of this process share a random one, which
    is never written anywhere.
    """
    rows = stored(anonymize.anonymized(_packets(spark, folder), secret or _random_secret()), "anonymized")
    captures.write_captures(search.export_rows(rows.withColumn("cap_len", F.length("frame"))), _new_run(spark, "anonymized_export", folder))
    return rows.select("capture_id", "record_pos", "src", "dst", "frame")


def capture_export_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Export the packets of each protocol and read the files back."""
    run, parts = _new_run(spark, "round_trip", folder), []
    for name in ("TCP", "UDP", "ICMP", "Fragment", "other"):
        selected = _packets(spark, folder).where(F.coalesce("protocol", F.lit("other")) == name)
        parts.append(round_trip.export_and_read_back(selected, f"{run}/{name}").select(F.lit(name).alias("selection"), "*"))
    return reduce(DataFrame.unionByName, parts)


# --- console requests ----------------------------------------------------------


def parse_search_requests(spark: SparkSession, folder: str) -> DataFrame:
    return requests.parse_search_requests(dataset.load(spark, folder, "search_requests"))


def run_search_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Run all console requests; invalid ones are set aside with a reason."""
    found = stored(search.run_search_requests(spark, parse_search_requests(spark, folder), _packets(spark, folder)), "requests_run")
    found.where("status = 'invalid'").select("request_id", "menu_item", "reason").write.parquet(_new_run(spark, "quarantine_requests", folder))
    return found.drop("reason")


def saved_search_throughput(spark: SparkSession, folder: str) -> DataFrame:
    parsed = parse_search_requests(spark, folder)
    return search.saved_search_throughput(spark, parsed, _packets(spark, folder))


# --- data quality --------------------------------------------------------------


def duplicate_records(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_records(dataset.raw_records(spark, folder))


def late_records(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_records(dataset.records(spark, folder))


def capture_time_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return quality.capture_time_coverage(dataset.records(spark, folder))


def timestamp_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    recs = all_records_header(dataset.raw_records(spark, folder), "us", dataset.sensors(spark, folder))
    return quality.timestamp_anomalies(recs, *REPORT_WINDOW)


def truncated_capture_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.truncated_capture_audit(dataset.records(spark, folder), dataset.sensors(spark, folder))


def udp_checksum_audit(spark: SparkSession, folder: str) -> DataFrame:
    audit = checksum.udp_checksum_audit(_packets(spark, folder))
    return audit.select("capture_id", "record_pos", "udp_length", "udpsum", "valid")


def udp_checksum_failures_by_host(spark: SparkSession, folder: str) -> DataFrame:
    return checksum.checksum_failures_by_host(checksum.udp_checksum_audit(_packets(spark, folder)))


# --- old reports ---------------------------------------------------------------


def read_report_files(spark: SparkSession, folder: str) -> DataFrame:
    """Values of old reports; damaged lines are set aside."""
    dataset.damaged_report_lines(spark, folder)
    return report_files.read_report_files(dataset.load(spark, folder, "report_files"))


def report_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    return report_files.report_file_audit(dataset.load(spark, folder, "report_files"))


# --- capture-file archive ------------------------------------------------------

CAPTURE_INGEST_COLUMNS = [
    "capture_id", "record_pos", "link_type", "ts_ns", "cap_len", "orig_len", "record_len", "ip_version",
    "protocol", "src", "dst", "src_port", "dst_port", "tcp_seq", "len", "ttl", "decode_status",
]


def read_capture_files(spark: SparkSession, folder: str) -> DataFrame:
    """Framed records; files that cannot be read are set aside."""
    dataset.rejected_captures(spark, folder)
    recs = captures.read_capture_files(dataset.capture_files(spark, folder))
    return recs.select("capture_id", "record_pos", "link_type", "ts_ns", "cap_len", "orig_len", "frame")


def capture_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return captures.capture_inventory(dataset.capture_files(spark, folder))


def ingest_capture_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded packets of the archive; files that cannot be read are set aside."""
    dataset.rejected_captures(spark, folder)
    return dataset.capture_packets(spark, folder).select(*CAPTURE_INGEST_COLUMNS)


def archive_throughput(spark: SparkSession, folder: str) -> DataFrame:
    return build_throughput_report(dataset.capture_packets(spark, folder), "1s", REPORT_WINDOW)


def duplicate_capture_files(spark: SparkSession, folder: str) -> DataFrame:
    return archive.duplicate_files(dataset.capture_files(spark, folder))


def merge_capture_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the archive into one capture file per link type and minute."""
    dataset.rejected_captures(spark, folder)
    return merge_archive.merge_archive(dataset.capture_files(spark, folder), _new_run(spark, "merged_archive", folder))


# --- reassembly and HTTP -------------------------------------------------------

DATAGRAM_COLUMNS = [
    "capture_id", "first_record_pos", "src", "dst", "ip_id", "ip_protocol", "fragments", "status", "payload",
    "protocol", "src_port", "dst_port",
]


def reassemble_datagrams(spark: SparkSession, folder: str) -> DataFrame:
    return reassembly.reassemble_datagrams(_packets(spark, folder)).select(*DATAGRAM_COLUMNS)


def reassemble_tcp(spark: SparkSession, folder: str) -> DataFrame:
    return reassembly.reassemble_tcp(_packets(spark, folder))


def reassemble_tcp_on_push(spark: SparkSession, folder: str) -> DataFrame:
    return reassembly.reassemble_tcp(_packets(spark, folder), flush_on_push=True)


def http_headers(spark: SparkSession, folder: str) -> DataFrame:
    return http.http_headers(reassembly.reassemble_tcp(_packets(spark, folder)))


def http_host_counts(spark: SparkSession, folder: str) -> DataFrame:
    return http.http_host_counts(http_headers(spark, folder))


def http_header_names(spark: SparkSession, folder: str) -> DataFrame:
    return http.http_header_names(http_headers(spark, folder))


def fragment_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    return http.fragment_status_summary(reassembly.reassemble_datagrams(_packets(spark, folder)))


def tcp_stream_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    return http.tcp_stream_status_summary(reassembly.reassemble_tcp(_packets(spark, folder)))


def http_from_capture_files(spark: SparkSession, folder: str) -> DataFrame:
    return http.http_headers(reassembly.reassemble_tcp(dataset.capture_packets(spark, folder)))


# --- TCP connections -----------------------------------------------------------


def tcp_connections(spark: SparkSession, folder: str) -> DataFrame:
    """Connection log of the report day."""
    return connections.tcp_connections(_packets(spark, folder).where(window_predicate(REPORT_WINDOW)))


def http_access_log(spark: SparkSession, folder: str) -> DataFrame:
    """Access log of the report day's web servers."""
    return access_log.http_access_log(_packets(spark, folder).where(window_predicate(REPORT_WINDOW)))


def host_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts seen on the report day."""
    found = services.host_inventory(_packets(spark, folder).where(window_predicate(REPORT_WINDOW)))
    return found.select("host", "macs", "services", "sensors", "packets", "first_ts_ns", "last_ts_ns")


def server_response_times(spark: SparkSession, folder: str) -> DataFrame:
    """Latency of every TCP service in each minute of the report day."""
    return services.response_times(_packets(spark, folder).where(window_predicate(REPORT_WINDOW)))


# --- approximate aggregates ----------------------------------------------------


def approx_distinct_hosts_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_hosts_per_minute(_packets(spark, folder))


def approx_distinct_flows_per_sensor(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_flows_per_sensor(_packets(spark, folder))


def approx_packet_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_packet_size_quantiles(_packets(spark, folder))


def approx_top_talkers(spark: SparkSession, folder: str) -> DataFrame:
    ship_package(spark)
    return sketches.approx_top_talkers(_packets(spark, folder), 20)


# --- table maintenance ---------------------------------------------------------


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count what ingest sets aside, per reason.  The records and files
    themselves are kept under ``quarantine`` in the shared folder."""
    return quarantine.summary(dataset.quarantine(spark, folder, REPORT_WINDOW))


def load_src_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load the first capture into the lasting table ``src``, then all of them,
    and search it by name from a new session that loads nothing."""
    location = job_dir(spark, "src_table", dataset.packet_table_path(spark, folder))
    database = f"captures_{location.rsplit('/', 1)[1]}"
    packets = _packets(spark, folder)
    first = packets.agg(F.min("capture_id")).first()[0]
    src_table.load_src(spark, packets.where(F.col("capture_id") == first), location, database)
    src_table.load_src(spark, packets, location, database)
    later = spark.newSession()
    later.catalog.setCurrentDatabase(database)
    return later.sql("SELECT * FROM src")


def upsert_packet_table(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every record into a table that lacks the first capture file:
    the merged table must equal the full packet table."""
    packets = _packets(spark, folder).drop("capture_date")
    first = dataset.raw_records(spark, folder).agg(F.min("file_path")).collect()[0][0]
    table = _new_run(spark, "upsert_packet_table", folder)
    versions.merge_packets(spark, packets.filter(F.col("capture_id") != F.lit(first)), table)
    merged = versions.merge_packets(spark, packets, table)
    return merged.select("capture_id", "record_pos", "ts_ns", "record_len", "protocol", "decode_status")


# --- streaming -----------------------------------------------------------------


def stream_ingest_records(spark: SparkSession, folder: str) -> DataFrame:
    run = _new_run(spark, "stream_ingest_records", folder)
    stream = pipelines.record_stream(spark, folder)
    pipelines.stream_ingest(
        spark, stream, dataset.sensors(spark, folder), f"{run}/table", f"{run}/quarantine", f"{run}/checkpoint"
    )
    return spark.read.parquet(f"{run}/table").select(*INGEST_COLUMNS)


def stream_throughput(spark: SparkSession, folder: str) -> DataFrame:
    run = _new_run(spark, "stream_throughput", folder)
    stream = pipelines.record_stream(spark, folder)
    pipelines.stream_throughput(spark, stream, dataset.sensors(spark, folder), REPORT_WINDOW, run, f"{run}/checkpoint")
    return pipelines.throughput_result(spark, run)


def stream_retransmission_rate(spark: SparkSession, folder: str) -> DataFrame:
    run = _new_run(spark, "stream_retransmission_rate", folder)
    stream = pipelines.record_stream(spark, folder)
    pipelines.stream_retransmission(spark, stream, dataset.sensors(spark, folder), REPORT_WINDOW, run, f"{run}/checkpoint")
    return pipelines.retransmission_result(spark, run)


def stream_tcp_reassembly(spark: SparkSession, folder: str) -> DataFrame:
    run = _new_run(spark, "stream_tcp_reassembly", folder)
    stream = pipelines.record_stream(spark, folder)
    pipelines.stream_tcp_reassembly(spark, stream, dataset.sensors(spark, folder), f"{run}/out", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/out").drop("batch_id")
