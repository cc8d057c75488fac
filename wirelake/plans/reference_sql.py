"""Reference SQL (DuckDB dialect) stating what several jobs in
``plans.jobs`` return, over the raw dataset tables registered as views
under their own names.  Tests compare each job with its SQL.

Packet-level statements build on ``DECODED_PACKETS_SQL``, a decode written
in SQL over hex text that shares no code with the Spark decoder.
"""

from __future__ import annotations

from wirelake.operators.decode_sql import packets_query

DECODED_PACKETS_COLUMNS_SQL = packets_query(
    "SELECT capture_id, record_pos, ip_version, ip_protocol, fragment, protocol, src, dst, src_port, dst_port, "
    "tcp_seq, ttl, len, decode_status FROM packets"
)

INGESTED_PACKETS_SQL = packets_query(
    "SELECT capture_id, record_pos, sensor, ts_ns, cap_len, orig_len, record_len, ip_version, protocol, src, dst, "
    "src_port, dst_port, tcp_seq, len, ttl, decode_status FROM packets"
)

PACKETS_IN_TIME_RANGE_SQL = packets_query(
    "SELECT capture_id, record_pos, ts_ns FROM packets "
    "WHERE ts_ns // 1000000000 > epoch(TIMESTAMP '2024-03-04 08:10:00') "
    "AND ts_ns // 1000000000 < epoch(TIMESTAMP '2024-03-04 08:20:00')"
)

PACKETS_OF_HOST_REGEX_SQL = packets_query(
    "SELECT capture_id, record_pos, src, dst FROM packets "
    "WHERE coalesce(regexp_matches(src, '10.20.0.5'), false) OR coalesce(regexp_matches(dst, '10.20.0.5'), false)"
)

PACKETS_OF_HOST_EXACT_SQL = packets_query(
    "SELECT capture_id, record_pos, src, dst FROM packets WHERE src = '10.20.0.5' OR dst = '10.20.0.5'"
)

PACKETS_OF_DIRECTION_SQL = packets_query(
    "SELECT capture_id, record_pos, src, dst FROM packets "
    "WHERE regexp_matches(src, '^10\\.2\\.') AND regexp_matches(dst, '^10\\.20\\.0\\.5$')"
)

TCP_PACKETS_SQL = packets_query("SELECT capture_id, record_pos, protocol FROM packets WHERE protocol = 'TCP'")

PACKET_COUNT_SQL = packets_query(
    "SELECT count(*) AS records, count(*) FILTER (WHERE decode_status = 'ok') AS ok_records, "
    "count(*) FILTER (WHERE decode_status <> 'non_ip') AS ip_records FROM packets"
)

BYTES_PER_100MS_BIN_SQL = packets_query(
    "SELECT ts_ns // 100000000 AS bin, CAST(sum(record_len) AS BIGINT) AS bytes FROM packets GROUP BY 1"
)

BYTES_PER_1S_BIN_SQL = packets_query(
    "SELECT ts_ns // 1000000000 AS bin, CAST(sum(record_len) AS BIGINT) AS bytes FROM packets GROUP BY 1"
)

PACKETS_PER_100MS_BIN_SQL = packets_query(
    "SELECT ts_ns // 100000000 AS bin, count(*) AS packets FROM packets GROUP BY 1"
)

PACKETS_PER_1S_BIN_SQL = packets_query(
    "SELECT ts_ns // 1000000000 AS bin, count(*) AS packets FROM packets GROUP BY 1"
)

SEGMENT_COUNTS_100MS_SQL = packets_query(
    "SELECT ts_ns // 100000000 AS bin, src, dst, src_port, dst_port, tcp_seq, len, count(*) AS n "
    "FROM packets WHERE protocol = 'TCP' GROUP BY ALL"
)

SEGMENTS_SEEN_TWICE_1S_SQL = packets_query(
    "SELECT * FROM (SELECT ts_ns // 1000000000 AS bin, src, dst, src_port, dst_port, tcp_seq, len, count(*) AS n "
    "FROM packets WHERE protocol = 'TCP' GROUP BY ALL) WHERE n > 1"
)


def _retransmission_rate(width_ns: int) -> str:
    return packets_query(
        f"SELECT bin, CAST(sum(CASE WHEN n > 1 THEN n ELSE 0 END) AS BIGINT) AS duplicate_packets, "
        f"CAST(sum(n) AS BIGINT) AS tcp_packets, "
        f"CAST(round_even(CAST(sum(CASE WHEN n > 1 THEN n ELSE 0 END) AS DECIMAL(38,10)) * 100 / sum(n), 2) AS DOUBLE) AS rate_pct "
        f"FROM (SELECT ts_ns // {width_ns} AS bin, src, dst, src_port, dst_port, tcp_seq, len, count(*) AS n "
        f"FROM packets WHERE protocol = 'TCP' GROUP BY ALL) GROUP BY bin"
    )


RETRANSMISSION_RATE_100MS_SQL = _retransmission_rate(100_000_000)
RETRANSMISSION_RATE_1S_SQL = _retransmission_rate(1_000_000_000)

TIME_EXTENT_100MS_SQL = packets_query(
    "SELECT min(ts_ns) AS first_ts_ns, max(ts_ns) AS last_ts_ns, min(ts_ns) // 100000000 AS first_bin, "
    "max(ts_ns) // 100000000 AS last_bin, count(*) AS packets FROM packets"
)

PROTOCOL_MIX_PER_SECOND_SQL = packets_query(
    "SELECT ts_ns // 1000000000 AS bin, coalesce(protocol, 'other') AS protocol, count(*) AS packets, "
    "CAST(sum(record_len) AS BIGINT) AS bytes FROM packets GROUP BY 1, 2"
)

SENSOR_BYTES_PER_SECOND_SQL = packets_query(
    "SELECT sensor, ts_ns // 1000000000 AS bin, count(*) AS packets, CAST(sum(record_len) AS BIGINT) AS bytes "
    "FROM packets GROUP BY 1, 2"
)

LARGEST_PACKETS_SQL = packets_query(
    "SELECT CAST(row_number() OVER (ORDER BY record_len DESC, capture_id DESC, record_pos DESC) AS INTEGER) AS rank, "
    "capture_id, record_pos, record_len FROM packets ORDER BY rank LIMIT 10"
)

FLOW_TOTALS_SQL = packets_query(
    "SELECT src, src_port, dst, dst_port, protocol, count(*) AS packets, CAST(sum(record_len) AS BIGINT) AS bytes, "
    "CAST(sum(len) AS BIGINT) AS payload_bytes, min(ts_ns) AS first_ts_ns, max(ts_ns) AS last_ts_ns, "
    "count(DISTINCT capture_id) AS captures FROM packets WHERE protocol IS NOT NULL GROUP BY ALL"
)

CONVERSATION_TOTALS_SQL = packets_query(
    "SELECT protocol, a, a_port, b, b_port, count(*) FILTER (WHERE ab) AS packets_ab, "
    "CAST(coalesce(sum(record_len) FILTER (WHERE ab), 0) AS BIGINT) AS bytes_ab, "
    "count(*) FILTER (WHERE NOT ab) AS packets_ba, "
    "CAST(coalesce(sum(record_len) FILTER (WHERE NOT ab), 0) AS BIGINT) AS bytes_ba, "
    "min(ts_ns) AS first_ts_ns, max(ts_ns) AS last_ts_ns FROM ("
    " SELECT *, coalesce(src < dst OR (src = dst AND src_port <= dst_port), false) AS ab,"
    " CASE WHEN coalesce(src < dst OR (src = dst AND src_port <= dst_port), false) THEN src ELSE dst END AS a,"
    " CASE WHEN coalesce(src < dst OR (src = dst AND src_port <= dst_port), false) THEN src_port ELSE dst_port END AS a_port,"
    " CASE WHEN coalesce(src < dst OR (src = dst AND src_port <= dst_port), false) THEN dst ELSE src END AS b,"
    " CASE WHEN coalesce(src < dst OR (src = dst AND src_port <= dst_port), false) THEN dst_port ELSE src_port END AS b_port"
    " FROM packets WHERE protocol IN ('TCP', 'UDP')) GROUP BY ALL"
)

TOP_TALKERS_SQL = packets_query(
    "SELECT CAST(row_number() OVER (ORDER BY bytes DESC, host) AS INTEGER) AS rank, host, bytes, packets FROM ("
    " SELECT host, CAST(sum(record_len) AS BIGINT) AS bytes, count(*) AS packets FROM ("
    "  SELECT src AS host, record_len FROM packets WHERE src IS NOT NULL"
    "  UNION ALL SELECT dst, record_len FROM packets WHERE src IS NOT NULL AND dst IS NOT NULL AND dst <> src"
    " ) GROUP BY host) ORDER BY rank LIMIT 20"
)

SERVICE_PORT_TOTALS_SQL = packets_query(
    "SELECT t.protocol, t.service_port, t.packets, t.bytes, h.hosts FROM ("
    " SELECT protocol, least(src_port, dst_port) AS service_port, count(*) AS packets,"
    " CAST(sum(record_len) AS BIGINT) AS bytes FROM packets WHERE protocol IN ('TCP', 'UDP') GROUP BY 1, 2) t"
    " JOIN (SELECT protocol, service_port, count(DISTINCT host) AS hosts FROM ("
    "  SELECT protocol, least(src_port, dst_port) AS service_port, src AS host FROM packets WHERE protocol IN ('TCP', 'UDP')"
    "  UNION ALL SELECT protocol, least(src_port, dst_port), dst FROM packets WHERE protocol IN ('TCP', 'UDP')"
    " ) GROUP BY 1, 2) h ON t.protocol = h.protocol AND t.service_port IS NOT DISTINCT FROM h.service_port"
)

PACKET_SIZE_BUCKETS_SQL = packets_query(
    "SELECT coalesce(protocol, 'other') AS protocol, (record_len // 64) * 64 AS bucket, count(*) AS packets "
    "FROM packets GROUP BY 1, 2"
)

MALFORMED_PACKETS_SQL = packets_query(
    "SELECT capture_id, record_pos, decode_status, cap_len, orig_len, lower(substr(frame_hex, 1, 128)) AS frame_hex "
    "FROM packets WHERE decode_status IN ('malformed', 'truncated')"
)

HEX_DUMP_SQL = (
    "SELECT file_path AS capture_id, CAST(key AS BIGINT) AS record_pos, lower(hex(any_value(value))) AS hex "
    "FROM capture_records GROUP BY file_path, key"
)

DUPLICATE_RECORDS_SQL = (
    "SELECT file_path, key, count(*) AS copies, count(DISTINCT (sensor, value)) = 1 AS identical "
    "FROM capture_records GROUP BY file_path, key HAVING count(*) > 1"
)

RECORDS_WITH_BYTES_AT_OFFSET_SQL = packets_query(
    "SELECT capture_id, record_pos FROM packets WHERE substr(frame_hex, 53, 8) = '0A140005'"
)

TRUNCATION_PER_SENSOR_SQL = packets_query(
    "SELECT p.sensor, count(*) AS records, count(*) FILTER (WHERE cap_len < orig_len) AS truncated, "
    "CAST(coalesce(sum(orig_len - cap_len) FILTER (WHERE cap_len < orig_len), 0) AS BIGINT) AS lost_bytes, "
    "max(cap_len) AS max_cap_len, any_value(s.snaplen) AS snaplen "
    "FROM packets p JOIN sensors s ON p.sensor = s.sensor GROUP BY p.sensor"
)

DECODE_STATUS_PER_SENSOR_SQL = packets_query(
    "SELECT sensor, decode_status, count(*) AS records, CAST(sum(record_len) AS BIGINT) AS bytes FROM ("
    " SELECT sensor, decode_status, record_len FROM packets"
    " UNION ALL SELECT r.sensor, 'unregistered', "
    "  CASE WHEN octet_length(r.value) >= 16 THEN ('0x' || substr(hex(r.value), 23, 2) || substr(hex(r.value), 21, 2)"
    "   || substr(hex(r.value), 19, 2) || substr(hex(r.value), 17, 2))::BIGINT + 16 END"
    " FROM (SELECT DISTINCT ON (file_path, key) * FROM capture_records) r"
    " WHERE r.sensor NOT IN (SELECT sensor FROM sensors)"
    ") GROUP BY 1, 2"
)
