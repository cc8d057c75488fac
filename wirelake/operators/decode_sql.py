"""Reference SQL for the decode, in DuckDB's dialect.

``DECODED_PACKETS_SQL`` is a chain of common table expressions over the raw
``capture_records`` and ``sensors`` tables that ends in a ``packets`` table
with the decoded columns.  It works on hex text only and shares no code with
the Spark decoder, so the two can check each other.  Queries over packets
append their own ``SELECT`` to it.
"""

from __future__ import annotations


def _be(h: str, off: str, n: int) -> str:
    """Big-endian unsigned value of n bytes at byte offset ``off`` of hex ``h``."""
    return (
        f"(CASE WHEN ({off}) IS NOT NULL AND length({h}) >= 2*(({off})+{n}) "
        f"THEN ('0x' || substr({h}, 2*({off})+1, {2 * n}))::BIGINT END)"
    )


def _le32(h: str, off: int) -> str:
    parts = " || ".join(f"substr({h}, {2 * (off + i) + 1}, 2)" for i in (3, 2, 1, 0))
    return f"(CASE WHEN length({h}) >= {2 * (off + 4)} THEN ('0x' || {parts})::BIGINT END)"


def _v4(h: str, off: str) -> str:
    octets = " || '.' || ".join(f"CAST({_be(h, f'({off})+{i}', 1)} AS VARCHAR)" for i in range(4))
    return f"(CASE WHEN length({h}) >= 2*(({off})+4) THEN {octets} END)"


def _v6(h: str, off: str) -> str:
    groups = " || ':' || ".join(f"lower(printf('%x', {_be(h, f'({off})+{2 * i}', 2)}))" for i in range(8))
    mapped = f"substr({h}, 2*({off})+1, 24) = '{'0' * 20}FFFF'"
    return f"(CASE WHEN length({h}) >= 2*(({off})+16) THEN CASE WHEN {mapped} THEN {_v4(h, f'{off} + 12')} ELSE {groups} END END)"


DECODED_PACKETS_SQL = f"""
WITH raw AS (
  SELECT DISTINCT ON (file_path, key) sensor, file_path, key, value FROM capture_records
),
rec AS (
  SELECT r.file_path AS capture_id, CAST(r.key AS BIGINT) AS record_pos, r.sensor, s.link_type,
         lower(s.ts_unit) AS unit, hex(r.value) AS hv, octet_length(r.value) AS vlen
  FROM raw r JOIN sensors s ON r.sensor = s.sensor
),
hdr AS (
  SELECT *, {_le32('hv', 0)} AS sec, {_le32('hv', 4)} AS frac, {_le32('hv', 8)} AS cap_len,
         {_le32('hv', 12)} AS orig_len
  FROM rec
),
fr AS (
  SELECT capture_id, record_pos, sensor, link_type, cap_len, orig_len,
         sec * 1000000000 + frac * (CASE WHEN unit = 'us' THEN 1000 ELSE 1 END) AS ts_ns,
         cap_len + 16 AS record_len,
         substr(hv, 33, 2 * CAST(CASE WHEN cap_len IS NULL THEN greatest(vlen - 16, 0)
                                      ELSE least(cap_len, greatest(vlen - 16, 0)) END AS BIGINT)) AS fh
  FROM hdr
),
l2 AS (
  SELECT *, length(fh) // 2 AS capb,
         {_be('fh', '12', 2)} AS et0, {_be('fh', '16', 2)} AS et1
  FROM fr
),
l2b AS (
  SELECT *,
    CASE WHEN link_type = 1 THEN
           CASE WHEN et0 = 33024 THEN (CASE WHEN et1 IN (2048, 34525) THEN 18 END)
                WHEN et0 IN (2048, 34525) THEN 14 END
         WHEN link_type IN (0, 108) THEN 4 WHEN link_type = 101 THEN 0 WHEN link_type = 113 THEN 16 END AS ip_off,
    CASE WHEN link_type = 1 THEN capb < 14 OR (et0 = 33024 AND capb < 18)
         WHEN link_type IN (0, 108) THEN capb < 4 WHEN link_type = 113 THEN capb < 16 ELSE false END AS link_cut
  FROM l2
),
l3 AS (
  SELECT *, {_be('fh', 'ip_off', 1)} // 16 AS ver, {_be('fh', 'ip_off', 1)} % 16 AS nib,
         {_be('fh', 'ip_off + 6', 1)} AS nh6, {_be('fh', 'ip_off + 6', 2)} AS fw4, {_be('fh', 'ip_off + 42', 2)} AS fw6
  FROM l2b
),
l3b AS (
  SELECT *,
    CASE WHEN ver IN (4, 6) THEN ver END AS ip_version,
    CASE WHEN ver = 4 THEN nib * 4 WHEN ver = 6 AND nh6 = 44 THEN 48 WHEN ver = 6 THEN 40 END AS hl,
    CASE WHEN ver = 4 THEN {_be('fh', 'ip_off + 2', 2)} WHEN ver = 6 THEN {_be('fh', 'ip_off + 4', 2)} + 40 END AS total,
    CASE WHEN ver = 4 THEN (fw4 // 8192) % 2 = 1 WHEN ver = 6 AND nh6 = 44 THEN fw6 % 2 = 1 END AS mf,
    CASE WHEN ver = 4 THEN (fw4 % 8192) * 8 WHEN ver = 6 AND nh6 = 44 THEN (fw6 // 8) * 8 END AS foff,
    CASE WHEN ver = 4 THEN {_be('fh', 'ip_off + 8', 1)} WHEN ver = 6 THEN {_be('fh', 'ip_off + 7', 1)} END AS ttl,
    CASE WHEN ver = 4 THEN {_be('fh', 'ip_off + 9', 1)} WHEN ver = 6 AND nh6 = 44 THEN {_be('fh', 'ip_off + 40', 1)}
         WHEN ver = 6 THEN nh6 END AS ip_protocol,
    CASE WHEN ver = 4 THEN {_v4('fh', 'ip_off + 12')} WHEN ver = 6 THEN {_v6('fh', 'ip_off + 8')} END AS src,
    CASE WHEN ver = 4 THEN {_v4('fh', 'ip_off + 16')} WHEN ver = 6 THEN {_v6('fh', 'ip_off + 24')} END AS dst
  FROM l3
),
l4 AS (
  SELECT *,
    CASE WHEN ver = 4 THEN coalesce(mf, false) OR coalesce(foff, 0) <> 0 WHEN ver = 6 THEN nh6 = 44 END AS fragment,
    ip_off + hl AS l4o
  FROM l3b
),
l4b AS (
  SELECT *,
    CASE WHEN fragment THEN 'Fragment' WHEN ip_protocol = 6 THEN 'TCP' WHEN ip_protocol = 17 THEN 'UDP'
         WHEN ip_protocol = 1 THEN 'ICMP' END AS protocol
  FROM l4
),
l4c AS (
  SELECT *,
    CASE WHEN protocol IN ('TCP', 'UDP') THEN {_be('fh', 'l4o', 2)} END AS src_port,
    CASE WHEN protocol IN ('TCP', 'UDP') THEN {_be('fh', 'l4o + 2', 2)} END AS dst_port,
    CASE WHEN protocol = 'TCP' THEN {_be('fh', 'l4o + 4', 4)} END AS tcp_seq,
    CASE WHEN protocol = 'TCP' THEN {_be('fh', 'l4o + 12', 1)} // 16 * 4 END AS thl
  FROM l4b
),
packets AS (
  SELECT capture_id, record_pos, sensor, ts_ns, cap_len, orig_len, record_len, ip_version, ip_protocol,
    fragment, protocol, src, dst, CAST(src_port AS INTEGER) AS src_port, CAST(dst_port AS INTEGER) AS dst_port,
    tcp_seq, CAST(ttl AS INTEGER) AS ttl,
    CAST(CASE WHEN ip_version IS NOT NULL THEN greatest(coalesce(least(ip_off + total, capb)
         - (CASE WHEN protocol = 'TCP' THEN l4o + coalesce(thl, 20) WHEN protocol = 'UDP' THEN l4o + 8 ELSE l4o END), 0), 0)
         END AS INTEGER) AS len,
    CASE WHEN link_cut THEN 'truncated'
         WHEN ip_off IS NULL THEN 'non_ip'
         WHEN capb <= ip_off THEN 'truncated'
         WHEN ip_version IS NULL THEN 'non_ip'
         WHEN coalesce(total < hl OR (ip_version = 4 AND hl < 20), false) THEN 'malformed'
         WHEN total IS NULL OR capb < l4o OR capb < ip_off + total THEN 'truncated'
         ELSE 'ok' END AS decode_status,
    fh AS frame_hex
  FROM l4c
)
"""


def packets_query(select: str) -> str:
    """DuckDB SQL: the decoded packets CTE followed by ``select``."""
    return DECODED_PACKETS_SQL + select
