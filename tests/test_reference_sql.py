"""Each job against the DuckDB statement of what it returns."""

from __future__ import annotations

import pandas as pd
import pytest

from tests.conftest import duck
from wirelake.plans import jobs
from wirelake.plans import reference_sql as sql

CASES = [
    (jobs.ingest_sequence_records, sql.INGESTED_PACKETS_SQL),
    (jobs.filter_time, sql.PACKETS_IN_TIME_RANGE_SQL),
    (jobs.filter_host_regex, sql.PACKETS_OF_HOST_REGEX_SQL),
    (jobs.filter_host_exact, sql.PACKETS_OF_HOST_EXACT_SQL),
    (jobs.filter_direction, sql.PACKETS_OF_DIRECTION_SQL),
    (jobs.filter_protocol, sql.TCP_PACKETS_SQL),
    (jobs.filter_bytes, sql.RECORDS_WITH_BYTES_AT_OFFSET_SQL),
    (jobs.packet_count, sql.PACKET_COUNT_SQL),
    (jobs.bytes_per_bin_100ms, sql.BYTES_PER_100MS_BIN_SQL),
    (jobs.bytes_per_bin_1s, sql.BYTES_PER_1S_BIN_SQL),
    (jobs.packets_per_bin_100ms, sql.PACKETS_PER_100MS_BIN_SQL),
    (jobs.packets_per_bin_1s, sql.PACKETS_PER_1S_BIN_SQL),
    (jobs.segment_counts_100ms, sql.SEGMENT_COUNTS_100MS_SQL),
    (jobs.heavy_retransmissions, sql.SEGMENTS_SEEN_TWICE_1S_SQL),
    (jobs.retransmission_rate_100ms, sql.RETRANSMISSION_RATE_100MS_SQL),
    (jobs.retransmission_rate_1s, sql.RETRANSMISSION_RATE_1S_SQL),
    (jobs.time_extent_100ms, sql.TIME_EXTENT_100MS_SQL),
    (jobs.protocol_mix_per_bin, sql.PROTOCOL_MIX_PER_SECOND_SQL),
    (jobs.sensor_throughput, sql.SENSOR_BYTES_PER_SECOND_SQL),
    (jobs.largest_packets, sql.LARGEST_PACKETS_SQL),
    (jobs.flow_summary, sql.FLOW_TOTALS_SQL),
    (jobs.conversation_summary, sql.CONVERSATION_TOTALS_SQL),
    (jobs.top_talkers, sql.TOP_TALKERS_SQL),
    (jobs.top_server_ports, sql.SERVICE_PORT_TOTALS_SQL),
    (jobs.packet_size_histogram, sql.PACKET_SIZE_BUCKETS_SQL),
    (jobs.malformed_packets, sql.MALFORMED_PACKETS_SQL),
    (jobs.hex_dump, sql.HEX_DUMP_SQL),
    (jobs.duplicate_records, sql.DUPLICATE_RECORDS_SQL),
    (jobs.truncated_capture_audit, sql.TRUNCATION_PER_SENSOR_SQL),
    (jobs.decode_status_summary, sql.DECODE_STATUS_PER_SENSOR_SQL),
]


def normalized(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        out[c] = out[c].map(lambda v: None if v is None or (isinstance(v, float) and pd.isna(v)) else
                            (float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else v))
        out[c] = out[c].astype(object)
    cols = list(out.columns)
    return out.sort_values(cols, key=lambda s: s.map(repr)).reset_index(drop=True)


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_dir, name, job, statement):
    folder = f"{data_dir}/{name}"
    got = job(spark, folder).toPandas()
    want = duck(folder).sql(statement).df()
    assert list(got.columns) == list(want.columns)
    g, w = normalized(got), normalized(want)
    assert len(g) == len(w)
    diff = (g != w) & ~(g.isna() & w.isna())
    assert not diff.any().any(), pd.concat([g[diff.any(axis=1)].head(3), w[diff.any(axis=1)].head(3)])
