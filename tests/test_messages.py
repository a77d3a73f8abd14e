"""Message decoding, partition health and the three-source merge, checked by brute force."""

from __future__ import annotations

import datetime as dt
import math

import pyarrow.parquet as pq
import pytest

from gridlens.plans import ingest
from gridlens.sources.tables import table_path
from tests import plain_decode as ref
from tests.conftest import data_dir

FOLDERS = ["odd", "sf0.001"]


def _messages(folder):
    return pq.read_table(table_path(data_dir(folder), "grid_messages")).to_pylist()


def _naive(ts):
    return ts.replace(tzinfo=None) if ts is not None and ts.tzinfo else ts


@pytest.mark.parametrize("folder", FOLDERS)
def test_reject_reasons_match_python_decoder(spark, folder):
    expected = {}
    for m in _messages(folder):
        reason, _ = ref.decode_message(m["value"])
        if reason:
            expected[(m["kafka_partition"], m["kafka_offset"])] = reason
    rows = ingest.reject_stream_messages(spark, data_dir(folder)).collect()
    actual = {(r.kafka_partition, r.kafka_offset): r.reason for r in rows}
    assert len(rows) == len(actual)
    assert actual == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_partition_health_matches_python(spark, folder):
    msgs = _messages(folder)
    first = {}
    for m in sorted(msgs, key=lambda m: (m["broker_ts"], m["kafka_partition"], m["kafka_offset"])):
        if m["value"] is not None and bytes(m["value"]) not in first:
            first[bytes(m["value"])] = (m["kafka_partition"], m["kafka_offset"])
    firsts = set(first.values())
    expected = {}
    for m in msgs:
        p = m["kafka_partition"]
        e = expected.setdefault(p, dict(n=0, lo=None, hi=None, refused=0, t0=None, t1=None, redelivered=0))
        e["n"] += 1
        e["lo"] = m["kafka_offset"] if e["lo"] is None else min(e["lo"], m["kafka_offset"])
        e["hi"] = m["kafka_offset"] if e["hi"] is None else max(e["hi"], m["kafka_offset"])
        e["refused"] += ref.decode_message(m["value"])[0] is not None
        e["t0"] = m["broker_ts"] if e["t0"] is None else min(e["t0"], m["broker_ts"])
        e["t1"] = m["broker_ts"] if e["t1"] is None else max(e["t1"], m["broker_ts"])
        e["redelivered"] += m["value"] is not None and (p, m["kafka_offset"]) not in firsts
    rows = ingest.message_lag_by_partition(spark, data_dir(folder)).collect()
    assert len(rows) == len(expected)
    for r in rows:
        e = expected[r.kafka_partition]
        assert (r.n_messages, r.min_offset, r.max_offset, r.n_refused, r.n_redelivered) == (
            e["n"], e["lo"], e["hi"], e["refused"], e["redelivered"])
        assert _naive(r.first_broker_ts) == _naive(e["t0"]) and _naive(r.last_broker_ts) == _naive(e["t1"])


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=1e-12) or (math.isnan(a) and math.isnan(b))
    return a == b


@pytest.mark.parametrize("folder", FOLDERS)
def test_unified_readings_match_python_merge(spark, folder):
    path = data_dir(folder)
    candidates = {}

    def offer(key, order, fields, source):
        if key not in candidates or order > candidates[key][0]:
            candidates[key] = (order, fields, source)

    for r in pq.read_table(table_path(path, "grid_readings")).to_pylist():
        ts = _naive(r["timestamp"])
        fields = {f: r[f] for f in ref.FIELDS}
        fields["timestamp"] = ref.truncate_ms(ts)
        for m in ref.MEASURES:
            if fields[m] is not None and math.isnan(fields[m]):
                fields[m] = None
        offer((r["region"], fields["timestamp"]), (0, _naive(r["ingested_at"]), 0, r["write_seq"], 0, "", 0), fields, "stored")
    for m in _messages(folder):
        reason, fields = ref.decode_message(m["value"])
        if reason is None:
            fields["timestamp"] = ref.truncate_ms(fields["timestamp"])
            order = (0, _naive(m["broker_ts"]), 1, m["kafka_partition"], m["kafka_offset"], "", 0)
            offer((fields["region"], fields["timestamp"]), order, fields, "stream")
    for line in pq.read_table(table_path(path, "meter_csv")).to_pylist():
        reason, fields = ref.decode_line(line)
        if reason is None:
            fields["timestamp"] = ref.truncate_ms(fields["timestamp"])
            order = (1, dt.datetime.min, 0, 0, 0, line["source_file"], line["line_no"])
            offer((fields["region"], fields["timestamp"]), order, fields, "history")

    rows = ingest.unified_readings(spark, path).collect()
    assert len(rows) == len(candidates)
    for r in rows:
        _, fields, source = candidates[(r.region, _naive(r.timestamp))]
        assert r.source == source
        for f in ref.FIELDS:
            got = _naive(r[f]) if f == "timestamp" else r[f]
            assert _same(got, fields[f]), (f, got, fields[f], r)


@pytest.mark.parametrize("folder", FOLDERS)
def test_published_messages_decode_to_the_current_readings(spark, folder):
    from gridlens.plans import ingest as ingest_jobs
    from gridlens.plans import reports

    published = ingest_jobs.publish_readings_json(spark, data_dir(folder)).collect()
    current = {(r.region, _naive(r.timestamp)): r for r in reports.latest_readings(spark, data_dir(folder)).collect()}
    assert len(published) == len(current)
    for row in published:
        reason, fields = ref.decode_message(row.value.encode("utf-8"))
        assert reason is None, row.value
        reading = current[(row.region, _naive(row.timestamp))]
        for name in ref.FIELDS:
            expected = _naive(reading[name]) if name == "timestamp" else reading[name]
            assert _same(fields[name], expected), (name, fields[name], expected)
