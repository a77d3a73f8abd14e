"""Streaming jobs checked against brute-force Python over the same messages.

Multi-batch runs split the topic into several files read one per
micro-batch, so redeliveries and late messages cross batch boundaries;
restart runs stop after part of the topic and resume from the checkpoint.
"""

from __future__ import annotations

import collections
import datetime as dt
import math
import os
import tempfile

import pandas as pd
import pyarrow.parquet as pq
import pytest

from gridlens.operators import summaries
from gridlens.plans import streams
from gridlens.sources.tables import table_path
from gridlens.streaming import monitors, sinks, windows
from gridlens.streaming.runner import message_stream, run_to_end
from tests import plain_decode as ref
from tests.conftest import data_dir

FOLDER = "odd"


def _messages(folder=FOLDER):
    return pq.read_table(table_path(data_dir(folder), "grid_messages")).to_pylist()


def _naive(ts):
    return ts.replace(tzinfo=None) if ts is not None and ts.tzinfo else ts


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _split_topic(parts: int, into: str | None = None) -> str:
    """Write the topic as ``parts`` files in broker-time order; returns a data folder holding it."""
    table = pq.read_table(table_path(data_dir(FOLDER), "grid_messages")).sort_by(
        [("broker_ts", "ascending"), ("kafka_partition", "ascending"), ("kafka_offset", "ascending")]
    )
    folder = into or tempfile.mkdtemp(prefix="run-", dir="/tmp")
    topic = os.path.join(folder, "grid_messages.parquet")
    os.makedirs(topic, exist_ok=True)
    step = math.ceil(table.num_rows / parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(topic, f"part-{i:03d}.parquet"))
    return folder


def _accepted():
    out = []
    for m in _messages():
        reason, fields = ref.decode_message(m["value"])
        if reason is None:
            out.append((m, fields))
    return out


def _expected_readings():
    best = {}
    for m, f in _accepted():
        key = (f["region"], ref.truncate_ms(f["timestamp"]))
        order = (_naive(m["broker_ts"]), m["kafka_partition"], m["kafka_offset"])
        if key not in best or order > best[key][0]:
            best[key] = (order, f)
    return {k: v[1] for k, v in best.items()}


def _check_readings(rows, expected):
    assert len(rows) == len(expected)
    for r in rows:
        f = expected[(r.region, _naive(r.timestamp))]
        for name in ref.FIELDS:
            if name != "timestamp":
                assert _close(r[name], f[name]), (name, r, f)


def test_stream_ingest_matches_brute_force(spark):
    rows = streams.ingest_stream_readings(spark, data_dir(FOLDER)).collect()
    _check_readings(rows, _expected_readings())


def test_stream_ingest_survives_restart(spark, work_dir):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = os.path.join(root, "data")
    _split_topic(3, source)
    topic = os.path.join(source, "grid_messages.parquet")
    parked = os.path.join(root, "parked")
    os.makedirs(parked)
    for name in ("part-001.parquet", "part-002.parquet"):
        os.rename(os.path.join(topic, name), os.path.join(parked, name))
    tables = sinks.StreamTables(os.path.join(root, "tables"))
    run_to_end(sinks.stream_readings(message_stream(spark, topic, 1), tables))
    first = sinks.current_stream_readings(spark, tables).count()
    for name in ("part-001.parquet", "part-002.parquet"):
        os.rename(os.path.join(parked, name), os.path.join(topic, name))
    run_to_end(sinks.stream_readings(message_stream(spark, topic, 1), tables))
    rows = sinks.current_stream_readings(spark, tables).collect()
    assert 0 < first < len(rows)
    _check_readings(rows, _expected_readings())
    expected_refused = sum(ref.decode_message(m["value"])[0] is not None for m in _messages())
    assert sinks.stream_quarantine(spark, tables).count() == expected_refused


def test_stream_alerts_match_brute_force(spark):
    best = {}
    for m, f in _accepted():
        over = f["production"] is not None and f["consumption"] is not None and f["production"] > 1.5 * f["consumption"]
        fault = f["equipment_status"] is not None and f["equipment_status"] != "ok"
        if not (over or fault):
            continue
        key = (f["region"], ref.truncate_ms(f["timestamp"]))
        order = (_naive(m["broker_ts"]), m["kafka_partition"], m["kafka_offset"])
        desc = None if f["equipment_status"] is None else "Status: " + f["equipment_status"]
        value = ("overproduction" if over else "equipment_fault", desc)
        if key not in best or order > best[key][0]:
            best[key] = (order, value)
    rows = streams.stream_anomaly_alerts(spark, data_dir(FOLDER)).collect()
    assert len(rows) == len(best)
    for r in rows:
        assert (r.anomaly_type, r.description) == best[(r.region, _naive(r.timestamp))][1]


def _unique_payloads():
    seen, out = set(), []
    for m, f in _accepted():
        v = bytes(m["value"])
        if v not in seen:
            seen.add(v)
            out.append(f)
    return out


def _hour(ts):
    return ts.replace(minute=0, second=0, microsecond=0)


@pytest.mark.parametrize("parts", [1, 4])
def test_hourly_load_matches_brute_force(spark, parts):
    groups = collections.defaultdict(list)
    for f in _unique_payloads():
        groups[(f["region"], _hour(f["timestamp"]))].append(f)
    folder = _split_topic(parts)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stream = message_stream(spark, table_path(folder, "grid_messages"), 1)
    run_to_end(windows.start_hourly_region_load(stream, root))
    rows = windows.hourly_region_load(spark, root).collect()
    assert len(rows) == len(groups)
    for r in rows:
        fs = groups[(r.region, _naive(r.window_start))]
        assert r.n_messages == len(fs)
        ps = [f["production"] for f in fs if f["production"] is not None]
        assert _close(r.avg_production, sum(ps) / len(ps) if ps else None)
        assert _naive(r.window_end) - _naive(r.window_start) == dt.timedelta(hours=1)


@pytest.mark.parametrize("parts", [1, 3])
def test_sliding_frequency_matches_brute_force(spark, parts):
    groups = collections.defaultdict(list)
    for f in _unique_payloads():
        if f["frequency"] is None:
            continue
        ts = f["timestamp"]
        base = ts.replace(minute=ts.minute - ts.minute % 5, second=0, microsecond=0)
        for k in range(3):
            groups[(f["region"], base - dt.timedelta(minutes=5 * k))].append(f["frequency"])
    folder = _split_topic(parts)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    run_to_end(windows.start_sliding_frequency(message_stream(spark, table_path(folder, "grid_messages"), 1), root))
    rows = windows.sliding_frequency(spark, root).collect()
    assert len(rows) == len(groups)
    for r in rows:
        values = groups[(r.region, _naive(r.window_start))]
        assert r.n_messages == len(values)
        assert _close(r.min_frequency, min(values))
        assert _close(r.avg_frequency, sum(values) / len(values))


@pytest.mark.parametrize("parts", [1, 3])
def test_alert_counts_match_brute_force(spark, parts):
    counts = collections.Counter()
    for f in _unique_payloads():
        over = f["production"] is not None and f["consumption"] is not None and f["production"] > 1.5 * f["consumption"]
        fault = f["equipment_status"] is not None and f["equipment_status"] != "ok"
        if over or fault:
            counts[(f["region"], _hour(f["timestamp"]), "overproduction" if over else "equipment_fault")] += 1
    folder = _split_topic(parts)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    run_to_end(windows.start_alert_counts(message_stream(spark, table_path(folder, "grid_messages"), 1), root))
    rows = windows.alert_counts(spark, root).collect()
    assert {(r.region, _naive(r.window_start), r.anomaly_type): r.n_alerts for r in rows} == dict(counts)


@pytest.mark.parametrize("parts", [1, 3])
def test_dedup_replays_match_brute_force(spark, parts):
    first, count, last = {}, collections.Counter(), {}
    for m in sorted(_messages(), key=lambda m: (m["broker_ts"], m["kafka_partition"], m["kafka_offset"])):
        if m["value"] is None:
            continue
        v = bytes(m["value"])
        first.setdefault(v, (m["kafka_partition"], m["kafka_offset"]))
        count[v] += 1
        last[v] = max(last.get(v, m["broker_ts"]), m["broker_ts"])
    folder = _split_topic(parts)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    run_to_end(monitors.start_dedup_replays(message_stream(spark, table_path(folder, "grid_messages"), 1), root))
    rows = monitors.dedup_replays(spark, root).collect()
    expected = {first[v]: (count[v], _naive(last[v])) for v in first}
    assert {(r.kafka_partition, r.kafka_offset): (r.n_deliveries, _naive(r.last_broker_ts)) for r in rows} == expected


def test_late_arrivals_match_brute_force(spark):
    per = collections.defaultdict(list)
    for m, f in _accepted():
        per[f["region"]].append((_naive(m["broker_ts"]) - f["timestamp"]).total_seconds())
    rows = streams.stream_late_arrivals(spark, data_dir(FOLDER)).collect()
    assert len(rows) == len(per)
    for r in rows:
        delays = per[r.region]
        assert r.n_messages == len(delays)
        assert r.n_late == sum(d > 3600 for d in delays)
        assert _close(r.max_delay_s, max(delays))
        assert math.isclose(r.avg_delay_s, sum(delays) / len(delays), rel_tol=1e-9)


def test_outage_sessions_match_brute_force(spark):
    per = collections.defaultdict(set)
    for m, f in _accepted():
        if f["equipment_status"] == "outage" and f["power_plant"] is not None:
            per[(f["region"], f["power_plant"])].add(ref.truncate_ms(f["timestamp"]))
    expected = set()
    for (region, plant), times in per.items():
        ordered = sorted(times)
        start = prev = ordered[0]
        n = 1
        for t in ordered[1:]:
            if (t - prev) <= dt.timedelta(hours=2):
                n += 1
            else:
                expected.add((region, plant, start, prev, n))
                start, n = t, 1
            prev = t
        expected.add((region, plant, start, prev, n))
    rows = streams.stream_outage_sessions(spark, data_dir(FOLDER)).collect()
    got = {(r.region, r.power_plant, _naive(r.session_start), _naive(r.session_end), r.n_readings) for r in rows}
    assert got == expected


@pytest.mark.parametrize("parts", [1, 4])
def test_running_kpis_equal_batch_overview_of_keyed_rows(spark, parts):
    folder = _split_topic(parts)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    run_to_end(monitors.start_running_kpis(message_stream(spark, table_path(folder, "grid_messages"), 1), root))
    live = {r.region: r for r in monitors.running_kpis(spark, root).collect()}
    keyed = streams.ingest_stream_readings(spark, data_dir(FOLDER))
    for region in {r.region for r in keyed.select("region").distinct().collect()}:
        batch = summaries.overview_kpis(keyed, region).first()
        r = live[region]
        assert r.n_readings == batch.n_readings
        for name in ("avg_production", "avg_consumption", "avg_frequency"):
            a, b = r[name], batch[name]
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-9), (region, name, a, b)


class _CountedState:
    """Stands for the engine's state and counts the calls to it."""

    def __init__(self):
        self.values, self.calls = {}, 0

    def getMapState(self, *_):
        return self

    def getValue(self, key):
        self.calls += 1
        return self.values.get(key)

    def updateValue(self, key, value):
        self.calls += 1
        self.values[key] = value


def test_state_calls_of_live_figures_do_not_grow_with_the_readings_of_an_hour():
    state, processor = _CountedState(), monitors.CurrentReadings()
    processor.init(state)

    def send(times, offset, production):
        rows = pd.DataFrame({"region": "Nord", "span": 7, "time": times, "broker_ts": 1, "kafka_partition": 0, "kafka_offset": offset,
                             "production": production, "consumption": math.nan, "frequency": 50.0})
        return [tuple(r) for frame in processor.handleInputRows((0,), iter([rows]), None) for r in frame.itertuples(index=False)]

    assert send(range(1000), 5, 2.0) == [("Nord", 1000, 2000.0, 1000, 0.0, 0, 50_000.0, 1000)]
    assert state.calls == 2
    assert send([3, 3, 2000], [6, 7, 8], [9.0, 4.0, 1.0]) == [("Nord", 1, 3.0, 1, 0.0, 0, 50.0, 1)]  # one replaced, one new
    assert send([3, 4], [7, 4], 8.0) == []  # delivered again, and late
    assert state.calls == 5


@pytest.mark.parametrize("parts", [1, 3])
def test_quarantine_counts_match_brute_force(spark, parts):
    counts = collections.Counter()
    for m in _messages():
        reason, _ = ref.decode_message(m["value"])
        if reason:
            counts[(reason, _hour(_naive(m["broker_ts"])))] += 1
    folder = _split_topic(parts)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    run_to_end(monitors.start_quarantine_counts(message_stream(spark, table_path(folder, "grid_messages"), 1), root))
    rows = monitors.quarantine_counts(spark, root).collect()
    assert {(r.reason, _naive(r.hour)): r.n_refused for r in rows} == dict(counts)
