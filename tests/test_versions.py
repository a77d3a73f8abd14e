"""Stored readings that are compacted while others load, and results that streams add batch by batch."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.operators import keyed
from gridlens.plans import upkeep
from gridlens.sources import catalog, store
from gridlens.sources.tables import stored_readings
from gridlens.streaming.deltas import keyed_results, summed_changes
from tests.conftest import data_dir


def _rows(df):
    return sorted(map(str, df.collect()))


def test_compaction_changes_no_current_reading_and_later_writes_win(spark, tmp_path, odd, monkeypatch):
    database = f"grid_{uuid.uuid4().hex[:12]}"
    readings, _ = catalog.create_tables(spark, database, str(tmp_path), ["readings", "compacted_readings"])
    catalog.show_compacted(spark, database)
    stored = stored_readings(spark, odd)
    for part in (0, 1):
        catalog.put_load(stored.where(F.col("write_seq") % 2 == part), readings, part)
    view = spark.table(f"{database}.stored_readings")
    assert view.count() == stored.count()
    current = _rows(keyed.current_readings(stored))
    assert _rows(keyed.current_readings(view)) == current

    newest = stored.agg(F.max("write_seq")).first()[0]
    key = keyed.current_readings(stored).orderBy("region", "timestamp").first()
    later = stored.where((F.col("region") == key.region) & (F.col("write_seq") == key.write_seq))
    later = later.withColumn("write_seq", F.lit(newest + 1)).withColumn("production", F.lit(-1.0))
    resolve = keyed.latest_writes

    def while_others_load(rows):
        catalog.put_load(later, readings, 2)
        return resolve(rows)

    monkeypatch.setattr(keyed, "latest_writes", while_others_load)
    assert upkeep.compact_readings(spark, database).count() == len(current) + 1  # the load that came in between
    monkeypatch.undo()
    for _ in range(2):  # the second compaction has nothing to do
        compacted = upkeep.compact_readings(spark, database)
        changed = keyed.current_readings(compacted)
        assert compacted.count() == changed.count() == len(current)
        assert [r.region for r in changed.where("production = -1 AND write_seq = %d" % (newest + 1)).collect()] == [key.region]
    assert len(catalog.stored_loads(spark, f"{database}.compacted_readings")) == 2


def test_compaction_of_an_empty_table(spark, tmp_path):
    database = f"grid_{uuid.uuid4().hex[:12]}"
    catalog.create_tables(spark, database, str(tmp_path), ["readings", "compacted_readings"])
    assert upkeep.compact_readings(spark, database).count() == 0


@pytest.mark.parametrize("time", [None, "at"])
def test_batches_count_once_and_merging_files_changes_nothing(spark, tmp_path, time):
    schema = T.StructType.fromDDL("k string, v long, at timestamp")
    latest = keyed_results(spark, f"{tmp_path}/latest", schema, ["k"], time)
    sums = summed_changes(spark, f"{tmp_path}/sums", T.StructType.fromDDL("k string, v long"), "k")
    day = dt.datetime(2025, 3, 1, 12, tzinfo=dt.timezone.utc)
    for batch_id in (0, 1, 2, 2, 3, 4, 4, 5, 6, 6):  # 2, 4 and 6 are replayed
        rows = spark.createDataFrame([("a", 10**batch_id, day), (f"b{batch_id}", batch_id, day)], schema).coalesce(1)
        sums.add(rows, batch_id, merge_every=2)
        latest.add(rows, batch_id, merge_every=2)
    others = {f"b{i}": i for i in range(7)}
    assert dict(sums.read().collect()) == {"a": 1111111} | others
    assert dict(latest.read().select("k", "v").collect()) == {"a": 10**6} | others
    for table in (sums, latest):
        assert len(spark.read.parquet(table.path).inputFiles()) <= 4
        assert store.fragmented_partitions(spark, table.path, 0, small_bytes=1) == []


def test_a_date_filter_skips_folders_of_stream_tables(spark, tmp_path):
    table = keyed_results(spark, str(tmp_path), T.StructType.fromDDL("k string, at timestamp"), ["k"], "at")
    rows = [(f"k{d}", dt.datetime(2025, 3, d, 12, tzinfo=dt.timezone.utc)) for d in range(1, 9)]
    table.add(spark.createDataFrame(rows, "k string, at timestamp"), 0)
    one = spark.read.parquet(str(tmp_path)).where("day = DATE '2025-03-04'")
    assert [r.k for r in one.collect()] == ["k4"]
    assert "PartitionFilters: [isnotnull(day" in one._jdf.queryExecution().toString()


def test_live_figures_keep_the_newest_write_of_a_key(spark, tmp_path):
    """Made-up messages: a key is written, rewritten, and then an older write arrives late."""
    import json

    from gridlens.plans import streams
    from gridlens.sources.tables import MESSAGES, table_path

    schema = spark.read.parquet(table_path(data_dir("sf0.001"), MESSAGES)).schema
    start = dt.datetime(2025, 1, 1, 12, tzinfo=dt.timezone.utc)
    seen = []
    for offset, (minute, production) in enumerate([(5, 100.0), (9, 300.0), (7, 200.0)]):
        text = json.dumps({
            "timestamp": "2025-01-01T11:00:00", "region": "R", "power_plant": "P", "consumer_type": "industrial", "production": production,
            "consumption": 1.0, "voltage": 230.0, "frequency": None, "equipment_status": "ok",
        })
        known = {"value": text, "kafka_partition": 0, "kafka_offset": offset, "broker_ts": start + dt.timedelta(minutes=minute)}
        row = [bytearray(text.encode()) if f.name == "value" and f.dataType.typeName() == "binary" else known.get(f.name) for f in schema]
        spark.createDataFrame([row], schema).write.mode("append").parquet(table_path(str(tmp_path), MESSAGES))
        r = streams.stream_running_kpis(spark, str(tmp_path), root=f"{tmp_path}/root").first()
        seen.append((r.n_readings, r.avg_production, r.avg_frequency))
    assert seen == [(1, 100.0, None), (1, 300.0, None), (1, 300.0, None)]
