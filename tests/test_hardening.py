"""Awkward inputs: malformed messages, odd numbers, files of other layouts, repeated loads, and plan shapes."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from gridlens.functions.parsing import parse_number
from gridlens.models.isolation import isolation_anomaly_scores
from gridlens.operators import alerts, distribution, ingest
from gridlens.operators.keyed import current_readings
from gridlens.plans import readings
from gridlens.schemas import MESSAGE
from gridlens.session import work_root
from gridlens.sources import export, history, messages
from gridlens.sources.tables import csv_lines, stored_readings
from tests.conftest import data_dir

GOOD = '{"timestamp": "2025-01-01T00:00:00", "region": "r", "production": 1.5}'


def decoded(spark, texts):
    now = dt.datetime(2025, 1, 2)
    rows = [{"kafka_partition": 0, "kafka_offset": i, "broker_ts": now, "topic": "t", "value": bytearray(t.encode())} for i, t in enumerate(texts)]
    return messages.decode(spark.createDataFrame(rows, MESSAGE)).orderBy("kafka_offset").collect()


def test_only_one_whole_json_object_is_a_message(spark):
    bad = [GOOD + " junk", GOOD + "}", GOOD + '{"a": 1}', GOOD + ", " + GOOD, GOOD.replace('"', "'"), "[]", "null", "", "1"]
    assert [r["reason"] for r in decoded(spark, [GOOD, *bad])] == [None, *["not_json"] * len(bad)]


@pytest.mark.parametrize("number", ['"Infinity"', '"-INF"', '"1.5"', "NaN", "null"])
def test_measures_that_are_no_numbers_are_null(spark, number):
    row = decoded(spark, [GOOD.replace("1.5", number)])[0]
    assert row["reason"] is None and row["production"] is None and row["region"] == "r"


def test_only_decimal_text_is_a_number(spark):
    texts = ["12", " -1.5e3 ", ".5", "12d", "12.5f", "0x1p3", "Infinity", "1e999", "", None]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_number("t")).collect()
    assert [r[0] for r in found] == [12.0, -1500.0, 0.5, *[None] * 7]


def test_each_csv_file_is_bound_by_its_own_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("timestamp,region,production,consumption\nt1,r,1,2\n\nt2,r,3,4\n")
    (tmp_path / "b.csv").write_text('consumption,extra,production,region,timestamp\n2,x,1,"r,s",t1\n')
    found = {(r["source_file"], r["line_no"]): (r["region"], r["production"], r["consumption"], r["voltage"]) for r in history.read_csv_files(spark, str(tmp_path)).collect()}
    assert found == {("a.csv", 2): ("r", "1", "2", None), ("a.csv", 4): ("r", "3", "4", None), ("b.csv", 2): ("r,s", "1", "2", None)}


def test_exports_keep_empty_text_line_breaks_and_quotes(spark, tmp_path):
    texts = ["", None, 'a "b", c', "two\nlines", " blanks ", "\\"]
    rows = spark.createDataFrame([(dt.datetime(2025, 1, i + 1), t) for i, t in enumerate(texts)], "timestamp timestamp, region string")
    export.write_csv(rows, f"{tmp_path}/out")
    back = export.read_csv_typed(spark, f"{tmp_path}/out", rows.schema)
    assert [r["region"] for r in back.orderBy("timestamp").collect()] == texts


def test_a_retried_load_changes_nothing(spark, work_dir):
    lines = csv_lines(spark, data_dir("odd"))
    table, refused = f"{work_dir}/retry/readings", f"{work_dir}/retry/refused"
    first = ingest.load_history(spark, lines, table, refused, load_seq=5)
    before = ingest.read_stored(spark, table).count()
    assert ingest.load_history(spark, lines, table, refused, load_seq=5) == first
    assert ingest.read_stored(spark, table).count() == before > 0


@pytest.mark.parametrize("start,end", [("2025-03-01T00:00:00", "2025-03-02T12:00:00.000500"), ("2025-06-01T00:00:00.000001", None)])
def test_time_bounds_reach_the_scan_and_keep_whole_keys(spark, start, end):
    folder = data_dir("sf0.001")
    region = stored_readings(spark, folder).groupBy("region").count().orderBy(F.desc("count")).first()["region"]
    found = readings.readings_in_time_range(spark, folder, region, start, end)
    current = current_readings(stored_readings(spark, folder)).where(F.col("region") == region).where(F.col("timestamp") >= F.lit(start).cast("timestamp"))
    current = current.where(F.col("timestamp") < F.lit(end).cast("timestamp")) if end else current
    assert found.count() == current.count() > 0
    assert found.select("timestamp", "consumption").exceptAll(current.select("timestamp", "consumption")).isEmpty()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(timestamp" in plan


def test_distinct_keys_take_one_scan_and_small_groups_are_exact(spark):
    stored = stored_readings(spark, data_dir("sf0.001"))
    estimate = distribution.approx_distinct_keys(stored)
    exact = stored.groupBy("region", F.trunc("timestamp", "month")).agg(F.count_distinct(F.unix_millis("timestamp")).alias("n"))
    assert estimate.agg(F.sum("approx_keys")).first()[0] == exact.agg(F.sum("n")).first()[0]
    assert estimate._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 1


def test_isolation_scores_do_not_depend_on_partitions(spark):
    stored = stored_readings(spark, data_dir("sf0.001"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    found = []
    try:
        for parts in ("4", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            rows = isolation_anomaly_scores(stored, n_trees=10, sample_size=64).collect()
            found.append({(r["region"], r["timestamp"]): r["anomaly_score"] for r in rows})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1]


def test_baselines_are_broadcast_whatever_the_static_limit(spark):
    current = current_readings(stored_readings(spark, data_dir("sf0.001")))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1024")
        plan = alerts.statistical_deviation_alerts(current)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan


def test_clusters_without_a_shared_folder_are_refused():
    def session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=SimpleNamespace(get=lambda *_: None), sparkContext=context)

    for master in ("yarn", "spark://host:7077", "local-cluster[2,1,1024]"):
        with pytest.raises(ValueError, match="shared"):
            work_root(session(master))
