"""Physical plans: filters reach the scan, columns are pruned, no Python in the hot path."""

from __future__ import annotations

import contextlib
import io

from gridlens.plans import alerts, readings, reports
from gridlens.sources import messages
from gridlens.sources.tables import MESSAGES, read_table
from tests.conftest import data_dir


def _plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue()


def test_region_filter_reaches_the_scan_below_key_resolution(spark):
    plan = _plan(readings.readings_for_region(spark, data_dir("sf0.01"), region="Calvène", limit=100))
    assert "EqualTo(region,Calvène)" in plan
    assert "TakeOrderedAndProject(limit=100" in plan


def test_summary_reads_only_the_columns_it_needs(spark):
    plan = _plan(reports.regional_summary(spark, data_dir("sf0.01")))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    for unused in ("power_plant", "consumer_type", "equipment_status", "ingested_at", "source"):
        assert unused not in scan, unused


def test_key_resolution_sorts_only_after_the_shuffle(spark):
    plan = _plan(reports.latest_readings(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" not in plan
    lines = plan.splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(region" in line)
    sorts = [i for i, line in enumerate(lines) if "Sort [" in line]
    # printed top-down: every sort sits above (is applied after) the shuffle
    assert sorts and all(i < exchange for i in sorts)


def test_report_plans_run_without_python(spark):
    for job in (reports.efficiency_ranking, reports.status_counts, alerts.detect_anomalies,
                readings.hourly_heatmap, readings.plant_outage_episodes):
        plan = _plan(job(spark, data_dir("sf0.01")))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__


def test_per_region_top_k_is_limited_before_the_shuffle(spark):
    plan = _plan(readings.top_imbalance_readings(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_bucketed_snapshot_resolves_without_a_shuffle(spark):
    from gridlens.operators import keyed, summaries
    from gridlens.sources import catalog
    from gridlens.sources.tables import stored_readings

    stored = stored_readings(spark, data_dir("sf0.001"))
    catalog.save_bucketed_snapshot(keyed.latest_writes(stored), "snapshot_check", buckets=8)
    current = keyed.current_from_snapshot(spark.table("snapshot_check"))
    plan = _plan(current)
    assert "Exchange" not in plan
    expected = {tuple(r) for r in keyed.current_readings(stored).collect()}
    assert {tuple(r) for r in current.collect()} == expected
    assert "Exchange hashpartitioning(region, timestamp" not in _plan(summaries.regional_summary(current))


def _exchanges(df) -> list[str]:
    return [line for line in _plan(df).splitlines() if " Exchange " in line]


def test_outages_are_stitched_in_one_pass_over_the_readings(spark):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    try:
        job = readings.plant_outage_episodes(spark, data_dir("sf0.01"))
        job.collect()
        plan = job._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan
    assert plan.count(" Exchange ") <= 7


def test_deviation_alerts_leave_readings_where_they_are(spark):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    try:
        exchanges = _exchanges(alerts.statistical_deviation_alerts(spark, data_dir("sf0.01")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert not [line for line in exchanges if "hashpartitioning(region" in line and "timestamp" not in line]


def test_keyed_join_reuses_the_resolution_shuffle(spark):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(alerts.alerts_with_readings(spark, data_dir("sf0.01")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    # one shuffle per keyed table, none added for the join on the same key
    assert plan.count("Exchange hashpartitioning(region") == 2
    assert "SortMergeJoin" in plan


def test_messages_are_parsed_once_for_all_fields_and_filters(spark):
    received = messages.accepted(messages.decode(read_table(spark, data_dir("sf0.001"), MESSAGES)))
    assert received._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 2  # as text and as numbers
