"""Hand-worked edge rows: ties, zeros, nulls, overwrites, formatting and calendar factors."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.functions import daily_factor, format_measure, format_percent
from gridlens.operators import alerts, ingest, keyed, summaries
from gridlens.schemas import STORED_READING
from gridlens.sources import catalog

# Made-up readings for the test: ties at 1.5x, outages (0/0), x/0, null status,
# null production, and two writes of one key a few hundred microseconds apart.
EDGE_ROWS = [
    (1, "2024-01-01T00:00:00", "Nord", "P1", "residential", 100.0, 100.0, 230.0, 50.00, "ok"),
    (2, "2024-01-01T01:00:00", "Nord", "P1", "industrial", 150.0, 100.0, 231.0, 50.01, "ok"),
    (3, "2024-01-01T02:00:00", "Nord", "P1", "industrial", 200.0, 100.0, 229.0, 50.02, "ok"),
    (4, "2024-01-01T03:00:00", "Nord", "P1", "residential", 0.0, 0.0, 230.0, 49.97, "outage"),
    (5, "2024-01-01T00:00:00", "Côte-Est", "P2", "industrial", 200.0, 100.0, 220.0, 50.00, "maintenance"),
    (6, "2024-01-01T01:00:00", "Côte-Est", "P2", "residential", 100.0, 100.0, 240.0, 50.00, "maintenance"),
    (7, "2024-01-01T00:00:00.000100", "Sud", "P3", "industrial", 300.0, 100.0, 230.0, 50.04, "ok"),
    (8, "2024-01-01T00:00:00.000900", "Sud", "P3", "industrial", 150.0, 100.0, 230.0, 50.00, "ok"),
    (9, "2024-01-01T00:00:00", "Ouest", "P4", "residential", 50.0, 100.0, 228.0, 49.90, None),
    (10, "2024-01-01T00:00:00", "NoLoad", "P5", "industrial", 10.0, 0.0, 230.0, 50.00, "ok"),
    (11, "2024-01-01T00:00:00", "Dark", "P6", "industrial", 0.0, 0.0, 230.0, 50.00, "outage"),
    (12, "2024-01-01T00:00:00", "Gaps", "P7", "industrial", 200.0, 100.0, 230.0, 50.00, None),
    (13, "2024-01-01T01:00:00", "Gaps", "P7", "industrial", None, 100.0, 230.0, 50.00, "maintenance"),
]


def _stored(spark, rows):
    parsed = []
    for r in rows:
        ts = dt.datetime.fromisoformat(r[1]).replace(tzinfo=dt.timezone.utc)
        parsed.append((r[0], ts, *r[2:], "history", ts))
    return spark.createDataFrame(parsed, STORED_READING)


def test_alert_rule_on_every_edge_row(spark):
    raw = _stored(spark, EDGE_ROWS).drop("write_seq", "source", "ingested_at")
    got = {(r.region, r.timestamp.replace(tzinfo=None)): (r.anomaly_type, r.description)
           for r in alerts.detect_anomalies(raw).collect()}
    t0 = dt.datetime(2024, 1, 1)
    expected = {
        ("Nord", t0.replace(hour=2)): ("overproduction", "Status: ok"),
        ("Sud", t0.replace(microsecond=100)): ("overproduction", "Status: ok"),
        ("NoLoad", t0): ("overproduction", "Status: ok"),
        ("Côte-Est", t0): ("overproduction", "Status: maintenance"),
        ("Gaps", t0): ("overproduction", None),
        ("Nord", t0.replace(hour=3)): ("equipment_fault", "Status: outage"),
        ("Dark", t0): ("equipment_fault", "Status: outage"),
        ("Côte-Est", t0.replace(hour=1)): ("equipment_fault", "Status: maintenance"),
        ("Gaps", t0.replace(hour=1)): ("equipment_fault", "Status: maintenance"),
    }
    assert got == expected


def test_summary_and_tie_averaged_ranks(spark):
    current = keyed.current_readings(_stored(spark, EDGE_ROWS[:9]))
    assert current.count() == 8  # row 8 overwrites row 7 within the same millisecond
    ranked = {r.region: r for r in summaries.efficiency_ranking(summaries.regional_summary(current)).collect()}
    assert {k: v["rank"] for k, v in ranked.items()} == {"Côte-Est": 2, "Nord": 2, "Sud": 2, "Ouest": 4}
    assert all(v.total_regions == 4 for v in ranked.values())
    assert ranked["Nord"].rank_label == "#2 / 4" and ranked["Ouest"].is_top_tier is False
    summary = {r.region: r for r in summaries.regional_summary(current).collect()}
    assert summary["Nord"].avg_production == pytest.approx(112.5)
    assert summary["Sud"].avg_production == pytest.approx(150.0)
    kpis = summaries.overview_kpis(current).first()
    assert (kpis.avg_production, kpis.avg_consumption, kpis.n_readings) == (118.75, 87.5, 8)
    assert kpis.avg_frequency == pytest.approx(49.9875)
    sectors = {r.consumer_type: r.total_consumption for r in summaries.consumption_by_sector(current).collect()}
    assert sectors == {"industrial": 400.0, "residential": 300.0}
    statuses = [(r.status, r["count"]) for r in summaries.status_counts(current).collect()]
    assert statuses == [("ok", 4), ("maintenance", 2), ("outage", 1)]


def test_efficiency_infinity_and_undefined(spark):
    current = keyed.current_readings(_stored(spark, EDGE_ROWS[9:]))
    eff = {r.region: r.efficiency for r in summaries.regional_efficiency(current).collect()}
    assert eff["NoLoad"] == math.inf and eff["Dark"] is None and eff["Gaps"] == pytest.approx(2.0)
    ranked = {r.region: r["rank"] for r in summaries.efficiency_ranking(summaries.regional_summary(current)).collect()}
    assert ranked == {"NoLoad": 1, "Gaps": 2, "Dark": None}


def test_display_formats_round_half_even_on_binary_values(spark):
    frame = spark.createDataFrame([(2.675,), (0.125,), (1234.565,), (-3.5,), (None,)], "v double")
    got = [r[0] for r in frame.select(format_measure("v", "MW")).collect()]
    assert got == ["2.67 MW", "0.12 MW", "1,234.57 MW", "-3.50 MW", None]
    pct = frame.select(format_percent(F.col("v") / 100)).collect()
    assert pct[2][0] == "1234.57%"
    specials = spark.createDataFrame([(math.inf,), (-math.inf,), (math.nan,)], "v double")
    assert [r[0] for r in specials.select(format_percent("v")).collect()] == ["inf%", "-inf%", "nan%"]


def test_daily_factor_at_boundaries(spark):
    hours = [5, 6, 9, 10, 17, 18, 21, 22]
    frame = spark.createDataFrame(
        [(dt.datetime(2025, 3, 4, h, tzinfo=dt.timezone.utc),) for h in hours], "ts timestamp"
    )
    got = [r[0] for r in frame.select(daily_factor("ts")).collect()]
    assert got == [0.6, 1.3, 1.3, 1.0, 1.0, 1.5, 1.5, 1.0]


def test_conform_and_split_refuse_unusable_keys(spark):
    # made-up text rows: a good one, a bad number, an empty region and a bad date
    text = spark.createDataFrame(
        [
            ("2025-01-01 01:02:03", "Nord", "P1", "ok", " 12.5 "),
            ("2025-01-01T01:02:03.5", "Nord", "P1", "ok", "n/a"),
            ("2025-01-01T01:02:03", "", "P1", "ok", "1"),
            ("2025-02-30T01:02:03", "Sud", "P1", "ok", "1"),
        ],
        "timestamp string, region string, power_plant string, equipment_status string, production string",
    )
    conformed = ingest.conform_readings(text)
    assert conformed.columns[0] == "timestamp" and len(conformed.columns) == 9
    valid, rejected = ingest.split_valid(conformed)
    assert valid.count() == 2 and rejected.count() == 2
    assert sorted(r.production for r in valid.collect() if r.production is not None) == [12.5]


def test_catalog_tables_keep_every_write_and_resolve_the_latest(spark, work_dir):
    location = os.path.join(work_dir, "catalog-check")
    names = catalog.create_tables(spark, "grid_check", location)
    assert names == ["grid_check.readings", "grid_check.anomalies", "grid_check.forecasts"]
    readings = keyed.current_readings(_stored(spark, EDGE_ROWS)).drop("write_seq")
    catalog.write_readings(readings, "grid_check.readings", "history", write_seq=1)
    first = keyed.current_readings(spark.table("grid_check.readings")).drop("write_seq").collect()
    catalog.write_readings(readings, "grid_check.readings", "history", write_seq=2)
    second = keyed.current_readings(spark.table("grid_check.readings")).drop("write_seq").collect()
    assert spark.table("grid_check.readings").count() == 2 * len(first)
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, second), key=str)


def test_catalog_tables_store_alerts_and_forecasts(spark, work_dir):
    catalog.create_tables(spark, "grid_results", os.path.join(work_dir, "catalog-results"))
    readings = keyed.current_readings(_stored(spark, EDGE_ROWS))
    found = alerts.detect_anomalies(readings)
    scores = readings.select("timestamp", "region", F.lit(1.0).alias("forecasted_production"), F.lit(2.0).alias("forecasted_consumption"))
    for run in (1, 2):
        catalog.write_alerts(found, "grid_results.anomalies", write_seq=run)
        catalog.write_forecasts(scores, "grid_results.forecasts", run_id=run, write_seq=run)
    for table, rows in (("anomalies", found), ("forecasts", scores)):
        latest = keyed.latest_by_unique_order(spark.table(f"grid_results.{table}"), keyed.KEY)
        assert {r.write_seq for r in latest.collect()} == {2}
        assert sorted(map(str, latest.select(*rows.columns).collect())) == sorted(map(str, rows.collect()))


def test_results_do_not_depend_on_partitioning(spark):
    from tests.conftest import data_dir
    from gridlens.sources.tables import stored_readings

    stored = stored_readings(spark, data_dir("sf0.001"))
    one = summaries.regional_summary(keyed.current_readings(stored.coalesce(1))).collect()
    many = summaries.regional_summary(keyed.current_readings(stored.repartition(13))).collect()
    by_region = {r.region: r for r in many}
    for r in one:
        for name in ("avg_production", "avg_consumption", "efficiency_ratio"):
            a, b = r[name], by_region[r.region][name]
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-12)


def test_sector_shares_sum_to_one(spark):
    from tests.conftest import data_dir
    from gridlens.plans import reports

    shares = [r.share for r in reports.sector_share(spark, data_dir("odd")).collect()]
    assert math.isclose(sum(shares), 1.0, rel_tol=1e-12)


def test_history_load_twice_equals_once(spark, work_dir):
    from tests.conftest import data_dir
    from gridlens.sources.tables import csv_lines

    root = os.path.join(work_dir, "twice-check")
    lines = csv_lines(spark, data_dir("odd"))
    result = ingest.load_history(spark, lines, f"{root}/t", f"{root}/q", load_seq=1)
    once = sorted(map(tuple, keyed.current_readings(ingest.read_stored(spark, f"{root}/t")).drop("write_seq").collect()), key=str)
    ingest.load_history(spark, lines, f"{root}/t", f"{root}/q", load_seq=2)
    twice = sorted(map(tuple, keyed.current_readings(ingest.read_stored(spark, f"{root}/t")).drop("write_seq").collect()), key=str)
    assert once == twice and result.n_written == len(once) and result.n_lines == lines.count()


def test_empty_history_load_writes_nothing(spark, work_dir):
    root = os.path.join(work_dir, "empty-check")
    schema = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType())]
                          + [T.StructField(f, T.StringType()) for f in
                             ("timestamp", "region", "power_plant", "consumer_type", "production",
                              "consumption", "voltage", "frequency", "equipment_status")])
    # made-up export holding only its header line
    header = spark.createDataFrame(
        [("m.csv", 1, "timestamp", "region", "power_plant", "consumer_type", "production",
          "consumption", "voltage", "frequency", "equipment_status")], schema)
    result = ingest.load_history(spark, header, f"{root}/t", f"{root}/q")
    assert result.n_written == 0 and result.n_lines == 1
    assert not any(name.startswith("load_seq=") for name in os.listdir(f"{root}/t"))
    assert ingest.read_stored(spark, f"{root}/t").count() == 0


def test_csv_files_bind_by_name_and_number_lines_across_splits(spark, work_dir):
    from gridlens.sources.history import read_csv_files

    folder = os.path.join(work_dir, "csv-lines-check")
    os.makedirs(folder)
    # made-up export with columns in a different order and an extra column
    header = "region,extra,timestamp,power_plant,consumer_type,production,consumption,voltage,frequency,equipment_status"
    lines = [header] + [
        f"R{i % 3},x,2025-01-01T00:{i // 60 % 60:02d}:{i % 60:02d},P1,residential,{i}.5,1,230,50,ok" for i in range(3000)
    ]
    with open(os.path.join(folder, "meters_a.csv"), "w", encoding="utf-8") as handle:
        handle.write("\n".join(lines) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        rows = read_csv_files(spark, folder).orderBy("line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert [r.line_no for r in rows] == list(range(2, 3002))
    assert all(r.production == f"{r.line_no - 2}.5" for r in rows)
    assert rows[5].region == "R2" and rows[0].source_file == "meters_a.csv"
