"""Stored tables that jobs keep right: repeated and cut-up loads, repairs that change nothing twice, and failed runs."""

from __future__ import annotations

import datetime as dt
import random
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridlens.models import day_ahead
from gridlens.operators import keyed, sequences, summaries
from gridlens.plans import batch, reports, upkeep
from gridlens.plans.sql import utc, with_current
from gridlens.schemas import STORED_READING
from gridlens.sources import catalog, history
from gridlens.sources.tables import stored_alerts, stored_readings
from tests.frames import check_against_sql

FIELDS = ["timestamp", "region", "power_plant", "consumer_type", "production", "consumption", "voltage", "frequency", "equipment_status"]


def rows_of(df):
    return sorted(map(str, df.collect()))


def database() -> str:
    return f"grid_{uuid.uuid4().hex[:12]}"


@pytest.fixture
def exports(tmp_path):
    """Two made-up export files with the same 40 readings in different column orders, one corrected in the second."""
    draw = random.Random(1)
    lines = [["2025-01-%02dT%02d:00:00" % (i % 20 + 1, i % 24), "Nord, \"A\"" if i % 3 else "Sud ", f"P{i % 4}", "industrial",
              f"{draw.uniform(1, 9):.2f}", f"{draw.uniform(1, 9):.2f}", f"{draw.uniform(220, 240):.1f}", f"{draw.uniform(49, 51):.2f}", "ok"] for i in range(40)]
    late = [[*lines[5][:4], "7.77", *lines[5][5:]], ["never", *lines[1][1:]], ["2025-02-01 00:00:00", "", *lines[1][2:]]]

    def write(folder, turn):
        (tmp_path / folder).mkdir()
        for name, rows in (("a.csv", lines), ("b.csv", late)):
            turn = (turn * 2 + 1) % 9
            order = list(range(turn, 9)) + list(range(turn))
            wide = [f"x{i}" for i in range(80)]  # more columns than readings have
            quoted = lambda v: '"' + v.replace('"', '""') + '"' if '"' in v or "," in v else v
            text = [",".join(wide + [FIELDS[i] for i in order])] + [",".join(["0"] * 80 + [quoted(r[i]) for i in order]) for r in rows]
            (tmp_path / folder / name).write_text("\n".join(text) + "\n")
        return str(tmp_path / folder)

    return write("one", 0), write("two", 3)


def test_batch_run_scores_what_it_stored(spark, exports, tmp_path):
    first = batch.run_batch_layer(spark, exports[0], database(), f"{tmp_path}/t1").orderBy("region", "timestamp").collect()
    assert len(first) == 40 and {r["region"] for r in first} == {'Nord, "A"', "Sud "}
    assert [r["production"] for r in first].count(7.77) == 1
    features = np.array([[r["production"], r["voltage"], r["frequency"], 1.0] for r in first])
    actual = np.array([r["consumption"] for r in first])
    fitted = features @ np.linalg.lstsq(features, actual, rcond=None)[0]
    assert np.allclose([r["forecasted_consumption"] for r in first], fitted, atol=1e-6)
    assert np.allclose([r["forecasted_production"] for r in first], fitted * features[:, 0] / (actual + 0.001), atol=1e-6)


def test_column_order_second_runs_and_retries_change_nothing(spark, exports, tmp_path, monkeypatch):
    name, place = database(), f"{tmp_path}/t2"
    rounded = lambda df: sorted(str([round(v, 6) if isinstance(v, float) else v for v in r]) for r in df.collect())
    expected = rounded(batch.run_batch_layer(spark, exports[0], database(), f"{tmp_path}/t3"))
    for step in ("write_readings", "write_forecasts"):  # the run fails after each of these steps, and is repeated
        with monkeypatch.context() as patch:
            original = getattr(catalog, step)

            def stop(*args, original=original, **kwargs):
                original(*args, **kwargs)
                raise OSError("lost connection")

            patch.setattr(catalog, step, stop)
            with pytest.raises(OSError):
                batch.run_batch_layer(spark, exports[1], name, place, load=1)
    assert rounded(batch.run_batch_layer(spark, exports[1], name, place, load=1)) == expected
    assert spark.table(f"{name}.readings").count() == spark.table(f"{name}.forecasts").count() == 40
    assert sorted(r["reason"] for r in spark.table(f"{name}.refused_lines").collect()) == ["bad_timestamp", "missing_region"]
    assert rounded(batch.run_batch_layer(spark, exports[0], name, place)) == expected


def test_batch_run_needs_lines_and_four_readings(spark, tmp_path):
    (tmp_path / "empty").mkdir()
    (tmp_path / "empty" / "a.csv").write_text(",".join(FIELDS) + "\n")
    name = database()
    with pytest.raises(ValueError, match="fewer than 4"):
        batch.run_batch_layer(spark, f"{tmp_path}/empty", name, f"{tmp_path}/t4")
    assert spark.table(f"{name}.readings").count() == 0


DAILY_TOTALS_SQL = with_current(f"""SELECT region, CAST({utc('"timestamp"')} AS DATE) AS day, count(*) AS n_readings,
       sum(production) AS total_production, sum(consumption) AS total_consumption, max(write_seq) AS last_write_seq
FROM cur GROUP BY ALL""")


@pytest.mark.parametrize("cuts", [[0.5], [0.1, 0.45, 0.9]])
def test_daily_totals_after_loads_equal_totals_over_all(spark, tmp_path, odd, cuts):
    stored = stored_readings(spark, odd)
    bounds = [-1, *(int(c) for c in stored.approxQuantile("write_seq", cuts, 0.001)), 2**60]
    loads = [stored.where((F.col("write_seq") > a) & (F.col("write_seq") <= b)) for a, b in zip(bounds[:-1], bounds[1:])]
    for number, load in enumerate(loads):
        totals = upkeep.refresh_daily_region_totals(spark, load, number, str(tmp_path))
    check_against_sql(totals, DAILY_TOTALS_SQL, odd)
    check_against_sql(upkeep.refresh_daily_region_totals(spark, loads[0], 0, str(tmp_path)), DAILY_TOTALS_SQL, odd)  # repeated
    check_against_sql(upkeep.refresh_daily_region_totals(spark, loads[0], 99, str(tmp_path)), DAILY_TOTALS_SQL, odd)  # under another number
    check_against_sql(upkeep.refresh_daily_region_totals(spark, stored.limit(0), 100, str(tmp_path)), DAILY_TOTALS_SQL, odd)


def test_a_load_rewrites_only_what_it_touches(spark, tmp_path):
    at = lambda day, hour: dt.datetime(2025, 3, day, hour, tzinfo=dt.timezone.utc)
    row = lambda seq, time, region, production: (seq, time, region, "P", "industrial", production, 1.0, 230.0, 50.0, "ok", "history", time)
    load = lambda *rows: spark.createDataFrame(list(rows), STORED_READING)
    upkeep.refresh_daily_region_totals(spark, load(row(1, at(1, 1).replace(month=2), "a", 5.0), row(2, at(2, 1), "a", 6.0), row(3, at(2, 2), "b", 7.0)), 1, str(tmp_path))
    files = lambda day: sorted(p.name for p in (tmp_path / "daily_totals" / f"month=2025-{day:02d}-01").glob("*.parquet"))
    before = files(2)
    totals = upkeep.refresh_daily_region_totals(spark, load(row(4, at(2, 1), "a", None)), 2, str(tmp_path))
    found = {(r["region"], r["day"].day): (r["n_readings"], r["total_production"], r["last_write_seq"]) for r in totals.collect()}
    assert found == {("a", 1): (1, 5.0, 1), ("a", 2): (1, None, 4), ("b", 2): (1, 7.0, 3)}
    assert before and files(2) == before


def test_backfill_adds_missing_alerts_once(spark, tmp_path, odd):
    table = catalog.create_tables(spark, database(), str(tmp_path), ["anomalies"])[0]
    catalog.put_load(stored_alerts(spark, odd), table, load=0)
    current = keyed.current_readings(stored_readings(spark, odd))
    before = {(r["region"], r["timestamp"]): (r["anomaly_type"], r["description"]) for r in keyed.current_alerts(spark.table(table)).collect()}
    first = upkeep.backfill_alerts(current, table).collect()
    assert {(r["region"], r["timestamp"]): (r["anomaly_type"], r["description"]) for r in first if not r["is_new"]} == before
    assert any(r["is_new"] for r in first)
    second = upkeep.backfill_alerts(current, table)
    assert second.where("is_new").count() == 0 and rows_of(second.drop("is_new")) == sorted(str(r) for r in spark.createDataFrame(first, second.schema).drop("is_new").collect())


def test_merging_region_names_twice_changes_nothing(spark, tmp_path, odd):
    upkeep.merge_region_variants(spark, odd, f"{tmp_path}/one")
    again = upkeep.merge_region_variants(spark, f"{tmp_path}/one", f"{tmp_path}/two")
    assert again.where("region <> raw_region").count() == 0
    for table in ("grid_readings", "grid_alerts", "grid_forecasts"):
        once, twice, given = (spark.read.parquet(f"{place}/{table}.parquet") for place in (f"{tmp_path}/one", f"{tmp_path}/two", odd))
        assert rows_of(once) == rows_of(twice) and once.columns == given.columns
        assert once.drop("region").subtract(given.drop("region")).count() == 0


def test_later_readings_change_no_earlier_forecast(spark, small):
    current = keyed.current_readings(stored_readings(spark, small))
    cut = dt.datetime(2025, 6, 10, tzinfo=dt.timezone.utc)
    until = lambda df: {(r["region"], r["hour"]): r["forecasted_consumption"] for r in df.where(F.col("hour") < F.lit(cut) + F.expr("INTERVAL 1 DAY")).collect()}
    whole = until(day_ahead.day_ahead_backtest(current))
    changed = current.withColumn("consumption", F.when(F.col("timestamp") >= F.lit(cut), F.col("consumption") * 9 + 1).otherwise(F.col("consumption")))
    assert whole and until(day_ahead.day_ahead_backtest(changed)) == pytest.approx(whole, rel=1e-12)


def test_running_totals_cross_buckets(spark):
    draw = random.Random(2)
    changes = [(dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=draw.randint(0, 5000)), draw.choice([-1, 1, 2])) for _ in range(300)]
    steps = {}
    for at, change in changes:
        steps[at] = steps.get(at, 0) + change
    expected, total = [], 0
    times = sorted(t for t, c in steps.items() if c)
    for at, after in zip(times, [*times[1:], None]):
        total += steps[at]
        expected.append((at.timestamp(), after and after.timestamp(), total))
    found = sequences.running_total(spark.createDataFrame(changes, "at timestamp, change long"), "at", "change").orderBy("valid_from")
    seconds = lambda c: (F.unix_micros(c) / 1_000_000).alias(c)
    assert [tuple(r) for r in found.select(seconds("valid_from"), seconds("valid_to"), "total").collect()] == expected


def test_files_with_a_byte_order_mark_and_carriage_returns(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes("﻿region,timestamp,production\r\nNord,t,\"1\"\r\n".encode())
    row = history.read_csv_files(spark, str(tmp_path)).first()
    assert (row["region"], row["timestamp"], row["production"], row["voltage"]) == ("Nord", "t", "1", None)


def test_current_readings_are_kept_up_to_date(spark, odd, tmp_path, monkeypatch):
    base = database()
    catalog.create_tables(spark, base, f"{tmp_path}/current", ["current_versions"])
    stored = stored_readings(spark, odd)
    half = stored.approxQuantile("write_seq", [0.5], 0.01)[0]
    early, late = stored.where(F.col("write_seq") <= half), stored.where(F.col("write_seq") > half)
    view = lambda: rows_of(spark.table(f"{base}.current_readings").distinct())
    added = upkeep.refresh_current_readings(early, base)
    assert {r["change"] for r in added.collect()} == {"added"} and added.count() == spark.table(f"{base}.current_readings").count()
    before = view()
    with monkeypatch.context() as failing:  # stopped after the rows were written
        failing.setattr(catalog, "show_loads", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            upkeep.refresh_current_readings(late, base)
    assert view() == before
    assert upkeep.refresh_current_readings(late, base).count() > 0
    expected = rows_of(keyed.current_readings(stored).distinct())
    assert view() == expected
    for again in (late, early, stored.limit(0)):
        assert upkeep.refresh_current_readings(again, base).count() == 0 and view() == expected


def test_a_load_of_current_readings_is_written_once(spark, small, tmp_path, monkeypatch):
    base = database()
    catalog.create_tables(spark, base, f"{tmp_path}/current", ["current_versions"])
    monkeypatch.setattr(upkeep, "materialize", lambda _: pytest.fail("rows were stored on the way"))
    stored = stored_readings(spark, small)
    changes = upkeep.refresh_current_readings(stored.unionByName(stored), base)  # every write arrives twice
    assert changes.count() == spark.table(f"{base}.current_readings").count() == keyed.current_readings(stored).count()
    assert "change" not in spark.table(f"{base}.current_readings").columns


def test_reports_read_the_stored_current_readings_without_a_shuffle_by_key(spark, small, tmp_path):
    base = database()
    catalog.create_tables(spark, base, f"{tmp_path}/current", ["current_versions"])
    upkeep.refresh_current_readings(stored_readings(spark, small), base)
    report = summaries.regional_summary(spark.table(f"{base}.current_readings"))
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Window" not in plan  # only the sums per region move
    check_against_sql(report, reports.REGIONAL_SUMMARY_SQL, small, rel=1e-7)
    july = spark.table(f"{base}.current_versions").where("month = DATE '2025-07-01'")
    assert july.count() and len(july.inputFiles()) < len(spark.table(f"{base}.current_versions").inputFiles())
