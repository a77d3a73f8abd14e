"""Approximate and sampled jobs checked against exact answers computed in DuckDB."""

from __future__ import annotations

import math

import pytest

from gridlens.plans import readings
from gridlens.plans.sql import CURRENT_READINGS
from tests.conftest import data_dir
from tests.frames import duck


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_distinct_keys_within_bounds(spark, folder):
    exact = duck(data_dir(folder)).sql(
        """SELECT region, timezone('UTC', date_trunc('month', timezone('UTC', "timestamp"))) AS month,
                  count(DISTINCT date_trunc('millisecond', "timestamp")) AS n
           FROM grid_readings GROUP BY ALL"""
    ).fetchall()
    expected = {(r, m.replace(tzinfo=None)): n for r, m, n in exact}
    got = {(r.region, r.month.replace(tzinfo=None)): r.approx_keys
           for r in readings.approx_distinct_keys_by_region(spark, data_dir(folder)).collect()}
    assert set(got) == set(expected)
    for key, n in expected.items():
        if n < 100:
            assert got[key] == n, key
        else:
            assert abs(got[key] - n) <= 0.05 * n, (key, got[key], n)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_quantiles_rank_within_one_percent(spark, folder):
    values = {}
    for region, c in duck(data_dir(folder)).sql(
        f"SELECT region, consumption FROM ({CURRENT_READINGS}) WHERE consumption IS NOT NULL"
    ).fetchall():
        values.setdefault(region, []).append(c)
    rows = readings.approx_consumption_quantiles(spark, data_dir(folder)).collect()
    assert {r.region for r in rows} == set(values)
    for r in rows:
        ordered = sorted(values[r.region])
        n = len(ordered)
        assert r.n_values == n
        for q, got in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
            assert ranks, (r.region, q, got)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9, (r.region, q)


def test_key_sample_keeps_whole_keys_and_estimates_counts(spark):
    folder = data_dir("sf0.01")
    rows = readings.sampled_regional_summary(spark, folder, fraction=0.5).collect()
    exact = dict(duck(folder).sql(f"SELECT region, count(*) FROM ({CURRENT_READINGS}) GROUP BY region").fetchall())
    sampled = sum(r.n_sampled for r in rows)
    assert 0.4 * sum(exact.values()) < sampled < 0.6 * sum(exact.values())
    big = max(exact, key=exact.get)
    estimate = next(r.est_readings for r in rows if r.region == big)
    assert abs(estimate - exact[big]) < 0.15 * exact[big]
