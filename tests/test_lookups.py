"""Parameters of lookups: region, limit, and both ends of a time range."""

from __future__ import annotations

import datetime as dt

import pytest

from gridlens.plans import alerts, forecasts, readings
from tests.conftest import data_dir


def _keys(df):
    return [(r.region, r.timestamp) for r in df.collect()]


@pytest.mark.parametrize("job", [readings.readings_for_region, alerts.anomalies_for_region, forecasts.forecasts_for_region], ids=lambda j: j.__name__)
def test_region_and_limit(spark, job):
    folder = data_dir("sf0.001")
    everything = _keys(job(spark, folder))
    assert everything == sorted(everything, key=lambda k: (k[0].encode(), k[1]))
    region = everything[len(everything) // 2][0]
    own = [k for k in everything if k[0] == region]
    assert _keys(job(spark, folder, region=region)) == own
    assert _keys(job(spark, folder, region=region, limit=2)) == own[:2]
    assert _keys(job(spark, folder, limit=5)) == everything[:5]
    assert _keys(job(spark, folder, region="no such region")) == []


def test_a_time_range_holds_its_start_but_not_its_end(spark):
    folder = data_dir("sf0.001")
    everything = _keys(readings.readings_for_region(spark, folder))
    region = max({k[0] for k in everything}, key=lambda r: sum(k[0] == r for k in everything))
    times = [t for r, t in everything if r == region]
    assert len(times) > 3
    # collected times are in the zone of this process
    start, end = (t.astimezone(dt.timezone.utc) for t in (times[1], times[-1]))
    assert _keys(readings.readings_in_time_range(spark, folder, region, start, end)) == [(region, t) for t in times[1:-1]]
