"""Stream jobs go on where they stopped, and the monitor's queries stop together."""

from __future__ import annotations

import pytest

from gridlens.plans import streams
from gridlens.sources.tables import MESSAGES, table_path
from gridlens.streaming.runner import run_together
from tests.conftest import data_dir

JOBS = [
    streams.stream_hourly_region_load, streams.stream_sliding_frequency, streams.stream_alert_counts, streams.stream_dedup_replays,
    streams.stream_late_arrivals, streams.stream_outage_sessions, streams.stream_running_kpis, streams.stream_quarantine_counts, streams.run_grid_monitor,
]


def rounded(rows):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else str(v) for v in r) for r in rows)


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_a_restarted_job_equals_one_run(spark, tmp_path, job):
    """Half of the messages, a stop, then the rest."""
    whole = spark.read.parquet(table_path(data_dir("sf0.001"), MESSAGES)).limit(1500)
    rows = whole.orderBy("kafka_partition", "kafka_offset").toPandas()
    folder = f"{tmp_path}/data"
    for part in (rows.iloc[::2], rows.iloc[1::2]):
        spark.createDataFrame(part, whole.schema).coalesce(1).write.mode("append").parquet(table_path(folder, MESSAGES))
        resumed = rounded(job(spark, folder, root=f"{tmp_path}/root").collect())
    assert resumed == rounded(job(spark, folder, root=f"{tmp_path}/once").collect())
    assert resumed == rounded(job(spark, folder, root=f"{tmp_path}/root").collect())


def test_a_failure_stops_the_other_query(spark):
    def fail(batch, batch_id):
        raise RuntimeError("broken sink")

    ticks = spark.readStream.format("rate").load()
    good = ticks.writeStream.format("noop").start()
    bad = ticks.writeStream.foreachBatch(fail).start()
    with pytest.raises(Exception, match="broken sink"):
        run_together([good, bad])
    assert not good.isActive and not bad.isActive
