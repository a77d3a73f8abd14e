"""Streaming jobs over the telemetry topic.

Each job runs a Structured Streaming query over the received messages of a
data folder (replayed from files with an ``availableNow`` trigger, so it
processes everything present and stops), keeps its tables and checkpoint
below ``root`` - a fresh folder of the work folder unless given - and returns
its result read back from those tables.  Called again with the same ``root``, a
job goes on where it stopped.  Pointed at a broker with ``read_message_stream(spark,
"kafka", ...)`` and a processing-time trigger, the same start functions run
continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.session import fresh_folder, ship_package
from gridlens.sources.tables import MESSAGES, table_path
from gridlens.streaming import monitors, sinks, windows
from gridlens.streaming.runner import message_stream, run_to_end, run_together


def _stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return message_stream(spark, table_path(data_dir, MESSAGES), max_files_per_trigger)


def ingest_stream_readings(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, root: str | None = None
) -> DataFrame:
    """Stream messages into the keyed readings table (refused ones to quarantine); return its current rows."""
    tables = sinks.StreamTables(root or fresh_folder(spark, "stream-readings", work_dir))
    run_to_end(sinks.stream_readings(_stream(spark, data_dir), tables))
    return sinks.current_stream_readings(spark, tables)


def stream_anomaly_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, root: str | None = None
) -> DataFrame:
    """Stream messages through the alert rule into the keyed alert table; return its current rows."""
    tables = sinks.StreamTables(root or fresh_folder(spark, "stream-alerts", work_dir))
    run_to_end(sinks.stream_alerts(_stream(spark, data_dir), tables))
    return sinks.current_stream_alerts(spark, tables)


def run_grid_monitor(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, root: str | None = None, **trigger
) -> DataFrame:
    """Run the readings sink and the alert sink together, each resuming from its own checkpoint below ``root``.

    By default both drain the topic and stop.  With ``available_now=False`` and
    ``processing_time="30 seconds"`` they run until either stops.  When one
    fails, the other is stopped and the failure is raised; when a continuous one
    is stopped, so is the other.  Returns one row per stored table with its
    current row count.
    """
    tables = sinks.StreamTables(root or fresh_folder(spark, "grid-monitor", work_dir))
    queries = [
        sinks.stream_readings(_stream(spark, data_dir), tables, **trigger),
        sinks.stream_alerts(_stream(spark, data_dir), tables, **trigger),
    ]
    run_together(queries, drain=trigger.get("available_now", True))
    counts = [
        ("readings", sinks.current_stream_readings(spark, tables)),
        ("alerts", sinks.current_stream_alerts(spark, tables)),
        ("quarantine", sinks.stream_quarantine(spark, tables)),
    ]
    frames = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table"), "n_rows")
        for name, df in counts
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def stream_hourly_region_load(spark: SparkSession, data_dir: str, work_dir: str | None = None, root: str | None = None) -> DataFrame:
    """Per region and clock hour of reading time: messages and mean load, late messages included."""
    root = root or fresh_folder(spark, "stream-hourly-load", work_dir)
    run_to_end(windows.start_hourly_region_load(_stream(spark, data_dir), root))
    return windows.hourly_region_load(spark, root)


def stream_sliding_frequency(spark: SparkSession, data_dir: str, work_dir: str | None = None, root: str | None = None) -> DataFrame:
    """Per region, mean and minimum frequency over 15-minute windows every 5 minutes."""
    root = root or fresh_folder(spark, "stream-sliding-frequency", work_dir)
    run_to_end(windows.start_sliding_frequency(_stream(spark, data_dir), root))
    return windows.sliding_frequency(spark, root)


def stream_alert_counts(spark: SparkSession, data_dir: str, work_dir: str | None = None, root: str | None = None) -> DataFrame:
    """Alerts per region, hourly window of reading time and type."""
    root = root or fresh_folder(spark, "stream-alert-counts", work_dir)
    run_to_end(windows.start_alert_counts(_stream(spark, data_dir), root))
    return windows.alert_counts(spark, root)


def stream_dedup_replays(spark: SparkSession, data_dir: str, work_dir: str | None = None, root: str | None = None) -> DataFrame:
    """One row per distinct payload: its first delivery, deliveries and latest broker time."""
    root = root or fresh_folder(spark, "stream-replays", work_dir)
    run_to_end(monitors.start_dedup_replays(_stream(spark, data_dir), root))
    return monitors.dedup_replays(spark, root)


def stream_late_arrivals(
    spark: SparkSession, data_dir: str, threshold_s: float = 3600.0, work_dir: str | None = None, root: str | None = None
) -> DataFrame:
    """Per region: deliveries, deliveries later than the threshold, worst and mean delay."""
    root = root or fresh_folder(spark, "stream-late", work_dir)
    run_to_end(monitors.start_late_arrivals(_stream(spark, data_dir), root, threshold_s))
    return monitors.late_arrivals(spark, root)


def stream_outage_sessions(
    spark: SparkSession, data_dir: str, gap_seconds: float = 7200.0, work_dir: str | None = None, root: str | None = None
) -> DataFrame:
    """Outage sessions per region and plant from the message stream."""
    root = root or fresh_folder(spark, "stream-outages", work_dir)
    run_to_end(monitors.start_outage_sessions(_stream(spark, data_dir), root))
    return monitors.outage_sessions(spark, root, gap_seconds)


def stream_running_kpis(spark: SparkSession, data_dir: str, work_dir: str | None = None, root: str | None = None) -> DataFrame:
    """Live per-region counts and means over the keyed stream table."""
    ship_package(spark)
    root = root or fresh_folder(spark, "stream-kpis", work_dir)
    run_to_end(monitors.start_running_kpis(_stream(spark, data_dir), root))
    return monitors.running_kpis(spark, root)


def stream_quarantine_counts(spark: SparkSession, data_dir: str, work_dir: str | None = None, root: str | None = None) -> DataFrame:
    """Refused telemetry messages per reason and clock hour of broker time, for ingest alarms."""
    root = root or fresh_folder(spark, "stream-quarantine-counts", work_dir)
    run_to_end(monitors.start_quarantine_counts(_stream(spark, data_dir), root))
    return monitors.quarantine_counts(spark, root)
