"""Streaming sinks into keyed stored tables: readings, alerts and quarantine.

Each sink appends what a micro-batch decoded, with its order columns
(``broker_ts``, ``kafka_partition``, ``kafka_offset``), to a table with one partition
per UTC day.  The current row of a key is resolved on read, so:

* a late message is simply another write - none is ever dropped;
* a redelivered payload or a replayed micro-batch writes identical rows that
  resolve to the same winner, so a restart never changes the result;
* the readings and alert sinks run as separate queries with separate
  checkpoints, and each recovers on its own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gridlens.functions import rules
from gridlens.operators.keyed import KEY, latest_by_key, with_key_time
from gridlens.schemas import MESSAGE, READING, READING_FIELDS
from gridlens.sources import messages
from gridlens.streaming.deltas import BatchTable
from gridlens.streaming.runner import start_batches

ORDER = list(messages.ORDER_COLUMNS)

STREAM_READING = T.StructType(
    [T.StructField(c, MESSAGE[c].dataType) for c in ORDER]
    + [T.StructField(f.name, f.dataType) for f in READING.fields]
)

_ALERT_ROWS = T.StructType(
    [T.StructField(c, MESSAGE[c].dataType) for c in ORDER]
    + [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("region", T.StringType()),
        T.StructField("anomaly_type", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

_QUARANTINE_ROWS = T.StructType(
    [T.StructField(c, MESSAGE[c].dataType) for c in ORDER]
    + [
        T.StructField("reason", T.StringType()),
        T.StructField("value", T.BinaryType()),
    ]
)


@dataclass
class StreamTables:
    """Folders of the stream-fed stored tables."""

    root: str

    @property
    def readings(self) -> str:
        return f"{self.root}/readings"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def alerts(self) -> str:
        return f"{self.root}/alerts"

    @property
    def readings_checkpoint(self) -> str:
        return f"{self.root}/_checkpoints/readings"

    @property
    def alerts_checkpoint(self) -> str:
        return f"{self.root}/_checkpoints/alerts"


def _latest_delivery(rows: DataFrame) -> DataFrame:
    return latest_by_key(with_key_time(rows), KEY, ORDER)


def _readings(spark: SparkSession, tables: StreamTables) -> BatchTable:
    return BatchTable(spark, tables.readings, STREAM_READING, _latest_delivery, time="timestamp")


def _alerts(spark: SparkSession, tables: StreamTables) -> BatchTable:
    return BatchTable(spark, tables.alerts, _ALERT_ROWS, _latest_delivery, time="timestamp")


def _quarantine(spark: SparkSession, tables: StreamTables) -> BatchTable:
    return BatchTable(spark, tables.quarantine, _QUARANTINE_ROWS, lambda rows: rows.dropDuplicates(["kafka_partition", "kafka_offset"]), time="broker_ts")


def readings_batch_writer(tables: StreamTables):
    """Micro-batch handler: decodable readings to the table, the rest to quarantine."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = messages.decode(batch).persist()
        try:
            _readings(batch.sparkSession, tables).add(messages.accepted(decoded), batch_id)
            _quarantine(batch.sparkSession, tables).add(messages.refused(decoded), batch_id)
        finally:
            decoded.unpersist()

    return handle


def alerts_batch_writer(tables: StreamTables, ratio: float = rules.OVERPRODUCTION_RATIO):
    """Micro-batch handler: every decodable message judged by the alert rule, before any dedup."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        judged = messages.accepted(messages.decode(batch)).where(rules.is_anomalous(ratio)).select(
            *ORDER,
            "timestamp",
            "region",
            rules.anomaly_type(ratio).alias("anomaly_type"),
            rules.anomaly_description().alias("description"),
        )
        _alerts(batch.sparkSession, tables).add(judged, batch_id)

    return handle


def stream_readings(stream: DataFrame, tables: StreamTables, **trigger) -> StreamingQuery:
    """Start the readings sink (with quarantine) over a message stream."""
    return start_batches(stream, readings_batch_writer(tables), tables.readings_checkpoint, **trigger)


def stream_alerts(stream: DataFrame, tables: StreamTables, **trigger) -> StreamingQuery:
    """Start the alert sink over a message stream."""
    return start_batches(stream, alerts_batch_writer(tables), tables.alerts_checkpoint, **trigger)


def current_stream_readings(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """The keyed readings table: latest delivery per key wins."""
    return _readings(spark, tables).read().select(*READING_FIELDS)


def current_stream_alerts(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """The keyed alert table: latest alerting delivery per key wins."""
    return _alerts(spark, tables).read().select("timestamp", "region", "anomaly_type", "description")


def stream_quarantine(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """Refused messages, one row per (partition, offset) however often a batch was replayed."""
    return _quarantine(spark, tables).read().select("kafka_partition", "kafka_offset", "broker_ts", "reason")
