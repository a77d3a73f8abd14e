"""Windowed streaming aggregates of the message stream, late-tolerant and exactly once.

Windows are on the reading time in UTC.  Each job is one Structured Streaming
aggregation in update mode:

* redelivered payloads (identical value bytes) are dropped by a streaming
  ``dropDuplicates`` on the payload's SHA-256 digest;
* there is no watermark, so a late message updates its window however late
  it arrives and no message is dropped;
* each micro-batch adds the windows it changed, stamped with the batch
  number; readers take each window's latest version, and old versions are
  folded together now and then.

The state holds one digest per distinct payload and one row per window.
For large topics run the session with the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``), which keeps state on
local disk and looks keys up per batch instead of holding them in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gridlens.functions import rules
from gridlens.functions.calendar import hour_start
from gridlens.sources import messages
from gridlens.streaming.deltas import BatchTable, digest, keyed_results
from gridlens.streaming.runner import start_batches

_HOUR = 3_600_000_000
_FIVE_MIN = 300_000_000


def unique_payloads(stream: DataFrame) -> DataFrame:
    """Decodable messages, each distinct payload once."""
    decoded = messages.decode(stream).where(F.col("reason").isNull())
    return decoded.withColumn("digest", digest("value")).dropDuplicates(["digest"])


def _start(aggregated: DataFrame, root: str, schema: T.StructType, keys: list[str], **trigger) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int) -> None:
        _table(batch.sparkSession, root, schema, keys).add(batch, batch_id)

    return start_batches(aggregated, handle, f"{root}/_checkpoint", output_mode="update", **trigger)


def _table(spark: SparkSession, root: str, schema: T.StructType, keys: list[str]) -> BatchTable:
    return keyed_results(spark, f"{root}/windows", schema, keys, time="window_start")


_WINDOW = ["region", "window_start"]
_ALERT_WINDOW = [*_WINDOW, "anomaly_type"]


# --- tumbling hourly load -----------------------------------------------------------

_LOAD = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("n_messages", T.LongType()),
        T.StructField("avg_production", T.DoubleType()),
        T.StructField("avg_consumption", T.DoubleType()),
    ]
)


def start_hourly_region_load(stream: DataFrame, root: str, **trigger) -> StreamingQuery:
    """Start the per-region, per-hour message count and mean load job."""
    aggregated = (
        unique_payloads(stream)
        .groupBy("region", hour_start("timestamp").alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("n_messages"),
            F.avg("production").alias("avg_production"),
            F.avg("consumption").alias("avg_consumption"),
        )
    )
    return _start(aggregated, root, _LOAD, _WINDOW, **trigger)


def hourly_region_load(spark: SparkSession, root: str) -> DataFrame:
    """Current per-region hourly windows: messages, mean production and consumption."""
    rows = _table(spark, root, _LOAD, _WINDOW).read()
    return rows.select(
        "region",
        "window_start",
        F.timestamp_micros(F.unix_micros("window_start") + F.lit(_HOUR)).alias("window_end"),
        "n_messages",
        "avg_production",
        "avg_consumption",
    )


# --- sliding frequency watch -----------------------------------------------------------

_FREQ = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("n_messages", T.LongType()),
        T.StructField("avg_frequency", T.DoubleType()),
        T.StructField("min_frequency", T.DoubleType()),
    ]
)


def sliding_windows(ts_col: str, size_micros: int, slide_micros: int):
    """Starts of every window ``[s, s + size)`` with ``s`` a multiple of ``slide`` that holds the time."""
    micros = F.unix_micros(F.col(ts_col))
    last = micros - F.pmod(micros, F.lit(slide_micros))
    count = size_micros // slide_micros
    return F.transform(
        F.sequence(F.lit(0), F.lit(count - 1)),
        lambda k: F.timestamp_micros(last - k.cast("long") * F.lit(slide_micros)),
    )


def start_sliding_frequency(stream: DataFrame, root: str, **trigger) -> StreamingQuery:
    """Start the 15-minute, every-5-minutes frequency watch."""
    starts = sliding_windows("timestamp", 3 * _FIVE_MIN, _FIVE_MIN)
    aggregated = (
        unique_payloads(stream)
        .where(F.col("frequency").isNotNull())
        .select("region", F.explode(starts).alias("window_start"), "frequency")
        .groupBy("region", "window_start")
        .agg(
            F.count(F.lit(1)).alias("n_messages"),
            F.avg("frequency").alias("avg_frequency"),
            F.min("frequency").alias("min_frequency"),
        )
    )
    return _start(aggregated, root, _FREQ, _WINDOW, **trigger)


def sliding_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Current sliding windows: message count, mean and minimum frequency."""
    rows = _table(spark, root, _FREQ, _WINDOW).read()
    return rows.select(
        "region",
        "window_start",
        F.timestamp_micros(F.unix_micros("window_start") + F.lit(3 * _FIVE_MIN)).alias("window_end"),
        "n_messages",
        "avg_frequency",
        "min_frequency",
    )


# --- alert counts ---------------------------------------------------------------------

_ALERTS = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("anomaly_type", T.StringType()),
        T.StructField("n_alerts", T.LongType()),
    ]
)


def start_alert_counts(stream: DataFrame, root: str, **trigger) -> StreamingQuery:
    """Start the per-region, per-hour, per-type alert counter."""
    aggregated = (
        unique_payloads(stream)
        .where(rules.is_anomalous())
        .groupBy(
            "region",
            hour_start("timestamp").alias("window_start"),
            rules.anomaly_type().alias("anomaly_type"),
        )
        .agg(F.count(F.lit(1)).alias("n_alerts"))
    )
    return _start(aggregated, root, _ALERTS, _ALERT_WINDOW, **trigger)


def alert_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current alert counts per region, hourly window and type."""
    return _table(spark, root, _ALERTS, _ALERT_WINDOW).read()
