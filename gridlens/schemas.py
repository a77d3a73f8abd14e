"""Declared schemas of the stored tables and of the wire formats."""

from __future__ import annotations

from pyspark.sql import types as T

#: The nine fields of a meter reading, in table order.
READING_FIELDS = (
    "timestamp",
    "region",
    "power_plant",
    "consumer_type",
    "production",
    "consumption",
    "voltage",
    "frequency",
    "equipment_status",
)

#: The four numeric measures of a reading.
MEASURES = ("production", "consumption", "voltage", "frequency")

#: Text fields of a reading besides the key.
TEXT_FIELDS = ("power_plant", "consumer_type", "equipment_status")

KEY = ("region", "timestamp")

READING = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("region", T.StringType()),
        T.StructField("power_plant", T.StringType()),
        T.StructField("consumer_type", T.StringType()),
        T.StructField("production", T.DoubleType()),
        T.StructField("consumption", T.DoubleType()),
        T.StructField("voltage", T.DoubleType()),
        T.StructField("frequency", T.DoubleType()),
        T.StructField("equipment_status", T.StringType()),
    ]
)

#: Stored readings keep every write; ``write_seq`` orders the writes.
STORED_READING = T.StructType(
    [T.StructField("write_seq", T.LongType(), False)]
    + list(READING.fields)
    + [
        T.StructField("source", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

STORED_ALERT = T.StructType(
    [
        T.StructField("write_seq", T.LongType(), False),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("region", T.StringType()),
        T.StructField("anomaly_type", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("detected_at", T.TimestampType()),
    ]
)

STORED_FORECAST = T.StructType(
    [
        T.StructField("write_seq", T.LongType(), False),
        T.StructField("run_id", T.IntegerType()),
        T.StructField("scored_at", T.TimestampType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("region", T.StringType()),
        T.StructField("forecasted_production", T.DoubleType()),
        T.StructField("forecasted_consumption", T.DoubleType()),
    ]
)

#: History CSV lines as text, with their file and line number.
CSV_LINE = T.StructType(
    [
        T.StructField("source_file", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
    ]
    + [T.StructField(name, T.StringType()) for name in READING_FIELDS]
)

#: A telemetry topic record as a Kafka source delivers it.
MESSAGE = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("broker_ts", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("value", T.BinaryType()),
    ]
)

#: JSON payload of a message: every field nullable and read as text so that a
#: mistyped field nulls only itself.  Numbers are typed afterwards.
PAYLOAD = T.StructType([T.StructField(name, T.StringType()) for name in READING_FIELDS])
