"""Telemetry messages: reading the topic and decoding JSON payloads.

The same decoding serves the batch table of received messages and the live
stream, so the two agree row for row.  Decoding never fails a job: a payload
that cannot become a reading is classified with a reason instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.functions.measures import finite_or_null, nan_to_null
from gridlens.functions.parsing import parse_local_timestamp
from gridlens.schemas import MEASURES, MESSAGE, PAYLOAD, READING_FIELDS

NOT_JSON = "not_json"
MISSING_REGION = "missing_region"
BAD_TIMESTAMP = "bad_timestamp"

ORDER_COLUMNS = ("broker_ts", "kafka_partition", "kafka_offset")

_STRUCTURE = T.ArrayType(PAYLOAD)
_NUMBERS = T.ArrayType(T.StructType([T.StructField(m, T.DoubleType()) for m in MEASURES]))
#: Standard JSON, but for a bare NaN, which devices send for a missing measure.
_JSON = {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}


def read_message_stream(spark: SparkSession, fmt: str = "parquet", path: str | None = None, **options) -> DataFrame:
    """Subscribe to the telemetry topic as a stream of ``MESSAGE`` rows.

    ``fmt="kafka"`` reads a broker (options such as ``kafka.bootstrap.servers``
    and ``subscribe``; untested here, no broker is available) and renames its
    columns; a file format replays a folder of received messages, one
    micro-batch per ``maxFilesPerTrigger`` files.
    """
    reader = spark.readStream.format(fmt)
    for key, value in options.items():
        reader = reader.option(key, value)
    if fmt == "kafka":
        raw = reader.load()
        return raw.select(
            F.col("partition").alias("kafka_partition"),
            F.col("offset").alias("kafka_offset"),
            F.col("timestamp").alias("broker_ts"),
            F.col("topic"),
            F.col("value"),
        )
    return reader.schema(MESSAGE).load(path)


def _text(value: Column) -> Column:
    return value.cast("string")


def decode(messages: DataFrame) -> DataFrame:
    """Decode payloads into reading fields plus a refusal ``reason`` (null when accepted).

    Two JSON parses share the work: one with every field as text finds the
    structure (a JSON object or not) and the text fields; one with the four
    measures as doubles types the numbers, where a number sent as text or NaN
    becomes null while the rest of the message is kept.  Unknown fields are
    ignored.  Keeps ``kafka_partition``, ``kafka_offset``, ``broker_ts`` and
    ``value``.
    """
    value = F.col("value")
    text = _text(value)
    # As the only element of an array, an object must end where the text ends.
    listed = F.concat(F.lit("["), text, F.lit("]"))
    structure = F.from_json(listed, _STRUCTURE, _JSON)
    numbers = F.from_json(listed, _NUMBERS, _JSON)
    # Exploding the parses as one element keeps them in one place: Spark would copy them into every field and filter that uses them.
    once = messages.select(
        "kafka_partition", "kafka_offset", "broker_ts", "value",
        F.explode(F.array(F.struct(structure.alias("s"), numbers.alias("n"), F.is_valid_utf8(text).alias("utf8")))).alias("_parsed"),
    )
    parsed = once.select(
        "kafka_partition", "kafka_offset", "broker_ts", "value",
        F.when(F.size("_parsed.s") == 1, F.get("_parsed.s", F.lit(0))).alias("_s"), F.get("_parsed.n", F.lit(0)).alias("_n"),
        F.col("_parsed.utf8").alias("_utf8"),
    )
    not_json = (
        F.col("value").isNull()
        | ~F.coalesce(F.col("_utf8"), F.lit(False))
        | F.col("_s").isNull()
    )
    region = F.col("_s.region")
    ts = parse_local_timestamp(F.col("_s.timestamp"))
    reason = (
        F.when(not_json, F.lit(NOT_JSON))
        .when(region.isNull() | (region == F.lit("")), F.lit(MISSING_REGION))
        .when(ts.isNull(), F.lit(BAD_TIMESTAMP))
    )
    fields = []
    for name in READING_FIELDS:
        if name == "timestamp":
            fields.append(F.when(~not_json, ts).alias(name))
        elif name in MEASURES:
            fields.append(F.when(~not_json, finite_or_null(F.col(f"_n.{name}"))).alias(name))
        else:
            fields.append(F.when(~not_json, F.col(f"_s.{name}")).alias(name))
    return parsed.select("kafka_partition", "kafka_offset", "broker_ts", "value", *fields, reason.alias("reason"))


def accepted(decoded: DataFrame) -> DataFrame:
    """Messages that became readings, with their order columns."""
    return decoded.where(F.col("reason").isNull()).select(*ORDER_COLUMNS, *READING_FIELDS)


def refused(decoded: DataFrame) -> DataFrame:
    """Messages that could not become a reading, with the reason and raw value."""
    return decoded.where(F.col("reason").isNotNull()).select(
        "kafka_partition", "kafka_offset", "broker_ts", "reason", "value"
    )


def encode() -> Column:
    """A reading as a JSON telemetry payload in the stream's wire format.

    Nine fields; the time as ISO local date-time with six fractional digits
    and no zone, rendered in the session time zone (UTC for these jobs);
    measures as JSON numbers; NaN and null as JSON null.
    """
    ts_text = F.date_format(F.col("timestamp"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    fields = []
    for name in READING_FIELDS:
        if name == "timestamp":
            fields.append(ts_text.alias(name))
        elif name in MEASURES:
            fields.append(nan_to_null(name).alias(name))
        else:
            fields.append(F.col(name))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
