"""Headered CSV exports and typed read-back, and JSON message publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.functions.parsing import parse_local_timestamp

#: Timestamps in exports: ISO local date-time with milliseconds, no zone (UTC).
EXPORT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"

#: Stands for quoted empty text while reading, since an empty field is null.
_EMPTY = "\x00empty\x00"


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headered UTF-8 CSV folder.

    Doubles are written with Java's shortest round-trip form, so they read
    back to the same value; null is an empty field and the empty string a
    quoted ``""``.  Surrounding blanks are kept: they are part of a region key.
    """
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("timestampFormat", EXPORT_TIMESTAMP_FORMAT)
        .option("escapeQuotes", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headered CSV folder as text and type each column by name."""
    raw = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("emptyValue", _EMPTY)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    columns = []
    for field in schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.TimestampType):
            columns.append(parse_local_timestamp(c).alias(field.name))
        elif isinstance(field.dataType, T.StringType):
            columns.append(F.when(c == _EMPTY, F.lit("")).otherwise(c).alias(field.name))
        else:
            columns.append(c.try_cast(field.dataType).alias(field.name))
    return raw.select(*columns)


def write_messages(values: DataFrame, fmt: str = "text", path: str | None = None, **options) -> None:
    """Write a one-column ``value`` frame as messages: text files, or a Kafka topic.

    For Kafka pass ``kafka.bootstrap.servers`` and ``topic`` (untested here:
    no broker is available).
    """
    writer = values.write.format(fmt)
    for key, value in options.items():
        writer = writer.option(key, value)
    if fmt == "kafka":
        writer.save()
    else:
        writer.mode("errorifexists").save(path)
