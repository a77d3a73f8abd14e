"""Loading readings into keyed stored tables and merging sources.

Stored readings tables written here use the ``STORED_READING`` columns plus a
``load_seq`` partition.  A batch load resolves its own lines per key first,
then appends one row per key stamped with the load's ``write_seq``; a later
load therefore wins over an earlier one, and loading the same files again
leaves every current reading unchanged.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.functions.calendar import truncate_ms
from gridlens.functions.measures import nan_to_null
from gridlens.functions.parsing import parse_local_timestamp, parse_number
from gridlens.operators.keyed import KEY, latest_by_key
from gridlens.schemas import MEASURES, READING_FIELDS, STORED_READING
from gridlens.sources import history, store

STORED_WITH_LOAD = T.StructType(list(STORED_READING.fields) + [T.StructField("load_seq", T.LongType())])

QUARANTINE = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("raw_region", T.StringType()),
        T.StructField("raw_timestamp", T.StringType()),
        T.StructField("load_seq", T.LongType()),
    ]
)


@dataclass
class LoadResult:
    """Counts observed while a load ran."""

    load_seq: int
    n_lines: int
    n_written: int


def conform_readings(df: DataFrame) -> DataFrame:
    """Keep the nine reading fields by name, in table order, typed.

    Works on text fields (CSV, JSON decoded as text) or typed ones: numbers
    go through ``try_cast`` so a bad value nulls only itself, NaN becomes
    null, and times parse as ISO local date-times in UTC.
    """
    typed = []
    for name in READING_FIELDS:
        field = df.schema[name].dataType if name in df.columns else T.StringType()
        c = F.col(name) if name in df.columns else F.lit(None).cast("string")
        if name == "timestamp":
            typed.append((parse_local_timestamp(c) if isinstance(field, T.StringType) else c).alias(name))
        elif name in MEASURES:
            number = parse_number(c) if isinstance(field, T.StringType) else nan_to_null(c.cast("double"))
            typed.append(number.alias(name))
        else:
            typed.append(c.cast("string").alias(name))
    return df.select(*typed)


def split_valid(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Readings with a usable key, and the rest: null or empty region, or null timestamp.

    The two filters are complementary, so every row lands in exactly one side.
    """
    usable = F.coalesce(
        F.col("region").isNotNull() & (F.col("region") != F.lit("")) & F.col("timestamp").isNotNull(),
        F.lit(False),
    )
    return readings.where(usable), readings.where(~usable)


def next_load_seq() -> int:
    """A write order for a new load: the current time in microseconds."""
    return time.time_ns() // 1_000


def resolve_lines(accepted: DataFrame) -> DataFrame:
    """One row per key among accepted lines: the greatest (source_file, line_no) wins."""
    keyed = accepted.withColumn("timestamp", truncate_ms("timestamp"))
    return latest_by_key(keyed, KEY, ["source_file", "line_no"])


def load_history(
    spark: SparkSession,
    lines: DataFrame,
    table: str,
    quarantine: str,
    load_seq: int | None = None,
) -> LoadResult:
    """Load history CSV lines into a stored readings table, refused lines into quarantine.

    Input lines are counted while the accepted rows are written (one pass,
    no separate count job).  A load with no accepted line writes no data
    folder, because rows are written partitioned by ``load_seq``.
    """
    seq = next_load_seq() if load_seq is None else load_seq
    if load_seq is not None:  # a retry of a load that was stored changes nothing
        stored = read_stored(spark, table).where(F.col("load_seq") == seq).count()
        if stored:
            return LoadResult(seq, lines.count(), stored)
    counted = Observation("history_lines")
    observed = lines.observe(counted, F.count(F.lit(1)).alias("n_lines"))
    written = Observation("history_rows")
    rows = (
        resolve_lines(history.accepted_lines(observed))
        .select(
            F.lit(seq).cast("long").alias("write_seq"),
            *READING_FIELDS,
            F.lit("history").alias("source"),
            F.timestamp_micros(F.lit(seq)).alias("ingested_at"),
            F.lit(seq).cast("long").alias("load_seq"),
        )
        .observe(written, F.count(F.lit(1)).alias("n_rows"))
    )
    # The readings go last: once they are stored, the load is complete.
    refused = history.refused_lines(lines).withColumn("load_seq", F.lit(seq).cast("long"))
    store.append(refused, quarantine, partition_by="load_seq")
    store.append(rows, table, partition_by="load_seq")
    return LoadResult(seq, int(counted.get["n_lines"]), int(written.get["n_rows"]))


def read_stored(spark: SparkSession, table: str) -> DataFrame:
    """Every write of a stored readings table written by this module."""
    return store.read_parquet_or_empty(spark, table, STORED_WITH_LOAD)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Refused history lines, one row per (file, line) however often they were loaded."""
    rows = store.read_parquet_or_empty(spark, path, QUARANTINE)
    return rows.dropDuplicates(["source_file", "line_no"]).drop("load_seq")


def unified_readings(stored: DataFrame, lines: DataFrame, decoded_messages: DataFrame) -> DataFrame:
    """One keyed table from stored readings, history CSV lines and stream messages.

    Write order: stored rows at ``ingested_at`` (then ``write_seq``) and
    messages at ``broker_ts`` (then partition, offset) interleave by time, a
    stored row first on equal time; all CSV lines come after both, by
    (file, line).  The last write of each key wins; ``source`` names its input.
    """
    null_text = F.lit(None).cast("string")
    null_long = F.lit(None).cast("long")

    def shaped(df: DataFrame, phase: int, at, sub: int, a, b, file, line, source: str) -> DataFrame:
        return df.select(
            *[nan_to_null(c).alias(c) if c in MEASURES else F.col(c) for c in READING_FIELDS],
            F.lit(phase).alias("_phase"),
            at.alias("_at"),
            F.lit(sub).alias("_sub"),
            a.cast("long").alias("_a"),
            b.cast("long").alias("_b"),
            file.alias("_file"),
            line.cast("long").alias("_line"),
            F.lit(source).alias("source"),
        )

    from_store = shaped(
        stored, 0, F.col("ingested_at"), 0, F.col("write_seq"), F.lit(0), null_text, null_long, "stored"
    )
    from_stream = shaped(
        decoded_messages.where(F.col("reason").isNull()),
        0,
        F.col("broker_ts"),
        1,
        F.col("kafka_partition"),
        F.col("kafka_offset"),
        null_text,
        null_long,
        "stream",
    )
    from_csv = shaped(
        history.accepted_lines(lines),
        1,
        F.lit(None).cast("timestamp"),
        0,
        F.lit(0),
        F.lit(0),
        F.col("source_file"),
        F.col("line_no"),
        "history",
    )
    merged = from_store.unionByName(from_stream).unionByName(from_csv)
    keyed = merged.withColumn("timestamp", truncate_ms("timestamp"))
    order = ["_phase", "_at", "_sub", "_a", "_b", "_file", "_line"]
    return latest_by_key(keyed, KEY, order).select(*READING_FIELDS, "source")
