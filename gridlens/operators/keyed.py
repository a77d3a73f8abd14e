"""Keyed tables: every write is stored, the last write of a key is current.

Stored tables are append-only; an "upsert" is an append with a larger write
order, resolved on read.  A key is ``(region, timestamp)`` with the region as
written and the time truncated to the millisecond.

Stored tables carry a write order (``write_seq``) that never repeats within a
key, so resolution is a shuffle on the key, a sort within each partition and
a whole-partition ``max`` window - no sort on the map side.  Only the
columns a query uses travel through the shuffle, a filter on ``region`` is
pushed below the window into the scan, and because the key includes the
timestamp one busy region does not make a skewed partition.

Filters on the region, the time or anything derived from them only (such as
a ``date`` partition column) remove whole keys, so they may be applied before
resolution and prune the scan.  Any other filter must come after it, or it
would revive a write that a later, filtered-out write had replaced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.calendar import truncate_ms
from gridlens.functions.measures import nan_to_null
from gridlens.schemas import MEASURES, READING_FIELDS

KEY = ("region", "timestamp")


def latest_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """Keep, per key, the row that sorts first by ``order_by`` (descending for names).

    Column names in ``order_by`` sort descending (greatest wins); pass Columns
    with explicit ordering for anything else.  Exact ties - such as copies of
    the same line or a replayed micro-batch - keep one of the tied rows.
    """
    ordering = [F.col(c).desc() if isinstance(c, str) else c for c in order_by]
    w = Window.partitionBy(*keys).orderBy(*ordering)
    return df.withColumn("_position", F.row_number().over(w)).where(F.col("_position") == 1).drop("_position")


def latest_by_unique_order(df: DataFrame, keys: Sequence[str], order_col: str = "write_seq") -> DataFrame:
    """Keep, per key, the row with the greatest ``order_col``, which must not repeat within a key.

    Planned as shuffle by key, sort within the partition, and a whole-partition
    ``max`` window: unlike a ``row_number() == 1`` filter this puts no sort on
    the map side, which pays only when several writes of a key meet in one
    map task - rare for rewrites that arrive in later loads.
    """
    best = F.max(order_col).over(Window.partitionBy(*keys))
    return df.withColumn("_best", best).where(F.col(order_col) == F.col("_best")).drop("_best")


def with_key_time(df: DataFrame) -> DataFrame:
    """Truncate ``timestamp`` to the millisecond, the precision of a stored key."""
    return df.withColumn("timestamp", truncate_ms("timestamp"))


def latest_writes(stored: DataFrame, nan_as_null: bool = True) -> DataFrame:
    """Stored readings reduced to the last write of each key, all columns kept."""
    latest = latest_by_unique_order(with_key_time(stored), KEY)
    if nan_as_null:
        latest = latest.select(
            *[nan_to_null(c).alias(c) if c in MEASURES else F.col(c) for c in latest.columns]
        )
    return latest


def current_readings(stored: DataFrame) -> DataFrame:
    """Current readings: one row per key, greatest ``write_seq`` wins, NaN as null.

    The winner's values are returned even when they are null, with its
    ``write_seq``.
    """
    return latest_writes(stored).select(*READING_FIELDS, "write_seq")


def current_from_snapshot(snapshot: DataFrame) -> DataFrame:
    """Current readings of a snapshot whose key times are already truncated.

    Skipping the truncation keeps the snapshot's own key columns, so a table
    bucketed by ``(region, timestamp)`` is resolved without a shuffle.  Later
    writes appended to the snapshot still win by ``write_seq``.
    """
    latest = latest_by_unique_order(snapshot, KEY)
    return latest.select(
        *[nan_to_null(c).alias(c) if c in MEASURES else F.col(c) for c in READING_FIELDS], "write_seq"
    )


def current_alerts(stored: DataFrame) -> DataFrame:
    """Current alerts: the last write of each key, whether or not a reading has that key."""
    latest = latest_by_unique_order(with_key_time(stored), KEY)
    return latest.select("timestamp", "region", "anomaly_type", "description", "detected_at")


def current_forecasts(stored: DataFrame) -> DataFrame:
    """Current forecasts: the latest scoring write per key, even when its score is null."""
    latest = latest_by_unique_order(with_key_time(stored), KEY)
    return latest.select(
        "timestamp", "region", "run_id", "forecasted_production", "forecasted_consumption"
    )


def reading_revisions(stored: DataFrame) -> DataFrame:
    """Audit of keys written more than once.

    ``n_versions`` counts distinct contents of the nine reading fields with the
    full-precision time; nulls equal nulls and NaN equals NaN, which is how
    Spark's grouping compares values.
    """
    # Hash-partitioning on the key satisfies both aggregations below, so the
    # audit costs one shuffle: versions are collapsed per (key, content) first,
    # then counted per key.
    keyed = stored.withColumn("key_time", truncate_ms("timestamp")).repartition("region", "key_time")
    content = F.struct(*[F.col(c) for c in READING_FIELDS]).alias("content")
    versions = keyed.groupBy("region", "key_time", content).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("write_seq").alias("lo_seq"),
        F.max("write_seq").alias("hi_seq"),
        F.min_by("ingested_at", "write_seq").alias("lo_at"),
        F.max_by("ingested_at", "write_seq").alias("hi_at"),
    )
    grouped = versions.groupBy("region", "key_time").agg(
        F.sum("n").alias("n_writes"),
        F.count(F.lit(1)).alias("n_versions"),
        F.min("lo_seq").alias("first_write_seq"),
        F.max("hi_seq").alias("last_write_seq"),
        F.min_by("lo_at", "lo_seq").alias("first_ingested_at"),
        F.max_by("hi_at", "hi_seq").alias("last_ingested_at"),
    )
    return grouped.where(F.col("n_writes") > 1).select(
        "region",
        F.col("key_time").alias("timestamp"),
        "n_writes",
        "n_versions",
        (F.col("n_versions") > 1).alias("values_changed"),
        "first_write_seq",
        "last_write_seq",
        "first_ingested_at",
        "last_ingested_at",
    )
