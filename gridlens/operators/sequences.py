"""Ordered scans over long per-entity histories without hot partitions.

Runs such as consecutive outage readings need the rows of an entity in time
order.  A window partitioned by the entity alone would put all of a busy
entity's history into one task.  Here each entity's timeline is cut into time
buckets (one hour by default):

1. rows are ordered and runs counted within (entity, bucket) - a bucket is
   bounded by how often an entity reports in an hour, not by how much history
   there is;
2. each bucket is summarised by one row (first row, last row, runs begun), and
   one window over those summaries per entity finds how many runs began before
   the bucket and which row follows it.  That frame has one row per
   entity-hour, so it grows with the time span, not with the data volume;
3. the summaries are joined back once on (entity, bucket).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.calendar import hour_start, month_start
from gridlens.session import materialize

_BUCKET = "_bucket"
BUCKET_SECONDS = 3600


def numbered_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    values: Sequence[str],
    starts: Callable[[Column, Column], Column],
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Add ``run_no``, the runs begun at or before each row, and ``next_<time_col>``.

    ``starts(row, before)`` tells whether a row begins a run.  Both arguments are
    structs of ``time_col`` and ``values``; ``before`` is the row before it in the
    entity's history, null for the first.  Rows of an entity must have distinct
    times; rows with a null key or time are left out.
    """
    bucket = F.floor(F.unix_micros(time_col) / F.lit(bucket_seconds * 1_000_000))
    in_bucket = Window.partitionBy(*keys, _BUCKET).orderBy(time_col)
    across = Window.partitionBy(*keys).orderBy(_BUCKET)
    begun = lambda row, before: F.coalesce(starts(F.col(row), F.col(before)), F.lit(False)).cast("long")

    placed = df.withColumn(_BUCKET, bucket)
    for key in (*keys, _BUCKET):  # the join would add these to one side only, and the shuffle could not be shared
        placed = placed.where(F.col(key).isNotNull())
    rows = (
        placed.withColumn("_row", F.struct(time_col, *values))
        .withColumn("_before", F.lag("_row").over(in_bucket))
        # the first row of a bucket is judged below, beside the last row of the bucket before
        .withColumn("_begins", F.when(F.col("_before").isNull(), F.lit(0)).otherwise(begun("_row", "_before")))
        .withColumn("_so_far", F.sum("_begins").over(in_bucket))
        .withColumn("_next", F.lead(time_col).over(in_bucket))
    )
    buckets = (
        rows.groupBy(*keys, _BUCKET)
        .agg(F.min("_row").alias("_first"), F.max("_row").alias("_last"), F.sum("_begins").alias("_inner"))
        .withColumn("_last_before", F.lag("_last").over(across))
        .withColumn("_total", F.sum(F.col("_inner") + begun("_first", "_last_before")).over(across))
        .select(
            *keys, _BUCKET, (F.col("_total") - F.col("_inner")).alias("_offset"),
            F.lead(f"_first.{time_col}").over(across).alias("_next_bucket"),
        )
    )
    return rows.join(buckets, [*keys, _BUCKET]).select(
        *df.columns,
        (F.col("_offset") + F.col("_so_far")).alias("run_no"),
        F.coalesce("_next", "_next_bucket").alias(f"next_{time_col}"),
    )


def outage_episodes(current: DataFrame, outage: str = "outage", keys: Sequence[str] = ("region", "power_plant")) -> DataFrame:
    """Per region and plant, or other ``keys``: maximal runs of consecutive readings with status ``outage``.

    Any other status, null included, ends a run.  ``recovered_at`` is the time
    of the reading after the run, null when the run reaches the end of the
    history.
    """
    keys = list(keys)
    rows = current.select(
        *keys,
        "timestamp",
        F.coalesce(F.col("equipment_status") == F.lit(outage), F.lit(False)).alias("is_outage"),
    )
    numbered = numbered_runs(
        rows, keys, "timestamp", ["is_outage"],
        lambda row, before: row["is_outage"] & ~F.coalesce(before["is_outage"], F.lit(False)),
    )
    return (
        numbered.where(F.col("is_outage"))
        .groupBy(*keys, "run_no")
        .agg(
            F.min("timestamp").alias("first_outage_at"),
            F.max("timestamp").alias("last_outage_at"),
            F.count(F.lit(1)).alias("n_readings"),
            F.max_by("next_timestamp", "timestamp").alias("recovered_at"),
        )
        .drop("run_no")
    )


def gap_sessions(events: DataFrame, keys: Sequence[str], time_col: str, gap_seconds: float) -> DataFrame:
    """Sessions of events per entity: an event within ``gap`` (inclusive) of the previous joins it.

    Events of an entity must have distinct times.  Returns one row per session
    with ``session_start``, ``session_end`` and ``n_events``.
    """
    gap_micros = int(round(gap_seconds * 1_000_000))
    numbered = numbered_runs(
        events.select(*keys, time_col), keys, time_col, [],
        lambda row, before: before.isNull()
        | (F.unix_micros(row[time_col]) - F.unix_micros(before[time_col]) > F.lit(gap_micros)),
    )
    return (
        numbered.groupBy(*keys, "run_no")
        .agg(
            F.min(time_col).alias("session_start"),
            F.max(time_col).alias("session_end"),
            F.count(F.lit(1)).alias("n_events"),
        )
        .drop("run_no")
    )


def outage_hours(episodes: DataFrame) -> DataFrame:
    """Per plant, region and UTC month of the episode start: outage episodes and their hours.

    An episode lasts from its first outage reading to the reading that ended
    it (``recovered_at``), or to its last outage reading while unrecovered.
    """
    end = F.coalesce(F.col("recovered_at"), F.col("last_outage_at"))
    hours = (F.unix_micros(end) - F.unix_micros("first_outage_at")).cast("double") / F.lit(3_600_000_000.0)
    return (
        episodes.select(
            "power_plant",
            "region",
            month_start("first_outage_at").alias("month"),
            hours.alias("_hours"),
            F.col("recovered_at").isNull().alias("_open"),
        )
        .groupBy("power_plant", "region", "month")
        .agg(
            F.count(F.lit(1)).alias("n_episodes"),
            F.sum("_hours").alias("outage_hours"),
            F.count(F.when(F.col("_open"), F.lit(1))).alias("n_unrecovered"),
        )
    )


def running_total(changes: DataFrame, time_col: str, change: str, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Total of all changes up to each time at which it changes, and until when it holds.

    Returns ``valid_from``, ``valid_to`` (null for the last) and ``total``.  Totals run over the
    whole history without a key, so each bucket of time is summed on its own; only one
    row per bucket passes through a single task, which gives every bucket its offset.
    """
    bucket = F.floor(F.unix_micros(time_col) / F.lit(bucket_seconds * 1_000_000))
    steps = changes.groupBy(F.col(time_col).alias("valid_from"), bucket.alias(_BUCKET)).agg(F.sum(change).alias("_step")).where("_step <> 0")
    inside, across = Window.partitionBy(_BUCKET).orderBy("valid_from"), Window.orderBy(_BUCKET)
    buckets = steps.groupBy(_BUCKET).agg(F.sum("_step").alias("_sum"), F.min("valid_from").alias("_first")).select(
        _BUCKET, (F.sum("_sum").over(across) - F.col("_sum")).alias("_offset"), F.lead("_first").over(across).alias("_next_bucket")
    )
    return (
        steps.withColumn("_so_far", F.sum("_step").over(inside)).withColumn("_next", F.lead("valid_from").over(inside))
        .join(buckets, _BUCKET)
        .select("valid_from", F.coalesce("_next", "_next_bucket").alias("valid_to"), (F.col("_offset") + F.col("_so_far")).alias("total"))
    )


def plants_out(current: DataFrame, outage: str = "outage") -> DataFrame:
    """Spans of time with the number of plants that were out, where that is at least one.

    A plant is out from a reading time at which any of its readings reports an outage to its next
    reading time at which none does; without such a time it stays out.  Readings without a plant
    do not count.
    """
    reported = F.max(F.coalesce(F.col("equipment_status") == outage, F.lit(False)))
    per_plant = current.where("power_plant IS NOT NULL").groupBy("power_plant", "timestamp").agg(F.when(reported, F.lit(outage)).alias("equipment_status"))
    episodes = outage_episodes(per_plant, outage, ["power_plant"])
    ends = F.array(F.struct(F.col("first_outage_at").alias("at"), F.lit(1).alias("change")), F.struct(F.col("recovered_at").alias("at"), F.lit(-1).alias("change")))
    changes = episodes.select(F.inline(ends)).where("at IS NOT NULL")
    return running_total(changes, "at", "change").where("total > 0").select("valid_from", "valid_to", F.col("total").alias("n_plants_out"))


def silent_hours(readings: DataFrame, keys: Sequence[str] = ("region",)) -> DataFrame:
    """Runs of clock hours without a reading, from each region's first reading to the latest of any region.

    ``resumed_at`` is the hour in which the region reports again, null while it is silent.  Only hours
    with readings are listed and compared with the next one, so no calendar of all hours is needed.
    """
    hour = 3_600_000_000
    hours = materialize(readings.groupBy(*keys, hour_start("timestamp").alias("_hour")).agg(F.lit(1).alias("_one")).drop("_one"))
    latest = hours.agg(F.max(F.unix_micros("_hour"))).first()[0]
    resumed = F.lead("_hour").over(Window.partitionBy(*keys).orderBy("_hour"))
    missing = F.when(F.col("resumed_at").isNull(), F.lit(latest).cast("long") + hour).otherwise(F.unix_micros("resumed_at")) - F.unix_micros("_hour")
    return hours.withColumn("resumed_at", resumed).withColumn("n_hours", (missing / hour).cast("long") - 1).where("n_hours > 0").select(
        *keys, F.timestamp_micros(F.unix_micros("_hour") + hour).alias("gap_start"), "n_hours", "resumed_at"
    )
