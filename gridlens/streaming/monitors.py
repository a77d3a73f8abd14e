"""Streaming monitors: payload replays, delivery delay, outage sessions and live KPIs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle, TimerValues

from gridlens.functions.calendar import hour_start, truncate_ms
from gridlens.operators.sequences import gap_sessions
from gridlens.sources import messages
from gridlens.streaming import deltas
from gridlens.streaming.runner import disk_state, start_batches

ORDER = list(messages.ORDER_COLUMNS)


# --- payload replays ----------------------------------------------------------------

_FIRST_DELIVERY = T.StructType(
    [
        T.StructField("broker_ts", T.TimestampType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
    ]
)

_REPLAYS = T.StructType(
    [
        T.StructField("digest", T.BinaryType()),
        T.StructField("first", _FIRST_DELIVERY),
        T.StructField("n_deliveries", T.LongType()),
        T.StructField("last_broker_ts", T.TimestampType()),
    ]
)


def _payloads(spark: SparkSession, root: str) -> deltas.BatchTable:
    return deltas.keyed_results(spark, f"{root}/payloads", _REPLAYS, ["digest"])


def start_dedup_replays(stream: DataFrame, root: str, **trigger) -> StreamingQuery:
    """Start the per-payload delivery counter.

    A streaming aggregation keyed by the payload digest: its state holds one
    row per distinct payload - the size of the answer - with the first
    delivery (least broker time, partition, offset), the delivery count and
    the latest broker time.  Updated rows are added per micro-batch.
    """
    per_payload = (
        stream.where(F.col("value").isNotNull())
        .groupBy(deltas.digest("value").alias("digest"))
        .agg(
            F.min(F.struct(*ORDER)).alias("first"),
            F.count(F.lit(1)).alias("n_deliveries"),
            F.max("broker_ts").alias("last_broker_ts"),
        )
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        _payloads(batch.sparkSession, root).add(batch, batch_id)

    return start_batches(per_payload, handle, f"{root}/_checkpoint", output_mode="update", **trigger)


def dedup_replays(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct payload, identified by its first delivery."""
    rows = _payloads(spark, root).read()
    return rows.select(
        F.col("first.kafka_partition").alias("kafka_partition"),
        F.col("first.kafka_offset").alias("kafka_offset"),
        F.col("first.broker_ts").alias("broker_ts"),
        "n_deliveries",
        "last_broker_ts",
    )


# --- late arrivals -------------------------------------------------------------------

_LATE = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("n_messages", T.LongType()),
        T.StructField("n_late", T.LongType()),
        T.StructField("max_delay_s", T.DoubleType()),
        T.StructField("sum_delay_s", T.DoubleType()),
    ]
)


def _delays(spark: SparkSession, root: str) -> deltas.BatchTable:
    return deltas.keyed_results(spark, f"{root}/regions", _LATE, ["region"])


def start_late_arrivals(stream: DataFrame, root: str, threshold_s: float = 3600.0, **trigger) -> StreamingQuery:
    """Start the per-region delivery-delay monitor (every accepted delivery counts).

    A streaming aggregation by region: its state is one row per region.
    """
    decoded = messages.accepted(messages.decode(stream))
    delay = (F.unix_micros("broker_ts") - F.unix_micros("timestamp")).cast("double") / F.lit(1e6)
    per_region = decoded.select("region", delay.alias("delay")).groupBy("region").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count(F.when(F.col("delay") > F.lit(threshold_s), F.lit(1))).alias("n_late"),
        F.max("delay").alias("max_delay_s"),
        F.sum("delay").alias("sum_delay_s"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        _delays(batch.sparkSession, root).add(batch, batch_id)

    return start_batches(per_region, handle, f"{root}/_checkpoint", output_mode="update", **trigger)


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per region: deliveries, late deliveries, worst and mean delay in seconds."""
    rows = _delays(spark, root).read()
    return rows.select(
        "region",
        "n_messages",
        "n_late",
        "max_delay_s",
        F.try_divide(F.col("sum_delay_s"), F.col("n_messages")).alias("avg_delay_s"),
    )


# --- quarantine counts ----------------------------------------------------------------

_QUARANTINE_COUNTS = T.StructType(
    [
        T.StructField("reason", T.StringType()),
        T.StructField("hour", T.TimestampType()),
        T.StructField("n_refused", T.LongType()),
    ]
)


def _refusals(spark: SparkSession, root: str) -> deltas.BatchTable:
    return deltas.keyed_results(spark, f"{root}/counts", _QUARANTINE_COUNTS, ["reason", "hour"], time="hour")


def start_quarantine_counts(stream: DataFrame, root: str, **trigger) -> StreamingQuery:
    """Start counting refused messages per reason and clock hour of broker time.

    A streaming aggregation in update mode; its state is one row per reason
    and hour, and late deliveries update their hour.
    """
    refused = messages.refused(messages.decode(stream))
    per_hour = refused.groupBy("reason", hour_start("broker_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_refused")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        _refusals(batch.sparkSession, root).add(batch, batch_id)

    return start_batches(per_hour, handle, f"{root}/_checkpoint", output_mode="update", **trigger)


def quarantine_counts(spark: SparkSession, root: str) -> DataFrame:
    """Refused messages per reason and broker hour."""
    return _refusals(spark, root).read()


# --- outage sessions -------------------------------------------------------------------

_OUTAGES = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("power_plant", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)


def _outages(spark: SparkSession, root: str) -> deltas.BatchTable:
    return deltas.BatchTable(spark, f"{root}/outages", _OUTAGES, lambda rows: rows.dropDuplicates(_OUTAGES.names), time="timestamp")


def start_outage_sessions(stream: DataFrame, root: str, **trigger) -> StreamingQuery:
    """Start recording outage reports (status exactly ``outage``, plant known) per plant."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        outages = messages.accepted(messages.decode(batch)).where(
            (F.col("equipment_status") == F.lit("outage")) & F.col("power_plant").isNotNull()
        )
        rows = outages.select(
            "region",
            "power_plant",
            truncate_ms("timestamp").alias("timestamp"),
        )
        _outages(batch.sparkSession, root).add(rows, batch_id)

    return start_batches(stream, handle, f"{root}/_checkpoint", **trigger)


def outage_sessions(spark: SparkSession, root: str, gap_seconds: float = 7200.0) -> DataFrame:
    """Outage sessions per region and plant from every outage report received so far.

    Reports within ``gap`` (inclusive) of the previous one join its session;
    late reports merge sessions as the data dictates, because sessions are
    derived from the stored reports each time they are read.
    """
    sessions = gap_sessions(_outages(spark, root).read(), ["region", "power_plant"], "timestamp", gap_seconds)
    return sessions.select(
        "region", "power_plant", "session_start", "session_end", F.col("n_events").alias("n_readings")
    )


# --- running KPIs --------------------------------------------------------------------

_KPI_DELTA = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("sum_p", T.DoubleType()),
        T.StructField("n_p", T.LongType()),
        T.StructField("sum_c", T.DoubleType()),
        T.StructField("n_c", T.LongType()),
        T.StructField("sum_f", T.DoubleType()),
        T.StructField("n_f", T.LongType()),
    ]
)


_SUMS = [f.name for f in _KPI_DELTA.fields[1:]]

_MEASURES = ["production", "consumption", "frequency"]
#: What the state keeps of a reading, eight bytes each; missing measures are NaN.
_KEPT = np.dtype([("time", "<i8"), *((c, "<i8") for c in ORDER), *((c, "<f8") for c in _MEASURES)])
#: Readings of a region are kept together for so many hours.  Longer spans need fewer calls to the state, shorter ones write less for a late reading.
SPAN_HOURS = 6
#: Spans are spread over so many groups by their hash, so a busy region is no hotter than others.
KEY_GROUPS = 512


class CurrentReadings(StatefulProcessor):
    """Keeps the current reading of every key, and tells how new readings change each region's totals.

    Every call to the state costs far more than handling a reading, so the readings of a
    region and some hours are kept as one value: calls grow with the time that a batch covers, not with its readings.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.current = handle.getMapState("spans", "region string, span long", "readings binary")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        arrived = pd.concat(list(rows), ignore_index=True)
        place = arrived.groupby(["region", "span"]).ngroup().to_numpy()
        spans = list(arrived[["region", "span"]].iloc[np.unique(place, return_index=True)[1]].itertuples(index=False, name=None))
        new = np.empty(len(arrived), _KEPT)
        for c in _KEPT.names:
            new[c] = arrived[c]
        stored = [self.current.getValue(span) for span in spans]
        known = [np.frombuffer(value[0], _KEPT) if value else np.empty(0, _KEPT) for value in stored]
        readings = np.concatenate([new, *known])
        place = np.concatenate([place, np.repeat(np.arange(len(spans)), [len(k) for k in known])])
        is_known = np.arange(len(readings)) >= len(new)
        # of each key the last one counts; a redelivery of the known reading changes nothing
        order = np.lexsort((is_known, *[readings[c] for c in reversed(ORDER)], readings["time"], place))
        readings, place, is_known = readings[order], place[order], is_known[order]
        last = np.append((place[1:] != place[:-1]) | (readings["time"][1:] != readings["time"][:-1]), True)
        key_of = np.cumsum(last) - last
        changed = ~is_known[last]
        replaced = is_known & changed[key_of]
        added = last & changed[key_of]
        touched = np.unique(place[added])
        now, span_of = readings[last], place[last]
        for i, start, end in zip(touched, np.searchsorted(span_of, touched), np.searchsorted(span_of, touched, "right"), strict=True):
            self.current.updateValue(spans[i], (now[start:end].tobytes(),))
        if len(touched):
            sign = added.astype(np.int64) - replaced
            changes = {"region": np.array([region for region, _ in spans], object)[place], "n": sign}
            for short, c in zip("pcf", _MEASURES, strict=True):
                present = ~np.isnan(readings[c])
                changes |= {f"sum_{short}": np.where(present, readings[c], 0.0) * sign, f"n_{short}": present * sign}
            yield pd.DataFrame(changes)[sign != 0].groupby("region", as_index=False).sum()[["region", *_SUMS]]

    def close(self) -> None:
        pass


def _kpi_table(spark: SparkSession, root: str) -> deltas.BatchTable:
    return deltas.summed_changes(spark, f"{root}/changes", _KPI_DELTA, "region")


def start_running_kpis(stream: DataFrame, root: str, **trigger) -> StreamingQuery:
    """Start the live per-region overview over the keyed stream table.

    The engine's state holds the current reading of every key, on local disk with
    a copy in the checkpoint.  A key seen for the first time adds a reading, a newer write of
    a known key swaps its old values for the new ones, and an older (late) write
    changes nothing.  Each micro-batch adds the change in per-region counts and
    sums; only the state of keys in the batch is looked up.
    """
    readings = messages.accepted(messages.decode(stream)).select(
        "region",
        F.unix_micros(truncate_ms("timestamp")).alias("time"),
        *[F.coalesce(F.unix_micros(c) if c == "broker_ts" else F.col(c).cast("long"), F.lit(-1)).alias(c) for c in ORDER],
        "production",
        "consumption",
        "frequency",
    ).withColumn("span", F.floor(F.col("time") / F.lit(SPAN_HOURS * 3_600_000_000)))
    readings = readings.withColumn("part", F.pmod(F.xxhash64("region", "span"), F.lit(KEY_GROUPS)))
    changes = readings.groupBy("part").transformWithStateInPandas(CurrentReadings(), _KPI_DELTA, "Update", "None")

    def handle(batch: DataFrame, batch_id: int) -> None:
        per_region = batch.groupBy("region").agg(*[F.sum(c).alias(c) for c in _SUMS])
        _kpi_table(batch.sparkSession, root).add(per_region, batch_id)

    with disk_state(stream.sparkSession):
        return start_batches(changes, handle, f"{root}/_checkpoint", output_mode="update", **trigger)


def running_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Per region: keys seen and means of production, consumption and frequency."""
    merged = _kpi_table(spark, root).read()
    return merged.select(
        "region",
        F.col("n").cast("long").alias("n_readings"),
        F.when(F.col("n_p") > 0, F.try_divide(F.col("sum_p"), F.col("n_p"))).alias("avg_production"),
        F.when(F.col("n_c") > 0, F.try_divide(F.col("sum_c"), F.col("n_c"))).alias("avg_consumption"),
        F.when(F.col("n_f") > 0, F.try_divide(F.col("sum_f"), F.col("n_f"))).alias("avg_frequency"),
    )
