"""Reports over the received message topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def message_lag_by_partition(decoded: DataFrame) -> DataFrame:
    """Per topic partition: counts, offsets, refused messages, broker time span and redeliveries.

    A redelivery is a message whose non-null value bytes equal those of an
    earlier message (least broker_ts, then partition, then offset) anywhere in
    the topic.  Rather than ranking every copy of a payload - which would put
    a payload repeated millions of times into one task - each payload's first
    delivery is found with a partially aggregated ``min``; a partition's
    redeliveries are its non-null messages minus the first deliveries it holds.
    Payloads are grouped by their SHA-256 digest, so the shuffle carries 32
    bytes per message instead of the payload.
    """
    per_partition = decoded.groupBy("kafka_partition").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.min("kafka_offset").alias("min_offset"),
        F.max("kafka_offset").alias("max_offset"),
        F.count(F.when(F.col("reason").isNotNull(), F.lit(1))).alias("n_refused"),
        F.min("broker_ts").alias("first_broker_ts"),
        F.max("broker_ts").alias("last_broker_ts"),
        F.count("value").alias("_with_value"),
    )
    first = (
        decoded.where(F.col("value").isNotNull())
        .groupBy(F.unhex(F.sha2(F.col("value"), 256)).alias("digest"))
        .agg(F.min(F.struct("broker_ts", "kafka_partition", "kafka_offset")).alias("_first"))
        .groupBy(F.col("_first.kafka_partition").alias("kafka_partition"))
        .agg(F.count(F.lit(1)).alias("_firsts"))
    )
    return per_partition.join(first, "kafka_partition", "left").select(
        "kafka_partition",
        "n_messages",
        "min_offset",
        "max_offset",
        "n_refused",
        "first_broker_ts",
        "last_broker_ts",
        (F.col("_with_value") - F.coalesce(F.col("_firsts"), F.lit(0))).alias("n_redelivered"),
    )
