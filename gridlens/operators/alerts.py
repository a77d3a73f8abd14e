"""Alert rules over readings, in batch form.

The same row-level rule (``gridlens.functions.rules``) serves the batch job
here and the streaming job, so a stream of the same readings alerts the same
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions import rules
from gridlens.session import broadcast_if_small


def detect_anomalies(readings: DataFrame, ratio: float = rules.OVERPRODUCTION_RATIO) -> DataFrame:
    """Readings that overproduce or report a status other than ``ok``, typed and described.

    Works on batch and streaming frames alike: a stateless filter and projection.
    """
    return readings.where(rules.is_anomalous(ratio)).select(
        "timestamp",
        "region",
        rules.anomaly_type(ratio).alias("anomaly_type"),
        rules.anomaly_description().alias("description"),
    )


def overconsumption_alerts(current: DataFrame, ratio: float = rules.OVERPRODUCTION_RATIO) -> DataFrame:
    """Readings whose consumption exceeds ``ratio`` times production, with that ratio.

    The ratio is +inf at zero production.
    """
    ratio_col = F.when(F.col("production") == 0, F.lit(float("inf"))).otherwise(
        F.try_divide(F.col("consumption"), F.col("production"))
    )
    return current.where(rules.is_overconsumption(ratio)).select(
        "timestamp", "region", "production", "consumption", ratio_col.alias("ratio")
    )


def voltage_frequency_band_alerts(
    current: DataFrame, v_low: float, v_high: float, f_low: float, f_high: float
) -> DataFrame:
    """Readings with voltage or frequency outside inclusive bands."""
    voltage_out = rules.outside_band("voltage", v_low, v_high)
    frequency_out = rules.outside_band("frequency", f_low, f_high)
    return (
        current.select(
            "timestamp",
            "region",
            "voltage",
            "frequency",
            voltage_out.alias("voltage_out"),
            frequency_out.alias("frequency_out"),
        )
        .where(F.col("voltage_out") | F.col("frequency_out"))
    )


def statistical_deviation_alerts(current: DataFrame, k: float = 3.0) -> DataFrame:
    """Readings more than ``k`` population standard deviations from their region's mean.

    The baseline is a per-region aggregate joined back to the readings rather
    than a window over each region, which would put a whole region into one
    task.  The aggregate has one row per region and is broadcast once its size
    is known to be small, so readings are not shuffled by region.
    """
    with_value = current.where(F.col("consumption").isNotNull())
    baseline = with_value.groupBy("region").agg(
        F.avg("consumption").alias("baseline_mean"),
        F.stddev_pop("consumption").alias("baseline_stddev"),
        F.count(F.lit(1)).alias("_n"),
    ).where((F.col("_n") >= 2) & (F.col("baseline_stddev") > 0))
    joined = with_value.join(broadcast_if_small(baseline), "region")
    z = (F.col("consumption") - F.col("baseline_mean")) / F.col("baseline_stddev")
    return joined.where(
        F.abs(F.col("consumption") - F.col("baseline_mean")) > F.lit(k) * F.col("baseline_stddev")
    ).select(
        "timestamp", "region", "consumption", "baseline_mean", "baseline_stddev", z.alias("z_score")
    )


def alerts_with_readings(alerts: DataFrame, current: DataFrame) -> DataFrame:
    """Each current alert beside the current reading with the same key.

    Both sides are keyed tables resolved by a shuffle on (region, timestamp);
    the left join on that same key reuses the partitioning, so matching adds
    no further exchange.
    """
    reading = current.select(
        "region",
        "timestamp",
        "production",
        "consumption",
        "equipment_status",
        rules.is_anomalous().alias("_holds"),
        rules.anomaly_type().alias("_type"),
        F.lit(True).alias("_matched"),
    )
    joined = alerts.join(reading, ["region", "timestamp"], "left")
    matched = F.col("_matched").isNotNull()
    holds = F.when(matched, F.col("_holds"))
    agrees = F.when(matched, F.col("_holds") & (F.col("_type") == F.col("anomaly_type")))
    return joined.select(
        "timestamp",
        "region",
        "anomaly_type",
        "description",
        matched.alias("has_reading"),
        "production",
        "consumption",
        "equipment_status",
        holds.alias("rule_holds"),
        agrees.alias("type_agrees"),
    )
