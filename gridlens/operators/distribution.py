"""Histograms, sketches and samples of readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions.calendar import month_start, truncate_ms
from gridlens.functions.measures import bin_edge, bin_index, efficiency
from gridlens.operators.keyed import current_readings
from gridlens.operators.summaries import select_region


def measure_histogram(
    current: DataFrame, measure: str = "voltage", width: float = 1.0, region: str | None = None
) -> DataFrame:
    """Counts of a measure in half-open bins ``[bin*w, (bin+1)*w)`` on exact two-decimal values."""
    if measure not in ("voltage", "frequency"):
        raise ValueError(f"histograms are of voltage or frequency, not {measure!r}")
    binned = (
        select_region(current, region)
        .where(F.col(measure).isNotNull())
        .groupBy(bin_index(measure, width).alias("bin"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return binned.select(
        "bin",
        bin_edge("bin", width).alias("bin_start"),
        bin_edge(F.col("bin") + 1, width).alias("bin_end"),
        "count",
    )


def stability_grid(
    current: DataFrame, volt_width: float = 2.0, freq_width: float = 0.02, region: str | None = None
) -> DataFrame:
    """Counts by voltage bin, frequency bin and status (null status is its own group)."""
    return (
        select_region(current, region)
        .where(F.col("voltage").isNotNull() & F.col("frequency").isNotNull())
        .groupBy(
            bin_index("voltage", volt_width).alias("volt_bin"),
            bin_index("frequency", freq_width).alias("freq_bin"),
            "equipment_status",
        )
        .agg(F.count(F.lit(1)).alias("count"))
    )


def approx_distinct_keys(stored: DataFrame, log_entries: int = 14) -> DataFrame:
    """Approximate distinct reading keys per region and UTC month.

    One theta sketch of ``2**log_entries`` entries per group, built in one scan
    with partial aggregation, so no keys are shuffled.  Groups of fewer keys
    than entries are counted exactly; beyond, the standard error is about
    ``2**(-log_entries / 2)``.
    """
    keyed = stored.select("region", month_start("timestamp").alias("month"), F.unix_millis("timestamp").alias("key_time"))
    return keyed.groupBy("region", "month").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("key_time", log_entries)).cast("long").alias("approx_keys")
    )


def approx_consumption_quantiles(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 of consumption per region, with exact value counts.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per region, merged
    across tasks, with rank error at most ``n / accuracy``.
    """
    with_value = current.where(F.col("consumption").isNotNull())
    q = F.percentile_approx("consumption", [0.5, 0.95, 0.99], accuracy)
    return (
        with_value.groupBy("region")
        .agg(F.count(F.lit(1)).alias("n_values"), q.alias("_q"))
        .select(
            "region",
            "n_values",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p95"),
            F.col("_q")[2].alias("p99"),
        )
    )


def key_sample(stored: DataFrame, fraction: float, seed: int = 17) -> DataFrame:
    """Bernoulli sample of reading keys: every write of a chosen key is kept.

    Choosing by a hash of the key (not per row) keeps all writes of a sampled
    key together, so resolving the sample to current readings is exact for
    the keys it holds, and the sample is taken at the scan, before any shuffle.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must lie in (0, 1]")
    h = F.xxhash64(F.col("region"), truncate_ms("timestamp"), F.lit(seed))
    unit = (F.pmod(h, F.lit(1 << 40)).cast("double")) / F.lit(float(1 << 40))
    return stored.where(unit < F.lit(fraction))


def sampled_regional_summary(stored: DataFrame, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Regional summary estimated from a key sample of the stored readings.

    Returns the sampled reading count, the estimated total (count / fraction)
    and the sample means of the measures and of row efficiency.
    """
    current = current_readings(key_sample(stored, fraction, seed))
    return current.groupBy("region").agg(
        F.count(F.lit(1)).alias("n_sampled"),
        F.round(F.count(F.lit(1)) / F.lit(fraction)).cast("long").alias("est_readings"),
        F.avg("production").alias("avg_production"),
        F.avg("consumption").alias("avg_consumption"),
        F.avg("voltage").alias("avg_voltage"),
        F.avg("frequency").alias("avg_frequency"),
        F.avg(efficiency()).alias("efficiency_ratio"),
        F.lit(fraction).alias("fraction"),
    )
