"""Regional and fleet-wide reports over current readings.

Every aggregation here groups by a handful of low-cardinality keys (region,
consumer type, status, plant, hour or month), so Spark's partial aggregation
collapses each map task to a few rows before the shuffle and a region holding
a large share of the rows costs no more than any other.  Windows without a
partition key run only over such aggregated frames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.calendar import hour_start, is_weekend, month_start, utc_date
from gridlens.functions.measures import efficiency, voltage_deviation
from gridlens.functions.text import rank_label

SUMMARY_COLUMNS = (
    "region",
    "avg_production",
    "avg_consumption",
    "avg_voltage",
    "avg_frequency",
    "efficiency_ratio",
)


def select_region(df: DataFrame, region: str | None, empty_means_all: bool = False) -> DataFrame:
    """Rows of one region, matched exactly; ``None`` (or ``""`` when asked) keeps all."""
    if region is None or (empty_means_all and region == ""):
        return df
    return df.where(F.col("region") == F.lit(region))


def _measure_means() -> list[Column]:
    return [
        F.avg("production").alias("avg_production"),
        F.avg("consumption").alias("avg_consumption"),
        F.avg("voltage").alias("avg_voltage"),
        F.avg("frequency").alias("avg_frequency"),
    ]


def regional_summary(current: DataFrame, with_count: bool = False) -> DataFrame:
    """Per region: means of the four measures and the mean of row efficiencies.

    Efficiency is a mean of ratios, not a ratio of sums; outage rows (0/0) are
    skipped by it but still count in the other means.
    """
    aggs = _measure_means() + [F.avg(efficiency()).alias("efficiency_ratio")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("n_readings"))
    return current.groupBy("region").agg(*aggs)


def regional_efficiency(current: DataFrame) -> DataFrame:
    """Per region, the mean row efficiency, named ``efficiency``."""
    return current.groupBy("region").agg(F.avg(efficiency()).alias("efficiency"))


def _rankable(e: Column) -> Column:
    return e.isNotNull() & ~F.isnan(e)


def with_efficiency_rank(summary: DataFrame, top: int = 3, decimals: int = 10) -> DataFrame:
    """Add tie-averaged ranks to a regional summary (one row per region).

    Regions tie when their efficiency agrees to ``decimals`` places.  A tie
    group at positions p..q gets rank floor((p+q)/2); null and NaN
    efficiencies get no rank and no position.
    """
    e = F.col("efficiency_ratio")
    tie_value = F.when(_rankable(e), F.round(e, decimals))
    ranked = summary.withColumn("_tie", tie_value)
    first_position = F.rank().over(Window.orderBy(F.col("_tie").desc_nulls_last()))
    group_size = F.count(F.lit(1)).over(Window.partitionBy("_tie"))
    rank = F.floor((first_position * 2 + group_size - 1) / 2).cast("long")
    return (
        ranked.withColumn("rank", F.when(F.col("_tie").isNotNull(), rank))
        .withColumn("total_regions", F.count(F.lit(1)).over(Window.partitionBy()))
        .withColumn("is_top_tier", F.coalesce(F.col("rank") <= F.lit(top), F.lit(False)))
        .withColumn("rank_label", rank_label("rank", "total_regions"))
        .drop("_tie")
    )


def leaderboard_order(df: DataFrame) -> DataFrame:
    """Efficiency descending with null and NaN last, then region in binary order."""
    e = F.col("efficiency_ratio")
    return df.orderBy(F.when(_rankable(e), e).desc_nulls_last(), F.col("region").asc())


def efficiency_ranking(summary: DataFrame, top: int = 3) -> DataFrame:
    """Leaderboard of regions by mean efficiency, with ranks, count, top flag and label."""
    ranked = with_efficiency_rank(summary, top)
    return leaderboard_order(ranked).select(
        "region", "efficiency_ratio", "rank", "total_regions", "is_top_tier", "rank_label"
    )


def region_scorecard(summary: DataFrame, region: str | None = None, top: int = 3) -> DataFrame:
    """One region's rank out of all regions, top-tier flag, voltage and efficiency.

    Ranks are computed over all regions before the region is picked.  With
    ``region=None`` the scorecard is for the region with the most current
    readings (ties by name); ``summary`` must then carry ``n_readings``.
    """
    ranked = with_efficiency_rank(summary, top)
    if region is None:
        busiest = Window.orderBy(F.col("n_readings").desc(), F.col("region").asc())
        chosen = ranked.withColumn("_pick", F.row_number().over(busiest)).where("_pick = 1")
    else:
        chosen = ranked.where(F.col("region") == F.lit(region))
    return chosen.select(
        "region",
        "rank",
        "total_regions",
        "rank_label",
        "is_top_tier",
        "avg_voltage",
        voltage_deviation("avg_voltage").alias("voltage_deviation"),
        "efficiency_ratio",
    )


def overview_kpis(current: DataFrame, region: str | None = None) -> DataFrame:
    """Exactly one row: mean production, consumption and frequency, and the reading count."""
    return select_region(current, region).agg(
        F.avg("production").alias("avg_production"),
        F.avg("consumption").alias("avg_consumption"),
        F.avg("frequency").alias("avg_frequency"),
        F.count(F.lit(1)).alias("n_readings"),
    )


def monthly_region_summary(current: DataFrame) -> DataFrame:
    """Regional summary per UTC calendar month."""
    return (
        current.withColumn("month", month_start("timestamp"))
        .groupBy("region", "month")
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            *_measure_means(),
            F.avg(efficiency()).alias("efficiency_ratio"),
        )
    )


def hourly_region_series(current: DataFrame) -> DataFrame:
    """Per region and UTC clock hour: count, means and totals of the measures."""
    return (
        current.withColumn("hour", hour_start("timestamp"))
        .groupBy("region", "hour")
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            *_measure_means(),
            F.sum("production").alias("sum_production"),
            F.sum("consumption").alias("sum_consumption"),
        )
    )


def frequency_by_region(current: DataFrame, region: str | None = None) -> DataFrame:
    """Mean frequency per region."""
    return select_region(current, region).groupBy("region").agg(F.avg("frequency").alias("avg_frequency"))


def consumption_by_sector(current: DataFrame, region: str | None = None) -> DataFrame:
    """Total consumption per consumer type, compared exactly; null types are left out."""
    return (
        select_region(current, region)
        .where(F.col("consumer_type").isNotNull())
        .groupBy("consumer_type")
        .agg(F.coalesce(F.sum("consumption"), F.lit(0.0)).alias("total_consumption"))
    )


def sector_share(current: DataFrame, region: str | None = None) -> DataFrame:
    """Each consumer type's share of total consumption; null when the total is 0."""
    by_sector = consumption_by_sector(current, region)
    total = F.sum("total_consumption").over(Window.partitionBy())
    return by_sector.withColumn(
        "share", F.when(total != 0, F.col("total_consumption") / total)
    )


def status_counts(current: DataFrame, region: str | None = None) -> DataFrame:
    """Readings per status, largest first, then status in binary order; nulls left out."""
    return (
        select_region(current, region)
        .where(F.col("equipment_status").isNotNull())
        .groupBy(F.col("equipment_status").alias("status"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col("status").asc())
    )


def weekend_weekday_profile(current: DataFrame) -> DataFrame:
    """Mean consumption and production by consumer type, weekdays against weekends."""
    day_kind = F.when(is_weekend("timestamp"), F.lit("weekend")).otherwise(F.lit("weekday"))
    return (
        current.where(F.col("consumer_type").isNotNull())
        .groupBy("consumer_type", day_kind.alias("day_kind"))
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.avg("consumption").alias("avg_consumption"),
            F.avg("production").alias("avg_production"),
        )
    )


def plant_region_map(current: DataFrame) -> DataFrame:
    """Which plants report for which regions, how often and over what span."""
    pairs = (
        current.where(F.col("power_plant").isNotNull())
        .groupBy("power_plant", "region")
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )
    regions_of_plant = F.count(F.lit(1)).over(Window.partitionBy("power_plant"))
    return pairs.withColumn("n_regions_of_plant", regions_of_plant)


def daily_plant_summary(current: DataFrame) -> DataFrame:
    """Per plant and UTC day: readings, totals and outage readings."""
    return (
        current.where(F.col("power_plant").isNotNull())
        .groupBy("power_plant", utc_date("timestamp").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.sum("production").alias("total_production"),
            F.sum("consumption").alias("total_consumption"),
            F.count(F.when(F.col("equipment_status") == F.lit("outage"), F.lit(1))).alias("n_outage"),
        )
    )


def voltage_frequency_correlation(current: DataFrame) -> DataFrame:
    """Per region, Pearson correlation of voltage and frequency over complete pairs."""
    paired = F.col("voltage").isNotNull() & F.col("frequency").isNotNull()
    v = F.when(paired, F.col("voltage"))
    f = F.when(paired, F.col("frequency"))
    per_region = current.groupBy("region").agg(
        F.count(F.when(paired, F.lit(1))).alias("n_pairs"),
        F.covar_pop(v, f).alias("_cov"),
        F.var_pop(v).alias("_var_v"),
        F.var_pop(f).alias("_var_f"),
    )
    # Spark's corr divides by zero for a constant measure under ANSI mode, so
    # the coefficient is assembled from its parts behind the variance guard.
    defined = (F.col("n_pairs") >= 2) & (F.col("_var_v") > 0) & (F.col("_var_f") > 0)
    coefficient = F.try_divide(F.col("_cov"), F.sqrt(F.col("_var_v") * F.col("_var_f")))
    clamped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), coefficient))
    return per_region.select("region", "n_pairs", F.when(defined, clamped).alias("correlation"))


def list_regions(stored: DataFrame) -> DataFrame:
    """Distinct region values, compared exactly."""
    return stored.select("region").distinct()


def alert_rate_by_region(current: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per region: current alerts by type and per thousand current readings.

    Both sides are aggregated per region before they meet, so the join is
    between two region-sized frames.
    """
    readings = current.groupBy("region").agg(F.count(F.lit(1)).alias("n_readings"))
    counts = alerts.groupBy("region").agg(
        F.count(F.lit(1)).alias("n_alerts"),
        F.count(F.when(F.col("anomaly_type") == "overproduction", F.lit(1))).alias("n_overproduction"),
        F.count(F.when(F.col("anomaly_type") == "equipment_fault", F.lit(1))).alias("n_equipment_fault"),
    )
    joined = readings.join(counts, "region", "full_outer")
    n_readings = F.coalesce(F.col("n_readings"), F.lit(0)).cast("long")
    n_alerts = F.coalesce(F.col("n_alerts"), F.lit(0)).cast("long")
    return joined.select(
        "region",
        n_readings.alias("n_readings"),
        n_alerts.alias("n_alerts"),
        F.coalesce(F.col("n_overproduction"), F.lit(0)).cast("long").alias("n_overproduction"),
        F.coalesce(F.col("n_equipment_fault"), F.lit(0)).cast("long").alias("n_equipment_fault"),
        F.when(n_readings > 0, F.lit(1000.0) * n_alerts / n_readings).alias("alerts_per_1000"),
    )


def plant_availability(current: DataFrame) -> DataFrame:
    """Per plant: readings, outage and maintenance readings, and the share available.

    Statuses compare exactly (``outage``, ``maintenance``); availability is the
    share of the plant's readings in neither state.  A plant serving several
    regions is one plant.
    """
    status = F.col("equipment_status")
    counts = (
        current.where(F.col("power_plant").isNotNull())
        .groupBy("power_plant")
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.count(F.when(status == F.lit("outage"), F.lit(1))).alias("n_outage"),
            F.count(F.when(status == F.lit("maintenance"), F.lit(1))).alias("n_maintenance"),
        )
    )
    down = F.col("n_outage") + F.col("n_maintenance")
    return counts.withColumn("availability", F.lit(1.0) - down / F.col("n_readings"))


def regional_load_factor(current: DataFrame) -> DataFrame:
    """Per region and UTC month: mean consumption over peak consumption.

    The load factor is 1 for a flat load and falls as demand gets peakier;
    null when the peak is 0 or there is no consumption value.
    """
    return (
        current.withColumn("month", month_start("timestamp"))
        .groupBy("region", "month")
        .agg(
            F.count("consumption").alias("n_values"),
            F.avg("consumption").alias("avg_consumption"),
            F.max("consumption").alias("peak_consumption"),
        )
        .withColumn(
            "load_factor",
            F.when(F.col("peak_consumption") != 0, F.col("avg_consumption") / F.col("peak_consumption")),
        )
    )
