"""Cleaning, enrichment and data-quality reports over readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions.calendar import daily_factor, season_factor, weekend_factor
from gridlens.functions.measures import derived_status, expected_frequency, non_negative
from gridlens.functions.text import region_normal_form
from gridlens.schemas import MEASURES


def clean_readings(current: DataFrame) -> DataFrame:
    """Negative production and consumption clamped to 0; zero production marked ``outage``.

    Null measures stay null; the status is otherwise kept as reported.
    """
    production = non_negative("production")
    return current.select(
        "timestamp",
        "region",
        "power_plant",
        "consumer_type",
        production.alias("production"),
        non_negative("consumption").alias("consumption"),
        "voltage",
        "frequency",
        derived_status(production).alias("equipment_status"),
    )


def calendar_adjusted_readings(current: DataFrame) -> DataFrame:
    """Production and consumption with season, time-of-day and weekend effects divided out."""
    season = season_factor("timestamp")
    daily = daily_factor("timestamp")
    weekend = weekend_factor("timestamp", "consumer_type")
    return current.select(
        "timestamp",
        "region",
        season.alias("season_factor"),
        daily.alias("daily_factor"),
        weekend.alias("weekend_factor"),
        (F.col("production") / (season * daily)).alias("adjusted_production"),
        (F.col("consumption") / (season * daily * weekend)).alias("adjusted_consumption"),
    )


def frequency_deviation(current: DataFrame) -> DataFrame:
    """Frequency implied by each reading's imbalance and the reported departure from it."""
    expected = expected_frequency()
    return current.select(
        "timestamp",
        "region",
        "frequency",
        expected.alias("expected_frequency"),
        (F.col("frequency") - expected).alias("frequency_residual"),
    )


def region_name_variants(stored: DataFrame) -> DataFrame:
    """Region values that collapse to one normal form (NFC, trimmed, lower case).

    Rows are first counted per raw region value; the normalisation then runs
    on those few distinct values only.
    """
    per_value = stored.groupBy("region").agg(F.count(F.lit(1)).alias("_rows"))
    normalised = per_value.withColumn("normal_form", region_normal_form(F.col("region")))
    grouped = normalised.groupBy("normal_form").agg(
        F.array_sort(F.collect_list("region")).alias("variants"),
        F.count(F.lit(1)).alias("n_variants"),
        F.sum("_rows").alias("n_rows"),
    )
    return grouped.where(F.col("n_variants") >= 2).select(
        "normal_form", "variants", "n_variants", F.col("n_rows").cast("long").alias("n_rows")
    )


def readings_quality_profile(current_with_nan: DataFrame) -> DataFrame:
    """Per measure: rows, nulls, NaN, negatives, and min, max and mean of the clean values.

    One pass aggregates all four measures; the result is unpivoted to one row
    per measure.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for m in MEASURES:
        c = F.col(m)
        clean = F.when(~F.isnan(c), c)
        aggs += [
            F.count(F.when(c.isNull(), F.lit(1))).alias(f"{m}__n_null"),
            F.count(F.when(F.isnan(c), F.lit(1))).alias(f"{m}__n_nan"),
            F.count(F.when(clean < 0, F.lit(1))).alias(f"{m}__n_negative"),
            F.min(clean).alias(f"{m}__min_value"),
            F.max(clean).alias(f"{m}__max_value"),
            F.avg(clean).alias(f"{m}__mean_value"),
        ]
    wide = current_with_nan.agg(*aggs)
    rows = [
        F.struct(
            F.lit(m).alias("measure"),
            F.col("n_rows"),
            F.col(f"{m}__n_null").alias("n_null"),
            F.col(f"{m}__n_nan").alias("n_nan"),
            F.col(f"{m}__n_negative").alias("n_negative"),
            F.col(f"{m}__min_value").alias("min_value"),
            F.col(f"{m}__max_value").alias("max_value"),
            F.col(f"{m}__mean_value").alias("mean_value"),
        )
        for m in MEASURES
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")

