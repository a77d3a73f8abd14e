"""Day-ahead consumption forecast per region.

For each region the next 24 clock hours after the hour of its latest reading
are forecast from a recency-weighted hour-of-day profile:

    forecast(h) = weighted mean consumption of the region's readings at the
                  same UTC hour of day and the same kind of day (weekday or
                  weekend), each hour weighted by exp(-age / half_life * ln 2)

falling back to the hour-of-day profile across both kinds of day, then to the
region's weighted mean, so every forecast is a finite number.  Ages are
measured back from the forecast origin, and only readings before the first
forecast hour are used.

Readings are reduced once to sums and counts per (region, hour), a frame that
grows with the time span and not with the number of readings.  It is stored,
and origins, weights and profiles are all derived from it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.calendar import hour_of_day, hour_start, is_weekend, utc_date
from gridlens.session import materialize

HORIZON_HOURS = 24
_HOUR_MICROS = 3_600_000_000


def day_ahead_forecast(current: DataFrame, half_life_days: float = 14.0) -> DataFrame:
    """Per region, 24 rows: each of the next 24 clock hours and its forecast consumption."""
    hourly = materialize(
        current.groupBy("region", hour_start("timestamp").alias("hour")).agg(
            F.sum("consumption").alias("total"), F.count("consumption").alias("n")
        )
    )
    origins = hourly.groupBy("region").agg(F.max("hour").alias("_origin"), F.sum("n").alias("_n")).where("_n > 0").drop("_n")
    decay = math.log(2.0) / (half_life_days * 24.0)
    age_hours = (F.unix_micros("_origin") - F.unix_micros("hour")) / F.lit(_HOUR_MICROS)
    weight = F.exp(-F.lit(decay) * age_hours)
    cells = (
        hourly.where("n > 0").join(origins, "region")
        .groupBy("region", hour_of_day("hour").alias("hod"), is_weekend("hour").alias("weekend"))
        .agg(F.sum(weight * F.col("n")).alias("sw"), F.sum(weight * F.col("total")).alias("swy"))
    )
    by_hour = cells.groupBy("region", "hod").agg(
        F.try_divide(F.sum("swy"), F.sum("sw")).alias("hod_mean")
    )
    overall = cells.groupBy("region").agg(F.try_divide(F.sum("swy"), F.sum("sw")).alias("region_mean"))
    exact = cells.select("region", "hod", "weekend", F.try_divide(F.col("swy"), F.col("sw")).alias("cell_mean"))

    targets = origins.select(
        "region",
        F.explode(F.sequence(F.lit(1), F.lit(HORIZON_HOURS))).alias("_k"),
        "_origin",
    ).select(
        "region",
        F.timestamp_micros(F.unix_micros("_origin") + F.col("_k").cast("long") * _HOUR_MICROS).alias("hour"),
    ).select("region", "hour", hour_of_day("hour").alias("hod"), is_weekend("hour").alias("weekend"))

    joined = (
        targets.join(exact, ["region", "hod", "weekend"], "left")
        .join(by_hour, ["region", "hod"], "left")
        .join(overall, ["region"], "left")
    )
    forecast = F.coalesce(F.col("cell_mean"), F.col("hod_mean"), F.col("region_mean"))
    finite = F.when(~F.isnan(forecast) & (F.abs(forecast) < F.lit(float("inf"))), forecast)
    return joined.select("region", "hour", F.coalesce(finite, F.col("region_mean")).alias("forecasted_consumption"))


def day_ahead_backtest(current: DataFrame, half_life_days: float = 14.0) -> DataFrame:
    """What the day-ahead profile would have forecast for every past hour, beside what was consumed.

    Each day is forecast from readings before it began only.  Weights decay by age, and all
    of a day's ages grow alike from one day to the next, so running sums with growing weights
    give every day's profile in one pass over the hourly sums.  ``baseline_consumption`` is the
    plain mean of all earlier readings.  Hours of a region's first day have no row.  Histories of
    over a thousand half-lives (38 years) per region would overflow the weights.
    """
    value = F.col("consumption")
    hourly = current.where(value.isNotNull()).groupBy("region", hour_start("timestamp").alias("hour")).agg(F.sum(value).alias("total"), F.count(value).alias("n"))
    region = Window.partitionBy("region")
    age = (F.unix_micros("hour") - F.unix_micros(F.min("hour").over(region))) / F.lit(_HOUR_MICROS * 24 * half_life_days)
    rows = hourly.withColumn("weight", F.pow(F.lit(2.0), age)).select(
        "region", "hour", "total", "n", (F.col("weight") * F.col("n")).alias("sw"), (F.col("weight") * F.col("total")).alias("swy"),
        F.unix_date(utc_date("hour")).alias("day"), hour_of_day("hour").alias("hod"), is_weekend("hour").alias("weekend"),
    )

    def mean_before(keys: list[str], total: str = "swy", weight: str = "sw"):
        earlier = Window.partitionBy("region", *keys).orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
        return F.sum(total).over(earlier) / F.sum(weight).over(earlier)

    return rows.select(
        "region", "hour", (F.col("total") / F.col("n")).alias("actual_consumption"), mean_before([], "total", "n").alias("baseline_consumption"),
        F.coalesce(mean_before(["hod", "weekend"]), mean_before(["hod"]), mean_before([])).alias("forecasted_consumption"),
    ).where("baseline_consumption IS NOT NULL")
