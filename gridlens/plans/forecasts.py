"""Jobs over stored forecasts: current scores, lookups and accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import keyed
from gridlens.operators.lookups import lookup
from gridlens.operators.summaries import select_region
from gridlens.plans.sql import CURRENT_FORECASTS, CURRENT_READINGS
from gridlens.sources.tables import stored_forecasts, stored_readings


def _forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed.current_forecasts(stored_forecasts(spark, data_dir))


def latest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current forecasts: the latest scoring write of each key, even a null score."""
    return _forecasts(spark, data_dir)


LATEST_FORECASTS_SQL = CURRENT_FORECASTS


def forecasts_for_region(
    spark: SparkSession, data_dir: str, region: str | None = None, limit: int | None = None
) -> DataFrame:
    """Current forecasts of a region (or all) in key order, optionally capped."""
    rows = _forecasts(spark, data_dir).select(
        "timestamp", "region", "forecasted_production", "forecasted_consumption"
    )
    return lookup(rows, region, limit)


FORECASTS_FOR_REGION_SQL = f"""SELECT "timestamp", region, forecasted_production, forecasted_consumption
FROM ({CURRENT_FORECASTS}) ORDER BY region, "timestamp" """


def forecast_series(spark: SparkSession, data_dir: str, region: str | None = None) -> DataFrame:
    """Forecast consumption as one time series per region, in region then time order."""
    rows = select_region(_forecasts(spark, data_dir), region)
    return rows.select("region", "timestamp", "forecasted_consumption").orderBy("region", "timestamp")


FORECAST_SERIES_SQL = f"""SELECT region, "timestamp", forecasted_consumption
FROM ({CURRENT_FORECASTS}) ORDER BY region, "timestamp" """


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: count, mean absolute error, RMSE and bias of current consumption forecasts.

    Both inputs are keyed tables resolved by a shuffle on (region, timestamp);
    the join on that key reuses that partitioning.
    """
    forecasts = _forecasts(spark, data_dir).select("region", "timestamp", "forecasted_consumption")
    readings = keyed.current_readings(stored_readings(spark, data_dir)).select(
        "region", "timestamp", "consumption"
    )
    error = F.col("forecasted_consumption") - F.col("consumption")
    pairs = forecasts.join(readings, ["region", "timestamp"]).where(
        F.col("forecasted_consumption").isNotNull() & F.col("consumption").isNotNull()
    )
    return pairs.groupBy("region").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(error).alias("bias"),
    )


FORECAST_ACCURACY_SQL = f"""WITH cur AS ({CURRENT_READINGS}), fc AS ({CURRENT_FORECASTS})
SELECT region, count(*) AS n_pairs, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse, avg(e) AS bias
FROM (SELECT fc.region, fc.forecasted_consumption - cur.consumption AS e
      FROM fc JOIN cur ON fc.region = cur.region AND fc."timestamp" = cur."timestamp"
      WHERE fc.forecasted_consumption IS NOT NULL AND cur.consumption IS NOT NULL)
GROUP BY region"""
