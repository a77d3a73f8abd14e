"""Alert jobs: batch rule, descriptive alert rules and current alert lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import alerts as alert_ops
from gridlens.operators import keyed, summaries
from gridlens.operators.lookups import lookup
from gridlens.plans.sql import CURRENT_ALERTS, CURRENT_READINGS, with_current
from gridlens.sources.tables import stored_alerts, stored_readings

#: Bands used when a caller gives none: the 220-240 V range readings normally stay in and
#: a +-0.1 Hz frequency band around nominal.
DEFAULT_VOLTAGE_BAND = (220.0, 240.0)
DEFAULT_FREQUENCY_BAND = (49.9, 50.1)


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed.current_readings(stored_readings(spark, data_dir))


def _alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed.current_alerts(stored_alerts(spark, data_dir))


_RULE = "(coalesce(production > 1.5 * consumption, false) OR (equipment_status IS NOT NULL AND equipment_status <> 'ok'))"
_TYPE = "CASE WHEN coalesce(production > 1.5 * consumption, false) THEN 'overproduction' ELSE 'equipment_fault' END"


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current readings that break the overproduction or equipment-status rule."""
    return alert_ops.detect_anomalies(_current(spark, data_dir))


DETECT_ANOMALIES_SQL = with_current(
    f"""SELECT "timestamp", region, {_TYPE} AS anomaly_type, 'Status: ' || equipment_status AS description
FROM cur WHERE {_RULE}"""
)


def overconsumption_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current readings whose consumption exceeds 1.5 times production."""
    return alert_ops.overconsumption_alerts(_current(spark, data_dir))


OVERCONSUMPTION_ALERTS_SQL = with_current(
    """SELECT "timestamp", region, production, consumption,
       CASE WHEN production = 0 THEN 'inf'::DOUBLE ELSE consumption / production END AS ratio
FROM cur WHERE consumption > 1.5 * production"""
)


def voltage_frequency_band_alerts(
    spark: SparkSession,
    data_dir: str,
    voltage_band: tuple[float, float] = DEFAULT_VOLTAGE_BAND,
    frequency_band: tuple[float, float] = DEFAULT_FREQUENCY_BAND,
) -> DataFrame:
    """Current readings with voltage or frequency outside the given inclusive bands."""
    return alert_ops.voltage_frequency_band_alerts(_current(spark, data_dir), *voltage_band, *frequency_band)


VOLTAGE_FREQUENCY_BAND_ALERTS_SQL = with_current(
    """SELECT * FROM (
  SELECT "timestamp", region, voltage, frequency,
         coalesce(voltage < 220.0 OR voltage > 240.0, false) AS voltage_out,
         coalesce(frequency < 49.9 OR frequency > 50.1, false) AS frequency_out
  FROM cur) WHERE voltage_out OR frequency_out"""
)


def statistical_deviation_alerts(spark: SparkSession, data_dir: str, k: float = 3.0) -> DataFrame:
    """Current readings more than k standard deviations from their region's mean consumption."""
    return alert_ops.statistical_deviation_alerts(_current(spark, data_dir), k)


STATISTICAL_DEVIATION_ALERTS_SQL = with_current(
    """, b AS (SELECT region, avg(consumption) AS m, stddev_pop(consumption) AS s, count(consumption) AS n
           FROM cur WHERE consumption IS NOT NULL GROUP BY region)
SELECT "timestamp", cur.region, consumption, m AS baseline_mean, s AS baseline_stddev, (consumption - m) / s AS z_score
FROM cur JOIN b USING (region)
WHERE consumption IS NOT NULL AND n >= 2 AND s > 0 AND abs(consumption - m) > 3.0 * s"""
)


def latest_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current alerts: the last write of each (region, timestamp) key."""
    return _alerts(spark, data_dir)


LATEST_ALERTS_SQL = CURRENT_ALERTS


def anomaly_count(spark: SparkSession, data_dir: str, region: str | None = None) -> DataFrame:
    """Number of current alerts, for all regions or one."""
    return summaries.select_region(_alerts(spark, data_dir), region).agg(F.count(F.lit(1)).alias("n_alerts"))


ANOMALY_COUNT_SQL = f"SELECT count(*) AS n_alerts FROM ({CURRENT_ALERTS})"


def anomalies_for_region(
    spark: SparkSession, data_dir: str, region: str | None = None, limit: int | None = None
) -> DataFrame:
    """Current alerts of a region (or all), in key order, optionally capped."""
    rows = _alerts(spark, data_dir).select("timestamp", "region", "anomaly_type", "description")
    return lookup(rows, region, limit)


ANOMALIES_FOR_REGION_SQL = (
    f"SELECT \"timestamp\", region, anomaly_type, description FROM ({CURRENT_ALERTS}) ORDER BY region, \"timestamp\""
)


def alerts_with_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current alert beside the current reading with its key."""
    return alert_ops.alerts_with_readings(_alerts(spark, data_dir), _current(spark, data_dir))


_RULE_CUR = (
    "(coalesce(cur.production > 1.5 * cur.consumption, false) "
    "OR (cur.equipment_status IS NOT NULL AND cur.equipment_status <> 'ok'))"
)
_TYPE_CUR = (
    "CASE WHEN coalesce(cur.production > 1.5 * cur.consumption, false) "
    "THEN 'overproduction' ELSE 'equipment_fault' END"
)

ALERTS_WITH_READINGS_SQL = f"""WITH cur AS ({CURRENT_READINGS}), al AS ({CURRENT_ALERTS})
SELECT al."timestamp", al.region, al.anomaly_type, al.description,
       cur.region IS NOT NULL AS has_reading, cur.production, cur.consumption, cur.equipment_status,
       CASE WHEN cur.region IS NOT NULL THEN {_RULE_CUR} END AS rule_holds,
       CASE WHEN cur.region IS NOT NULL THEN {_RULE_CUR} AND {_TYPE_CUR} = al.anomaly_type END AS type_agrees
FROM al LEFT JOIN cur ON al.region = cur.region AND al."timestamp" = cur."timestamp"
"""


def alert_rate_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: current alerts by type and per thousand current readings."""
    return summaries.alert_rate_by_region(_current(spark, data_dir), _alerts(spark, data_dir))


ALERT_RATE_BY_REGION_SQL = f"""WITH cur AS ({CURRENT_READINGS}), al AS ({CURRENT_ALERTS}),
r AS (SELECT region, count(*) AS n FROM cur GROUP BY region),
a AS (SELECT region, count(*) AS n_alerts,
             count(*) FILTER (WHERE anomaly_type = 'overproduction') AS n_over,
             count(*) FILTER (WHERE anomaly_type = 'equipment_fault') AS n_fault
      FROM al GROUP BY region)
SELECT coalesce(r.region, a.region) AS region, coalesce(r.n, 0) AS n_readings, coalesce(a.n_alerts, 0) AS n_alerts,
       coalesce(a.n_over, 0) AS n_overproduction, coalesce(a.n_fault, 0) AS n_equipment_fault,
       CASE WHEN coalesce(r.n, 0) > 0 THEN 1000.0 * coalesce(a.n_alerts, 0) / r.n END AS alerts_per_1000
FROM r FULL OUTER JOIN a ON r.region = a.region"""
