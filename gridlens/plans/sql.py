"""Building blocks of the reference SQL kept beside each job.

The reference statements restate what a job returns in plain SQL over the
stored tables (DuckDB dialect), so tests can check the Spark plans against an
independent engine.  They share the definition of current rows below.
"""

from __future__ import annotations


def _nan_null(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"


#: Current readings: the greatest write_seq per (region, millisecond), NaN as null.
CURRENT_READINGS = f"""
SELECT "timestamp", region, power_plant, consumer_type,
       {_nan_null("production")}, {_nan_null("consumption")},
       {_nan_null("voltage")}, {_nan_null("frequency")},
       equipment_status, write_seq
FROM (
  SELECT * REPLACE (date_trunc('millisecond', "timestamp") AS "timestamp"),
         row_number() OVER (PARTITION BY region, date_trunc('millisecond', "timestamp")
                            ORDER BY write_seq DESC) AS pos
  FROM grid_readings
) WHERE pos = 1
"""

#: Current alerts: the greatest write_seq per (region, millisecond).
CURRENT_ALERTS = """
SELECT "timestamp", region, anomaly_type, description, detected_at
FROM (
  SELECT * REPLACE (date_trunc('millisecond', "timestamp") AS "timestamp"),
         row_number() OVER (PARTITION BY region, date_trunc('millisecond', "timestamp")
                            ORDER BY write_seq DESC) AS pos
  FROM grid_alerts
) WHERE pos = 1
"""

#: Current forecasts: the greatest write_seq per (region, millisecond).
CURRENT_FORECASTS = """
SELECT "timestamp", region, run_id, forecasted_production, forecasted_consumption
FROM (
  SELECT * REPLACE (date_trunc('millisecond', "timestamp") AS "timestamp"),
         row_number() OVER (PARTITION BY region, date_trunc('millisecond', "timestamp")
                            ORDER BY write_seq DESC) AS pos
  FROM grid_forecasts
) WHERE pos = 1
"""

#: Row efficiency with the infinity branch; 0/0 and nulls give NULL.
EFFICIENCY = """CASE WHEN consumption = 0
     THEN CASE WHEN production > 0 THEN 'inf'::DOUBLE WHEN production < 0 THEN '-inf'::DOUBLE END
     ELSE production / consumption END"""


def ieee_mean(x: str) -> str:
    """Mean following IEEE arithmetic without relying on the engine's summation."""
    return (
        f"CASE WHEN bool_or({x} = 'inf'::DOUBLE) AND bool_or({x} = '-inf'::DOUBLE) THEN 'nan'::DOUBLE "
        f"WHEN bool_or({x} = 'inf'::DOUBLE) THEN 'inf'::DOUBLE "
        f"WHEN bool_or({x} = '-inf'::DOUBLE) THEN '-inf'::DOUBLE ELSE avg({x}) END"
    )


def utc(ts: str) -> str:
    """Wall-clock UTC time of an instant, for calendar fields."""
    return f"timezone('UTC', {ts})"


def as_instant(naive: str) -> str:
    """A UTC wall-clock time back as an instant."""
    return f"timezone('UTC', {naive})"


def with_current(body: str) -> str:
    """Prefix a statement with the ``cur`` relation of current readings."""
    return f"WITH cur AS ({CURRENT_READINGS})\n{body}"
