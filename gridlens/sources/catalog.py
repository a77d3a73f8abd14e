"""Catalog tables for the stored relations, and typed writers into them.

``create_tables`` registers the keyed relations (readings, alerts, forecasts)
and the refused lines as Parquet tables in a database of the session catalog.
A stored table keeps every write with its ``write_seq``; readers resolve current
rows with ``gridlens.operators.keyed``.  Rows lie in partitions by ``load`` and
by ``month`` (the first day of the reading's UTC month), sorted by time, so filters on
both prune the scan, and a load repeated under its number replaces what it wrote before.
"""

from __future__ import annotations

import json
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions.calendar import utc_date
from gridlens.schemas import READING_FIELDS

_READINGS_DDL = """
write_seq BIGINT, timestamp TIMESTAMP, region STRING, power_plant STRING, consumer_type STRING,
production DOUBLE, consumption DOUBLE, voltage DOUBLE, frequency DOUBLE, equipment_status STRING,
source STRING, ingested_at TIMESTAMP"""

_ALERTS_DDL = """
write_seq BIGINT, timestamp TIMESTAMP, region STRING, anomaly_type STRING, description STRING,
detected_at TIMESTAMP"""

_FORECASTS_DDL = """
write_seq BIGINT, run_id INT, scored_at TIMESTAMP, timestamp TIMESTAMP, region STRING,
forecasted_production DOUBLE, forecasted_consumption DOUBLE"""

_REFUSED_DDL = "source_file STRING, line_no BIGINT, reason STRING, raw_region STRING, raw_timestamp STRING"

_CURRENT_DDL = """
timestamp TIMESTAMP, region STRING, power_plant STRING, consumer_type STRING, production DOUBLE, consumption DOUBLE,
voltage DOUBLE, frequency DOUBLE, equipment_status STRING, write_seq BIGINT, change STRING"""

TABLES = {
    "readings": _READINGS_DDL, "anomalies": _ALERTS_DDL, "forecasts": _FORECASTS_DDL, "refused_lines": _REFUSED_DDL, "current_versions": _CURRENT_DDL,
    "compacted_readings": _READINGS_DDL,
}
KEYED = ("readings", "anomalies", "forecasts")


def create_tables(spark: SparkSession, database: str, location: str, names: Sequence[str] = KEYED) -> list[str]:
    """Create the database and its stored tables if absent; returns their full names."""
    location = location.rstrip("/")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    for name in names:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {database}.{name} ({TABLES[name]}, load BIGINT, month DATE) USING parquet "
            f"PARTITIONED BY (load, month) LOCATION '{location}/{name}'"
        )
    return [f"{database}.{name}" for name in names]


def next_write_seq() -> int:
    """A write order for a new load or run: the current time in microseconds."""
    return time.time_ns() // 1_000


def put_load(rows: DataFrame, table: str, load: int, replace: bool = True, gather: bool = True) -> None:
    """Store ``rows`` as one load; what an earlier attempt under the same number wrote is replaced.

    Rows read from ``table`` itself can be stored there with ``replace`` off, under a number not used before.
    Rows without a time get no month.  Large months are written by several tasks, small ones are not split.
    With ``gather`` off rows are written where they are, without another shuffle, which suits rows that were just grouped.
    """
    columns = [c for c in rows.sparkSession.table(table).columns if c not in ("load", "month")]
    timed = "timestamp" in columns
    month = F.trunc(utc_date("timestamp"), "month") if timed else F.lit(None).cast("date")
    rows.sparkSession.sql(
        f"INSERT {'OVERWRITE' if replace else 'INTO'} TABLE {table} PARTITION (load = {int(load)}, month) "
        f"SELECT {'/*+ REBALANCE(month) */ ' if gather else ''}* FROM {{rows}} SORT BY month{', timestamp' if timed else ''}",
        rows=rows.select(*columns, month.alias("month")),
    )


def shown_loads(spark: SparkSession, view: str) -> dict[str, int]:
    """For every month that a view made by :func:`show_loads` shows, the load it is read from; ``""`` stands for rows without a time."""
    if not spark.catalog.tableExists(view):
        return {}
    return json.loads(spark.sql(f"SHOW TBLPROPERTIES {view} ('loads')").first()["value"])


def rows_of_loads(table: DataFrame, loads: dict[str, int]) -> DataFrame:
    """Rows of each month in the load given for it; all other partitions are pruned."""
    return table.where(_in_loads(loads)).drop("load", "month")


def _in_loads(loads: dict[str, int]) -> str:
    months = [f"load = {load} AND month {f"= DATE '{month}'" if month else 'IS NULL'}" for month, load in sorted(loads.items())]
    return " OR ".join(f"({m})" for m in months) or "false"


def show_loads(spark: SparkSession, view: str, table: str, loads: dict[str, int], hidden: Sequence[str] = ()) -> None:
    """Let ``view`` show the given load of each month of ``table``, without ``hidden`` columns; readers see all of the change or nothing of it."""
    columns = ", ".join(c for c in spark.table(table).columns if c not in ("load", "month", *hidden))
    spark.sql(f"CREATE OR REPLACE VIEW {view} TBLPROPERTIES ('loads' = '{json.dumps(loads)}') AS SELECT {columns} FROM {table} WHERE {_in_loads(loads)}")


def stored_loads(spark: SparkSession, table: str) -> list[int]:
    """Numbers of the loads that a table holds, from the names of its partitions."""
    names = spark.sql(f"SHOW PARTITIONS {table}").select(F.regexp_extract("partition", "^load=(-?[0-9]+)", 1).cast("long").alias("load"))
    return sorted(r["load"] for r in names.distinct().collect())


def shown_compaction(spark: SparkSession, database: str) -> tuple[int | None, list[int]]:
    """The compaction that the view ``stored_readings`` shows, and the loads that it stands for."""
    if not spark.catalog.tableExists(f"{database}.stored_readings"):
        return None, []
    return tuple(json.loads(spark.sql(f"SHOW TBLPROPERTIES {database}.stored_readings ('compaction')").first()["value"]))


def show_compacted(spark: SparkSession, database: str, version: int | None = None, replaced: Sequence[int] = ()) -> None:
    """Let the view ``stored_readings`` show a compaction in place of the loads that it ``replaced``, next to all other loads.

    Without a ``version`` it shows every load.  Readers see all of the change or nothing of it.
    """
    columns = ", ".join(c for c in spark.table(f"{database}.readings").columns if c not in ("load", "month"))
    others = f"load NOT IN ({', '.join(map(str, replaced))})" if replaced else "true"
    spark.sql(
        f"CREATE OR REPLACE VIEW {database}.stored_readings TBLPROPERTIES ('compaction' = '{json.dumps([version, list(replaced)])}') AS "
        f"SELECT {columns} FROM {database}.compacted_readings WHERE {'false' if version is None else f'load = {version}'} "
        f"UNION ALL SELECT {columns} FROM {database}.readings WHERE {others}"
    )


def write_readings(readings: DataFrame, table: str, source: str, write_seq: int | None = None) -> int:
    """Store conformed readings as one write; a later write of a key wins on read.

    ``readings`` must hold one row per key (resolve duplicates within the load
    first).  Returns the ``write_seq`` stamped on the rows.
    """
    seq = next_write_seq() if write_seq is None else write_seq
    rows = readings.select(
        F.lit(seq).cast("long").alias("write_seq"),
        *READING_FIELDS,
        F.lit(source).alias("source"),
        F.timestamp_micros(F.lit(seq)).alias("ingested_at"),
    )
    put_load(rows, table, seq)
    return seq


def write_forecasts(scores: DataFrame, table: str, run_id: int, write_seq: int | None = None) -> int:
    """Store one scoring run; its larger ``write_seq`` replaces earlier scores of the same keys."""
    seq = next_write_seq() if write_seq is None else write_seq
    rows = scores.select(
        F.lit(seq).cast("long").alias("write_seq"),
        F.lit(run_id).cast("int").alias("run_id"),
        F.timestamp_micros(F.lit(seq)).alias("scored_at"),
        "timestamp",
        "region",
        "forecasted_production",
        "forecasted_consumption",
    )
    put_load(rows, table, seq)
    return seq


def write_alerts(alerts: DataFrame, table: str, write_seq: int | None = None) -> int:
    """Store alerts (one row per key) as one write."""
    seq = next_write_seq() if write_seq is None else write_seq
    rows = alerts.select(
        F.lit(seq).cast("long").alias("write_seq"),
        "timestamp",
        "region",
        "anomaly_type",
        "description",
        F.timestamp_micros(F.lit(seq)).alias("detected_at"),
    )
    put_load(rows, table, seq)
    return seq


def save_bucketed_snapshot(current_writes: DataFrame, table: str, buckets: int = 64) -> None:
    """Save current rows as a new catalog table bucketed and sorted by ``(region, timestamp)``.

    Readers that resolve or join on the key then find the rows already
    hash-partitioned and sorted by it, so Spark plans no shuffle for them.
    The table must not exist yet.  Keys must already be truncated to the
    millisecond (as ``gridlens.operators.keyed.latest_writes`` returns them).
    """
    (
        current_writes.write.mode("errorifexists")
        .bucketBy(buckets, "region", "timestamp")
        .sortBy("region", "timestamp")
        .saveAsTable(table)
    )
