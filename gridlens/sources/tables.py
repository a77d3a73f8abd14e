"""Reading the stored tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of files).  Readers declare no row limits and let Catalyst
prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

READINGS = "grid_readings"
ALERTS = "grid_alerts"
FORECASTS = "grid_forecasts"
CSV_LINES = "meter_csv"
MESSAGES = "grid_messages"

TABLES = (READINGS, CSV_LINES, MESSAGES, ALERTS, FORECASTS)


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan a named table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def stored_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored reading write, one row per write."""
    return read_table(spark, data_dir, READINGS)


def stored_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored alert write."""
    return read_table(spark, data_dir, ALERTS)


def stored_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored forecast write, across scoring runs."""
    return read_table(spark, data_dir, FORECASTS)


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """History CSV lines as text, with file name and line number."""
    return read_table(spark, data_dir, CSV_LINES)


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The telemetry topic as received, as a batch table."""
    return read_table(spark, data_dir, MESSAGES)
