"""Load, quarantine, merge, compact, export and publish jobs.

Jobs that write keep their output under the session's work folder
(``spark.checkpoint.dir``, or an explicit ``work_dir``), each run in a fresh
sub-folder, and return what they read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import display, ingest, keyed, summaries
from gridlens.operators import messages as message_ops
from gridlens.plans.sql import CURRENT_READINGS, EFFICIENCY, ieee_mean
from gridlens.schemas import READING, READING_FIELDS
from gridlens.session import fresh_folder, pin_utc
from gridlens.sources import export, messages
from gridlens.sources.tables import csv_lines, stored_readings
from gridlens.sources.tables import messages as message_table

# --- history CSV ---------------------------------------------------------------


def load_history_csv(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Load the history CSV lines into a fresh stored readings table and return its current rows.

    Refused lines go to a quarantine folder beside the table.  A load with no
    accepted line writes nothing and returns no rows.
    """
    root = fresh_folder(spark, "history-load", work_dir)
    table, quarantine = f"{root}/readings", f"{root}/quarantine"
    ingest.load_history(spark, csv_lines(spark, data_dir), table, quarantine)
    current = keyed.current_readings(ingest.read_stored(spark, table))
    return current.select(*READING_FIELDS)


_TS_RE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
_PARSED_TS = (
    f"CASE WHEN regexp_matches(\"timestamp\", '{_TS_RE}') THEN timezone('UTC', coalesce("
    "try_strptime(replace(\"timestamp\", ' ', 'T'), '%Y-%m-%dT%H:%M:%S.%f'), "
    "try_strptime(replace(\"timestamp\", ' ', 'T'), '%Y-%m-%dT%H:%M:%S'))) END"
)


def _num(c: str) -> str:
    return f"CASE WHEN isnan(TRY_CAST(trim({c}) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim({c}) AS DOUBLE) END AS {c}"


_TYPED_LINES = f"""SELECT source_file, line_no, {_PARSED_TS} AS ts, region,
       NULLIF(power_plant, '') AS power_plant, NULLIF(consumer_type, '') AS consumer_type,
       {_num("production")}, {_num("consumption")}, {_num("voltage")}, {_num("frequency")},
       NULLIF(equipment_status, '') AS equipment_status,
       CASE WHEN region IS NULL OR region = '' THEN 'missing_region'
            WHEN {_PARSED_TS} IS NULL THEN 'bad_timestamp' END AS reason,
       region AS raw_region, "timestamp" AS raw_timestamp
FROM meter_csv"""

LOAD_HISTORY_CSV_SQL = f"""WITH t AS ({_TYPED_LINES})
SELECT "timestamp", region, power_plant, consumer_type, production, consumption, voltage, frequency, equipment_status
FROM (SELECT * EXCLUDE (ts), date_trunc('millisecond', ts) AS "timestamp",
             row_number() OVER (PARTITION BY region, date_trunc('millisecond', ts)
                                ORDER BY source_file DESC, line_no DESC) AS pos
      FROM t WHERE reason IS NULL) WHERE pos = 1"""


def reject_history_rows(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Quarantined history lines with the reason each was refused, as written beside the load."""
    root = fresh_folder(spark, "history-load", work_dir)
    table, quarantine = f"{root}/readings", f"{root}/quarantine"
    ingest.load_history(spark, csv_lines(spark, data_dir), table, quarantine)
    return ingest.read_quarantine(spark, quarantine)


REJECT_HISTORY_ROWS_SQL = f"""SELECT DISTINCT source_file, line_no, reason, raw_region, raw_timestamp
FROM ({_TYPED_LINES}) WHERE reason IS NOT NULL"""


# --- messages ----------------------------------------------------------------------


def reject_stream_messages(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Quarantine telemetry messages that cannot become a reading, with the reason and raw value.

    The batch form of the stream's quarantine (the readings sink writes the
    same rows as it runs): refused messages are written with their raw bytes
    to a quarantine folder and returned read back.
    """
    decoded = messages.decode(message_table(spark, data_dir))
    path = fresh_folder(spark, "message-quarantine", work_dir)
    messages.refused(decoded).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select("kafka_partition", "kafka_offset", "broker_ts", "reason")


def message_lag_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: message counts, refused messages, offsets, broker span, redeliveries."""
    return message_ops.message_lag_by_partition(messages.decode(message_table(spark, data_dir)))


def unified_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored readings, history CSV lines and stream messages merged into one keyed table."""
    return ingest.unified_readings(
        stored_readings(spark, data_dir),
        csv_lines(spark, data_dir),
        messages.decode(message_table(spark, data_dir)),
    )


# --- exports -------------------------------------------------------------------------


def export_summary_csv(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Write the regional summary as a headered CSV folder and return it read back."""
    pin_utc(spark)
    summary = summaries.regional_summary(keyed.current_readings(stored_readings(spark, data_dir)))
    path = fresh_folder(spark, "summary-csv", work_dir)
    export.write_csv(summary.select(*summaries.SUMMARY_COLUMNS), path)
    schema = summary.select(*summaries.SUMMARY_COLUMNS).schema
    return export.read_csv_typed(spark, path, schema)


EXPORT_SUMMARY_CSV_SQL = f"""WITH cur AS ({CURRENT_READINGS})
SELECT region, avg(production) AS avg_production, avg(consumption) AS avg_consumption,
       avg(voltage) AS avg_voltage, avg(frequency) AS avg_frequency, {ieee_mean("eff")} AS efficiency_ratio
FROM (SELECT *, {EFFICIENCY} AS eff FROM cur) GROUP BY region"""


def export_readings_csv(
    spark: SparkSession, data_dir: str, region: str | None = None, work_dir: str | None = None
) -> DataFrame:
    """Write the selected current readings as a headered CSV folder and return them read back."""
    pin_utc(spark)
    current = keyed.current_readings(stored_readings(spark, data_dir)).select(*READING_FIELDS)
    path = fresh_folder(spark, "readings-csv", work_dir)
    export.write_csv(summaries.select_region(current, region), path)
    return export.read_csv_typed(spark, path, READING)


EXPORT_READINGS_CSV_SQL = f"SELECT * EXCLUDE (write_seq) FROM ({CURRENT_READINGS})"


def formatted_region_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional summary as display text with units and a percentage."""
    summary = summaries.regional_summary(keyed.current_readings(stored_readings(spark, data_dir)))
    return display.formatted_region_report(summary)


def _fmt(x: str, unit: str) -> str:
    return f"CASE WHEN {x} IS NULL THEN NULL ELSE format('{{:,.2f}}', {x}) || ' {unit}' END"


FORMATTED_REGION_REPORT_SQL = f"""WITH cur AS ({CURRENT_READINGS}),
s AS (SELECT region, avg(production) AS p, avg(consumption) AS c, avg(voltage) AS v, avg(frequency) AS f,
             {ieee_mean("eff")} AS e
      FROM (SELECT *, {EFFICIENCY} AS eff FROM cur) GROUP BY region)
SELECT region, {_fmt("p", "MW")} AS avg_production, {_fmt("c", "MW")} AS avg_consumption,
       {_fmt("v", "V")} AS avg_voltage, f AS avg_frequency,
       CASE WHEN e IS NULL THEN NULL WHEN isnan(e) THEN 'nan%' WHEN e = 'inf'::DOUBLE THEN 'inf%'
            WHEN e = '-inf'::DOUBLE THEN '-inf%' ELSE format('{{:.2f}}', e * 100) || '%' END AS efficiency
FROM s"""


# --- publishing ----------------------------------------------------------------------


def publish_readings_json(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Replay current readings as JSON telemetry messages into a folder of text files.

    Returns the published messages read back, with each message's region and
    timestamp decoded from it as the stream ingest would.
    """
    pin_utc(spark)
    current = keyed.latest_writes(stored_readings(spark, data_dir)).select(*READING_FIELDS)
    path = fresh_folder(spark, "published-messages", work_dir)
    export.write_messages(current.select(messages.encode().alias("value")), "text", path)
    published = spark.read.text(path).select(F.col("value").cast("binary").alias("value"))
    framed = published.select(
        F.lit(0).alias("kafka_partition"),
        F.lit(0).cast("long").alias("kafka_offset"),
        F.lit(None).cast("timestamp").alias("broker_ts"),
        "value",
    )
    decoded = messages.decode(framed)
    return decoded.select("region", "timestamp", F.col("value").cast("string").alias("value"))

