"""Jobs that keep stored tables right as data arrives: totals, missing alerts and region names."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.functions.calendar import truncate_ms, utc_date
from gridlens.functions.measures import nan_to_null
from gridlens.functions.text import region_normal_form
from gridlens.operators import alerts, keyed
from gridlens.schemas import MEASURES, READING_FIELDS, STORED_READING
from gridlens.session import broadcast_if_small, fresh_folder, materialize
from gridlens.sources import catalog, store
from gridlens.sources.tables import ALERTS, FORECASTS, READINGS, read_table, table_path

# --- daily totals ----------------------------------------------------------------------

DAILY_TOTALS = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("n_readings", T.LongType()),
    T.StructField("total_production", T.DoubleType()),
    T.StructField("total_consumption", T.DoubleType()),
    T.StructField("last_write_seq", T.LongType()),
])
_MONTH = T.StructField("month", T.DateType())
_STORED_TOTALS = T.StructType([*DAILY_TOTALS.fields, _MONTH])
_LOADED = T.StructType([*STORED_READING.fields, T.StructField("day", T.DateType()), _MONTH, T.StructField("load", T.LongType())])


def daily_region_totals(current: DataFrame) -> DataFrame:
    """Number of current readings, total production and consumption, and last write per region and UTC day."""
    return current.groupBy("region", utc_date("timestamp").alias("day")).agg(
        F.count("*").alias("n_readings"), F.sum("production").alias("total_production"),
        F.sum("consumption").alias("total_consumption"), F.max("write_seq").alias("last_write_seq"),
    )


def refresh_daily_region_totals(spark: SparkSession, new_readings: DataFrame, load: int, location: str) -> DataFrame:
    """Store a load of readings and bring the stored daily totals per region up to date; returns all totals.

    The load goes to ``location/readings``, partitioned by month and load, and the totals to
    ``location/daily_totals``, partitioned by month.  Of all readings, only those of regions and
    days that the load touches are read, and only these totals are added up again, from the
    readings as they are now; so corrections replace what they correct.  A load repeated under
    its number counts once, and one that failed half-way is completed by repeating it.
    """
    readings, totals = f"{location.rstrip('/')}/readings", f"{location.rstrip('/')}/daily_totals"
    month = F.trunc("day", "month").alias("month")
    loaded = new_readings.select(*STORED_READING.names, utc_date("timestamp").alias("day")).select("*", month, F.lit(load).cast("long").alias("load"))
    touched = materialize(loaded.select("region", "day").distinct())
    days = [r["day"] for r in touched.select("day").distinct().collect()]
    if days:
        store.replace_partitions(loaded, readings, ["month", "load"], ["day", "region"])
        keys, months = broadcast_if_small(touched), sorted({d.replace(day=1) for d in days})
        in_months = F.col("month").isin(months)
        writes = spark.read.schema(_LOADED).parquet(readings).where(in_months & F.col("day").isin(days)).join(keys, ["region", "day"], "left_semi")
        once = writes.drop("day", "month", "load").dropDuplicates(["write_seq", "region", "timestamp"])  # loads may overlap
        others = store.read_parquet_or_empty(spark, totals, _STORED_TOTALS).where(in_months).join(keys, ["region", "day"], "left_anti")
        fresh = daily_region_totals(keyed.current_readings(once)).select("*", month)
        store.replace_partitions(others.select(*_STORED_TOTALS.names).unionByName(fresh), totals, ["month"], ["day", "region"])
    return store.read_parquet_or_empty(spark, totals, _STORED_TOTALS).select(*DAILY_TOTALS.names)


# --- compaction ------------------------------------------------------------------------


def compact_readings(spark: SparkSession, database: str) -> DataFrame:
    """Keep only the latest write of each key in the stored readings that readers see, and return these.

    Readers use the view ``stored_readings`` of the database (``catalog.show_compacted`` makes it).  The
    compacted rows are written to a table of their own, and then the view moves to them in one step; loads stored
    meanwhile stay in view.  Rows keep their ``write_seq``, so later writes still win.  The loads that were
    replaced stay in the table ``readings``, where an operator can drop their partitions.  Run one compaction at a time.
    """
    readings, compacted = spark.table(f"{database}.readings"), spark.table(f"{database}.compacted_readings")
    version, replaced = catalog.shown_compaction(spark, database)
    loads = catalog.stored_loads(spark, f"{database}.readings")
    added = sorted(set(loads) - set(replaced))
    if added:
        rows = compacted.where(F.col("load") == version).unionByName(readings.where(F.col("load").isin(added)))
        version = catalog.next_write_seq()
        catalog.put_load(keyed.latest_writes(rows), f"{database}.compacted_readings", version, replace=False)
    if added or version is None:
        catalog.show_compacted(spark, database, version, loads)
    return spark.table(f"{database}.stored_readings")


# --- current readings ------------------------------------------------------------------


def refresh_current_readings(new_readings: DataFrame, database: str) -> DataFrame:
    """Bring the view ``current_readings`` of a database up to date with newly stored readings, and list what changed.

    The view holds one row per key, so reports read it as it is, without a shuffle to resolve writes.
    Only months of which readings arrive are written again, next to what they replace; then the
    view moves to them in one step.  A load that failed leaves the view as it was, and one that is repeated
    changes nothing.  ``change`` is ``added`` for new keys and ``changed`` where a value differs; it is stored with
    the rows, so new and stored readings meet in one shuffle and are written once.
    The database needs the table ``current_versions`` of ``gridlens.sources.catalog``, and one refresh at a time.
    """
    spark = new_readings.sparkSession
    view, versions = f"{database}.current_readings", f"{database}.current_versions"
    arrived = new_readings.select(
        *[truncate_ms(c).alias(c) if c == "timestamp" else nan_to_null(c).alias(c) if c in MEASURES else c for c in READING_FIELDS], "write_seq", F.lit(True).alias("_new")
    )
    month = F.coalesce(F.trunc(utc_date("timestamp"), "month").cast("string"), F.lit(""))
    months = {r["month"] for r in arrived.select(month.alias("month")).distinct().collect()}
    loads, version = catalog.shown_loads(spark, view), catalog.next_write_seq()
    if months:
        stored = catalog.rows_of_loads(spark.table(versions), {m: n for m, n in loads.items() if m in months})
        both = arrived.unionByName(stored.drop("change").withColumn("_new", F.lit(False)))
        latest = Window.partitionBy("timestamp", "region").orderBy(F.desc("write_seq"), "_new")  # a repeated write leaves the stored one
        values = F.struct(*[f for f in READING_FIELDS if f not in keyed.KEY])
        before = F.first(F.when(~F.col("_new"), values), ignorenulls=True).over(latest.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        merged = both.select("*", F.row_number().over(latest).alias("_position"), before.alias("_before")).where("_position = 1")
        change = F.when(F.col("_before").isNull(), "added").when(~values.eqNullSafe(F.col("_before")), "changed")
        catalog.put_load(merged.withColumn("change", change), versions, version, replace=False, gather=False)
        catalog.show_loads(spark, view, versions, loads | dict.fromkeys(months, version), ["change"])
    return spark.table(versions).where((F.col("load") == version) & F.col("change").isNotNull()).select(*keyed.KEY, "change", "write_seq")


# --- alerts ----------------------------------------------------------------------------


def backfill_alerts(current_readings: DataFrame, table: str, write_seq: int | None = None) -> DataFrame:
    """Add the alerts that current readings should have raised to a stored alert table, and return its current rows.

    ``table`` is a catalog table made by ``gridlens.sources.catalog``.  Keys that have an alert
    keep it, whatever the rule says now.  ``is_new`` marks alerts added by this run, so a second run
    has none.  Repeated under the same ``write_seq``, a run that failed is completed.
    """
    seq = catalog.next_write_seq() if write_seq is None else write_seq
    before = current_readings.sparkSession.table(table).where(F.col("load") != seq)
    known = before.select("region", truncate_ms("timestamp").alias("timestamp"))
    missing = alerts.detect_anomalies(current_readings).join(known, ["region", "timestamp"], "left_anti")
    catalog.write_alerts(materialize(missing), table, seq)  # a table cannot be written while it is read
    latest = keyed.latest_by_unique_order(keyed.with_key_time(current_readings.sparkSession.table(table)), keyed.KEY)
    return latest.select("timestamp", "region", "anomaly_type", "description", (F.col("load") == seq).alias("is_new"))


# --- region names ----------------------------------------------------------------------

_TABLES = {"readings": READINGS, "alerts": ALERTS, "forecasts": FORECASTS}


def region_spellings(tables: list[DataFrame]) -> DataFrame:
    """For every region value, as ``raw_region``, the spelling to use: the most frequent one of the same normal form.

    Of equally frequent ones it is the least in binary order.  Rows are counted per value first, so
    only distinct values are normalised and compared.
    """
    counts = reduce(DataFrame.unionByName, [t.groupBy("region").count() for t in tables]).groupBy("region").agg(F.sum("count").alias("n"))
    best = Window.partitionBy("normal_form").orderBy(F.desc("n"), "region")
    named = counts.withColumn("normal_form", region_normal_form(F.col("region")))
    return named.select(F.col("region").alias("raw_region"), F.first("region").over(best).alias("region"))


def merge_region_variants(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write readings, alerts and forecasts again with one spelling per region, and list the rows kept.

    The tables are written to ``target``, by default a new folder of the work folder, which can
    then serve as data folder.  Rows that now share a key are reduced to the last write; it keeps its
    ``write_seq``, so later writes still win.  All columns but the region stay as they were.
    """
    target = target or fresh_folder(spark, "merged-regions")
    tables = {name: read_table(spark, data_dir, table) for name, table in _TABLES.items()}
    spellings = broadcast_if_small(region_spellings(list(tables.values())))
    kept = []
    for name, table in tables.items():
        renamed = table.withColumnRenamed("region", "raw_region").join(spellings, "raw_region").withColumn("_time", truncate_ms("timestamp"))
        merged = keyed.latest_by_unique_order(renamed, ["region", "_time"])
        merged.select(*table.columns).write.parquet(table_path(target, _TABLES[name]))
        kept.append(merged.select(F.lit(name).alias("table_name"), "region", F.col("_time").alias("timestamp"), "write_seq", "raw_region"))
    return reduce(DataFrame.unionByName, kept)


MERGE_REGION_VARIANTS_SQL = """WITH every AS (
  SELECT 'readings' AS table_name, region AS raw_region, date_trunc('millisecond', "timestamp") AS "timestamp", write_seq FROM grid_readings
  UNION ALL SELECT 'alerts', region, date_trunc('millisecond', "timestamp"), write_seq FROM grid_alerts
  UNION ALL SELECT 'forecasts', region, date_trunc('millisecond', "timestamp"), write_seq FROM grid_forecasts),
spelled AS (
  SELECT raw_region, first_value(raw_region) OVER (PARTITION BY lower(trim(nfc_normalize(raw_region))) ORDER BY n DESC, raw_region) AS region
  FROM (SELECT raw_region, count(*) AS n FROM every GROUP BY raw_region))
SELECT table_name, region, "timestamp", write_seq, raw_region FROM every JOIN spelled USING (raw_region)
QUALIFY row_number() OVER (PARTITION BY table_name, region, "timestamp" ORDER BY write_seq DESC) = 1"""
