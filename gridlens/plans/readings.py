"""Reading-level jobs: cleaning, enrichment, series, distributions, lookups and audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.operators import distribution, keyed, lookups, quality, sequences, series, summaries
from gridlens.plans.sql import as_instant, utc, with_current
from gridlens.sources.tables import stored_readings


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed.current_readings(stored_readings(spark, data_dir))


def busiest_region(current: DataFrame) -> DataFrame:
    """One-row frame naming the region with the most current readings (ties by name)."""
    counts = current.groupBy("region").agg(F.count(F.lit(1)).alias("_n"))
    order = Window.orderBy(F.col("_n").desc(), F.col("region").asc())
    return counts.withColumn("_pos", F.row_number().over(order)).where("_pos = 1").select("region")


# --- cleaning and enrichment -------------------------------------------------


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current readings with negatives clamped to 0 and zero production marked as an outage."""
    return quality.clean_readings(_current(spark, data_dir))


_CLAMPED_P = "CASE WHEN production < 0 THEN 0.0 ELSE production END"
CLEAN_READINGS_SQL = with_current(
    f"""SELECT "timestamp", region, power_plant, consumer_type, {_CLAMPED_P} AS production,
       CASE WHEN consumption < 0 THEN 0.0 ELSE consumption END AS consumption, voltage, frequency,
       CASE WHEN {_CLAMPED_P} = 0 THEN 'outage' ELSE equipment_status END AS equipment_status
FROM cur"""
)


def calendar_adjusted_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production and consumption with calendar effects divided out."""
    return quality.calendar_adjusted_readings(_current(spark, data_dir))


_U = utc('"timestamp"')
_SEASON = f"CASE WHEN month({_U}) IN (12, 1, 2, 6, 7, 8) THEN 1.2::DOUBLE ELSE 0.9::DOUBLE END"
_DAILY = (
    f"CASE WHEN hour({_U}) BETWEEN 0 AND 5 THEN 0.6::DOUBLE WHEN hour({_U}) BETWEEN 6 AND 9 THEN 1.3::DOUBLE "
    f"WHEN hour({_U}) BETWEEN 18 AND 21 THEN 1.5::DOUBLE ELSE 1.0::DOUBLE END"
)
_WEEKEND = (
    f"CASE WHEN isodow({_U}) >= 6 THEN CASE WHEN consumer_type IS NOT DISTINCT FROM 'industrial' "
    f"THEN 0.6::DOUBLE ELSE 1.2::DOUBLE END ELSE 1.0::DOUBLE END"
)
CALENDAR_ADJUSTED_READINGS_SQL = with_current(
    f"""SELECT "timestamp", region, {_SEASON} AS season_factor, {_DAILY} AS daily_factor, {_WEEKEND} AS weekend_factor,
       production / ({_SEASON} * {_DAILY}) AS adjusted_production,
       consumption / ({_SEASON} * {_DAILY} * {_WEEKEND}) AS adjusted_consumption
FROM cur"""
)


def frequency_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected frequency from each reading's imbalance and the reported residual."""
    return quality.frequency_deviation(_current(spark, data_dir))


FREQUENCY_DEVIATION_SQL = with_current(
    """SELECT "timestamp", region, frequency, 50.0::DOUBLE + (production - consumption) / 5000.0::DOUBLE AS expected_frequency,
       frequency - (50.0::DOUBLE + (production - consumption) / 5000.0::DOUBLE) AS frequency_residual
FROM cur"""
)


# --- data quality ------------------------------------------------------------


def region_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region values that differ only by case, blanks or Unicode form."""
    return quality.region_name_variants(stored_readings(spark, data_dir))


REGION_NAME_VARIANTS_SQL = """SELECT normal_form, list_sort(list(region)) AS variants, count(*) AS n_variants,
       CAST(sum(n) AS BIGINT) AS n_rows
FROM (SELECT region, lower(trim(nfc_normalize(region))) AS normal_form, count(*) AS n
      FROM grid_readings GROUP BY region)
GROUP BY normal_form HAVING count(*) >= 2"""


def readings_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, NaN, negatives, range and mean of each measure over current readings."""
    current = keyed.latest_writes(stored_readings(spark, data_dir), nan_as_null=False)
    return quality.readings_quality_profile(current)


def _profile_sql(m: str) -> str:
    return (
        f"SELECT '{m}' AS measure, count(*) AS n_rows, count(*) FILTER (WHERE {m} IS NULL) AS n_null, "
        f"count(*) FILTER (WHERE isnan({m})) AS n_nan, count(*) FILTER (WHERE {m} < 0 AND NOT isnan({m})) AS n_negative, "
        f"min({m}) FILTER (WHERE NOT isnan({m})) AS min_value, max({m}) FILTER (WHERE NOT isnan({m})) AS max_value, "
        f"avg({m}) FILTER (WHERE NOT isnan({m})) AS mean_value FROM curn"
    )


READINGS_QUALITY_PROFILE_SQL = (
    """WITH curn AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY region, date_trunc('millisecond', "timestamp") ORDER BY write_seq DESC) AS pos
  FROM grid_readings) WHERE pos = 1)
"""
    + "\nUNION ALL\n".join(_profile_sql(m) for m in ("production", "consumption", "voltage", "frequency"))
)


def reading_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys written more than once: writes, distinct versions and the write span."""
    return keyed.reading_revisions(stored_readings(spark, data_dir))


READING_REVISIONS_SQL = """SELECT region, date_trunc('millisecond', "timestamp") AS "timestamp", count(*) AS n_writes,
       count(DISTINCT ("timestamp", region, power_plant, consumer_type, production, consumption, voltage, frequency, equipment_status)) AS n_versions,
       count(DISTINCT ("timestamp", region, power_plant, consumer_type, production, consumption, voltage, frequency, equipment_status)) > 1 AS values_changed,
       min(write_seq) AS first_write_seq, max(write_seq) AS last_write_seq,
       arg_min(ingested_at, write_seq) AS first_ingested_at, arg_max(ingested_at, write_seq) AS last_ingested_at
FROM grid_readings GROUP BY region, date_trunc('millisecond', "timestamp") HAVING count(*) > 1"""


# --- peaks, series and rankings ----------------------------------------------


def peak_load_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: the highest consumption, when it first happened and the production then."""
    return series.peak_load_by_region(_current(spark, data_dir))


PEAK_LOAD_BY_REGION_SQL = with_current(
    """SELECT region, consumption AS peak_consumption, "timestamp" AS peak_at, production AS production_at_peak
FROM (SELECT *, row_number() OVER (PARTITION BY region ORDER BY consumption DESC, "timestamp") AS pos
      FROM cur WHERE consumption IS NOT NULL) WHERE pos = 1"""
)


def hourly_heatmap(spark: SparkSession, data_dir: str, measure: str = "production") -> DataFrame:
    """Mean of a measure by region and hour of day, hours as columns."""
    return series.hourly_heatmap(_current(spark, data_dir), measure)


HOURLY_HEATMAP_SQL = with_current(
    "SELECT region, "
    + ", ".join(f"avg(production) FILTER (WHERE hour({_U}) = {h}) AS h{h:02d}" for h in range(24))
    + " FROM cur GROUP BY region"
)


def rolling_24h_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and hour: mean consumption over the trailing 24 clock hours."""
    return series.rolling_24h_consumption(_current(spark, data_dir))


ROLLING_24H_CONSUMPTION_SQL = with_current(
    f""", h AS (SELECT region, date_trunc('hour', {_U}) AS hr, count(consumption) AS n, sum(consumption) AS s
           FROM cur GROUP BY ALL)
SELECT region, {as_instant("hr")} AS hour, CAST(sum(n) OVER w AS BIGINT) AS n_window,
       CASE WHEN sum(n) OVER w > 0 THEN sum(s) OVER w / sum(n) OVER w END AS rolling_avg_consumption
FROM h WINDOW w AS (PARTITION BY region ORDER BY hr RANGE BETWEEN INTERVAL 23 HOURS PRECEDING AND CURRENT ROW)"""
)


def hour_over_hour_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and hour: mean consumption against the previous clock hour."""
    return series.hour_over_hour_change(_current(spark, data_dir))


HOUR_OVER_HOUR_CHANGE_SQL = with_current(
    f""", h AS (SELECT region, date_trunc('hour', {_U}) AS hr, avg(consumption) AS a FROM cur GROUP BY ALL)
SELECT h.region, {as_instant("h.hr")} AS hour, h.a AS avg_consumption, p.a AS prev_avg_consumption, h.a - p.a AS change
FROM h LEFT JOIN h AS p ON p.region = h.region AND p.hr = h.hr - INTERVAL 1 HOUR"""
)


def net_balance_series(spark: SparkSession, data_dir: str, region: str | None = None) -> DataFrame:
    """Net balance of every current reading in time order."""
    return series.net_balance_series(_current(spark, data_dir), region)


NET_BALANCE_SERIES_SQL = with_current(
    """SELECT "timestamp", region, production - consumption AS net_balance, production - consumption < 0 AS is_deficit
FROM cur ORDER BY "timestamp", region"""
)


def supply_demand_series(spark: SparkSession, data_dir: str, region: str | None = None) -> DataFrame:
    """Consumption and production of every current reading as two long-form rows."""
    return series.supply_demand_series(_current(spark, data_dir), region)


SUPPLY_DEMAND_SERIES_SQL = with_current(
    """SELECT "timestamp", region, 'consumption' AS metric, consumption AS mw FROM cur
UNION ALL SELECT "timestamp", region, 'production' AS metric, production AS mw FROM cur"""
)


def top_imbalance_readings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per region, the k readings with the largest absolute net balance."""
    return series.top_imbalance_readings(_current(spark, data_dir), k)


TOP_IMBALANCE_READINGS_SQL = with_current(
    """SELECT region, CAST(position AS INTEGER) AS position, "timestamp", production, consumption, net_balance FROM (
  SELECT *, row_number() OVER (PARTITION BY region ORDER BY abs(net_balance) DESC, "timestamp") AS position
  FROM (SELECT region, "timestamp", production, consumption, production - consumption AS net_balance FROM cur)
  WHERE net_balance IS NOT NULL) WHERE position <= 10"""
)


def plant_outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant and region: runs of consecutive outage readings and when they recovered."""
    episodes = sequences.outage_episodes(_current(spark, data_dir))
    return episodes.select(
        "region", "power_plant", "first_outage_at", "last_outage_at", "n_readings", "recovered_at"
    )


PLANT_OUTAGE_EPISODES_SQL = with_current(
    """, r AS (
  SELECT region, power_plant, "timestamp", coalesce(equipment_status = 'outage', false) AS o,
         lead("timestamp") OVER w AS nxt,
         row_number() OVER w - row_number() OVER (
           PARTITION BY region, power_plant, coalesce(equipment_status = 'outage', false) ORDER BY "timestamp") AS grp
  FROM cur WHERE power_plant IS NOT NULL
  WINDOW w AS (PARTITION BY region, power_plant ORDER BY "timestamp"))
SELECT region, power_plant, min("timestamp") AS first_outage_at, max("timestamp") AS last_outage_at,
       count(*) AS n_readings, arg_max(nxt, "timestamp") AS recovered_at
FROM r WHERE o GROUP BY region, power_plant, grp"""
)


def outage_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many plants were out at the same time, as spans of constant number."""
    return sequences.plants_out(_current(spark, data_dir))


OUTAGE_TIMELINE_SQL = with_current(
    """, p AS (
  SELECT power_plant, "timestamp", bool_or(coalesce(equipment_status = 'outage', false)) AS o
  FROM cur WHERE power_plant IS NOT NULL GROUP BY ALL),
c AS (
  SELECT "timestamp", o::INT - coalesce(lag(o) OVER (PARTITION BY power_plant ORDER BY "timestamp"), false)::INT AS change FROM p),
s AS (SELECT "timestamp", sum(change) AS change FROM c GROUP BY "timestamp" HAVING sum(change) <> 0)
SELECT "timestamp" AS valid_from, lead("timestamp") OVER w AS valid_to, CAST(sum(change) OVER w AS BIGINT) AS n_plants_out
FROM s WINDOW w AS (ORDER BY "timestamp") QUALIFY n_plants_out > 0"""
)


def telemetry_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of clock hours in which a region sent nothing, those still silent included.

    A rewrite keeps the hour of its key, so all stored writes serve and none needs to be resolved.
    """
    return sequences.silent_hours(stored_readings(spark, data_dir))


TELEMETRY_GAPS_SQL = with_current(
    f""", h AS (SELECT DISTINCT region, {as_instant(f"date_trunc('hour', {utc('\"timestamp\"')})")} AS hour FROM cur),
expected AS (
  SELECT region, unnest(generate_series(min(hour), (SELECT max(hour) FROM h), INTERVAL 1 HOUR)) AS hour FROM h GROUP BY region),
missing AS (
  SELECT region, hour, hour - row_number() OVER (PARTITION BY region ORDER BY hour) * INTERVAL 1 HOUR AS run
  FROM expected ANTI JOIN h USING (region, hour)),
gaps AS (SELECT region, min(hour) AS gap_start, count(*) AS n_hours FROM missing GROUP BY region, run)
SELECT region, gap_start, n_hours,
       CASE WHEN gap_start + n_hours * INTERVAL 1 HOUR <= (SELECT max(hour) FROM h) THEN gap_start + n_hours * INTERVAL 1 HOUR END AS resumed_at
FROM gaps"""
)


# --- distributions -----------------------------------------------------------


def measure_histogram(
    spark: SparkSession, data_dir: str, measure: str = "voltage", width: float = 1.0, region: str | None = None
) -> DataFrame:
    """Histogram of voltage or frequency in half-open bins of a given width."""
    return distribution.measure_histogram(_current(spark, data_dir), measure, width, region)


MEASURE_HISTOGRAM_SQL = with_current(
    """SELECT b AS bin, b * 100 / 100.0 AS bin_start, (b + 1) * 100 / 100.0 AS bin_end, count(*) AS count
FROM (SELECT CAST(floor(round(voltage * 100) / 100.0) AS BIGINT) AS b FROM cur WHERE voltage IS NOT NULL) GROUP BY b"""
)


def stability_grid(
    spark: SparkSession,
    data_dir: str,
    volt_width: float = 2.0,
    freq_width: float = 0.02,
    region: str | None = None,
) -> DataFrame:
    """Counts of readings by voltage bin, frequency bin and status."""
    return distribution.stability_grid(_current(spark, data_dir), volt_width, freq_width, region)


STABILITY_GRID_SQL = with_current(
    """SELECT CAST(floor(round(voltage * 100) / 200.0) AS BIGINT) AS volt_bin,
       CAST(floor(round(frequency * 100) / 2.0) AS BIGINT) AS freq_bin, equipment_status, count(*) AS count
FROM cur WHERE voltage IS NOT NULL AND frequency IS NOT NULL GROUP BY ALL"""
)


def approx_distinct_keys_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct reading keys per region and month, exact for small groups."""
    return distribution.approx_distinct_keys(stored_readings(spark, data_dir))


def approx_consumption_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of consumption per region."""
    return distribution.approx_consumption_quantiles(_current(spark, data_dir))


def sampled_regional_summary(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Regional summary estimated from a key sample of the stored readings."""
    return distribution.sampled_regional_summary(stored_readings(spark, data_dir), fraction, seed)


# --- lookups -----------------------------------------------------------------


def readings_for_region(
    spark: SparkSession, data_dir: str, region: str | None = None, limit: int | None = None
) -> DataFrame:
    """Current readings of a region (or all) in key order, optionally capped."""
    rows = _current(spark, data_dir).drop("write_seq")
    return lookups.lookup(rows, region, limit)


READINGS_FOR_REGION_SQL = with_current('SELECT * EXCLUDE (write_seq) FROM cur ORDER BY region, "timestamp"')


def readings_in_time_range(
    spark: SparkSession,
    data_dir: str,
    region: str | None = None,
    start: dt.datetime | str | None = None,
    end: dt.datetime | str | None = None,
) -> DataFrame:
    """Current readings of one region with start <= timestamp < end, in time order.

    Without a region the busiest region (most current readings) is shown;
    missing bounds are open.
    """
    stored = stored_readings(spark, data_dir)
    current = keyed.current_readings(lookups.writes_in_time_range(stored, start, end)).drop("write_seq")
    if region is None:
        current = current.join(busiest_region(_current(spark, data_dir)), "region", "left_semi")
    return lookups.in_time_range(current, region, start, end).select(
        "timestamp", "region", "power_plant", "consumer_type", "production", "consumption",
        "voltage", "frequency", "equipment_status",
    )


READINGS_IN_TIME_RANGE_SQL = with_current(
    """, pick AS (SELECT region FROM cur GROUP BY region ORDER BY count(*) DESC, region LIMIT 1)
SELECT * EXCLUDE (write_seq) FROM cur WHERE region IN (SELECT region FROM pick) ORDER BY "timestamp" """
)


def monthly_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and month: the highest consumption, when it first happened and the production then."""
    return series.monthly_peak_load(_current(spark, data_dir))


MONTHLY_PEAK_LOAD_SQL = with_current(
    f"""SELECT region, month, consumption AS peak_consumption, "timestamp" AS peak_at, production AS production_at_peak
FROM (SELECT *, {as_instant(f"date_trunc('month', {_U})")} AS month,
             row_number() OVER (PARTITION BY region, date_trunc('month', {_U}) ORDER BY consumption DESC, "timestamp") AS pos
      FROM cur WHERE consumption IS NOT NULL) WHERE pos = 1"""
)


def plant_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant: readings in outage or maintenance and the share available."""
    return summaries.plant_availability(_current(spark, data_dir))


PLANT_AVAILABILITY_SQL = with_current(
    """SELECT power_plant, count(*) AS n_readings,
       count(*) FILTER (WHERE equipment_status = 'outage') AS n_outage,
       count(*) FILTER (WHERE equipment_status = 'maintenance') AS n_maintenance,
       1.0 - (count(*) FILTER (WHERE equipment_status = 'outage')
              + count(*) FILTER (WHERE equipment_status = 'maintenance')) / count(*) AS availability
FROM cur WHERE power_plant IS NOT NULL GROUP BY power_plant"""
)


def plant_outage_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant, region and month: outage episodes, their total hours and those not yet recovered."""
    return sequences.outage_hours(sequences.outage_episodes(_current(spark, data_dir)))


PLANT_OUTAGE_HOURS_SQL = f"""WITH ep AS ({PLANT_OUTAGE_EPISODES_SQL})
SELECT power_plant, region, {as_instant(f"date_trunc('month', {utc('first_outage_at')})")} AS month,
       count(*) AS n_episodes,
       sum((epoch_us(coalesce(recovered_at, last_outage_at)) - epoch_us(first_outage_at)) / 3600000000.0) AS outage_hours,
       count(*) FILTER (WHERE recovered_at IS NULL) AS n_unrecovered
FROM ep GROUP BY ALL"""
