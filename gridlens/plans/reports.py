"""Report jobs over current readings: regional summaries, rankings and breakdowns.

Each job reads the stored readings of a data folder, resolves them to current
readings and aggregates.  Parameters default to "all regions".  The SQL
constants restate each result over the same tables for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.operators import keyed, summaries
from gridlens.plans.sql import EFFICIENCY, as_instant, ieee_mean, utc, with_current
from gridlens.sources.tables import stored_readings


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed.current_readings(stored_readings(spark, data_dir))


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current readings: the last write of every (region, timestamp) key."""
    return _current(spark, data_dir)


LATEST_READINGS_SQL = with_current("SELECT * FROM cur")


def regional_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: mean measures and mean row efficiency over all current readings."""
    return summaries.regional_summary(_current(spark, data_dir))


REGIONAL_SUMMARY_SQL = with_current(
    f"""SELECT region, avg(production) AS avg_production, avg(consumption) AS avg_consumption,
       avg(voltage) AS avg_voltage, avg(frequency) AS avg_frequency,
       {ieee_mean("eff")} AS efficiency_ratio
FROM (SELECT *, {EFFICIENCY} AS eff FROM cur) GROUP BY region"""
)


def regional_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: mean row efficiency."""
    return summaries.regional_efficiency(_current(spark, data_dir))


REGIONAL_EFFICIENCY_SQL = with_current(
    f"""SELECT region, {ieee_mean("eff")} AS efficiency
FROM (SELECT *, {EFFICIENCY} AS eff FROM cur) GROUP BY region"""
)


def efficiency_ranking(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Leaderboard of regions by mean efficiency with tie-averaged ranks."""
    return summaries.efficiency_ranking(summaries.regional_summary(_current(spark, data_dir)), top)


_RANKED_SQL = f"""
s AS (SELECT region, avg(voltage) AS avg_voltage, count(*) AS n_readings,
             {ieee_mean("eff")} AS efficiency_ratio
      FROM (SELECT *, {EFFICIENCY} AS eff FROM cur) GROUP BY region),
t AS (SELECT *, CASE WHEN efficiency_ratio IS NOT NULL AND NOT isnan(efficiency_ratio)
                     THEN round(efficiency_ratio, 10) END AS tie FROM s),
r AS (SELECT *, rank() OVER (ORDER BY tie DESC NULLS LAST) AS p,
             count(*) OVER (PARTITION BY tie) AS c,
             count(*) OVER () AS total_regions FROM t),
ranked AS (SELECT *, CASE WHEN tie IS NOT NULL THEN CAST(floor((2 * p + c - 1) / 2) AS BIGINT) END AS rank FROM r)
"""

EFFICIENCY_RANKING_SQL = with_current(
    f""", {_RANKED_SQL.strip()}
SELECT region, efficiency_ratio, rank, CAST(total_regions AS BIGINT) AS total_regions,
       coalesce(rank <= 3, false) AS is_top_tier,
       CASE WHEN rank IS NOT NULL THEN '#' || CAST(rank AS VARCHAR) || ' / ' || CAST(total_regions AS VARCHAR) END AS rank_label
FROM ranked
ORDER BY CASE WHEN isnan(efficiency_ratio) THEN NULL ELSE efficiency_ratio END DESC NULLS LAST, region"""
)


def region_scorecard(spark: SparkSession, data_dir: str, region: str | None = None, top: int = 3) -> DataFrame:
    """One region's scorecard; by default the region with the most current readings."""
    summary = summaries.regional_summary(_current(spark, data_dir), with_count=True)
    return summaries.region_scorecard(summary, region, top)


REGION_SCORECARD_SQL = with_current(
    f""", {_RANKED_SQL.strip()}
SELECT region, rank, CAST(total_regions AS BIGINT) AS total_regions,
       CASE WHEN rank IS NOT NULL THEN '#' || CAST(rank AS VARCHAR) || ' / ' || CAST(total_regions AS VARCHAR) END AS rank_label,
       coalesce(rank <= 3, false) AS is_top_tier, avg_voltage, avg_voltage - 230 AS voltage_deviation, efficiency_ratio
FROM ranked ORDER BY n_readings DESC, region LIMIT 1"""
)


def overview_kpis(spark: SparkSession, data_dir: str, region: str | None = None) -> DataFrame:
    """Headline means and reading count, for all regions or one."""
    return summaries.overview_kpis(_current(spark, data_dir), region)


OVERVIEW_KPIS_SQL = with_current(
    """SELECT avg(production) AS avg_production, avg(consumption) AS avg_consumption,
       avg(frequency) AS avg_frequency, count(*) AS n_readings FROM cur"""
)


def monthly_region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional summary per UTC calendar month."""
    return summaries.monthly_region_summary(_current(spark, data_dir))


MONTHLY_REGION_SUMMARY_SQL = with_current(
    f"""SELECT region, {as_instant(f"date_trunc('month', {utc('timestamp')})")} AS month,
       count(*) AS n_readings, avg(production) AS avg_production, avg(consumption) AS avg_consumption,
       avg(voltage) AS avg_voltage, avg(frequency) AS avg_frequency, {ieee_mean("eff")} AS efficiency_ratio
FROM (SELECT *, {EFFICIENCY} AS eff FROM cur) GROUP BY ALL"""
)


def hourly_region_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and UTC hour: counts, means and totals of the measures."""
    return summaries.hourly_region_series(_current(spark, data_dir))


HOURLY_REGION_SERIES_SQL = with_current(
    f"""SELECT region, {as_instant(f"date_trunc('hour', {utc('timestamp')})")} AS hour, count(*) AS n_readings,
       avg(production) AS avg_production, avg(consumption) AS avg_consumption,
       avg(voltage) AS avg_voltage, avg(frequency) AS avg_frequency,
       sum(production) AS sum_production, sum(consumption) AS sum_consumption
FROM cur GROUP BY ALL"""
)


def frequency_by_region(spark: SparkSession, data_dir: str, region: str | None = None) -> DataFrame:
    """Mean grid frequency per region."""
    return summaries.frequency_by_region(_current(spark, data_dir), region)


FREQUENCY_BY_REGION_SQL = with_current("SELECT region, avg(frequency) AS avg_frequency FROM cur GROUP BY region")


def consumption_by_sector(spark: SparkSession, data_dir: str, region: str | None = None) -> DataFrame:
    """Total consumption per consumer type."""
    return summaries.consumption_by_sector(_current(spark, data_dir), region)


CONSUMPTION_BY_SECTOR_SQL = with_current(
    """SELECT consumer_type, coalesce(sum(consumption), 0.0) AS total_consumption
FROM cur WHERE consumer_type IS NOT NULL GROUP BY consumer_type"""
)


def sector_share(spark: SparkSession, data_dir: str, region: str | None = None) -> DataFrame:
    """Each consumer type's share of total consumption."""
    return summaries.sector_share(_current(spark, data_dir), region)


SECTOR_SHARE_SQL = with_current(
    """SELECT consumer_type, total_consumption,
       CASE WHEN sum(total_consumption) OVER () <> 0 THEN total_consumption / sum(total_consumption) OVER () END AS share
FROM (SELECT consumer_type, coalesce(sum(consumption), 0.0) AS total_consumption
      FROM cur WHERE consumer_type IS NOT NULL GROUP BY consumer_type)"""
)


def status_counts(spark: SparkSession, data_dir: str, region: str | None = None) -> DataFrame:
    """Current readings per equipment status, largest first."""
    return summaries.status_counts(_current(spark, data_dir), region)


STATUS_COUNTS_SQL = with_current(
    """SELECT equipment_status AS status, count(*) AS count FROM cur
WHERE equipment_status IS NOT NULL GROUP BY equipment_status ORDER BY count DESC, status"""
)


def weekend_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean consumption and production by consumer type, weekdays against weekends."""
    return summaries.weekend_weekday_profile(_current(spark, data_dir))


WEEKEND_WEEKDAY_PROFILE_SQL = with_current(
    f"""SELECT consumer_type, CASE WHEN isodow({utc('timestamp')}) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_kind,
       count(*) AS n_readings, avg(consumption) AS avg_consumption, avg(production) AS avg_production
FROM cur WHERE consumer_type IS NOT NULL GROUP BY ALL"""
)


def plant_region_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plants and the regions they report for, with counts and time spans."""
    return summaries.plant_region_map(_current(spark, data_dir))


PLANT_REGION_MAP_SQL = with_current(
    """SELECT power_plant, region, count(*) AS n_readings, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       count(*) OVER (PARTITION BY power_plant) AS n_regions_of_plant
FROM cur WHERE power_plant IS NOT NULL GROUP BY power_plant, region"""
)


def daily_plant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant and UTC day: readings, totals and outage readings."""
    return summaries.daily_plant_summary(_current(spark, data_dir))


DAILY_PLANT_SUMMARY_SQL = with_current(
    f"""SELECT power_plant, CAST({utc('timestamp')} AS DATE) AS day, count(*) AS n_readings,
       sum(production) AS total_production, sum(consumption) AS total_consumption,
       count(*) FILTER (WHERE equipment_status = 'outage') AS n_outage
FROM cur WHERE power_plant IS NOT NULL GROUP BY ALL"""
)


def voltage_frequency_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region, Pearson correlation between voltage and frequency."""
    return summaries.voltage_frequency_correlation(_current(spark, data_dir))


VOLTAGE_FREQUENCY_CORRELATION_SQL = with_current(
    """SELECT region, n_pairs, CASE WHEN n_pairs >= 2 AND vv > 0 AND vf > 0 THEN greatest(-1.0, least(1.0, r)) END AS correlation
FROM (SELECT region,
             count(*) FILTER (WHERE voltage IS NOT NULL AND frequency IS NOT NULL) AS n_pairs,
             corr(frequency, voltage) AS r,
             var_pop(voltage) FILTER (WHERE frequency IS NOT NULL) AS vv,
             var_pop(frequency) FILTER (WHERE voltage IS NOT NULL) AS vf
      FROM cur GROUP BY region)"""
)


def list_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct regions of the stored readings, compared exactly."""
    return summaries.list_regions(stored_readings(spark, data_dir))


LIST_REGIONS_SQL = "SELECT DISTINCT region FROM grid_readings"



def regional_load_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and month: mean over peak consumption."""
    return summaries.regional_load_factor(_current(spark, data_dir))


REGIONAL_LOAD_FACTOR_SQL = with_current(
    f"""SELECT region, {as_instant(f"date_trunc('month', {utc('timestamp')})")} AS month,
       count(consumption) AS n_values, avg(consumption) AS avg_consumption, max(consumption) AS peak_consumption,
       CASE WHEN max(consumption) <> 0 THEN avg(consumption) / max(consumption) END AS load_factor
FROM cur GROUP BY ALL"""
)
