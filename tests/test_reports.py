"""Report jobs against their reference SQL over the shared test tables."""

from __future__ import annotations

import pytest

from gridlens.plans import reports
from tests.frames import check_against_sql

UNORDERED = [
    ("latest_readings", reports.latest_readings, reports.LATEST_READINGS_SQL),
    ("regional_summary", reports.regional_summary, reports.REGIONAL_SUMMARY_SQL),
    ("regional_efficiency", reports.regional_efficiency, reports.REGIONAL_EFFICIENCY_SQL),
    ("region_scorecard", reports.region_scorecard, reports.REGION_SCORECARD_SQL),
    ("overview_kpis", reports.overview_kpis, reports.OVERVIEW_KPIS_SQL),
    ("monthly_region_summary", reports.monthly_region_summary, reports.MONTHLY_REGION_SUMMARY_SQL),
    ("hourly_region_series", reports.hourly_region_series, reports.HOURLY_REGION_SERIES_SQL),
    ("frequency_by_region", reports.frequency_by_region, reports.FREQUENCY_BY_REGION_SQL),
    ("consumption_by_sector", reports.consumption_by_sector, reports.CONSUMPTION_BY_SECTOR_SQL),
    ("sector_share", reports.sector_share, reports.SECTOR_SHARE_SQL),
    ("weekend_weekday_profile", reports.weekend_weekday_profile, reports.WEEKEND_WEEKDAY_PROFILE_SQL),
    ("plant_region_map", reports.plant_region_map, reports.PLANT_REGION_MAP_SQL),
    ("daily_plant_summary", reports.daily_plant_summary, reports.DAILY_PLANT_SUMMARY_SQL),
    ("voltage_frequency_correlation", reports.voltage_frequency_correlation, reports.VOLTAGE_FREQUENCY_CORRELATION_SQL),
    ("list_regions", reports.list_regions, reports.LIST_REGIONS_SQL),
    ("regional_load_factor", reports.regional_load_factor, reports.REGIONAL_LOAD_FACTOR_SQL),
]

ORDERED = [
    ("efficiency_ranking", reports.efficiency_ranking, reports.EFFICIENCY_RANKING_SQL),
    ("status_counts", reports.status_counts, reports.STATUS_COUNTS_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name,job,sql", UNORDERED, ids=[u[0] for u in UNORDERED])
def test_report_matches_sql(spark, folder, name, job, sql):
    from tests.conftest import data_dir

    path = data_dir(folder)
    check_against_sql(job(spark, path), sql, path, rel=1e-7)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name,job,sql", ORDERED, ids=[o[0] for o in ORDERED])
def test_ordered_report_matches_sql(spark, folder, name, job, sql):
    from tests.conftest import data_dir

    path = data_dir(folder)
    check_against_sql(job(spark, path), sql, path, ordered=True, rel=1e-7)
