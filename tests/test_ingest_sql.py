"""Load, quarantine, compaction and export jobs against their reference SQL."""

from __future__ import annotations

import pytest

from gridlens.plans import ingest
from tests.conftest import data_dir
from tests.frames import check_against_sql

CASES = [
    ("load_history_csv", ingest.load_history_csv, ingest.LOAD_HISTORY_CSV_SQL, False),
    ("reject_history_rows", ingest.reject_history_rows, ingest.REJECT_HISTORY_ROWS_SQL, False),
    ("export_summary_csv", ingest.export_summary_csv, ingest.EXPORT_SUMMARY_CSV_SQL, False),
    ("export_readings_csv", ingest.export_readings_csv, ingest.EXPORT_READINGS_CSV_SQL, False),
    ("formatted_region_report", ingest.formatted_region_report, ingest.FORMATTED_REGION_REPORT_SQL, False),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, name, job, sql, ordered):
    path = data_dir(folder)
    check_against_sql(job(spark, path), sql, path, ordered=ordered, rel=1e-9)
