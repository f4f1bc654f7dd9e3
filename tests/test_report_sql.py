"""Reports against their plain-SQL statements, on the sf0.01 tables."""

import math
import os
from decimal import Decimal

import duckdb
import pytest

from stagehand.plans import (
    change_reports,
    console_reports,
    raw_reports,
    report_sql,
    registry_reports,
    stage_reports,
    task_reports,
)

REPORTS = {
    "registered_after_2020": registry_reports.registered_after_2020,
    "updated_rows": registry_reports.updated_rows,
    "registry_status_summary": registry_reports.registry_status_summary,
    "registrations_by_year": registry_reports.registrations_by_year,
    "dataset_distribution": registry_reports.dataset_distribution,
    "email_domain_counts": registry_reports.email_domain_counts,
    "stage_listing": stage_reports.stage_listing,
    "upload_volume_by_day": stage_reports.upload_volume_by_day,
    "file_version_history": stage_reports.file_version_history,
    "late_uploads": stage_reports.late_uploads,
    "task_run_summary": task_reports.task_run_summary,
    "task_history": task_reports.task_history,
    "raw_duplicate_rows": raw_reports.raw_duplicate_rows,
    "load_freshness": raw_reports.load_freshness,
    "change_counts_by_version": change_reports.change_counts_by_version,
    "replayed_versions": change_reports.replayed_versions,
    "change_feed_post_images": change_reports.change_feed_post_images,
    "schema_text": console_reports.schema_text,
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return Decimal(v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.fixture(scope="module")
def duck(tables_dir):
    con = duckdb.connect()
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    return con


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_sql(spark, duck, tables_dir, name):
    got = REPORTS[name](spark, tables_dir)
    expected = duck.execute(report_sql.BY_QUERY[name]).fetchall()
    cols = [d[0] for d in duck.description]
    assert cols == got.columns
    a = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in got.collect()), key=_key)
    assert a == b
