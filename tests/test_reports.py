"""Reports over small tables with the expected rows written by hand. All records are made up."""

import datetime as dt

import pytest

from stagehand.plans import registry_reports, stage_reports, task_reports
from stagehand.schemas import CURATED_DDL, UPLOAD_DDL

D1, D2, D3 = (dt.datetime(2025, 4, d, 12) for d in (1, 2, 3))

UPLOADS = [
    (1, "a.json", D2, 30, '{"id": 1}\n{"id": "2", "entity": {"x": null}}'),
    (2, "a.json", D1, 10, '{"id": 3}'),
    (3, "b.json", D1, 0, ""),
    (4, "b.json", D1, 20, '{"id": true}\nbroken\n[1]'),
    (5, "c.json", D3, 10, '{"id": 4, "entity": {"x": {}}}'),
    (6, "c.json", D3, 10, '{"id": 5, "entity": "none"}'),
]

REGISTRY = [
    {"registration_number": "R1", "email": " Info@x.example", "business_type_slug": "public-company", "entity_type": "company"},
    {"registration_number": "R2", "email": "info@X.example\t", "business_type_slug": "public-company", "updated_at": D2},
    {"registration_number": "R2", "email": "info@x.example", "business_type_slug": "unheard-of", "updated_at": D3},
    {"registration_number": "R3", "email": "  ", "registration_date": dt.date(2020, 1, 1), "updated_at": D2},
    {"registration_number": "R4", "email": "", "registration_date": dt.date(2020, 1, 2)},
    {"registration_number": "R5", "email": "other@x.example", "business_type_slug": "foreign-company", "entity_type": "company"},
]

RUNS = [
    (1, "load", 1, D1, "FAILED", "first"),
    (2, "load", 2, D2, "FAILED", "second"),
    (3, "load", 3, D3, "SUCCEEDED", None),
    (4, "load", 4, D3, "FAILED", "third"),
    (5, "merge", 1, D1, "SKIPPED", None),
]


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("warehouse"))
    columns = spark.createDataFrame([], CURATED_DDL).columns
    runs = "run_id bigint, name string, batch_id bigint, scheduled_time timestamp_ntz, state string, error_message string"
    tables = {
        "stage_uploads": spark.createDataFrame(UPLOADS, UPLOAD_DDL),
        "registry": spark.createDataFrame([tuple(r.get(c) for c in columns) for r in REGISTRY], CURATED_DDL),
        "task_runs": spark.createDataFrame(RUNS, runs).selectExpr(
            "*", "scheduled_time AS query_start_time", "scheduled_time AS completed_time", "0L AS n_inserted", "0L AS n_updated"
        ),
    }
    for name, table in tables.items():
        table.write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize(
    "report, columns, expected",
    [
        (stage_reports.latest_per_file, ("file_name", "upload_id", "document"),
         {("a.json", 1, '{"id":1}'), ("b.json", 4, '{"id":true}'), ("c.json", 6, '{"entity":"none","id":5}')}),
        (stage_reports.multi_record_files, ("file_name", "n_records"), {("b.json", 2)}),
        (stage_reports.missed_content_changes, ("upload_id", "previous_upload_id"), {(4, 3), (6, 5)}),
        (stage_reports.document_key_inventory, ("path", "n_documents", "n_null", "n_string", "n_number", "n_boolean", "n_object"),
         {("id", 6, 0, 1, 4, 1, 0), ("entity", 3, 0, 1, 0, 0, 2), ("entity.x", 2, 1, 0, 0, 0, 1)}),
        (stage_reports.heavy_hitter_paths, ("file_name", "est_uploads"), {("a.json", 2), ("b.json", 2), ("c.json", 2)}),
        (registry_reports.registered_after_2020, ("registration_number",), {("R4",)}),
        (registry_reports.updated_rows, ("registration_number", "updated_at"), {("R2", D2), ("R2", D3), ("R3", D2)}),
        (registry_reports.recent_updates_top50, ("rank", "registration_number", "updated_at"), {(1, "R2", D3), (2, "R2", D2), (3, "R3", D2)}),
        (registry_reports.contact_duplicates, ("email", "n_businesses", "registration_numbers"), {("info@x.example", 2, ("R1", "R2"))}),
        (registry_reports.entity_type_mismatches, ("registration_number", "entity_type"), {("R2", None), ("R5", "company")}),
        (task_reports.task_history, ("position", "run_id"), {(1, 4), (2, 3), (3, 2), (4, 5), (5, 1)}),
        (task_reports.task_failure_streaks, ("name", "first_batch_id", "last_batch_id", "n_failures", "last_error"),
         {("load", 1, 2, 2, "second"), ("load", 4, 4, 1, "third")}),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_report(spark, warehouse, report, columns, expected):
    plain = lambda value: tuple(value) if isinstance(value, list) else value
    rows = [tuple(map(plain, r)) for r in report(spark, warehouse).select(*columns).collect()]
    assert set(rows) == expected and len(rows) == len(expected)
