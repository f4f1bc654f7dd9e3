"""Partners' deliveries. The damaged bodies are made up for the test."""

import pytest

from stagehand.functions.salvage import records
from stagehand.plans.intake import partner_intake
from stagehand.schemas import CURATED_DDL, KEY, UPLOAD_DDL
from stagehand.sources.store import BucketTable

A, B = '{"registration_number": "A"}', '{"registration_number": "B", "entity": {"id": 1}}'


@pytest.mark.parametrize(
    "body, found",
    [
        (f"{A},{B}] // done", [A, B]),
        (f'{{"rows": [{A}, {B}', [A, B]),  # cut off, with whole records inside
        (f'{{"registration_number": null, "of": {A}}}', [A]),
        ('{"registration_number": "A", "x": {"k": 1, "\\u006b": 2}}', []),
        ('{"registration_number": NaN}', []),
        ("{'registration_number': 'A'}", []),
        ('{"registration_number": "{"}{', ['{"registration_number": "{"}']),
        ('{"a":' * 2_000, []),
        (f'{{"registration_number": {"1" * 5000}}}', [f'{{"registration_number": {"1" * 5000}}}']),
        ("", []),
    ],
)
def test_whole_records_are_found(body, found):
    assert [*records(body)] == found


def test_outcomes_and_what_is_written(spark, scratch):
    bodies = [
        '{"registration_number": "A", "name": "old"} {"registration_number": "B", "name": "same"}',
        '{"registration_number": "A", "name": "new"}\n{"registration_number": "A", "registration_date": "soon", "verified": "perhaps"}',
        'x{"registration_number": "C"}',
        None,
    ]
    uploads = spark.createDataFrame([(i, "f", None, 1, b) for i, b in enumerate(bodies)], UPLOAD_DDL)
    uploads.write.parquet(f"{scratch}/partner_uploads.parquet")
    names = {"A": "older", "B": "same", "Z": "other"}
    spark.createDataFrame([(k, n) for k, n in names.items()], f"{KEY} string, name string").createOrReplaceTempView("known")
    empty = spark.createDataFrame([], CURATED_DDL)
    empty.unionByName(spark.table("known"), allowMissingColumns=True).write.parquet(f"{scratch}/registry.parquet")
    got = {(r["upload_id"], r["record_no"]): (r["bad_fields"], r["outcome"]) for r in partner_intake(spark, scratch, root=f"{scratch}/out").collect()}
    assert got == {
        (0, 1): ([], "superseded"),
        (0, 2): ([], "keep"),
        (1, 1): ([], "update"),
        (1, 2): (["registration_date", "verified"], "quarantined"),
        (2, 1): ([], "insert"),
    }
    table = BucketTable(spark, f"{scratch}/out", KEY)
    assert {r[KEY]: r["name"] for r in table.read().collect()} == names | {"A": "new", "C": None}
    assert table.output("quarantine").count() == 1
    assert {r["field"] for r in table.output("broken_types").where("n_records = 1").collect()} == {"registration_date", "verified"}
    partner_intake(spark, scratch, root=f"{scratch}/out")
    assert table.latest()["buckets"] == []  # nothing was left to change
