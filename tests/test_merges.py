import datetime as dt

from pyspark.sql import functions as F

from stagehand.operators.upsert import merge_changed, merge_files, replicate
from stagehand.schemas import CURATED_COLUMNS, CURATED_DDL, DOCUMENT_COLUMNS
from stagehand.sources.tables import ts_literal

NOW = dt.datetime(2025, 5, 1)
T0 = dt.datetime(2025, 3, 1)


def row(key, **kw):
    r = {c: None for c in CURATED_COLUMNS}
    r.update(registration_number=key, name="n", inserted_at=T0, raw_load_timestamp=T0, entity_uuid="u-" + key)
    r.update(kw)
    return tuple(r[c] for c in CURATED_COLUMNS)


def curated(spark, rows):
    return spark.createDataFrame(rows, CURATED_DDL)


def source(spark, rows):
    return curated(spark, rows).select(*DOCUMENT_COLUMNS)


def merged(spark, target, src, **kw):
    out = merge_changed(curated(spark, target), source(spark, src), ts_literal(NOW), **kw)
    return {(r["registration_number"], r["name"]): r for r in out.collect()}


def test_null_equals_sentinel_and_uuid_is_ignored(spark):
    got = merged(spark, [row("K1", verified=None)], [row("K1", verified=False, entity_uuid="other")])
    r = got[("K1", "n")]
    assert r["_op"] == "keep" and r["verified"] is None and r["entity_uuid"] == "u-K1"
    opt = merged(spark, [row("K1", verified=None)], [row("K1", verified=False)], nulls="distinct")
    assert opt[("K1", "n")]["_op"] == "update"


def test_update_writes_all_tracked_values_and_keeps_insert_time(spark):
    got = merged(spark, [row("K1", verified=None)], [row("K1", verified=False, name="new")])
    r = got[("K1", "new")]
    assert r["_op"] == "update" and r["verified"] is False
    assert r["inserted_at"] == T0 and r["updated_at"] == NOW and r["raw_load_timestamp"] == NOW
    assert r["entity_uuid"] == "u-K1" and r["_before"]["name"] == "n"


def test_older_record_still_overwrites(spark):
    newer, older = dt.datetime(2024, 2, 1), dt.datetime(2024, 1, 1)
    got = merged(spark, [row("K1", entity_updated_at=newer)], [row("K1", entity_updated_at=older)])
    assert got[("K1", "n")]["entity_updated_at"] == older


def test_insert_and_repeated_target_keys(spark):
    got = merged(spark, [row("K1"), row("K1")], [row("K1", name="x"), row("K2")])
    updated = [r for k, r in got.items() if k[0] == "K1"]
    assert all(r["_op"] == "update" for r in updated)
    ins = got[("K2", "n")]
    assert ins["_op"] == "insert" and ins["entity_uuid"] is None and ins["inserted_at"] == NOW
    assert ins["updated_at"] is None and ins["raw_load_timestamp"] == NOW


def test_merge_files_time_rules(spark):
    t1, t2 = dt.datetime(2025, 4, 1), dt.datetime(2025, 4, 2)
    raw = spark.createDataFrame(
        [("a.json", t2, T0, '{"v":1}'), ("a.json", t2, T0, '{"v":2}'), ("b.json", t1, T0, '{"v":1}'),
         ("c.json", None, T0, '{"v":1}'), ("d.json", t1, T0, '{"v":1}')],
        "file_name string, s3_last_modified timestamp_ntz, load_timestamp timestamp_ntz, raw_data string",
    )
    src = spark.createDataFrame(
        [("a.json", t1, '{"v":9}'), ("b.json", t1, '{"v":9}'), ("c.json", t1, '{"v":9}'), ("e.json", t1, '{"v":9}')],
        "file_name string, s3_last_modified timestamp_ntz, raw_data string",
    )
    out = merge_files(raw, src, ts_literal(NOW)).collect()
    by = {}
    for r in out:
        by.setdefault(r["file_name"], []).append(r)
    assert [r["raw_data"] for r in by["a.json"]] == ['{"v":9}', '{"v":9}']  # an older time also overwrites
    assert by["b.json"][0]["_op"] == "keep"  # same time, new content is missed
    assert by["c.json"][0]["_op"] == "keep"  # a null time never differs
    assert by["d.json"][0]["_op"] == "keep" and by["e.json"][0]["_op"] == "insert"


def test_replicate_copies_audit_times(spark):
    target = curated(spark, [row("K1"), row("K1"), row("K3")])
    src = curated(spark, [row("K1", name="x", updated_at=T0), row("K2")])
    out = replicate(target, src).collect()
    assert sorted((r["registration_number"], r["name"], r["_op"]) for r in out) == [
        ("K1", "x", "update"), ("K1", "x", "update"), ("K2", "n", "insert"), ("K3", "n", "keep")
    ]
    assert all(r["updated_at"] == T0 for r in out if r["registration_number"] == "K1")
