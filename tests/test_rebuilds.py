"""The jobs that write whole tables, against row-by-row replays and their own laws."""

from stagehand.plans import rebuilds
from stagehand.plans.registry_reports import reconcile, registry
from stagehand.schemas import CHANGE_DDL, CURATED_COLUMNS, CURATED_DDL, KEY
from stagehand.sources.store import BucketTable


def rows(df):
    return sorted(map(tuple, df.select(*CURATED_COLUMNS).collect()), key=str)


def businesses(spark, pairs):
    empty = dict.fromkeys(CURATED_COLUMNS)
    return spark.createDataFrame([empty | {KEY: k, "name": n} for k, n in pairs], CURATED_DDL)


def test_resync_replaces_curated_keys_and_keeps_the_others(spark):
    curated = businesses(spark, [("a", "new"), ("a", "new"), ("b", "same"), (None, "no key")])
    analysis = businesses(spark, [("a", "old"), ("b", "same"), ("z", "orphan"), ("z", "orphan")])
    once = rebuilds.resynced(curated, analysis)
    names = sorted((r[KEY] or "", r["name"]) for r in once.collect())
    assert names == [("", "no key"), ("a", "new"), ("a", "new"), ("b", "same"), ("z", "orphan"), ("z", "orphan")]
    assert rows(rebuilds.resynced(curated, once)) == rows(once)


def test_resync_leaves_only_same_and_orphan(spark, tables_dir, scratch):
    after = rebuilds.analysis_resync(spark, tables_dir, scratch)
    states = {r["state"] for r in reconcile(registry(spark, tables_dir), after).select("state").distinct().collect()}
    assert states <= {"same", "orphan"}
    report = BucketTable(spark, scratch, KEY).output("report").first()
    assert report["n_missing"] > 0


def test_rebuild_keeps_the_newest_source_record(spark):
    # Made-up documents: key, time of the source record, name.
    def doc(key, updated, name):
        time = f'"{updated}"' if updated else "null"
        return f'{{"registration_number": {key}, "name": "{name}", "entity": {{"updated_at": {time}}}}}'

    raw = spark.createDataFrame(
        [("r1", None, None, doc('"a"', "2024-05-01 00:00:00", "loaded, newest")), ("r2", None, None, doc('"b"', "2024-01-01 00:00:00", "loaded, tie")),
         ("r3", None, None, "[1]"), ("r4", None, None, doc('"d"', None, "loaded, no time"))],
        "file_name string, s3_last_modified timestamp_ntz, load_timestamp timestamp_ntz, raw_data string",
    )
    body = "\n".join([doc('"a"', "2024-02-01 00:00:00", "older"), doc('"b"', "2024-01-01 00:00:00", "first"),
                      doc('"b"', "2024-01-01 00:00:00", "last"), doc("null", "2024-01-01 00:00:00", "no key")])
    uploads = spark.createDataFrame([(1, "u", None, 1, body)], "upload_id bigint, file_name string, last_modified timestamp_ntz, size bigint, body string")
    docs = rebuilds.all_documents(raw, uploads)
    import datetime as dt

    kept = rebuilds.newest_documents(docs, dt.datetime(2025, 1, 1))
    assert {r[KEY]: r["name"] for r in kept.collect()} == {"a": "loaded, newest", "b": "last", "d": "loaded, no time"}
    assert docs.where("unusable IS NOT NULL").count() == 2


def test_a_version_of_deletions_is_a_run_without_rows(spark, scratch):
    change = dict.fromkeys(CURATED_COLUMNS) | {KEY: "a", "_action": "DELETE", "_is_update": True, "_row_id": "r", "_version": 4}
    table = BucketTable(spark, scratch, KEY)
    table.commit(0, spark.createDataFrame([], CURATED_DDL))
    rebuilds.replay_feed(table, spark.createDataFrame([change], CHANGE_DDL))
    assert [tuple(r) for r in table.output("runs").collect()] == [(None, 4, 0, 0, 0)]
