import datetime as dt

from stagehand.plans import pipeline as P
from stagehand.plans.run_history import RunLog, scheduled_refresh
from stagehand.schemas import RAW_DDL, UPLOAD_DDL

NOW = dt.datetime(2025, 5, 1)


def _inputs(spark):
    raw = spark.createDataFrame(
        [("a.json", NOW - dt.timedelta(days=30), NOW - dt.timedelta(days=29), '{"registration_number":"R1","name":"old"}'),
         ("b.json", NOW - dt.timedelta(days=30), NOW - dt.timedelta(days=29), '{"name":"no key"}'),
         ("c.json", NOW - dt.timedelta(days=30), NOW - dt.timedelta(days=29), '{"registration_number":"R3","verified":"on"}')],
        RAW_DDL,
    )
    body = '{"registration_number":"R1","name":"new"}'
    uploads = spark.createDataFrame(
        [(1, "a.json", NOW - dt.timedelta(days=1), len(body), body),
         (2, "d.json", NOW - dt.timedelta(days=1), 30, '{"registration_number":"R4"}')],
        UPLOAD_DDL,
    )
    return uploads, raw


def test_refresh_then_rerun_changes_nothing(spark, scratch):
    uploads, raw = _inputs(spark)
    first = P.refresh(spark, uploads, raw, scratch, NOW)
    assert first == {"raw": 2, "curated": 2, "analysis": 2}
    assert P.refresh(spark, uploads, raw, scratch, NOW) == {"raw": 0, "curated": 0, "analysis": 0}
    names = {r["registration_number"]: r["name"] for r in P.current_analysis(spark, scratch).collect()}
    assert names == {"R1": "new", "R4": None}
    curated = P.PipelineTables(spark, scratch).curated
    assert curated.output("cast_failures").count() == 1
    assert curated.output("missing_key").count() == 1


def test_a_run_that_stopped_between_hops_is_made_good(spark, scratch):
    uploads, raw = _inputs(spark)
    t = P.PipelineTables(spark, scratch)
    P.bootstrap_tables(t, raw, NOW)
    assert P.ingest(t, uploads, NOW) == 2  # stops after the raw commit
    assert P.refresh(spark, uploads, raw, scratch, NOW) == {"raw": 0, "curated": 2, "analysis": 2}

    body = '{"registration_number":"R4","name":"named"}'
    later = uploads.unionByName(spark.createDataFrame([(3, "e.json", NOW, len(body), body)], UPLOAD_DDL))
    assert P.ingest(t, later, NOW) == 1
    assert P.curate(t, NOW) == 1  # stops after the curated commit
    assert P.refresh(spark, later, raw, scratch, NOW) == {"raw": 0, "curated": 0, "analysis": 1}
    names = {r["registration_number"]: r["name"] for r in P.current_analysis(spark, scratch).collect()}
    assert names == {"R1": "new", "R4": "named"}


def test_the_run_history_tells_what_became_of_each_task(spark, scratch):
    uploads, raw = _inputs(spark)
    t, log = P.PipelineTables(spark, scratch), RunLog(spark, f"{scratch}/runs")
    P.bootstrap_tables(t, raw, NOW)

    def fail(name, batch_id):
        if (name, batch_id) == ("ke_raw_to_registry", 0):
            raise ValueError("stopped for the test")

    for batch_id in (0, 1, 1, 2):
        scheduled_refresh(t, log, batch_id, uploads, NOW, check=fail)
    runs = {(r["name"], r["batch_id"]): (r["state"], r["n_inserted"], r["n_updated"], r["error_message"]) for r in log.read().collect()}
    skipped = ("SKIPPED", None, None, None)
    assert log.read().count() == 9 and runs == {
        ("ke_stage_ingest", 0): ("SUCCEEDED", 1, 1, None),
        ("ke_raw_to_registry", 0): ("FAILED", None, None, "stopped for the test"),
        ("ke_registry_to_analysis", 0): skipped,
        ("ke_stage_ingest", 1): ("SUCCEEDED", 0, 0, None),
        ("ke_raw_to_registry", 1): ("SUCCEEDED", 1, 1, None),  # takes what the failed run left
        ("ke_registry_to_analysis", 1): ("SUCCEEDED", 2, 0, None),
        ("ke_stage_ingest", 2): ("SUCCEEDED", 0, 0, None),
        ("ke_raw_to_registry", 2): skipped,
        ("ke_registry_to_analysis", 2): skipped,
    }
