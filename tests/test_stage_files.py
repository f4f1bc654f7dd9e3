import datetime as dt
import os
import time

from pyspark.sql import functions as F

from stagehand.plans.pipeline import due_files, ingest_folder
from stagehand.plans.raw_reports import bulk_load, stage_ingest
from stagehand.schemas import RAW_DDL
from stagehand.session import stored
from stagehand.sources import stage as S
from stagehand.sources.store import BucketTable


def _write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_read_stage_names_and_documents(spark, tmp_path):
    root = str(tmp_path / "stage")
    _write(root, "ke/manual uploads/A B.json", '{"registration_number":"R1"}')
    _write(root, "ke/fixes+retries/R2.json", '{"registration_number":"R2"}\n{"registration_number":"R3"}\nbroken')
    _write(root, "KE/Registry/CS/X1.JSON", '{\n  "registration_number": "CS/X1"\n}')
    os.utime(os.path.join(root, "ke/manual uploads/A B.json"), (1_700_000_000, 1_700_000_000))
    for name in ("_archive/50%.json", ".hidden", "ke/empty.json"):
        _write(root, name, "")
    files = S.read_stage(spark, root)
    assert {r["file_name"] for r in files.where("body = ''").collect()} == {"_archive/50%.json", ".hidden", "ke/empty.json"}
    files = files.where("size > 0")
    names = sorted(r["file_name"] for r in files.collect())
    assert names == ["KE/Registry/CS/X1.JSON", "ke/fixes+retries/R2.json", "ke/manual uploads/A B.json"]
    listing = {r["file_name"]: r for r in S.list_stage(spark, root).collect()}
    assert str(listing["ke/manual uploads/A B.json"]["last_modified"]) == "2023-11-14 22:13:20"
    uploads = files.withColumn("upload_id", F.monotonically_increasing_id())
    docs = S.upload_documents(uploads).groupBy("file_name").count().collect()
    assert {r["file_name"]: r["count"] for r in docs} == {
        "KE/Registry/CS/X1.JSON": 1, "ke/fixes+retries/R2.json": 2, "ke/manual uploads/A B.json": 1
    }
    rejects = S.upload_rejects(uploads).select("file_name", "line_no").collect()
    assert [(r["file_name"], r["line_no"]) for r in rejects] == [("ke/fixes+retries/R2.json", 3)]


def test_files_on_a_stage_load_and_reload(spark, tmp_path):
    """Documents are made up for the test."""
    root = str(tmp_path / "stage")
    _write(root, "ke/a.json", '{"registration_number":"R1"}')
    os.utime(_write(root, "ke/b.json", '{"registration_number":"R2"}'), (1_700_000_000, 1_700_000_000))
    assert {r["file_name"] for r in S.list_stage(spark, "file://" + root).collect()} == {"ke/a.json", "ke/b.json"}
    raw = spark.createDataFrame([], "file_name string, s3_last_modified timestamp_ntz, load_timestamp timestamp_ntz, raw_data string")
    now = dt.datetime(2023, 11, 15)
    first = stored(stage_ingest(S.read_stage(spark, root), raw, now).drop("_op"), "raw")
    assert {r["file_name"]: r["raw_data"] for r in first.collect()} == {
        "ke/a.json": '{"registration_number":"R1"}', "ke/b.json": '{"registration_number":"R2"}'
    }
    os.utime(_write(root, "ke/b.json", '{"registration_number":"R3"}'), (1_700_000_100, 1_700_000_100))
    second = stage_ingest(S.read_stage(spark, root), first, now)
    assert {r["file_name"]: (r["_op"], r["raw_data"]) for r in second.collect()} == {
        "ke/a.json": ("keep", '{"registration_number":"R1"}'), "ke/b.json": ("update", '{"registration_number":"R3"}')
    }
    assert bulk_load(S.read_stage(spark, root), raw, now).count() == 2


def _raw(table):
    return {r["file_name"]: r["raw_data"] for r in table.read().collect()}


def test_rescans_of_a_folder_merge_what_changed(spark, tmp_path, scratch):
    """Documents are made up for the test. A file that is too old, or known already, isn't opened."""
    root = str(tmp_path / "stage")
    for i in range(3):
        _write(root, f"_ke/{i}/new.json", f'{{"n":{i}}}')
    os.utime(_write(root, "old.json", '{"n":9}'), (1_700_000_000, 1_700_000_000))
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    opened = S.read_stage(spark, root, now - dt.timedelta(days=7))
    assert "old.json" not in {r["file_name"] for r in opened.collect()}

    table = BucketTable(spark, scratch, "file_name")
    table.commit(0, spark.createDataFrame([("gone.json", None, None, "{}")], RAW_DDL))
    assert ingest_folder(table, root, now) == 3
    _write(root, "_ke/1/new.json", '{"n":10}')
    due = due_files(table, S.list_stage(spark, "file:" + root).withColumn("s3_last_modified", F.col("last_modified")), now)
    assert {r["file_name"] for r in due.collect()} == {"_ke/1/new.json", "old.json"}
    assert ingest_folder(table, "file:" + root, now) == 1
    assert ingest_folder(table, root, now) == 0
    assert _raw(table) == {"gone.json": "{}", "_ke/0/new.json": '{"n":0}', "_ke/1/new.json": '{"n":10}', "_ke/2/new.json": '{"n":2}'}
