import datetime as dt
import json

from pyspark.sql import functions as F
from stagehand.schemas import CHANGE_COLUMNS, CHANGE_DDL, KEY, UPLOAD_DDL
from stagehand.streaming import monitors as M

NOW = dt.datetime(2025, 5, 1)
D = dt.timedelta


def _uploads():
    # (upload_id, file_name, last_modified, body); times relative to NOW
    spec = [
        (1, "a.json", -1, '{"v":1}'),
        (2, "a.json", -1, '{"v":2}'),       # same time, new content: ignored
        (3, "b.json", -2, "not json"),      # no document: ignored
        (4, "b.json", -2, '{"v":1}'),
        (5, "c.json", -20, '{"v":1}'),      # outside the lookback
        (6, "a.json", -3, '{"v":3}'),       # older time still replaces
        (7, "d.json", -1, '{"x":1}\n{"x":2}'),
        (8, "a.json", -3, '{"v":4}'),       # same time again: keeps v3
        (9, "e.json", -1, ""),
        (10, "raw.json", -1, '{"v":7}'),    # replaces both rows of a multi-record raw file
        (11, "raw.json", -2, '{"v":8}'),
        (12, "same.json", -1, '{"v":9}'),   # the time that the raw row has already
        (13, "same.json", -2, '{"v":10}'),
        (14, "timeless.json", -1, '{"v":11}'),  # a raw row without a time never differs
        (15, "timeless.json", -2, '{"v":12}'),
    ]
    return [(u, f, NOW + D(days=d), len(b), b) for u, f, d, b in spec]


def _raw():
    return [("raw.json", NOW - D(days=30), NOW - D(days=29), '{"v":5}'),
            ("raw.json", NOW - D(days=30), NOW - D(days=29), '{"v":6}'),
            ("same.json", NOW - D(days=1), NOW, '{"v":0}'),
            ("timeless.json", None, NOW, '{"v":0}')]


def _value(doc):
    return json.loads(doc) if isinstance(doc, str) else doc


def _sequential(uploads, raw):
    """(rows, change log) from applying uploads one at a time, as the stage task's merge does, in plain Python."""
    rows, log = [list(r) for r in raw], []
    for uid, name, ts, _, body in sorted(uploads):
        if ts < NOW - D(days=7):
            continue
        try:
            doc = json.loads(body.strip())
        except ValueError:
            docs = []
            for line in body.split("\n"):
                try:
                    docs.append(json.loads(line))
                except ValueError:
                    pass
            doc = docs[0] if docs else None
        if doc is None:
            continue
        mine = [r for r in rows if r[0] == name]
        if not mine:
            rows.append([name, ts, None, doc])
            log.append((uid, name, ts, str(doc), "INSERT", False))
        for r in mine:
            if r[1] is not None and r[1] != ts:
                log.append((uid, name, r[1], str(_value(r[3])), "DELETE", True))
                r[1], r[3] = ts, doc
                log.append((uid, name, ts, str(doc), "INSERT", True))
    return sorted(((r[0], r[1], _value(r[3])) for r in rows), key=str), sorted(log)


def _land(spark, df, folder, cond):
    df.where(cond).coalesce(1).write.mode("append").parquet(folder)


def _both(raw, log):
    """Rows and change log, comparable with those of the plain version."""
    rows = [(r["file_name"], r["s3_last_modified"], json.loads(r["raw_data"])) for r in raw.collect()]
    changes = [
        (r["_version"], r["file_name"], r["s3_last_modified"], str(json.loads(r["raw_data"])), r["_action"], r["_is_update"]) for r in log.collect()
    ]
    return sorted(rows, key=str), sorted(changes)


def test_listing_stream_equals_batch(spark, scratch):
    uploads = spark.createDataFrame(_uploads(), UPLOAD_DDL)
    inbox, ckpt, root = f"{scratch}/inbox", f"{scratch}/ckpt", f"{scratch}/listing"
    for cond in (F.col("upload_id") <= 5, F.col("upload_id") > 5):
        _land(spark, uploads, inbox, cond)
        stream = spark.readStream.schema(uploads.schema).option("maxFilesPerTrigger", 1).parquet(inbox)
        M.start_stage_listing(spark, stream, root, ckpt).awaitTermination()
    got = {r["file_name"]: r["upload_id"] for r in M.read_listing(spark, root).collect()}
    assert got == {"a.json": 8, "b.json": 4, "c.json": 5, "d.json": 7, "e.json": 9, "raw.json": 11, "same.json": 13, "timeless.json": 15}


def _change(key, name, version, row_id, action="INSERT"):
    given = {KEY: key, "name": name, "_action": action, "_is_update": True, "_row_id": row_id, "_version": version}
    return tuple(given.get(c) for c in CHANGE_COLUMNS)


def test_change_counts_look_up_each_row_once(spark, scratch):
    """Repeats count once, also in a later batch; rows that differ by a microsecond or by a null are different ones."""
    row = dict.fromkeys(CHANGE_COLUMNS) | {KEY: "A", "updated_at": NOW, "_action": "INSERT", "_is_update": True, "_row_id": "r", "_version": 1}
    other = [row | {"updated_at": NOW + D(microseconds=1)}, row | {"name": ""}, row | {"_action": "DELETE"}]
    looked_up = 0
    for rows in ([row, row, *other], [row, row | {"_row_id": "s"}]):
        arrived = spark.createDataFrame([tuple(r[c] for c in CHANGE_COLUMNS) for r in rows], spark.createDataFrame([], CHANGE_DDL).select(*CHANGE_COLUMNS).schema)
        arrived.write.mode("append").parquet(f"{scratch}/in")
        query = M.start_change_counts(spark, spark.readStream.schema(arrived.schema).parquet(f"{scratch}/in"), f"{scratch}/out", f"{scratch}/checkpoint")
        query.awaitTermination()
        looked_up += sum(p["stateOperators"][0]["numRowsUpdated"] for p in query.recentProgress if p["stateOperators"])
    assert [tuple(r) for r in M.read_change_counts(spark, f"{scratch}/out").collect()] == [(1, 0, 4, 1, 2)]
    assert looked_up == 5
