import datetime as dt
import random

from stagehand.operators.ordered import previous_in_group, running_max_before


def _uploads(spark, n=300, seed=7):
    rnd = random.Random(seed)
    rows = []
    base = dt.datetime(2025, 3, 1)
    for i in range(1, n + 1):
        # one hot path holding about a third of the rows, plus some repeated times
        name = "hot.json" if rnd.random() < 0.33 else f"f{rnd.randint(0, 40)}.json"
        ts = base + dt.timedelta(minutes=rnd.randint(0, 5000))
        rows.append((i, name, ts))
    return rows, spark.createDataFrame(rows, "upload_id bigint, file_name string, last_modified timestamp_ntz")


def test_previous_in_group_matches_brute_force(spark):
    rows, df = _uploads(spark)
    got = {
        r["upload_id"]: (r["prev_upload_id"], r["prev_last_modified"])
        for r in previous_in_group(df, ["file_name"], "upload_id", ["last_modified"], span=7).collect()
    }
    last = {}
    for uid, name, ts in rows:
        assert got[uid] == last.get(name, (None, None)), uid
        last[name] = (uid, ts)


def test_running_max_before_matches_brute_force(spark):
    rows, df = _uploads(spark)
    got = {r["upload_id"]: r["hw"] for r in running_max_before(df, "upload_id", "last_modified", "hw", span=5).collect()}
    hw = None
    for uid, _, ts in rows:
        assert got[uid] == hw
        hw = ts if hw is None else max(hw, ts)
