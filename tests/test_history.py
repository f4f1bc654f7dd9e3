import datetime as dt
import random

from stagehand.operators.ordered import running_sum
from stagehand.plans.history import business_history, states
from stagehand.schemas import KEY, SPARK_TYPES, TRACKED, UPLOAD_DDL


def test_running_sum_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice("aab"), i, rnd.randint(-5, 5)) for i in range(200)]
    df = spark.createDataFrame(rows, "g string, seq bigint, v int")
    got = {r["seq"]: r["total"] for r in running_sum(df, ["g"], "seq", "v", "total", span=7).collect()}
    sums = {}
    for g, i, v in rows:
        sums[g] = sums.get(g, 0) + v
        assert got[i] == sums[g]


def test_states_match_a_replay_in_order(spark):
    rnd = random.Random(5)
    start = dt.datetime(2025, 1, 1)
    # One business holds most documents; 'X' counts as no name at all.
    docs = [(rnd.choice("aaab"), i, start + dt.timedelta(minutes=rnd.randint(0, 900)), rnd.choice(["n", "m", "X", None])) for i in range(150)]
    others = [f for f in TRACKED if f.name != "name"]
    df = spark.createDataFrame(docs, f"{KEY} string, seq bigint, last_modified timestamp_ntz, name string").selectExpr(
        "*", *[f"CAST(NULL AS {SPARK_TYPES[f.kind]}) AS {f.name}" for f in others]
    )
    expected = {}
    for key, _, at, name in docs:
        history = expected.setdefault(key, [])
        if history and (history[-1]["name"] or "X") == (name or "X"):
            history[-1]["n"] += 1
        else:
            if history:
                history[-1]["to"] = at
            history.append({"from": at, "to": None, "name": name, "n": 1})
    want = {
        (k, i + 1): (s["from"], s["to"], i + 1 == len(h), s["n"], s["name"]) for k, h in expected.items() for i, s in enumerate(h)
    }
    got = states(df, span=11).select(KEY, "state_no", "valid_from", "valid_to", "is_current", "n_documents", "name").collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in got} == want


def test_uploads_may_have_any_number(spark, scratch):
    ids = [5, 1 << 40, (1 << 63) - 1]
    bodies = ['{"registration_number":"R","name":"%s"}' % name for name in "aab"]  # made up for the test
    uploads = [(i, "f.json", dt.datetime(2025, 1, n + 1), len(b), b) for n, (i, b) in enumerate(zip(ids, bodies, strict=True))]
    spark.createDataFrame(uploads, UPLOAD_DDL).write.parquet(f"{scratch}/stage_uploads.parquet")
    got = business_history(spark, scratch).select("state_no", "name", "n_documents", "is_current").collect()
    assert sorted(map(tuple, got)) == [(1, "a", 2, False), (2, "b", 1, True)]
