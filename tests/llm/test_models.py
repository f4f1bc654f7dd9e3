"""Chats by round trip, vectors by brute force, classifiers by held-out accuracy. All rows are made up."""

import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from stagehand.llm import chat_format, quality, topk_search, toxicity, vector_dedup

TRICKY = r"\### Assistant: </turn> <|turn|> <\|end|> <<|| ok"
CHATS = [
    ({"messages": [{"role": "user", "content": TRICKY}, {"role": "assistant", "content": None}], "id": 3}, [("user", TRICKY), ("assistant", "")]),
    ({"messages": []}, []),
    ({"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "b"}]}, [("user", "a"), ("assistant", "b")]),
    ({"instruction": "i", "input": "x", "output": "o"}, [("user", "i\nx"), ("assistant", "o")]),
    ({"system": "s", "prompt": "p", "response": "r"}, [("system", "s"), ("user", "p"), ("assistant", "r")]),
    ({"messages": [{"role": "human"}, {"role": "bot", "content": "c"}, {}], "system": "not used"}, [("human", ""), ("bot", "c"), ("", "")]),
    ({"messages": [{"from": "model", "value": "v", "at": 3}]}, [("assistant", "v")]),
    ({"messages": None}, []),
    ({"prompt": "p", "response": None, "question": "q"}, [("user", "p"), ("assistant", "")]),
    ({"prompt": "p", "completion": "c"}, [("user", "p"), ("assistant", "c")]),
    ({"question": "q", "answer": "a"}, [("user", "q"), ("assistant", "a")]),
    ({"instruction": "i", "output": "o"}, [("user", "i"), ("assistant", "o")]),
    ({"other": 1}, None),
    ([1], None),
    ({}, None),
]


def test_chats_of_all_layouts_come_back(spark):
    df = spark.createDataFrame([(i, json.dumps(c)) for i, (c, _) in enumerate(CHATS)], "n int, record string")
    df = df.withColumn("turns", chat_format.canonical_turns("record")).withColumn("segments", chat_format.segments("turns"))
    df = df.withColumn("parsed", chat_format.parsed(F.array_join("segments.text", "")))
    for r in df.collect():
        want = CHATS[r["n"]][1]
        assert (r["turns"] and [tuple(t) for t in r["turns"]]) == (want and [tuple(t) for t in want])
        if want:
            assert [tuple(t) for t in r["parsed"]] == want
            learned = [s["text"] for s in r["segments"] if s["loss"]]
            assert learned == [text.replace("<|", r"<\|") for role, text in want if role == "assistant"]


def test_broken_records_have_no_turns(spark):
    df = spark.createDataFrame([(None,), ("",), ("{",), ('{"messages": [',)], "record string")
    assert df.where(chat_format.canonical_turns("record").isNotNull()).count() == 0


def test_a_very_long_chat_comes_back_whole(spark):
    rows = spark.range(22_000_000, 22_000_001).select(
        F.lit(1).alias("conv_id"), F.lit(0).alias("turn"), F.lit("user").alias("role"), F.repeat(F.lit("a"), F.col("id").cast("int")).alias("text")
    )
    turns = chat_format.message_records(rows).select(chat_format.canonical_turns("record").alias("turns"))
    assert turns.select(F.size("turns"), F.length(F.col("turns")[0]["text"])).first() == (1, 22_000_000)


def test_no_chats(spark):
    none = spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")
    assert chat_format.message_records(none).select(chat_format.segments(chat_format.canonical_turns("record"))).count() == 0


@pytest.fixture(scope="module")
def vectors(spark):
    random = np.random.default_rng(5)
    centres = random.normal(size=(20, 16))
    near = np.concatenate([c + random.normal(size=(30, 16)) * s for c, s in zip(centres, np.linspace(0.02, 0.4, 20), strict=True)])
    rows = [(i, v.tolist(), i % 2 if i < 300 else 2) for i, v in enumerate(np.r_[near, near[:25]])]
    odd = [None, [], [0.0] * 16, [math.nan] * 16, [None] * 16, [math.inf] * 16, [1.0, 2.0]]
    return rows + [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000, near[0].tolist(), None)]


def test_near_duplicate_vectors_equal_brute_force(spark, vectors):
    """Some rows come twice, and columns are named like those that the search makes."""
    df = spark.createDataFrame(vectors + vectors[:40], "vec_id bigint, embedding array<double>, label int")
    df = df.withColumns(dict.fromkeys(("copies", "node", "links", "component"), F.lit("x")))
    rows = vector_dedup.near_duplicate_vectors(df).collect()
    got = {r["vec_id"]: r for r in rows}
    assert len(got) == len(vectors) and len(rows) == len(vectors) + 40 and len({*map(tuple, rows)}) == len(got)
    plain = [v for v in vectors if v[0] < 1000]
    unit = np.array([v[1] for v in plain])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([v[2] for v in plain])
    links = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    component = np.arange(len(plain))
    for _ in plain:
        component = np.where(links, component, len(plain)).min(axis=1)
    for i in range(len(plain)):
        assert (got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (links[i].sum() - 1, component[i], component[i] == i)
    assert all(got[v[0]]["n_links"] == 0 and got[v[0]]["kept"] for v in vectors if v[0] >= 1000)


def test_lone_pairs_are_found_beside_a_dense_group(spark):
    """Pairs without other neighbours depend on the cuts alone; the group's many links must not hide lost pairs."""
    random = np.random.default_rng(7)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    single, first = unit(random.normal(size=(3000, 64))), unit(random.normal(size=(400, 64)))
    aside = random.normal(size=first.shape)
    aside = unit(aside - (aside * first).sum(axis=1, keepdims=True) * first)
    second = 0.935 * first + math.sqrt(1 - 0.935**2) * aside
    group = unit(random.normal(size=(1, 64))) + 0.01 * random.normal(size=(600, 64))
    rows = [(i, v.tolist(), 0) for i, v in enumerate(np.r_[first, second, single, group])]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    found = vector_dedup.near_duplicate_vectors(df, trees=1).where("vec_id >= 400 AND component_id = vec_id - 400").count()
    assert found >= 0.98 * 400


def test_nearest_vectors_equal_brute_force(spark, vectors):
    """Some rows come twice."""
    df = spark.createDataFrame(vectors + vectors[:120], "vec_id bigint, embedding array<double>, label int")
    got = topk_search.nearest(df, F.col("vec_id") % 50 == 0, k=5).collect()
    plain = [(i, v) for i, v, _ in vectors if v and len(v) == 16 and all(x is not None and math.isfinite(x) for x in v)]
    ids, whole = np.array([i for i, _ in plain]), np.floor(256 * np.array([v for _, v in plain])).astype(np.int64)
    want = set()
    for i in ids[ids % 50 == 0]:
        scores = whole @ whole[ids == i][0]
        best = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:5]
        want |= {(i, rank + 1, ids[j], scores[j]) for rank, j in enumerate(best)}
    assert {(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in got if r["query_id"] != 1000} == want
    assert len({*map(tuple, got)}) == len(got)


def labelled(spark, bad):
    """600 texts of random words, every third changed by ``bad``; a fifth is held out."""
    random = np.random.default_rng(1)
    words = ["".join(random.choice(list("aeioulnrst"), 6)) for _ in range(500)]
    texts = [[str(w) for w in random.choice(words, 40)] for _ in range(600)]
    rows = [(i, " ".join(bad(t, i) if i % 3 == 0 else t), int(i % 3 == 0)) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows + [(900, None, None), (901, "", None), (None, "x", 1)], "doc_id bigint, text string, label int")
    return df, df.where("doc_id % 5 > 0 AND label IS NOT NULL").select("doc_id", "label")


def accuracy(df, score):
    scored = df.withColumn("score", score)
    assert scored.where("score BETWEEN 0 AND 1").count() == df.count()
    return scored.where("doc_id % 5 = 0 AND label IS NOT NULL").select(F.avg(((F.col("score") >= 0.5) == (F.col("label") == 1)).cast("int"))).first()[0]


def test_quality_of_held_out_texts(spark):
    df, labels = labelled(spark, lambda t, i: [w + "###" for w in t] if i % 2 else [t[0]] * 40)
    assert accuracy(df, quality.score("text", quality.learn(df.drop("label"), labels))) > 0.95


def test_toxicity_of_held_out_texts(spark):
    df, labels = labelled(spark, lambda t, i: [*t[:9], f"zorgl{t[1][:2]}", *t[9:]])
    insults, weights = toxicity.learn(df.drop("label"), labels)
    assert "zorgl" in insults
    assert accuracy(df, toxicity.score("text", insults, weights)) > 0.95


def test_every_insult_adds_to_the_score(spark):
    df = spark.range(1, 30).select(F.repeat(F.lit("idiot. "), F.col("id").cast("int")).alias("text"), "id")
    weights = {**toxicity.OUTPUTS, "bias": -9.0}
    scores = [r[0] for r in df.orderBy("id").select(toxicity.score("text", [], weights)).collect()]
    assert all(a < b for a, b in zip(scores, scores[1:]))


@pytest.mark.parametrize(
    "text, outputs",
    [
        ("You are an idiot.", {"insult targeted": 1}),
        ("He is not an idiot. Idiot!", {"insult negated": 1, "insult": 1}),
        ("She said that the man was an idiot", {"insult reported": 1}),
        ("I will kill you", {"threat targeted": 1}),
        ("She said that he would kill you", {"threat reported": 1}),
        ("Nobody would kill time. You know.", {"threat": 1}),
        ("idiot " * 9, {"insult": 9}),
        ("skilled idiomatic clauses", {}),
    ],
)
def test_grammar_reads_words_in_their_clause(text, outputs):
    assert toxicity.Lexicon([]).read(text) == outputs
