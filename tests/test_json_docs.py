import json

from pyspark.sql import functions as F

from stagehand.functions import json_docs as J


class _Dup(Exception):
    pass


def _strict(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Dup()
    return dict(pairs)


def _parse(text):
    try:
        return True, json.loads(text, object_pairs_hook=_strict)
    except (ValueError, _Dup):
        return False, None


def brute_documents(body):
    """The splitting rule written directly in Python."""
    if body.strip():
        ok, v = _parse(body.strip())
        if ok:
            return [(1, v)], []
    docs, rejects = [], []
    for i, line in enumerate(body.split("\n"), 1):
        if not line.strip():
            continue
        ok, v = _parse(line)
        if ok:
            docs.append((len(docs) + 1, v))
        else:
            rejects.append((i, line))
    return docs, rejects


BODIES = [
    '{"a":1}',
    ' {"a": 1} \n',
    '{"a":1}\n{"b":2}\n',
    '{"a":1}\n\nnot json\n{"c":3}',
    '{\n  "pretty": true\n}',
    '[{"a":1},{"a":2}]',
    '42',
    '"just a string"',
    "",
    "   \n  ",
    '{"a":1,"a":2}',
    '{"a":1} trailing words',
    '{"a":1}]',
    '1,2',
    '{"a":"line\nbreak"}',
    'null',
    '{"Name":"upper","name":"lower"}',
    '{"id":12345678901234567890123}',
    '{"x":1}\r\n{"y":2}\r\n',
]


def _rows(spark):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(BODIES)], "id int, body string")
    return df.withColumn("whole", J.parse_one("body"))


def test_documents_match_python_rule(spark):
    df = _rows(spark)
    got = df.select(
        "id",
        F.transform(J.body_documents("body", F.col("whole")), lambda d: F.struct(d["doc_index"], F.to_json(d["doc"]))).alias("d"),
        J.body_rejects("body", F.col("whole")).alias("r"),
    ).collect()
    for row in got:
        docs, rejects = brute_documents(BODIES[row["id"]])
        assert [(d[0], json.loads(d[1])) for d in row["d"]] == docs, BODIES[row["id"]]
        assert [(r["line_no"], r["line"]) for r in row["r"]] == rejects, BODIES[row["id"]]


def test_first_document(spark):
    df = _rows(spark)
    got = {r["id"]: r["f"] for r in df.select("id", F.to_json(J.first_document("body", F.col("whole"))).alias("f")).collect()}
    for i, body in enumerate(BODIES):
        docs, _ = brute_documents(body)
        expected = docs[0][1] if docs else None
        assert (json.loads(got[i]) if got[i] is not None else None) == expected, body


def test_trailing_text_is_not_one_value(spark):
    df = spark.createDataFrame([('{"a":1}\n{"b":2}',), ('{"a":1} x',)], "t string")
    assert [r[0] for r in df.select(J.parse_one("t")).collect()] == [None, None]


def test_json_kind(spark):
    df = spark.createDataFrame([('{"s":"x","n":1.5,"b":true,"z":null,"o":{},"a":[]}',)], "t string")
    v = J.parse_one("t")
    kinds = df.select(*[J.json_kind(F.variant_get(v, f"$.{k}", "variant")).alias(k) for k in "snbzoa"],
                      J.json_kind(F.variant_get(v, "$.missing", "variant")).alias("m")).first()
    assert tuple(kinds) == ("string", "number", "boolean", "null", "object", "array", None)
