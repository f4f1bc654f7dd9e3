import pytest
from pyspark.sql import functions as F

from stagehand.functions.text import console_kind, country_code, extract_sql, memory_limit, strip

# Model replies below are made up for the test.
REPLIES = [
    ("```sql\nSELECT * FROM KE_DATA LIMIT 50;\n```", "SELECT * FROM KE_DATA LIMIT 50;"),
    ("select 1", "select 1"),
    ("SELECT 1; DROP TABLE t;", "SELECT 1;"),
    ("WITH c AS (SELECT 1) SELECT * FROM c;", "SELECT 1) SELECT * FROM c;"),
    ("SELECT * FROM t WHERE n = 'a;b';", "SELECT * FROM t WHERE n = 'a;"),
    ("I selected this: SELECT 1;", "selected this: SELECT 1;"),
    ("DELETE FROM t WHERE k IN (SELECT k FROM u);", "SELECT k FROM u);"),
    ("no query", None),
    ("select;", "select;"),
    (None, None),
]


@pytest.mark.parametrize("reply,expected", REPLIES)
def test_extract_sql(spark, reply, expected):
    df = spark.createDataFrame([(reply,)], "r string")
    assert df.select(extract_sql(F.col("r"))).first()[0] == expected


@pytest.mark.parametrize(
    "typed,expected",
    [("3", 3), (" 4 ", 4), ("+3", 3), ("-1", -1), ("0", 0), ("", 3), ("three", 3), ("3.5", 3), (None, 3)],
)
def test_memory_limit(spark, typed, expected):
    df = spark.createDataFrame([(typed,)], "m string")
    assert df.select(memory_limit(F.col("m"))).first()[0] == expected


def test_console_kind_and_country(spark):
    df = spark.createDataFrame([("  EXIT ",), ("Change",), ("",), (None,), ("how many?",)], "q string")
    kinds = [r[0] for r in df.select(console_kind(strip(F.col("q")))).collect()]
    assert kinds == ["exit", "change", "question", None, "question"]
    codes = spark.createDataFrame([(" ke ",), ("K1",), ("kenya",)], "c string")
    assert [r[0] for r in codes.select(country_code(F.col("c"))).collect()] == ["KE", "K1", "KENYA"]
