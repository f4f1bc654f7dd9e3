import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stagehand.operators.conform import conform


def test_conform_types_defaults_and_violations(spark):
    df = spark.createDataFrame([("R1", "7"), ("R1", "x"), (None, "3")], "registration_number string, business_id string")
    schema = StructType.fromDDL(
        "registration_number string, business_id decimal(38,0), inserted_at timestamp_ntz"
    )
    now = F.lit("2025-05-01 00:00:00").cast("timestamp_ntz")
    rows, bad = conform(df, schema, defaults={"inserted_at": now}, not_null=["registration_number"], key=["registration_number"])
    got = sorted(((r[0] or "", str(r[1]), r[2]) for r in rows.collect()))
    assert [g[:2] for g in got] == [("", "3"), ("R1", "7"), ("R1", "None")]
    assert all(g[2] == dt.datetime(2025, 5, 1) for g in got)
    rules = sorted((r["rule"], r["detail"]) for r in bad.collect())
    assert rules == [("duplicate_key", '{"registration_number":"R1"} x2'), ("not_null", "{}")]


def test_defaults_fill_omitted_columns_only(spark):
    df = spark.createDataFrame([(None,)], "status string")
    rows, _ = conform(df, StructType.fromDDL("status string, country string"), {"status": F.lit("new"), "country": F.lit("KE")})
    assert tuple(rows.first()) == (None, "KE")
