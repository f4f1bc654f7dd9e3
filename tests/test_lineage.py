"""Sources of curated values against a plain search through all documents. All records are made up."""

import datetime as dt
import random

from stagehand.plans.history import PLACES
from stagehand.plans.lineage import value_lineage, value_sources
from stagehand.schemas import CURATED_DDL, KEY, RAW_DDL, TRACKED_COLUMNS, UPLOAD_DDL

DAY = dt.datetime(2025, 3, 1)


def records(n, seed):
    """Some businesses with few different values, so that most are stated more than once."""
    pick = random.Random(seed).choice
    made = []
    for _ in range(n):
        row = dict.fromkeys(TRACKED_COLUMNS) | {KEY: pick(["A", "A", "A", "B", "C", None])}
        row |= {"name": pick(["x", "X", "x ", None]), "verified": pick([True, False, None])}
        row |= {"entity_updated_at": pick([DAY, DAY.replace(microsecond=1500)]), "business_id": pick([7, 10**30, None])}
        made.append(row)
    return made


def as_text(value):
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, dt.datetime):
        return f"{value:%Y-%m-%d %H:%M:%S}" + f".{value.microsecond:06}".rstrip("0").rstrip(".")
    return str(value)


def test_sources_equal_a_plain_search(spark):
    staged = [r | {"seq": (i // 3) * PLACES + i % 3 + 1, "file_name": f"f{i % 4}"} for i, r in enumerate(records(40, 1))]
    loaded = [r | {"s3_last_modified": DAY + dt.timedelta(i % 2), "file_name": f"r{i}"} for i, r in enumerate(records(12, 2))]
    held = [r for r in records(20, 3) if r[KEY]] + [dict.fromkeys(TRACKED_COLUMNS) | {KEY: "D", "name": "unknown"}]

    def table(rows, more):
        types = ", ".join(c for c in CURATED_DDL.replace("(38,0)", "(38;0)").split(", ") if c.split()[0] in (KEY, *TRACKED_COLUMNS))
        schema = types.replace(";", ",") + more
        names = [c.split()[0] for c in schema.replace("(38,0)", "").split(", ")]
        from decimal import Decimal

        value = lambda v, name: Decimal(v) if name == "business_id" and v is not None else v
        return spark.createDataFrame([tuple(value(r[n], n) for n in names) for r in rows], schema)

    got = value_sources(
        table(held, ""),
        table(staged, ", file_name string, seq bigint"),
        table(loaded, ", file_name string, s3_last_modified timestamp_ntz"),
        span=4 * PLACES,
    )
    want = set()
    for row in held:
        for field in TRACKED_COLUMNS:
            if row[field] is None:
                continue
            same = lambda r: r[KEY] == row[KEY] and r[field] == row[field]
            own = [r for r in staged if r[KEY] == row[KEY]]
            source, upload, file, later = "none", None, None, len(own)
            if found := [r for r in own if same(r)]:
                last = max(found, key=lambda r: r["seq"])
                source, upload, file = "stage", last["seq"] // PLACES, last["file_name"]
                later = sum(r["seq"] > last["seq"] for r in own)
            elif found := [r for r in loaded if same(r)]:
                source, file = "raw", max(found, key=lambda r: (r["s3_last_modified"], r["file_name"]))["file_name"]
            want.add((row[KEY], field, as_text(row[field]), source, upload, file, later))
    rows = [tuple(r) for r in got.collect()]
    assert set(rows) == want and len(rows) == len(want)
    assert {r[3] for r in rows} >= {"stage", "none"}


def test_uploads_may_have_any_number(spark, scratch):
    body = '{"registration_number":"R","name":"a"}'
    uploads = [(i, f"{i}.json", DAY, len(body), body) for i in (5, 1 << 40, (1 << 63) - 1)]
    held = spark.createDataFrame([("R", "a")], f"{KEY} string, name string")
    tables = {
        "stage_uploads": spark.createDataFrame(uploads, UPLOAD_DDL),
        "raw_docs": spark.createDataFrame([], RAW_DDL),
        "registry": spark.createDataFrame([], CURATED_DDL).unionByName(held, allowMissingColumns=True),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{scratch}/{name}.parquet")
    last = (1 << 63) - 1
    assert [tuple(r) for r in value_lineage(spark, scratch).collect()] == [("R", "name", "a", "stage", last, f"{last}.json", 0)]
