"""Takes partners' damaged deliveries into the curated table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stagehand.functions.json_docs import computed_once, parse_one
from stagehand.functions.salvage import whole_records
from stagehand.operators.flatten import failed_casts, flatten
from stagehand.operators.upsert import latest_per_key
from stagehand.plans.curation import change_flags, merge_with_log, registry_with_row_ids
from stagehand.plans.loads import opened_table
from stagehand.plans.stage_reports import stage_now
from stagehand.schemas import DOCUMENT_COLUMNS, DOCUMENT_FIELDS, KEY
from stagehand.session import stored
from stagehand.sources.tables import read_table


def salvaged(uploads: DataFrame) -> DataFrame:
    """Every whole record in the bodies of ``uploads``: where it stood, its typed columns, and which of them its values don't fit."""
    texts = uploads.select("upload_id", F.posexplode(whole_records("body")).alias("at", "record"))
    docs = computed_once(texts.select("upload_id", (F.col("at") + 1).alias("record_no"), "record"), doc=parse_one(F.col("record")))
    docs = docs.withColumn("bad_fields", F.transform(failed_casts(F.col("doc")), lambda f: f["field"]))
    return flatten(docs, "doc", keep=["upload_id", "record_no", "record", "bad_fields"])


def partner_intake(spark: SparkSession, warehouse: str, now: dt.datetime | None = None, root: str | None = None) -> DataFrame:
    """What became of every record that partners delivered: quarantined, superseded, insert, update or keep.

    A record whose values don't all fit the declared columns is quarantined. Of the others the last one of each business
    is merged into the curated table below ``root``. The outputs are ``changes``, ``quarantine``, and
    ``broken_types``, the number of records that broke each column's type, counted as the records are written.
    """
    uploads = read_table(spark, warehouse, "partner_uploads")
    broken = Observation("broken_types")
    counts = [F.count_if(F.array_contains("bad_fields", f.name)).alias(f.name) for f in DOCUMENT_FIELDS]
    records = stored(salvaged(uploads).observe(broken, *counts), "records")
    types = spark.createDataFrame([*broken.get.items()], "field string, n_records bigint")

    table = opened_table(spark, root, "curated")
    if table.latest() is None:
        table.commit(0, registry_with_row_ids(spark, warehouse))
    place = ["upload_id", "record_no"]
    source = stored(latest_per_key(records.where(F.size("bad_fields") == 0).drop("record", "bad_fields"), KEY, place), "source")
    flags = change_flags(table.read(), source).select(KEY, "action")
    actions = stored(source.select(KEY, *place).join(flags, KEY).drop(KEY), "actions")
    quarantine = records.where(F.size("bad_fields") > 0).select(*place, KEY, "bad_fields", "record")
    merge_with_log(
        table, table.next_version(), source.select(*DOCUMENT_COLUMNS), stage_now(uploads, now), {"quarantine": quarantine, "broken_types": types}
    )
    outcome = F.when(F.size("bad_fields") > 0, "quarantined").otherwise(F.coalesce("action", F.lit("superseded")))
    return records.join(actions, place, "left").select(*place, KEY, "bad_fields", outcome.alias("outcome"))
