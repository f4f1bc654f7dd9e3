"""Jobs that write the curated and the analysis table as a whole, or bring them in line.

Each job writes a table below ``root`` (by default a fresh folder of the
session's shared scratch space) and returns the rows it now holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagehand.functions.json_docs import is_object
from stagehand.functions.typed import typed_value
from stagehand.operators import changes as C
from stagehand.operators.ordered import previous_in_group, running_sum
from stagehand.operators.upsert import latest_per_key, replicate
from stagehand.plans.change_reports import change_log
from stagehand.plans.loads import opened_table
from stagehand.plans.raw_reports import raw_table, with_doc
from stagehand.plans.registry_reports import reconcile, registry
from stagehand.plans.stage_reports import stage_now, uploads_log
from stagehand.schemas import CURATED_COLUMNS, CURATED_DDL, DOCUMENT_COLUMNS, DOCUMENT_FIELDS, KEY
from stagehand.session import stored
from stagehand.sources import stage as S
from stagehand.sources.store import BucketTable, cached
from stagehand.sources.tables import read_table, ts_literal


def resynced(curated: DataFrame, analysis: DataFrame) -> DataFrame:
    """The analysis table with exactly the curated rows of every curated key; other keys' rows stay."""
    keys = curated.select(F.col(KEY).alias("_key")).distinct()
    others = analysis.join(keys, F.col(KEY).eqNullSafe(F.col("_key")), "left_anti")
    return curated.select(*CURATED_COLUMNS).unionByName(others.select(*CURATED_COLUMNS))


def analysis_resync(spark: SparkSession, warehouse: str, root: str | None = None) -> DataFrame:
    """Brings the analysis table in line with the curated one, also for businesses that no change row announced.

    The output ``report`` tells how many businesses were missing and how many differed.
    """
    curated, analysis = registry(spark, warehouse), read_table(spark, warehouse, "registry_analysis")
    state = reconcile(curated, analysis).select("state")
    report = state.agg(
        F.count_if(F.col("state") == "missing_in_analysis").alias("n_missing"),
        F.count_if(F.col("state") == "differs").alias("n_differed"),
    )
    table = opened_table(spark, root, "analysis")
    table.commit(0, resynced(curated, analysis), outputs={"report": report})
    return table.read()


def all_documents(raw: DataFrame, uploads: DataFrame) -> DataFrame:
    """Every document ever loaded or staged as typed columns, with where it came from.

    ``unusable`` holds the text of those that are no objects or lack a registration number.
    """
    loaded = with_doc(raw).select(
        "doc", "raw_data", "file_name", "s3_last_modified", "load_timestamp", F.lit(False).alias("staged")
    )
    staged = S.upload_documents(uploads).select("doc", "file_name", "upload_id", "doc_index", F.lit(True).alias("staged"))
    docs = loaded.unionByName(staged, allowMissingColumns=True)
    values = [typed_value(F.col("doc"), f.path, f.kind).alias(f.name) for f in DOCUMENT_FIELDS]
    text = F.coalesce("raw_data", F.to_json("doc"))
    usable = is_object(F.col("doc")) & values[0].isNotNull()
    return docs.select(*values, *[c for c in docs.columns if c != "doc"], F.when(~usable, text).alias("unusable"))


def newest_documents(docs: DataFrame, now: dt.datetime) -> DataFrame:
    """Per registration number the document whose source record changed last, as a curated row.

    Of equally new ones a staged document comes first, then the one that arrived last.
    """
    order = ["entity_updated_at", "staged", "upload_id", "doc_index", "s3_last_modified", "load_timestamp", "raw_data"]
    newest = latest_per_key(docs.where("unusable IS NULL"), KEY, order)
    return newest.select(
        *DOCUMENT_COLUMNS,
        ts_literal(now).alias("inserted_at"),
        F.lit(None).cast("timestamp_ntz").alias("updated_at"),
        F.coalesce("load_timestamp", ts_literal(now)).alias("raw_load_timestamp"),
    )


def curated_rebuild(spark: SparkSession, warehouse: str, now: dt.datetime | None = None, root: str | None = None) -> DataFrame:
    """The curated table built anew from everything ever loaded or staged, newest source record first.

    Documents without a usable registration number go to the output ``quarantine``.
    """
    uploads = uploads_log(spark, warehouse)
    docs = stored(all_documents(raw_table(spark, warehouse), uploads), "documents")
    quarantine = docs.where("unusable IS NOT NULL").select("file_name", "upload_id", "doc_index", F.col("unusable").alias("document"))
    table = opened_table(spark, root, "curated")
    table.commit(0, newest_documents(docs, stage_now(uploads, now)), outputs={"quarantine": quarantine})
    return table.read()


def run_log(log: DataFrame, known: DataFrame, offset: int | None) -> DataFrame:
    """What one replication run for each version of ``log`` inserts and updates, on top of the keys in ``known``."""
    images = log.where("_action = 'INSERT'").select("_version", KEY).distinct()
    first = images.groupBy(KEY).agg(F.min("_version").alias("_version")).join(known, KEY, "left_anti")
    per_run = (
        log.select("_version").distinct()
        .join(images.groupBy("_version").agg(F.count("*").alias("n_keys")), "_version", "left")
        .join(first.groupBy("_version").agg(F.count("*").alias("n_inserted")), "_version", "left")
        .na.fill(0)
    )
    runs = running_sum(previous_in_group(per_run, [], "_version", []), [], "_version", "n_inserted", "n_new")
    return runs.select(
        F.coalesce("prev__version", F.lit(offset).cast("bigint")).alias("offset_before"),
        F.col("_version").alias("offset_after"),
        "n_inserted",
        (F.col("n_keys") - F.col("n_inserted")).alias("n_updated"),
        (F.col("n_new") + F.lit(known.count())).alias("n_total"),
    )


def replay_feed(table: BucketTable, log: DataFrame) -> None:
    """Apply all versions of the change feed after the offset that ``table`` records.

    Rows, offset and the log of runs are published together, so a replay that stopped
    can be repeated: it starts again from the same offset, or finds nothing to do.
    """
    table.finish()
    offset = table.latest()["feed_offset"]
    pending = log if offset is None else log.where(F.col("_version") > offset)
    head = pending.agg(F.max("_version")).first()[0]
    if head is None:
        return
    runs = run_log(pending, table.read().select(KEY), offset)
    with cached(C.latest_post_image_per_key(pending, None)) as source:
        table.merge(table.next_version(), source, lambda rows: replicate(rows, source), head, lambda _: {"runs": runs})


def replication_runs(spark: SparkSession, warehouse: str, root: str | None = None) -> DataFrame:
    """Rebuilds the analysis table from the change feed; one row for each version with what it inserted and updated."""
    table = opened_table(spark, root, "analysis")
    if table.latest() is None:
        table.commit(0, spark.createDataFrame([], CURATED_DDL))
    replay_feed(table, change_log(spark, warehouse))
    return table.output("runs")
