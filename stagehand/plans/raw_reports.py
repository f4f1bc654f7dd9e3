"""Jobs and reports over the raw table (``raw_docs``) and its loads from the stage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagehand.functions.json_docs import computed_once, is_object, json_kind, parse_one
from stagehand.operators.flatten import cast_failures as _cast_failures
from stagehand.operators.flatten import flatten, has_key
from stagehand.operators.upsert import merge_files
from stagehand.plans.stage_reports import stage_now, uploads_log
from stagehand.schemas import DOCUMENT_COLUMNS, RAW_COLUMNS
from stagehand.sources import stage as S
from stagehand.sources.tables import next_midnight, read_table, ts_literal


def raw_table(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_table(spark, warehouse, "raw_docs").select(*RAW_COLUMNS)


def with_doc(raw: DataFrame) -> DataFrame:
    """Add ``doc``: the raw_data text parsed as one JSON value (NULL if it is not)."""
    return computed_once(raw, doc=parse_one(F.col("raw_data")))


def flatten_documents(spark: SparkSession, warehouse: str) -> DataFrame:
    """Raw object documents as file_name plus the 15 typed business columns."""
    return flatten(with_doc(raw_table(spark, warehouse)), "doc", keep=["file_name"])


def cast_failures(spark: SparkSession, warehouse: str) -> DataFrame:
    """Present values that cannot be cast to their curated column type."""
    return _cast_failures(with_doc(raw_table(spark, warehouse)), "doc", keep=["file_name"])


def missing_key_reasons(raw: DataFrame) -> DataFrame:
    """Raw rows the bootstrap drops for their key, with reason not_object, missing or null."""
    d = with_doc(raw)
    reg = F.variant_get(F.col("doc"), "$.registration_number", "variant")
    kind = json_kind(reg)
    reason = (
        F.when(~is_object(F.col("doc")), "not_object")
        .when(kind.isNull(), "missing")
        .when(kind == "null", "null")
    )
    return d.withColumn("reason", reason).where(F.col("reason").isNotNull())


def documents_missing_key(spark: SparkSession, warehouse: str) -> DataFrame:
    """Raw documents with no usable registration number."""
    m = missing_key_reasons(raw_table(spark, warehouse))
    return m.select("file_name", "s3_last_modified", "reason", "raw_data")


def raw_duplicate_rows(spark: SparkSession, warehouse: str) -> DataFrame:
    """Raw rows stored more than once (all four columns equal)."""
    r = raw_table(spark, warehouse)
    return r.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies")).where(F.col("n_copies") >= 2)


def load_freshness(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per load: rows, files and how long the files waited on the stage."""
    r = raw_table(spark, warehouse)
    lag = F.expr("timestampdiff(MICROSECOND, s3_last_modified, load_timestamp)").cast("double") / F.lit(1e6)
    return r.groupBy("load_timestamp").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("file_name").alias("n_files"),
        F.min(lag).alias("min_lag_seconds"),
        F.max(lag).alias("max_lag_seconds"),
        F.avg(lag).alias("avg_lag_seconds"),
    )


def raw_now(raw: DataFrame, now: dt.datetime | None) -> dt.datetime:
    """The given time, or the midnight after the raw table's latest load."""
    if now is not None:
        return now
    found = next_midnight(raw, "load_timestamp")
    return found if found is not None else dt.datetime(1970, 1, 1)


def bootstrap(raw: DataFrame, now: dt.datetime) -> DataFrame:
    """First load of the curated table from raw documents that carry a registration number.

    No deduplication: every qualifying raw row gives one curated row.
    ``inserted_at = now``, ``updated_at`` NULL, ``raw_load_timestamp`` the row's load time.
    """
    d = with_doc(raw).where(has_key(F.col("doc")))
    flat = flatten(d, "doc", keep=["load_timestamp"])
    return flat.select(
        *DOCUMENT_COLUMNS,
        ts_literal(now).alias("inserted_at"),
        F.lit(None).cast("timestamp_ntz").alias("updated_at"),
        F.col("load_timestamp").alias("raw_load_timestamp"),
    )


def bulk_load(uploads: DataFrame, raw: DataFrame, now: dt.datetime) -> DataFrame:
    """Rows a bulk load appends: every document of the current files not yet loaded.

    A file counts as loaded when raw already holds its (file_name, time) pair;
    rejected lines are skipped. The loaded pairs are reduced to distinct pairs
    before the anti join.
    """
    cur = S.current_files(uploads)
    docs = S.upload_documents(cur)
    loaded = raw.select("file_name", F.col("s3_last_modified").alias("last_modified")).dropDuplicates()
    fresh = docs.join(loaded, ["file_name", "last_modified"], "left_anti")
    return fresh.select(
        "file_name",
        F.col("last_modified").alias("s3_last_modified"),
        ts_literal(now).alias("load_timestamp"),
        F.to_json("doc").alias("raw_data"),
    )


def ingest_source(uploads: DataFrame, now: dt.datetime, days: int = 7) -> DataFrame:
    """The stage task's source: recent current files with their first document, one row per file."""
    cur = S.within_lookback(S.current_files(uploads), "last_modified", now, days)
    first = S.with_first_document(cur).where(F.col("doc").isNotNull())
    return first.select(
        "file_name", F.col("last_modified").alias("s3_last_modified"), F.to_json("doc").alias("raw_data")
    )


def stage_ingest(uploads: DataFrame, raw: DataFrame, now: dt.datetime, days: int = 7) -> DataFrame:
    """The raw table after one run of the stage task, with each row's ``_op``."""
    return merge_files(raw, ingest_source(uploads, now, days), ts_literal(now))


def raw_merge_actions(spark: SparkSession, warehouse: str, now: dt.datetime | None = None) -> DataFrame:
    """What one stage-ingest run would do to each recent stage file: insert, update or keep."""
    u = uploads_log(spark, warehouse)
    src = ingest_source(u, stage_now(u, now)).select("file_name", F.col("s3_last_modified").alias("src_time"))
    raw = raw_table(spark, warehouse).groupBy("file_name", "s3_last_modified").agg(F.count(F.lit(1)).alias("n"))
    j = src.join(raw, "file_name", "left")
    per = j.groupBy("file_name").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_raw_rows"),
        F.max(F.coalesce(F.col("s3_last_modified") != F.col("src_time"), F.lit(False)).cast("int")).alias("_diff"),
    )
    action = F.when(F.col("n_raw_rows") == 0, "insert").when(F.col("_diff") == 1, "update").otherwise("keep")
    return per.select("file_name", action.alias("action"), "n_raw_rows")


# Plain SQL (DuckDB dialect) stating what the reports below compute, over the tables as views.

RAW_DUPLICATE_ROWS_SQL = """
SELECT file_name, s3_last_modified, load_timestamp, raw_data, count(*) AS n_copies
FROM raw_docs GROUP BY ALL HAVING count(*) >= 2
"""

LOAD_FRESHNESS_SQL = """
SELECT load_timestamp, count(*) AS n_rows, count(DISTINCT file_name) AS n_files,
       min((epoch_us(load_timestamp) - epoch_us(s3_last_modified)) / 1e6) AS min_lag_seconds,
       max((epoch_us(load_timestamp) - epoch_us(s3_last_modified)) / 1e6) AS max_lag_seconds,
       avg((epoch_us(load_timestamp) - epoch_us(s3_last_modified)) / 1e6) AS avg_lag_seconds
FROM raw_docs GROUP BY load_timestamp
"""
