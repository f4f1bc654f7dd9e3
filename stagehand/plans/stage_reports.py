"""Reports over the stage's upload log (``stage_uploads``): documents, listings and audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagehand.functions.json_docs import is_object, json_kind
from stagehand.functions.reject_reasons import reject_reason
from stagehand.operators.ordered import DEFAULT_SPAN, previous_in_group, running_max_before
from stagehand.sources import stage as S
from stagehand.sources.tables import next_midnight, read_table


def uploads_log(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_table(spark, warehouse, "stage_uploads").select(*S.UPLOAD_COLUMNS)


def stage_now(uploads: DataFrame, now: dt.datetime | None) -> dt.datetime:
    """The given time, or by default the midnight after the stage's latest modification."""
    if now is not None:
        return now
    found = next_midnight(uploads, "last_modified")
    return found if found is not None else dt.datetime(1970, 1, 1)


def stage_documents(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every upload's JSON documents with file, time and position."""
    docs = S.upload_documents(uploads_log(spark, warehouse))
    return docs.select(
        "upload_id", "file_name", "last_modified", "doc_index", F.to_json("doc").alias("document")
    )


def stage_rejects(spark: SparkSession, warehouse: str) -> DataFrame:
    """Staged lines that are not valid JSON, with their 1-based line numbers."""
    rej = S.upload_rejects(uploads_log(spark, warehouse))
    return rej.select("upload_id", "file_name", "line_no", "line")


def stage_reject_reasons(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rejected lines of our own and partners' uploads with why each failed, to route fixes."""
    tables = [
        read_table(spark, warehouse, name).select(F.lit(name).alias("table_name"), *S.UPLOAD_COLUMNS)
        for name in ("stage_uploads", "partner_uploads")
    ]
    rejects = S.upload_rejects(tables[0].unionByName(tables[1]))
    return rejects.select("table_name", "upload_id", "file_name", "line_no", "line", reject_reason("line").alias("reason"))


def stage_listing(spark: SparkSession, warehouse: str) -> DataFrame:
    """The stage's current inventory: each path with its size and modification time."""
    cur = S.current_files(uploads_log(spark, warehouse).select("upload_id", "file_name", "last_modified", "size"))
    return cur.select("file_name", "size", "last_modified")


def multi_record_files(spark: SparkSession, warehouse: str) -> DataFrame:
    """Current files holding two or more documents."""
    cur = S.current_files(uploads_log(spark, warehouse))
    counted = S.with_document_count(cur)
    return counted.where(F.col("n_records") >= 2).select("file_name", "n_records")


def lookback_files(
    spark: SparkSession, warehouse: str, now: dt.datetime | None = None, days: int = 7
) -> DataFrame:
    """Current files modified at or after ``now`` minus ``days``."""
    u = uploads_log(spark, warehouse).select("upload_id", "file_name", "last_modified", "size")
    cur = S.current_files(u)
    return S.within_lookback(cur, "last_modified", stage_now(u, now), days).select(
        "file_name", "last_modified", "size"
    )


def latest_per_file(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per path ever uploaded: the newest version by modification time and its first document."""
    newest = S.newest_version_per_file(uploads_log(spark, warehouse))
    with_doc = S.with_first_document(newest)
    return with_doc.select("file_name", "upload_id", "last_modified", F.to_json("doc").alias("document"))


def file_version_history(spark: SparkSession, warehouse: str, span: int = DEFAULT_SPAN) -> DataFrame:
    """Per path: versions, id and time range, and how often the time went backwards or stayed."""
    u = uploads_log(spark, warehouse).select("upload_id", "file_name", "last_modified")
    paired = previous_in_group(u, ["file_name"], "upload_id", ["last_modified"], span=span)
    prev = F.col("prev_last_modified")
    return paired.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min("upload_id").alias("first_upload_id"),
        F.max("upload_id").alias("last_upload_id"),
        F.min("last_modified").alias("min_last_modified"),
        F.max("last_modified").alias("max_last_modified"),
        F.count(F.when(F.col("last_modified") < prev, 1)).alias("n_time_reversals"),
        F.count(F.when(F.col("last_modified") == prev, 1)).alias("n_same_time"),
    )


def late_uploads(spark: SparkSession, warehouse: str, days: int = 7, span: int = DEFAULT_SPAN) -> DataFrame:
    """Uploads already older than the lookback when they arrived, measured against earlier uploads."""
    u = uploads_log(spark, warehouse).select("upload_id", "file_name", "last_modified")
    hw = running_max_before(u, "upload_id", "last_modified", "high_water", span=span)
    late = hw.where(F.col("last_modified") < F.col("high_water") - F.expr(f"INTERVAL {int(days)} DAYS"))
    lag = F.floor(
        F.expr("timestampdiff(MICROSECOND, last_modified, high_water)") / F.lit(1_000_000)
    ).cast("bigint")
    return late.select("upload_id", "file_name", "last_modified", "high_water", lag.alias("lag_seconds"))


def missed_content_changes(spark: SparkSession, warehouse: str, span: int = DEFAULT_SPAN) -> DataFrame:
    """Re-uploads with new content but an unchanged modification time."""
    u = S.with_first_document(uploads_log(spark, warehouse)).select(
        "upload_id", "file_name", "last_modified", F.to_json("doc").alias("doc_json")
    )
    paired = previous_in_group(u, ["file_name"], "upload_id", ["last_modified", "doc_json"], span=span)
    differs = ~F.col("doc_json").eqNullSafe(F.col("prev_doc_json"))
    return paired.where(
        F.col("prev_upload_id").isNotNull() & (F.col("last_modified") == F.col("prev_last_modified")) & differs
    ).select("upload_id", F.col("prev_upload_id").alias("previous_upload_id"), "file_name", "last_modified")


def upload_volume(uploads: DataFrame) -> DataFrame:
    """Per calendar day of modification: uploads, bytes, distinct paths and empty files."""
    return uploads.groupBy(F.to_date("last_modified").alias("day")).agg(
        F.count(F.lit(1)).alias("n_uploads"),
        F.sum("size").cast("bigint").alias("n_bytes"),
        F.countDistinct("file_name").alias("n_paths"),
        F.count(F.when(F.col("size") == 0, 1)).alias("n_empty"),
    )


def upload_volume_by_day(spark: SparkSession, warehouse: str) -> DataFrame:
    """Daily stage activity; late uploads count on their own day."""
    return upload_volume(uploads_log(spark, warehouse).select("file_name", "last_modified", "size"))


def approx_distinct_businesses_by_day(spark: SparkSession, warehouse: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct registration numbers in staged documents per day."""
    docs = S.upload_documents(uploads_log(spark, warehouse))
    reg = F.variant_get(F.col("doc"), "$.registration_number", "variant")
    keyed = docs.where(is_object(F.col("doc")) & (json_kind(reg) == "string")).select(
        F.to_date("last_modified").alias("day"),
        F.variant_get(F.col("doc"), "$.registration_number", "string").alias("reg"),
    )
    return keyed.groupBy("day").agg(F.approx_count_distinct("reg", rsd).cast("double").alias("approx_businesses"))


def approx_upload_size_quantiles(
    spark: SparkSession, warehouse: str, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of staged file sizes (Greenwald-Khanna summaries merged across tasks)."""
    u = uploads_log(spark, warehouse).select("size")
    est = u.agg(F.percentile_approx("size", list(quantiles), accuracy).alias("est"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return est.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("est").alias("size_estimate"))).alias("z")).select(
        F.col("z.q").alias("q"), F.col("z.size_estimate").cast("bigint").alias("size_estimate")
    )


def heavy_hitter_paths(spark: SparkSession, warehouse: str, share: float = 0.01) -> DataFrame:
    """Paths holding more than ``share`` of all uploads, with their upload counts.

    Counts are exact: a grouped count combines map-side, so even a path with a
    third of all rows is reduced to one partial count per task before shuffling.
    """
    u = uploads_log(spark, warehouse).select("file_name")
    total = u.count()
    counts = u.groupBy("file_name").agg(F.count(F.lit(1)).alias("est_uploads"))
    return counts.where(F.col("est_uploads") > F.lit(share * total))


def key_inventory(docs: DataFrame) -> DataFrame:
    """Per top-level key and ``entity.`` key of object documents: occurrences by JSON type."""
    members = lambda v: F.map_entries(F.variant_get(v, "$", "map<string,variant>"))
    entity = F.variant_get(F.col("doc"), "$.entity", "variant")
    below = F.transform(members(F.when(is_object(entity), entity)), lambda m: F.struct(F.concat(F.lit("entity."), m["key"]).alias("key"), m["value"].alias("value")))
    every = F.concat(members(F.col("doc")), F.coalesce(below, F.array()))
    kv = docs.where(is_object(F.col("doc"))).select(F.inline(every)).select(F.col("key").alias("path"), json_kind(F.col("value")).alias("kind"))

    def n(kind):
        return F.count(F.when(F.col("kind") == kind, 1)).alias(f"n_{kind}")

    return kv.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_documents"),
        n("null"), n("string"), n("number"), n("boolean"), n("object"), n("array"),
    )


def document_key_inventory(spark: SparkSession, warehouse: str) -> DataFrame:
    """Which top-level and entity keys occur in staged documents, how often and with which JSON types."""
    return key_inventory(S.upload_documents(uploads_log(spark, warehouse)))


# Plain SQL (DuckDB dialect) stating what the reports below compute, over the tables as views.

STAGE_LISTING_SQL = """
SELECT file_name, arg_max(size, upload_id) AS size, arg_max(last_modified, upload_id) AS last_modified
FROM stage_uploads GROUP BY file_name
"""

UPLOAD_VOLUME_BY_DAY_SQL = """
SELECT CAST(last_modified AS DATE) AS day, count(*) AS n_uploads, sum(size) AS n_bytes,
       count(DISTINCT file_name) AS n_paths, count(*) FILTER (WHERE size = 0) AS n_empty
FROM stage_uploads GROUP BY 1
"""

FILE_VERSION_HISTORY_SQL = """
WITH v AS (
  SELECT *, lag(last_modified) OVER (PARTITION BY file_name ORDER BY upload_id) AS prev FROM stage_uploads
)
SELECT file_name, count(*) AS n_versions, min(upload_id) AS first_upload_id, max(upload_id) AS last_upload_id,
       min(last_modified) AS min_last_modified, max(last_modified) AS max_last_modified,
       count(*) FILTER (WHERE last_modified < prev) AS n_time_reversals,
       count(*) FILTER (WHERE last_modified = prev) AS n_same_time
FROM v GROUP BY file_name
"""

LATE_UPLOADS_SQL = """
WITH h AS (
  SELECT upload_id, file_name, last_modified,
         max(last_modified) OVER (ORDER BY upload_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water
  FROM stage_uploads
)
SELECT upload_id, file_name, last_modified, high_water,
       CAST(floor((epoch_us(high_water) - epoch_us(last_modified)) / 1000000) AS BIGINT) AS lag_seconds
FROM h WHERE last_modified < high_water - INTERVAL 7 DAY
"""
