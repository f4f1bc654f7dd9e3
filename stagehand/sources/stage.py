"""The stage: object versions landing as JSON files, and the documents inside them.

Two inputs describe a stage. A folder of files (:func:`read_stage`) gives the current
ones; the upload log, one row per
object version ever written (``upload_id``, ``file_name``, ``last_modified``,
``size``, ``body``), also gives the history of re-uploads. Everything downstream
takes the upload-log shape.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagehand.functions import json_docs as J
from stagehand.sources.folder import list_files, with_bodies
from stagehand.sources.tables import ts_literal

UPLOAD_COLUMNS = ("upload_id", "file_name", "last_modified", "size", "body")


def list_stage(spark: SparkSession, root: str, since: dt.datetime | None = None) -> DataFrame:
    """The stage's file inventory read from storage: relative name, size and modification time.

    With ``since``, only files modified then or later.
    """
    files = list_files(spark, root).select("file_name", "size", "last_modified")
    return files if since is None else files.where(F.col("last_modified") >= ts_literal(since))


def read_stage(spark: SparkSession, root: str, since: dt.datetime | None = None) -> DataFrame:
    """Current files below ``root`` in upload-log shape, names relative to ``root``.

    ``upload_id`` is NULL: a listing has no arrival order, and each name occurs once.
    ``root`` may have a scheme or not. Files older than ``since`` aren't opened.
    """
    return read_files(list_stage(spark, root, since), root)


def read_files(listed: DataFrame, root: str) -> DataFrame:
    """Some files of :func:`list_stage` in upload-log shape."""
    return with_bodies(listed, root).select(F.lit(None).cast("bigint").alias("upload_id"), *UPLOAD_COLUMNS[1:])


def with_whole(uploads: DataFrame) -> DataFrame:
    """Add ``_whole``: the body's variant when the whole body is one JSON value."""
    return J.computed_once(uploads, _whole=J.parse_one(F.col("body")))


def upload_documents(uploads: DataFrame) -> DataFrame:
    """One row per document of every upload: upload columns (no body), doc_index, line_no, doc."""
    u = with_whole(uploads)
    keep = [c for c in uploads.columns if c != "body"]
    return u.select(*keep, F.explode(J.body_documents(F.col("body"), F.col("_whole"))).alias("_d")).select(
        *keep, "_d.doc_index", "_d.line_no", "_d.doc"
    )


def upload_rejects(uploads: DataFrame) -> DataFrame:
    """One row per rejected line of every upload: upload columns (no body), line_no, line."""
    u = with_whole(uploads)
    keep = [c for c in uploads.columns if c != "body"]
    return u.select(*keep, F.explode(J.body_rejects(F.col("body"), F.col("_whole"))).alias("_r")).select(
        *keep, "_r.line_no", "_r.line"
    )


def with_first_document(uploads: DataFrame, out: str = "doc") -> DataFrame:
    """Add the first document of each upload's body (NULL when it has none)."""
    u = with_whole(uploads)
    return J.computed_once(u, **{out: J.first_document(F.col("body"), F.col("_whole"))}).drop("_whole")


def with_document_count(uploads: DataFrame, out: str = "n_records") -> DataFrame:
    u = with_whole(uploads)
    return u.withColumn(out, F.size(J.body_documents(F.col("body"), F.col("_whole"))).cast("bigint")).drop("_whole")


def current_files(uploads: DataFrame) -> DataFrame:
    """What the stage holds now: per file_name the upload with the greatest upload_id.

    The winners are chosen among ids alone, so bodies are neither sorted nor
    grouped. Uploads without an id come from a listing, which holds current files only.
    """
    newest = uploads.where("upload_id IS NOT NULL").groupBy("file_name").agg(F.max("upload_id").alias("_id"))
    newest = newest.select("_id")
    listed = uploads.where("upload_id IS NULL")
    return uploads.join(newest, F.col("upload_id") == F.col("_id"), "left_semi").unionByName(listed)


def newest_version_per_file(uploads: DataFrame) -> DataFrame:
    """Per file_name the upload with the greatest last_modified, ties to the greatest upload_id.

    As in :func:`current_files`, the winners are chosen without their bodies.
    """
    newest = uploads.groupBy("file_name").agg(F.max(F.struct("last_modified", "upload_id")).alias("_newest"))
    newest = newest.select(F.col("_newest.upload_id").alias("_id"))
    return uploads.join(newest, F.col("upload_id") == F.col("_id"), "left_semi")


def within_lookback(df: DataFrame, ts_col: str, now: dt.datetime, days: int = 7) -> DataFrame:
    """Rows with ``ts_col >= now - days`` (boundary kept, no upper bound)."""
    cutoff = ts_literal(now - dt.timedelta(days=days))
    return df.where(F.col(ts_col) >= cutoff)
