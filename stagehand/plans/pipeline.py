"""One refresh of the whole pipeline for one country, as batch jobs over tables in buckets.

Bootstrap (first run only) builds the curated table from the raw table. Each
run then does, in order: stage ingest (files → raw, with raw change rows),
raw to curated (the changed raw documents → curated, with curated change rows)
and curated to analysis (the curated post-images → analysis). Each hop records
up to which upstream version it has read, together with its own new version. A
run that dies between two hops is therefore made good by the next one, and a
rerun without new files changes no table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagehand.operators import changes as C
from stagehand.operators.flatten import cast_failures, flatten
from stagehand.operators.upsert import latest_per_key, merge_files, replicate
from stagehand.plans.curation import merge_with_log
from stagehand.plans.raw_reports import bootstrap, ingest_source, missing_key_reasons, with_doc
from stagehand.schemas import CURATED_COLUMNS, DOCUMENT_COLUMNS, KEY, RAW_COLUMNS
from stagehand.sources import stage as S
from stagehand.sources.store import BUCKETS, BucketTable, cached
from stagehand.sources.tables import ts_literal


class PipelineTables:
    """The raw, curated and analysis tables of one pipeline below ``root``."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.raw = BucketTable(spark, f"{root}/raw", "file_name", buckets)
        self.curated = BucketTable(spark, f"{root}/curated", KEY, buckets)
        self.analysis = BucketTable(spark, f"{root}/analysis", KEY, buckets)


def bootstrap_rejects(raw: DataFrame) -> dict[str, DataFrame]:
    """What a bootstrap can't take whole: values that don't fit their column, and documents without a key."""
    return {
        "cast_failures": cast_failures(with_doc(raw), "doc", keep=["file_name", "s3_last_modified"]),
        "missing_key": missing_key_reasons(raw).drop("doc"),
    }


def bootstrap_tables(t: PipelineTables, raw: DataFrame, now: dt.datetime) -> None:
    """Give each table that has none its first version, -1.

    The curated table's outputs hold what the bootstrap could not take whole:
    ``cast_failures`` and documents with a ``missing_key``.
    """
    for table in (t.raw, t.curated, t.analysis):
        table.finish()
    if t.raw.latest() is None:
        t.raw.commit(-1, raw.select(*RAW_COLUMNS))
    if t.curated.latest() is None:
        first = t.raw.read()
        rows = bootstrap(first, now).withColumn("_row_id", F.format_string("r%016x", F.monotonically_increasing_id()))
        t.curated.commit(-1, rows, offset=-1, outputs=bootstrap_rejects(first))
    if t.analysis.latest() is None:
        t.analysis.commit(-1, t.curated.read().select(*CURATED_COLUMNS).limit(0), offset=-1)


def due_files(raw: BucketTable, files: DataFrame, now: dt.datetime) -> DataFrame:
    """Those of ``files(file_name, s3_last_modified)`` that a merge into the raw table would change, by name and time alone."""
    source = files.select("file_name", "s3_last_modified", F.lit(None).cast("string").alias("raw_data"))
    due = merge_files(raw.read(), source, ts_literal(now)).where("_op != 'keep'").select("file_name").distinct()
    return files.join(due, "file_name", "left_semi")


def merge_into_raw(raw: BucketTable, source: DataFrame, now: dt.datetime) -> int:
    """Merge files with their first documents into the raw table; returns the raw rows changed."""
    with cached(source) as source:
        touched = raw.buckets_of(source)
        if not touched:
            return 0
        version = raw.next_version()

        def changes(rows: DataFrame) -> dict[str, DataFrame]:
            changed = rows.where("_op != 'keep'").select(*RAW_COLUMNS, (F.col("_op") == "update").alias("_is_update"))
            return {"changes": changed.withColumn("_version", F.lit(version).cast("bigint"))}

        return raw.merge(version, source, lambda rows: merge_files(rows, source, ts_literal(now)), outputs=changes, touched=touched)


def ingest(t: PipelineTables, uploads: DataFrame, now: dt.datetime, days: int = 7) -> int:
    """Merge new and re-uploaded files of the lookback into the raw table; returns the raw rows changed."""
    # Most files of the lookback are known already.
    with cached(ingest_source(uploads, now, days)) as files:
        return merge_into_raw(t.raw, due_files(t.raw, files, now), now)


def ingest_folder(raw: BucketTable, stage: str, now: dt.datetime, days: int = 7) -> int:
    """One rescan of a folder of files: merge what is new or overwritten into the raw table.

    The folder is listed, and only files that lie in the lookback and that the raw table lacks, or has
    with another time, are opened. Returns the raw rows changed.
    """
    listed = S.list_stage(raw.spark, stage, now - dt.timedelta(days=days)).withColumn("s3_last_modified", F.col("last_modified"))
    with cached(due_files(raw, listed, now)) as due:
        return merge_into_raw(raw, ingest_source(S.read_files(due, stage), now, days), now)


def curate(t: PipelineTables, now: dt.datetime) -> int:
    """Merge the raw documents changed since the last run into the curated table; returns the rows changed.

    Raw rows count as they are now. Of several documents of a business that of the newest file
    wins. Documents without a key go to the output ``null_key``.
    """
    head = t.raw.latest()["version"]
    changed = t.raw.output("changes", after=t.curated.latest()["feed_offset"])
    if changed is None:
        return 0
    newest = changed.groupBy("file_name").agg(F.max("_version").alias("_version"))
    changed = changed.join(newest, ["file_name", "_version"], "left_semi")
    order = ["s3_last_modified", "file_name"]
    with cached(flatten(with_doc(changed), "doc", keep=order)) as docs:
        source = latest_per_key(docs.where(F.col(KEY).isNotNull()), KEY, order).select(*DOCUMENT_COLUMNS)
        return merge_with_log(t.curated, t.curated.next_version(), source, now, {"null_key": docs.where(F.col(KEY).isNull())}, head)


def publish(t: PipelineTables) -> int:
    """Replicate the curated changes since the last run into the analysis table; returns the rows written."""
    head = t.curated.latest()["version"]
    log = t.curated.output("changes", after=t.analysis.latest()["feed_offset"])
    if log is None:
        return 0
    with cached(C.latest_post_image_per_key(log, None)) as source:
        changes = lambda rows: {"changes": rows.where("_op != 'keep'").select(KEY, (F.col("_op") == "update").alias("_is_update"))}
        return t.analysis.merge(t.analysis.next_version(), source, lambda rows: replicate(rows, source), head, changes)


def refresh(
    spark: SparkSession, uploads: DataFrame, raw: DataFrame, root: str, now: dt.datetime, days: int = 7, buckets: int = BUCKETS
) -> dict[str, int]:
    """Run bootstrap (if needed) and the three hops once; returns rows changed per hop.

    ``buckets`` is the number of parts that each table is rewritten in, the same in every run.
    """
    t = PipelineTables(spark, root, buckets)
    bootstrap_tables(t, raw, now)
    n_raw = ingest(t, uploads, now, days)
    n_curated = curate(t, now)
    return {"raw": n_raw, "curated": n_curated, "analysis": publish(t)}


def current_analysis(spark: SparkSession, root: str) -> DataFrame:
    return PipelineTables(spark, root).analysis.read()
