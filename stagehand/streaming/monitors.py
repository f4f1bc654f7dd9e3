"""Streaming monitors over the upload stream and the change log.

Each keeps a small state table updated per micro-batch and is
idempotent under replays (a committed batch is skipped) and restarts (offsets
are in the checkpoint).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stagehand.schemas import CHANGE_COLUMNS
from stagehand.sources import stage as S
from stagehand.sources.store import BucketTable, cached
from stagehand.streaming.pipeline import _versioned_handler, run_stream

LISTING_DDL = "file_name string, upload_id bigint, size bigint, last_modified timestamp_ntz"
VOLUME_DDL = "day date, n_uploads bigint, n_bytes bigint, n_empty bigint"
PATHS_DDL = "day date, file_name string"
COUNTS_DDL = "_version bigint, n_inserts bigint, n_updates bigint, n_deletes bigint"
TOUCHED_DDL = "_version bigint, _row_id string"


def _empty(spark: SparkSession, ddl: str) -> DataFrame:
    return spark.createDataFrame([], ddl)


# ------------------------------------------------------------------ listing


def start_stage_listing(spark: SparkSession, uploads: DataFrame, root: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Keep the stage inventory (latest upload per path) current from the upload stream."""
    table = BucketTable(spark, root)
    if table.latest() is None:
        table.commit(-1, _empty(spark, LISTING_DDL))

    def apply(batch, state, batch_id):
        new = batch.select("file_name", "upload_id", "size", "last_modified")
        return S.current_files(state.unionByName(new)).select("file_name", "upload_id", "size", "last_modified")

    return run_stream(uploads, _versioned_handler(table, apply), checkpoint, trigger, "stage_listing")


def read_listing(spark: SparkSession, root: str) -> DataFrame:
    return BucketTable(spark, root).read()


# ------------------------------------------------------------------- volume


def start_upload_volume(spark: SparkSession, uploads: DataFrame, root: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Daily upload volume kept current from the upload stream; late uploads update their own day.

    Additive counts are summed per day; distinct paths per day are kept as a
    (day, path) set so a path seen again on the same day is not counted twice.
    Each batch also writes the totals of the days it changed as the output ``changes``.
    """
    totals = BucketTable(spark, f"{root}/totals")
    paths = BucketTable(spark, f"{root}/paths")
    if totals.latest() is None:
        totals.commit(-1, _empty(spark, VOLUME_DDL))
    if paths.latest() is None:
        paths.commit(-1, _empty(spark, PATHS_DDL))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if totals.is_committed(batch_id) or batch.isEmpty():
            return
        b = batch.select(F.to_date("last_modified").alias("day"), "file_name", "size")
        add = b.groupBy("day").agg(
            F.count(F.lit(1)).alias("n_uploads"),
            F.sum("size").cast("bigint").alias("n_bytes"),
            F.count(F.when(F.col("size") == 0, 1)).alias("n_empty"),
        )
        new_totals = totals.read().unionByName(add).groupBy("day").agg(
            *[F.sum(c).cast("bigint").alias(c) for c in ("n_uploads", "n_bytes", "n_empty")]
        )
        new_paths = paths.read().unionByName(b.select("day", "file_name")).dropDuplicates()
        if not paths.is_committed(batch_id):
            paths.commit(batch_id, new_paths)
        changed_days = add.select("day")
        day_rows = new_totals.join(changed_days, "day", "left_semi")
        totals.commit(batch_id, new_totals, outputs={"changes": day_rows})

    return run_stream(uploads, handle, checkpoint, trigger, "upload_volume")


def read_upload_volume(spark: SparkSession, root: str) -> DataFrame:
    """Current per-day totals: uploads, bytes, distinct paths and empty files."""
    totals = BucketTable(spark, f"{root}/totals")
    t = totals.read()
    p = BucketTable(spark, f"{root}/paths").read()
    n_paths = p.groupBy("day").agg(F.count(F.lit(1)).alias("n_paths"))
    return t.join(n_paths, "day", "left").select(
        "day", "n_uploads", "n_bytes", F.coalesce("n_paths", F.lit(0)).cast("bigint").alias("n_paths"), "n_empty"
    )


# ------------------------------------------------------------ change counts


def start_change_counts(spark: SparkSession, changes: DataFrame, root: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Per-version change counts from a streamed change log, each distinct row counted once.

    Repeated deliveries are removed by the stream's own deduplication state
    (``dropDuplicates`` over a digest of all columns, kept in the checkpoint), so a repeat
    arriving batches later is still recognised. Rows touched per version are a
    (version, row id) set, since a version's rows may span batches.
    """
    counts = BucketTable(spark, f"{root}/counts")
    touched = BucketTable(spark, f"{root}/touched")
    if counts.latest() is None:
        counts.commit(-1, _empty(spark, COUNTS_DDL))
    if touched.latest() is None:
        touched.commit(-1, _empty(spark, TOUCHED_DDL))
    digest = F.sha2(F.to_json(F.array(*[F.col(c).cast("string") for c in CHANGE_COLUMNS])), 256)
    counted = changes.select("_version", "_action", "_is_update", "_row_id", digest.alias("_digest"))
    distinct_rows = counted.dropDuplicates(["_digest"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not counts.is_committed(batch_id):
            # Every pass over the batch would look up all its rows in the deduplication state again.
            with cached(batch.drop("_digest")) as rows:
                if not rows.isEmpty():
                    count(rows, batch_id)

    def count(batch: DataFrame, batch_id: int) -> None:
        add = batch.groupBy("_version").agg(
            F.count(F.when((F.col("_action") == "INSERT") & ~F.col("_is_update"), 1)).alias("n_inserts"),
            F.count(F.when((F.col("_action") == "INSERT") & F.col("_is_update"), 1)).alias("n_updates"),
            F.count(F.when(F.col("_action") == "DELETE", 1)).alias("n_deletes"),
        )
        new_counts = counts.read().unionByName(add).groupBy("_version").agg(
            *[F.sum(c).cast("bigint").alias(c) for c in ("n_inserts", "n_updates", "n_deletes")]
        )
        new_touched = touched.read().unionByName(batch.select("_version", "_row_id")).dropDuplicates()
        if not touched.is_committed(batch_id):
            touched.commit(batch_id, new_touched)
        counts.commit(batch_id, new_counts)

    return run_stream(distinct_rows, handle, checkpoint, trigger, "change_counts")


def read_change_counts(spark: SparkSession, root: str) -> DataFrame:
    counts = BucketTable(spark, f"{root}/counts")
    c = counts.read()
    t = BucketTable(spark, f"{root}/touched").read()
    n = t.groupBy("_version").agg(F.count(F.lit(1)).alias("n_rows_touched"))
    return c.join(n, "_version", "left").select(
        "_version", "n_inserts", "n_updates", "n_deletes", F.coalesce("n_rows_touched", F.lit(0)).cast("bigint").alias("n_rows_touched")
    )
