"""Keyed merges on plain DataFrames: the table after a MERGE, with each row's fate.

Parquet tables cannot be merged in place, so a merge is a full outer join of
target and source on the key that yields the whole new table: unmatched target
rows are kept, matched rows are updated or kept, unmatched source rows are
inserted. Each output row carries ``_op`` ('insert', 'update' or 'keep') and,
for updates, ``_before`` (the old image), from which the change log is cut. One
sort-merge join shuffles both sides once on the key; a source with several rows
per key must be reduced first (see :func:`latest_per_key`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagehand.schemas import CURATED_COLUMNS, KEY, SENTINELS, TRACKED, TRACKED_COLUMNS


def latest_per_key(df: DataFrame, key: str | Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Per key, the row with the greatest ``order_by`` (a max-by aggregate, combined map-side)."""
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    best = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in others]), F.struct(*[F.col(c) for c in order_by])).alias("_best")
    )
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in others])


def tracked_changed(t: str, s: str, nulls: str = "sentinel") -> Column:
    """True when any tracked column differs between prefixes ``t`` and ``s``.

    ``nulls='sentinel'`` compares with NULLs replaced by -1, 'X', false,
    1900-01-01 or 1900-01-01 00:00:00 by type, so NULL equals its sentinel;
    ``nulls='distinct'`` treats NULL as different from any value.
    """
    cond = F.lit(False)
    for f in TRACKED:
        a, b = F.col(t + f.name), F.col(s + f.name)
        if nulls == "sentinel":
            sentinel = F.expr(SENTINELS[f.kind])
            diff = F.coalesce(a, sentinel) != F.coalesce(b, sentinel)
        else:
            diff = ~a.eqNullSafe(b)
        cond = cond | diff
    return cond


def changed_columns(t: str, s: str) -> Column:
    """Per tracked column, a flag: does it differ (sentinel comparison)?"""
    return F.array(
        *[
            F.struct(
                F.lit(f.name).alias("name"),
                (F.coalesce(F.col(t + f.name), F.expr(SENTINELS[f.kind]))
                 != F.coalesce(F.col(s + f.name), F.expr(SENTINELS[f.kind]))).alias("diff"),
            )
            for f in TRACKED
        ]
    )


def _prefixed(df: DataFrame, prefix: str, cols: Sequence[str]) -> DataFrame:
    return df.select(*[F.col(c).alias(prefix + c) for c in cols])


def merge_changed(
    curated: DataFrame,
    source: DataFrame,
    now: Column,
    nulls: str = "sentinel",
    track_uuid: bool = False,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Apply flattened documents to the curated table, as the raw-to-curated merge does.

    Matched rows (every curated row with the key) that differ on a tracked
    column take the 13 tracked values, ``updated_at = raw_load_timestamp = now``;
    ``inserted_at`` and ``entity_uuid`` stay. Unseen keys are inserted with
    ``inserted_at = raw_load_timestamp = now``, ``updated_at`` NULL and
    ``entity_uuid`` NULL. ``source`` must hold one row per key. ``extra``
    columns of ``curated`` (such as a row id) are carried through.
    """
    tcols = list(CURATED_COLUMNS) + list(extra)
    t = _prefixed(curated, "t_", tcols).withColumn("_t", F.lit(True))
    scols = [KEY, *TRACKED_COLUMNS, "entity_uuid"]
    s = _prefixed(source, "s_", scols).withColumn("_s", F.lit(True))
    j = t.join(s, F.col("t_" + KEY) == F.col("s_" + KEY), "full_outer")
    matched = F.col("_t").isNotNull() & F.col("_s").isNotNull()
    inserted = F.col("_t").isNull()
    change = tracked_changed("t_", "s_", nulls)
    if track_uuid:
        change = change | ~F.col("t_entity_uuid").eqNullSafe(F.col("s_entity_uuid"))
    updated = matched & change
    op = F.when(inserted, "insert").when(updated, "update").otherwise("keep")
    j = j.withColumn("_op", op)

    def pick(c: str) -> Column:
        if c == KEY:
            return F.when(inserted, F.col("s_" + c)).otherwise(F.col("t_" + c))
        if c in TRACKED_COLUMNS:
            return F.when(F.col("_op") == "keep", F.col("t_" + c)).otherwise(F.col("s_" + c))
        if c == "entity_uuid":
            if track_uuid:
                return F.when(F.col("_op") == "keep", F.col("t_" + c)).otherwise(F.col("s_" + c))
            return F.when(inserted, F.lit(None).cast("string")).otherwise(F.col("t_" + c))
        if c == "inserted_at":
            return F.when(inserted, now).otherwise(F.col("t_" + c))
        if c in ("updated_at", "raw_load_timestamp"):
            default = F.lit(None).cast("timestamp_ntz") if c == "updated_at" else now
            return F.when(inserted, default).when(F.col("_op") == "update", now).otherwise(F.col("t_" + c))
        return F.col("t_" + c)

    before = F.when(F.col("_op") == "update", F.struct(*[F.col("t_" + c).alias(c) for c in CURATED_COLUMNS]))
    return j.select(*[pick(c).alias(c) for c in CURATED_COLUMNS], *[F.col("t_" + c).alias(c) for c in extra],
                    "_op", before.alias("_before"))


def replicate(target: DataFrame, source: DataFrame) -> DataFrame:
    """Overwrite every target row of a source key with the source's 17 other columns; insert new keys.

    Audit times are copied, not restamped. ``source`` must hold one row per key.
    Nothing is deleted.
    """
    t = _prefixed(target, "t_", CURATED_COLUMNS).withColumn("_t", F.lit(True))
    s = _prefixed(source, "s_", CURATED_COLUMNS).withColumn("_s", F.lit(True))
    j = t.join(s, F.col("t_" + KEY) == F.col("s_" + KEY), "full_outer")
    from_source = F.col("_s").isNotNull()
    op = F.when(F.col("_t").isNull(), "insert").when(from_source, "update").otherwise("keep")
    return j.select(
        *[F.when(from_source, F.col("s_" + c)).otherwise(F.col("t_" + c)).alias(c) for c in CURATED_COLUMNS],
        op.alias("_op"),
    )


def merge_files(raw: DataFrame, source: DataFrame, now: Column) -> DataFrame:
    """The stage-ingest merge of files into the raw table, keyed on file_name.

    ``source`` holds one row per file: ``file_name``, ``s3_last_modified`` and
    ``raw_data``. Every raw row of a file whose time differs from the source's
    (a NULL time never differs) takes the source's time, ``now`` as load time
    and its document; unseen files are inserted once; other rows stay.
    """
    t = raw.select(*[F.col(c).alias("t_" + c) for c in raw.columns]).withColumn("_t", F.lit(True))
    s = source.select(*[F.col(c).alias("s_" + c) for c in ("file_name", "s3_last_modified", "raw_data")]).withColumn("_s", F.lit(True))
    # A file of many raw rows can be split in a left join, but not in a full outer one.
    same = F.col("t_file_name") == F.col("s_file_name")
    unseen = s.join(t.select("t_file_name"), same, "left_anti")
    j = t.join(s, same, "left").unionByName(unseen, allowMissingColumns=True)
    inserted = F.col("_t").isNull()
    updated = F.col("_s").isNotNull() & F.col("_t").isNotNull() & F.coalesce(
        F.col("t_s3_last_modified") != F.col("s_s3_last_modified"), F.lit(False)
    )
    take = inserted | updated
    op = F.when(inserted, "insert").when(updated, "update").otherwise("keep")
    return j.select(
        F.coalesce("t_file_name", "s_file_name").alias("file_name"),
        F.when(take, F.col("s_s3_last_modified")).otherwise(F.col("t_s3_last_modified")).alias("s3_last_modified"),
        F.when(take, now).otherwise(F.col("t_load_timestamp")).alias("load_timestamp"),
        F.when(take, F.col("s_raw_data")).otherwise(F.col("t_raw_data")).alias("raw_data"),
        op.alias("_op"),
    )
