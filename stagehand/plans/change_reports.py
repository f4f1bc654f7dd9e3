"""Reports over the curated table's change log (``registry_changes``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagehand.operators import changes as C
from stagehand.schemas import CHANGE_COLUMNS
from stagehand.sources.tables import read_table


def change_log(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_table(spark, warehouse, "registry_changes").select(*CHANGE_COLUMNS)


def change_feed_post_images(spark: SparkSession, warehouse: str) -> DataFrame:
    """Inserted rows and after-images of updates, replayed deliveries once."""
    return C.post_images(change_log(spark, warehouse))


def pending_changes(spark: SparkSession, warehouse: str, after_version: int = 0) -> DataFrame:
    """Peek at changes newer than ``after_version`` without consuming them."""
    return C.pending(change_log(spark, warehouse), after_version)


def change_counts_by_version(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per version: inserts, updates, deletes, rows touched and rows delivered."""
    return C.change_counts(change_log(spark, warehouse))


def replayed_versions(spark: SparkSession, warehouse: str) -> DataFrame:
    """Versions delivered more than once (a replayed micro-batch)."""
    return C.replayed_versions(change_log(spark, warehouse))


def net_changes(
    spark: SparkSession, warehouse: str, after_version: int = 0, upto_version: int | None = None
) -> DataFrame:
    """One net change per curated row over a version range."""
    return C.net_changes(change_log(spark, warehouse), after_version, upto_version)


def registry_as_of_version(spark: SparkSession, warehouse: str, version: int | None = None) -> DataFrame:
    """Image of each logged row as of ``version`` (default: the newest version in the log)."""
    log = change_log(spark, warehouse)
    if version is None:
        version = log.agg(F.max("_version")).first()[0]
        if version is None:
            version = 0
    return C.as_of_version(log, int(version))


def stale_overwrites(spark: SparkSession, warehouse: str) -> DataFrame:
    """Updates where an older source record overwrote a newer one."""
    return C.stale_overwrites(change_log(spark, warehouse))


# Plain SQL (DuckDB dialect) stating what the reports below compute, over the tables as views.

CHANGE_COUNTS_BY_VERSION_SQL = """
WITH d AS (SELECT DISTINCT * FROM registry_changes),
     delivered AS (SELECT _version, count(*) AS n_delivered FROM registry_changes GROUP BY _version)
SELECT d._version,
       count(*) FILTER (WHERE _action = 'INSERT' AND NOT _is_update) AS n_inserts,
       count(*) FILTER (WHERE _action = 'INSERT' AND _is_update) AS n_updates,
       count(*) FILTER (WHERE _action = 'DELETE') AS n_deletes,
       count(DISTINCT _row_id) AS n_rows_touched,
       any_value(n_delivered) AS n_delivered
FROM d JOIN delivered USING (_version) GROUP BY d._version
"""

REPLAYED_VERSIONS_SQL = """
WITH g AS (SELECT *, count(*) AS c FROM registry_changes GROUP BY ALL)
SELECT _version, sum(c) AS n_rows, count(*) AS n_distinct, sum(c) - count(*) AS n_repeated
FROM g GROUP BY _version HAVING sum(c) > count(*)
"""

CHANGE_FEED_POST_IMAGES_SQL = """
SELECT DISTINCT * FROM registry_changes WHERE _action = 'INSERT'
"""
