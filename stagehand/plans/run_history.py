"""Refreshes in named tasks, with a run history that they write themselves.

Each refresh runs three tasks: staged files into the raw table, changed raw documents into the
curated table, changed businesses into the analysis table. Whatever becomes of a task is one row of the history.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagehand.plans.pipeline import PipelineTables, curate, ingest, publish
from stagehand.sources.store import BucketTable, one_row

RUN_DDL = (
    "name string, batch_id bigint, scheduled_time timestamp_ntz, query_start_time timestamp_ntz, completed_time timestamp_ntz, "
    "state string, n_inserted bigint, n_updated bigint, error_message string"
)


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class RunLog:
    """The history below ``path``, one row for each run of a task, added as the run ends."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame:
        try:
            return self.spark.read.schema(RUN_DDL).parquet(self.path)
        except AnalysisException:
            return self.spark.createDataFrame([], RUN_DDL)

    def run(self, name: str, batch_id: int, scheduled: dt.datetime, target: BucketTable, source: BucketTable | None, task: Callable[[], object]) -> str:
        """Run ``task``, which merges into ``target``, unless this run is in the history already; returns its state.

        It is skipped when ``source``, the table whose changes it takes, has none that ``target`` hasn't
        consumed. An error leaves it ``FAILED``, and what it should have taken waits for the next run.
        """
        known = self.read().where((F.col("name") == name) & (F.col("batch_id") == batch_id)).collect()
        if known:
            return known[0]["state"]
        row = dict.fromkeys(c.split()[0] for c in RUN_DDL.split(", ")) | {"name": name, "batch_id": batch_id, "scheduled_time": scheduled}
        target.finish()
        before = target.latest()
        waiting = source and source.output("changes", after=before["feed_offset"])
        if source and (waiting is None or waiting.isEmpty()):
            row |= {"state": "SKIPPED", "completed_time": _utc_now()}
        else:
            row["query_start_time"] = _utc_now()
            try:
                task()
                row |= {"state": "SUCCEEDED", **merged_rows(target, before["version"])}
            except Exception as error:  # whatever stops a task belongs into the history
                row |= {"state": "FAILED", "error_message": str(error)}
            row["completed_time"] = _utc_now()
        one_row(self.spark, RUN_DDL, row).write.mode("append").parquet(self.path)
        return row["state"]


def merged_rows(table: BucketTable, after: int) -> dict[str, int]:
    """How many rows the merges after a version inserted and overwrote."""
    changes = table.output("changes", after=after)
    if changes is None:
        return {"n_inserted": 0, "n_updated": 0}
    if "_action" in changes.columns:
        changes = changes.where("_action = 'INSERT'")
    return changes.agg(F.count_if(~F.col("_is_update")).alias("n_inserted"), F.count_if("_is_update").alias("n_updated")).first().asDict()


def scheduled_refresh(
    t: PipelineTables, log: RunLog, batch_id: int, uploads: DataFrame, scheduled: dt.datetime, days: int = 7,
    check: Callable[[str, int], None] = lambda name, batch_id: None,
) -> None:
    """One refresh of the three tables from ``uploads``, each task logged under its name and ``batch_id``.

    ``check`` is called before a task writes and may stop it by raising an error.
    """
    tasks = [
        ("ke_stage_ingest", t.raw, None, lambda: ingest(t, uploads, scheduled, days)),
        ("ke_raw_to_registry", t.curated, t.raw, lambda: curate(t, scheduled)),
        ("ke_registry_to_analysis", t.analysis, t.curated, lambda: publish(t)),
    ]
    for name, target, source, task in tasks:

        def checked(name: str = name, task: Callable[[], object] = task) -> None:
            check(name, batch_id)
            task()

        log.run(name, batch_id, scheduled, target, source, checked)
