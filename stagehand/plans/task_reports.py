"""Monitoring reports over the run history of the scheduled pipeline jobs (``task_runs``).

The run log holds one row per scheduled run of a handful of jobs, so it stays
small however large the data grows; ranking it over one ordered partition is
therefore bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagehand.sources.tables import read_table

RUN_COLUMNS = (
    "run_id", "name", "batch_id", "scheduled_time", "query_start_time", "completed_time",
    "state", "n_inserted", "n_updated", "error_message",
)


def seconds_between(start, end):
    """Seconds from ``start`` to ``end`` with fraction, as double (timestamp_ntz safe)."""
    return F.expr(f"timestampdiff(MICROSECOND, {start}, {end})").cast("double") / F.lit(1e6)


def run_history(runs: DataFrame, limit: int | None = None) -> DataFrame:
    """Runs newest scheduled first, with a 1-based position; ties by run_id descending."""
    order = [F.col("scheduled_time").desc(), F.col("run_id").desc()]
    if limit is not None:
        runs = runs.orderBy(*order).limit(limit)
    position = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    return runs.select(position.alias("position"), *RUN_COLUMNS)


def task_history(spark: SparkSession, warehouse: str, limit: int | None = None) -> DataFrame:
    """Task run history, newest scheduled run first."""
    return run_history(read_table(spark, warehouse, "task_runs"), limit)


def failure_streaks(runs: DataFrame) -> DataFrame:
    """Maximal stretches of consecutive FAILED runs per task in batch order.

    Gaps and islands: within a task, a failed run's batch position minus its
    position among failed runs is constant along a streak.
    """
    by_task = Window.partitionBy("name").orderBy("batch_id", "run_id")
    failed = F.col("state") == "FAILED"
    ranked = runs.select(
        "name", "batch_id", "scheduled_time", "error_message", "state",
        F.row_number().over(by_task).alias("_pos"),
    ).where(failed)
    ranked = ranked.withColumn(
        "_island", F.col("_pos") - F.row_number().over(Window.partitionBy("name").orderBy("_pos"))
    )
    return ranked.groupBy("name", "_island").agg(
        F.min("batch_id").alias("first_batch_id"),
        F.max("batch_id").alias("last_batch_id"),
        F.count(F.lit(1)).alias("n_failures"),
        F.min_by("scheduled_time", "_pos").alias("first_scheduled"),
        F.max_by("error_message", "_pos").alias("last_error"),
    ).drop("_island")


def task_failure_streaks(spark: SparkSession, warehouse: str) -> DataFrame:
    """Stretches of consecutive failed runs per task."""
    return failure_streaks(read_table(spark, warehouse, "task_runs"))


def task_run_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per task: runs by outcome, rows written and run durations."""
    runs = read_table(spark, warehouse, "task_runs")
    duration = F.when(
        F.col("query_start_time").isNotNull() & F.col("completed_time").isNotNull(),
        seconds_between("query_start_time", "completed_time"),
    )
    return runs.groupBy("name").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count(F.when(F.col("state") == "SUCCEEDED", 1)).alias("n_succeeded"),
        F.count(F.when(F.col("state") == "FAILED", 1)).alias("n_failed"),
        F.count(F.when(F.col("state") == "SKIPPED", 1)).alias("n_skipped"),
        F.coalesce(F.sum("n_inserted"), F.lit(0)).cast("bigint").alias("rows_inserted"),
        F.coalesce(F.sum("n_updated"), F.lit(0)).cast("bigint").alias("rows_updated"),
        F.avg(duration).alias("avg_duration_s"),
        F.max(duration).alias("max_duration_s"),
    )


# Plain SQL (DuckDB dialect) stating what the reports below compute, over the tables as views.

TASK_RUN_SUMMARY_SQL = """
SELECT name, count(*) AS n_runs,
       count(*) FILTER (WHERE state = 'SUCCEEDED') AS n_succeeded,
       count(*) FILTER (WHERE state = 'FAILED') AS n_failed,
       count(*) FILTER (WHERE state = 'SKIPPED') AS n_skipped,
       coalesce(sum(n_inserted), 0) AS rows_inserted, coalesce(sum(n_updated), 0) AS rows_updated,
       avg((epoch_us(completed_time) - epoch_us(query_start_time)) / 1e6) AS avg_duration_s,
       max((epoch_us(completed_time) - epoch_us(query_start_time)) / 1e6) AS max_duration_s
FROM task_runs GROUP BY name
"""

TASK_HISTORY_SQL = """
SELECT row_number() OVER (ORDER BY scheduled_time DESC, run_id DESC) AS position, *
FROM task_runs
"""
