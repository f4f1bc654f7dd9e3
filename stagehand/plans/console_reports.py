"""Reports over the question console's logs: sessions, inputs, routing and model replies.

The console is re-aimed at tables: instead of one person typing at a prompt,
every logged session is processed in parallel. The model is whatever produced
``model_replies``; these reports read its recorded completions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagehand.functions import text as T
from stagehand.plans.completions import completed
from stagehand.session import scratch_path
from stagehand.sources.tables import read_table


def questions_log(spark: SparkSession, warehouse: str) -> DataFrame:
    """The question log with repeated deliveries of a (session, turn) removed."""
    return read_table(spark, warehouse, "agent_questions").dropDuplicates(["session_id", "turn"])


def replies_log(spark: SparkSession, warehouse: str) -> DataFrame:
    """Recorded model replies, one per (session, turn, attempt)."""
    return read_table(spark, warehouse, "model_replies").dropDuplicates(["session_id", "turn", "attempt"])


def column_catalog(spark: SparkSession, warehouse: str) -> DataFrame:
    """Described columns of the country tables, one row per (table, position)."""
    return read_table(spark, warehouse, "column_catalog").dropDuplicates(["table_name", "position"])


def schema_texts(catalog: DataFrame) -> DataFrame:
    """Per table: column count and the 'NAME (TYPE)' lines in position order, newline-joined."""
    per_table = catalog.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("n_columns"),
        F.array_sort(
            F.collect_list(F.struct("position", F.format_string("%s (%s)", "column_name", "data_type").alias("line")))
        ).alias("_lines"),
    )
    return per_table.select(
        "table_name", "n_columns", F.array_join(F.transform("_lines", lambda x: x["line"]), "\n").alias("schema_text")
    )


def schema_text(spark: SparkSession, warehouse: str) -> DataFrame:
    """The schema description given to the model for every described country table."""
    return schema_texts(column_catalog(spark, warehouse))


def route(questions: DataFrame, schemas: DataFrame, suffix: str = "_DATA") -> DataFrame:
    """Resolve each question's country code to ``<CC>_DATA`` and attach its schema text.

    ``schemas`` is :func:`schema_texts` of the column catalog: one row per
    described table, a fixed-size catalog, so it is broadcast.
    """
    country = T.country_code(F.col("country_input"))
    valid = country.rlike("^[A-Z]{2}$")
    q = questions.withColumn("country", country).withColumn(
        "table_name", F.when(valid, F.concat(country, F.lit(suffix)))
    )
    s = F.broadcast(schemas.select(F.col("table_name").alias("_t"), F.col("schema_text").alias("_schema")))
    joined = q.join(s, q["table_name"] == s["_t"], "left")
    status = (
        F.when(F.col("table_name").isNull(), "invalid_code")
        .when(F.col("_t").isNull(), "table_not_found")
        .otherwise("ok")
    )
    return joined.withColumn("status", status).withColumn(
        "schema_text", F.when(F.col("status") == "ok", F.col("_schema"))
    ).drop("_t", "_schema")


def route_questions(spark: SparkSession, warehouse: str) -> DataFrame:
    """Each logged input's country table and schema text, or why it cannot be routed."""
    q = read_table(spark, warehouse, "agent_questions")
    routed = route(q, schema_texts(column_catalog(spark, warehouse)))
    return routed.select("session_id", "turn", "country", "table_name", "status", "schema_text")


def session_memory_limits(spark: SparkSession, warehouse: str) -> DataFrame:
    """How many past results each session remembers, from what the user typed."""
    s = read_table(spark, warehouse, "agent_sessions")
    limit = T.memory_limit(F.col("memory_input"))
    return s.select(
        "session_id", limit.alias("memory_limit"), F.greatest(limit, F.lit(0).cast("bigint")).alias("memory_size")
    )


def classify_inputs(questions: DataFrame) -> DataFrame:
    """Add ``text`` (stripped input) and ``kind`` ('question', 'change' or 'exit')."""
    text = T.strip(F.col("question"))
    return questions.withColumn("text", text).withColumn("kind", T.console_kind(F.col("text")))


def console_inputs(spark: SparkSession, warehouse: str) -> DataFrame:
    """Each logged console input classified as a question, a country change or an exit."""
    q = classify_inputs(read_table(spark, warehouse, "agent_questions"))
    return q.select("session_id", "turn", "text", "kind")


def with_sql(replies: DataFrame) -> DataFrame:
    return replies.withColumn("sql", T.extract_sql(F.col("reply")))


def extract_sql(spark: SparkSession, warehouse: str) -> DataFrame:
    """The SQL statement pulled from every model reply."""
    return with_sql(read_table(spark, warehouse, "model_replies")).select("session_id", "turn", "attempt", "sql")


def sql_statement_census(spark: SparkSession, warehouse: str) -> DataFrame:
    """Distinct generated statements and how often, by how many sessions and repairs."""
    r = with_sql(read_table(spark, warehouse, "model_replies")).where(F.col("sql").isNotNull())
    return r.groupBy("sql").agg(
        F.count(F.lit(1)).alias("n_replies"),
        F.countDistinct("session_id").alias("n_sessions"),
        F.count(F.when(F.col("attempt") == 2, 1)).alias("n_repairs"),
    )


def session_activity(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per session: inputs, questions, country changes, exit and duration."""
    from stagehand.plans.task_reports import seconds_between

    q = classify_inputs(read_table(spark, warehouse, "agent_questions").dropDuplicates())
    per = q.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n_inputs"),
        F.count(F.when(F.col("kind") == "question", 1)).alias("n_questions"),
        F.count(F.when(F.col("kind") == "change", 1)).alias("n_changes"),
        F.max((F.col("kind") == "exit").cast("int")).alias("_exit"),
        F.max("asked_at").alias("last_asked_at"),
    )
    s = read_table(spark, warehouse, "agent_sessions")
    j = s.join(per, "session_id", "left")
    zero = F.lit(0).cast("bigint")
    return j.select(
        "session_id",
        F.coalesce("n_inputs", zero).alias("n_inputs"),
        F.coalesce("n_questions", zero).alias("n_questions"),
        F.coalesce("n_changes", zero).alias("n_changes"),
        F.coalesce(F.col("_exit") == 1, F.lit(False)).alias("exited"),
        "last_asked_at",
        seconds_between("started_at", "ended_at").alias("duration_s"),
    )


def answerable_questions(spark: SparkSession, warehouse: str) -> DataFrame:
    """Distinct logged inputs that are questions routed to an existing table."""
    q = classify_inputs(questions_log(spark, warehouse))
    routed = route(q, schema_texts(column_catalog(spark, warehouse)))
    return routed.where((F.col("kind") == "question") & (F.col("status") == "ok"))


def recorded_completions(inputs: DataFrame, replies: DataFrame, attempt: int = 1) -> DataFrame:
    """Look up each input's completion in the recorded replies (the stand-in model).

    Adds ``response`` and ``model_error``; an input with no recorded reply gets
    the error 'no reply recorded' and does not stop the others.
    """
    r = replies.where(F.col("attempt") == attempt).select(
        "session_id", "turn", F.col("reply").alias("response"), F.col("error").alias("_err"), F.lit(1).alias("_has")
    )
    j = inputs.join(r, ["session_id", "turn"], "left")
    return j.withColumn(
        "model_error", F.when(F.col("_has").isNull(), F.lit("no reply recorded")).otherwise(F.col("_err"))
    ).drop("_err", "_has")


def generate_sql_batch(spark: SparkSession, warehouse: str, path: str | None = None) -> DataFrame:
    """One completion per routed question, kept in the table at ``path`` (by default a fresh one).

    The recorded replies stand in for the model.
    """
    inputs = answerable_questions(spark, warehouse).select("session_id", "turn")
    replies = replies_log(spark, warehouse)
    path = path or scratch_path(spark, "completions")
    return completed(inputs, ["session_id", "turn"], lambda new: recorded_completions(new, replies), path)


# Plain SQL (DuckDB dialect) stating what the reports below compute, over the tables as views.

SCHEMA_TEXT_SQL = """
WITH c AS (SELECT DISTINCT table_name, position, column_name, data_type FROM column_catalog)
SELECT table_name, count(*) AS n_columns,
       string_agg(column_name || ' (' || data_type || ')', chr(10) ORDER BY position) AS schema_text
FROM c GROUP BY table_name
"""
