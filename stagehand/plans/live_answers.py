"""Answering questions with a model that the caller brings, each prompt sent once.

The recorded replies of :mod:`stagehand.plans.questions` give way to live ones here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagehand.plans.completions import Model, calling, completed
from stagehand.plans.questions import answer_turns, prompts, repair_prompt, with_memory
from stagehand.session import stored
from stagehand.sources.tables import read_table

TURN = ["session_id", "turn"]
REPLIES = "session_id bigint, turn bigint, attempt int, reply string, error string"


def answer_with_model(
    spark: SparkSession, warehouse: str, questions: DataFrame, model: Model, completions: str
) -> DataFrame:
    """Answers ``questions`` (rows like ``agent_questions``) with ``model``; columns as in ``answer_turns``.

    Sessions advance together, turn by turn, since a prompt holds the session's earlier
    answers. A statement that fails is sent back once for repair. ``completions`` is the
    table of replies by a digest of what was asked, which later runs reuse.
    """
    sessions = read_table(spark, warehouse, "agent_sessions")

    def replies(rows: DataFrame, messages: str, attempt: int, *told: str) -> DataFrame:
        prompt = F.sha2(F.to_json(F.struct(F.lit(attempt).alias("attempt"), *told)), 256)
        asked = rows.select(*TURN, F.col(messages).alias("messages"), prompt.alias("prompt"))
        done = completed(asked, ["prompt"], calling(model), completions)
        found = done.select(*TURN, F.lit(attempt).alias("attempt"), F.col("response").alias("reply"), F.col("model_error").alias("error"))
        return stored(found, "replies")

    def answers(batch: DataFrame, given: DataFrame) -> DataFrame:
        return stored(answer_turns(spark, warehouse, questions=batch, replies=given), "answers")

    earlier = None
    for turn in sorted(r[0] for r in questions.select("turn").distinct().collect()):
        batch = questions.where(F.col("turn") == turn)
        routed = answers(batch, spark.createDataFrame([], REPLIES))
        session = routed if earlier is None else earlier.unionByName(routed)
        asked = with_memory(session, sessions).where((F.col("turn") == turn) & (F.col("kind") == "question") & (F.col("status") == "ok"))
        first = replies(prompts(asked), "messages", 1, "messages")
        tried = answers(batch, first)
        failed = tried.where("outcome = 'error'").withColumn("error_text", F.col("first_error"))
        # Spark numbers columns anew in each error text, so a repair is known by its statement instead.
        second = replies(repair_prompt(failed), "repair_messages", 2, "table_name", "schema_text", "sql")
        both = first.unionByName(second)
        repaired = answers(batch.join(failed.select(*TURN), TURN, "left_semi"), both)
        done = tried.where("outcome IS NULL OR outcome != 'error'").unionByName(repaired)
        earlier = done if earlier is None else earlier.unionByName(done)
    return earlier
