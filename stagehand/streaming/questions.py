"""Answering questions that arrive as a stream, with each session's memory kept across batches.

Every micro-batch answers its new turns with the same steps as the batch
replay (routing, recorded completion, extraction, run, one repair) and appends
them to a table of answered turns. A turn's memory is the last N
remembered turns of its session before it, so it is computed over the answered
turns of the sessions present in the batch (earlier batches included), which
makes the final answers equal to the batch replay whatever the batch
boundaries. A replayed batch finds its version committed and is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stagehand.plans.questions import answer_turns, with_memory
from stagehand.sources.store import BucketTable
from stagehand.sources.tables import read_table
from stagehand.streaming.pipeline import run_stream

ANSWER_COLUMNS = (
    "session_id", "turn", "kind", "country", "table_name", "status", "text", "final_sql",
    "final_outcome", "attempts", "n_rows", "preview", "error", "remembered",
)


def start_question_answering(
    spark: SparkSession, questions: DataFrame, warehouse: str, root: str, checkpoint: str, trigger=None
) -> StreamingQuery:
    """Answer a streamed question log (``agent_questions`` rows) into the table at ``root``."""
    table = BucketTable(spark, root)
    sessions = read_table(spark, warehouse, "agent_sessions")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if table.is_committed(batch_id) or batch.isEmpty():
            return
        answered = answer_turns(spark, warehouse, questions=batch).select(*ANSWER_COLUMNS)
        previous = table.read()
        if previous is not None:
            earlier = previous.select(*ANSWER_COLUMNS).join(answered.select("session_id").distinct(), "session_id", "left_semi")
            fresh = answered.join(previous.select("session_id", "turn"), ["session_id", "turn"], "left_anti")
            pool = earlier.unionByName(fresh)
            keep = previous.join(answered.select("session_id").distinct(), "session_id", "left_anti")
        else:
            pool, keep = answered, None
        remembered = with_memory(pool, sessions).select(*ANSWER_COLUMNS, "memory")
        out = remembered if keep is None else keep.unionByName(remembered)
        table.commit(batch_id, out)

    return run_stream(questions, handle, checkpoint, trigger, "question_answering")


def read_answers(spark: SparkSession, root: str) -> DataFrame:
    return BucketTable(spark, root).read()
