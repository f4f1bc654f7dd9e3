"""The history that the curated table overwrites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagehand.operators.flatten import flatten
from stagehand.operators.ordered import DEFAULT_SPAN, previous_in_group, running_sum
from stagehand.operators.upsert import tracked_changed
from stagehand.plans.stage_reports import uploads_log
from stagehand.schemas import KEY, TRACKED_COLUMNS
from stagehand.session import stored
from stagehand.sources import stage as S

#: Documents are ordered by upload, then by place in it: room for 2^31 documents in each upload.
PLACES = 1 << 31


def document_order() -> Column:
    """The number that orders staged documents, ``upload_id * PLACES + doc_index``; a decimal, so that any id fits."""
    return F.col("upload_id").cast("decimal(19,0)") * F.lit(PLACES).cast("decimal(10,0)") + F.col("doc_index")


def states(docs: DataFrame, span: int = DEFAULT_SPAN * PLACES) -> DataFrame:
    """The states that each business went through in ``docs``, with their validity.

    ``docs`` holds the registration number, the tracked columns, ``last_modified`` and
    ``seq``, a number that orders the documents. A document that differs from the one
    before it in a tracked column starts a state. A business with very many documents is
    spread over tasks by ranges of ``seq``.
    """
    numbered = running_sum(docs.withColumn("_one", F.lit(1)), [KEY], "seq", "_one", "_doc_no", span)
    compared = previous_in_group(numbered, [KEY], "seq", TRACKED_COLUMNS, "prev_", span)
    starts = compared.where(F.col("prev_seq").isNull() | tracked_changed("prev_", ""))
    starts = starts.select(KEY, *TRACKED_COLUMNS, "_one", "_doc_no", "seq", (-F.col("seq")).alias("back"), F.col("last_modified").alias("valid_from"))
    starts = running_sum(starts, [KEY], "seq", "_one", "state_no", span)
    starts = previous_in_group(starts, [KEY], "back", ["valid_from", "_doc_no"], "next_", span)
    totals = docs.groupBy(KEY).agg(F.count("*").alias("_n_docs"))
    return starts.join(totals, KEY).select(
        KEY, "state_no", "valid_from", F.col("next_valid_from").alias("valid_to"), F.col("next_back").isNull().alias("is_current"),
        (F.coalesce("next__doc_no", F.col("_n_docs") + 1) - F.col("_doc_no")).alias("n_documents"), *TRACKED_COLUMNS,
    )


def business_history(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every state that each business went through in the staged documents, in order of arrival."""
    docs = flatten(S.upload_documents(uploads_log(spark, warehouse)), keep=["upload_id", "doc_index", "last_modified"])
    keyed = docs.where(F.col(KEY).isNotNull()).select(KEY, *TRACKED_COLUMNS, "last_modified", document_order().alias("seq"))
    return states(stored(keyed, "documents"))
