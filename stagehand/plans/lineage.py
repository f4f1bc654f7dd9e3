"""Where the values of the curated table come from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagehand.operators.flatten import flatten
from stagehand.operators.ordered import DEFAULT_SPAN, running_sum
from stagehand.plans.history import PLACES, document_order
from stagehand.plans.raw_reports import raw_table, with_doc
from stagehand.plans.registry_reports import registry
from stagehand.plans.stage_reports import uploads_log
from stagehand.schemas import KEY, TRACKED_COLUMNS
from stagehand.session import stored
from stagehand.sources import stage as S

#: A place where a value was stated. Greater ones count: staged before raw, then the later one.
PLACE = "struct<staged: boolean, seq: decimal(31,0), modified: timestamp_ntz, file_name: string, doc_no: bigint>"


def stated(records: DataFrame, place: Column, held: bool = False) -> DataFrame:
    """``(registration_number, field, value, place, held)`` for every tracked value that isn't null, as text."""
    values = [F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("value")) for c in TRACKED_COLUMNS]
    rows = records.select(KEY, place.cast(PLACE).alias("place"), F.lit(held).alias("held"), F.inline(F.array(*values)))
    return rows.where(F.col(KEY).isNotNull() & F.col("value").isNotNull())


def value_sources(curated: DataFrame, staged: DataFrame, loaded: DataFrame, span: int = DEFAULT_SPAN * PLACES) -> DataFrame:
    """For every distinct value that ``curated`` holds of a business, the last document that stated it.

    ``staged`` holds typed documents with ``file_name`` and ``seq``, a number that orders
    them (see :func:`document_order`); ``loaded`` those of the raw table with
    ``file_name`` and ``s3_last_modified``, which count where no staged one has the value.
    ``n_later`` is the number of the business's staged documents after the source, which
    no longer stated the value; it counts all of them if the source isn't staged.

    Held and stated values meet in one grouping, which is partly done before the shuffle,
    so a business with very many documents needs no join of its own.
    """
    numbered = running_sum(staged.where(F.col(KEY).isNotNull()).withColumn("one", F.lit(1)), [KEY], "seq", "one", "doc_no", span)
    no_time, no_number = F.lit(None).cast("timestamp_ntz"), F.lit(None).cast("bigint")
    values = (
        stated(curated, F.lit(None), held=True)
        .unionByName(stated(numbered, F.struct(F.lit(True), "seq", no_time, "file_name", "doc_no")))
        .unionByName(stated(loaded, F.struct(F.lit(False), no_number, "s3_last_modified", "file_name", no_number)))
    )
    found = values.groupBy(KEY, "field", "value").agg(F.max("place").alias("place"), F.max("held").alias("held")).where("held")
    totals = staged.groupBy(KEY).agg(F.count("*").alias("n_docs"))
    return found.join(totals, KEY, "left").select(
        KEY,
        "field",
        "value",
        F.when(F.col("place.staged"), "stage").when(~F.col("place.staged"), "raw").otherwise("none").alias("source"),
        F.floor(F.expr(f"place.seq div {PLACES}")).cast("bigint").alias("upload_id"),
        "place.file_name",
        (F.coalesce("n_docs", F.lit(0)) - F.coalesce("place.doc_no", F.lit(0))).alias("n_later"),
    )


def value_lineage(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every value in the curated table with the file that last stated it, or ``none`` if no file did."""
    docs = flatten(S.upload_documents(uploads_log(spark, warehouse)), keep=["upload_id", "doc_index", "file_name"])
    staged = stored(docs.select(KEY, *TRACKED_COLUMNS, "file_name", document_order().alias("seq")), "documents")
    loaded = flatten(with_doc(raw_table(spark, warehouse)), keep=["file_name", "s3_last_modified"])
    return value_sources(registry(spark, warehouse), staged, loaded)
