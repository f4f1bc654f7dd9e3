"""Prepares a corpus for training: five stages, each written as a table and read by the next.

Toxic documents go, lines that many documents share stay in one of them, one document of
each group of near duplicates stays, sources are mixed to their weights, and the result
is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagehand.llm import bpe, line_dedup, mixing, simhash, toxicity
from stagehand.llm.queries import held_out
from stagehand.llm.tables import unused
from stagehand.session import stored
from stagehand.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below a half for toxicity; the labels of a fifth are left for measuring it."""
    labels = read_table(spark, sf_dir, "labels").where(~held_out()).select("doc_id", F.col("toxic").alias("label"))
    score = toxicity.score("text", *toxicity.learn(docs, labels))
    return docs.where(score < 0.5)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, less the lines that they share with four or more others."""
    kept = line_dedup.drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.char_length("text").cast("bigint")).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates: that with the smallest id, or one without an id if none has any.

    Rows are numbered, since ids may be missing or repeated; a hash of the row decides between equal ids.
    """
    row, digest = unused("row", docs), unused("digest", docs)
    numbered = docs.withColumns({digest: F.xxhash64(*docs.columns), row: F.monotonically_increasing_id()})
    numbered = stored(numbered, "numbered")
    groups = simhash.near_duplicate_groups(numbered.select(F.col(row).alias("doc_id"), "text"))
    rows = numbered.select(F.col(row).alias("row"), "doc_id", F.col(digest).alias("digest"))
    members = groups.select(F.col("doc_id").alias("row"), "component_id").join(rows, "row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "digest", "row")).alias("first")
    kept = members.groupBy("component_id").agg(first).select("first.row")
    # The rows to drop are few, so the texts need not be dealt out again to find them.
    others = rows.join(kept, "row", "left_anti").select(F.col("row").alias(row))
    return numbered.join(others, row, "left_anti").select(docs.columns)


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in the order of the mix, repeated where a source is smaller than its share."""
    return mixing.mixed(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids in place of its text."""
    encode, _ = bpe.tokenizer(spark)
    return docs.select("doc_id", "source", encode("text").alias("ids")).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("near dedup", without_near_duplicates),
    ("source mix", mixed_by_source),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a warehouse folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
