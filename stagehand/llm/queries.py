"""The operators applied to the tables of a warehouse folder, one row per document, vector or query.

Every function reads its whole table and reduces the operator's output to ids,
counts and digests, which are small enough to compare between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagehand.llm import (
    bpe,
    chat_format,
    decontamination,
    line_dedup,
    mixing,
    pii,
    quality,
    simhash,
    topk_search,
    toxicity,
    vector_dedup,
)
from stagehand.sources.tables import read_table

#: The kinds whose spans depend on the text alone.
PLAIN_KINDS = pii.KINDS[:4]


def held_out() -> Column:
    """Whether a document's labels are kept for measuring a model instead of training it."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is a good one."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality.score("text", quality.learn(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~held_out()).select("doc_id", F.col("toxic").alias("label"))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity.score("text", *toxicity.learn(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's near duplicates of the same label: their number and the smallest id among them."""
    return vector_dedup.near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    return topk_search.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that five or more of them share: line counts and a digest of what stays."""
    kept = line_dedup.drop_repeated_lines(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def formatted_chats(conversations: DataFrame) -> DataFrame:
    """Every conversation formatted and read back: its turns, and the text that a model learns to write."""
    chats = chat_format.message_records(conversations).select(
        "conv_id", chat_format.segments(chat_format.canonical_turns("record")).alias("segments")
    )
    chats = chats.withColumn("formatted", F.array_join("segments.text", ""))
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: chat_format.unescaped(s["text"])), "")
    turns = chat_format.parsed(F.col("formatted"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chats.select("conv_id", turns.alias("turns"), learned.alias("learned"), "formatted").select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"),
    )


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Documents encoded and decoded again: number of tokens and digests of the ids and the decoded text."""
    encode, decode = bpe.tokenizer(spark)
    ids = read_table(spark, folder, "documents").select("doc_id", encode("text").alias("ids"))
    return ids.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decode("ids"), 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the smallest id among its near duplicates."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix by source weights takes of each document."""
    return mixing.mix_report(read_table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts by kind, the places of all of it, and a digest of the plain kinds'."""

    def places(spans: Column) -> Column:
        place = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
        return F.array_join(F.transform(spans, place), ",")

    found = read_table(spark, folder, "documents").select("doc_id", pii.personal_data("text").alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    plain = F.filter("found", lambda s: s["kind"].isin(*PLAIN_KINDS))
    return found.select(
        "doc_id", *map(count, PLAIN_KINDS), F.sha2(places(plain), 256).alias("base_sha256"), places(F.col("found")).alias("spans")
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items: words inside them, and a digest of the items' ids."""
    found = decontamination.find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    ids = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
