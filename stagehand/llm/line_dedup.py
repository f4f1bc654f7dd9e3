"""Removes lines that repeat across many documents, against an index of sorted runs.

The index works like a log-structured merge tree: every batch of documents adds one
sorted run of line digests, a full level of runs is merged into one run of the next
level, and keys that the runs have already settled are anti-joined away before a
batch adds its own. A corpus that grows by batches therefore never rewrites the
whole index.
"""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from stagehand.llm.tables import SPACES, rows, sql_type, unused
from stagehand.session import scratch_path, stored


def line_digest(line: str, min_chars: int) -> bytes | None:
    """128-bit digest of a line's key (outer white space off, A-Z lower-cased); None for short keys."""
    key = line.strip(SPACES)
    return xxhash.xxh3_128_digest(key.encode().lower()) if len(key) >= min_chars else None


class LineRuns:
    """Levelled sorted runs of ``(line, n_docs, last_doc)``, one row per line and run.

    Every run is a table in the same buckets by line, each bucket one sorted file. A new
    batch is joined with the runs bucket by bucket; runs are only shuffled to compact them.
    """

    def __init__(self, spark: SparkSession, min_docs: int, fan_in: int = 3):
        self.spark = spark
        self.min_docs = min_docs
        self.fan_in = fan_in
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []  # the runs' folders

    def counted(self) -> DataFrame:
        """All runs merged: in how many documents each line occurs, and the last of them."""
        return self._merged([run for level in self.levels for run in level])

    def unsettled(self, new: DataFrame) -> DataFrame:
        """The lines of a batch without those that a run has settled.

        A line is settled once enough documents hold it and a document at least as
        late as this batch's keeps it; this batch then has nothing to add to it.
        """
        for run in (run for level in self.levels for run in level):
            settled = self.spark.table(self._table(run)).where(F.col("n_docs") >= self.min_docs)
            settled = settled.select(F.col("line").alias("known"), F.col("last_doc").alias("keeper"))
            same = F.col("line") == F.col("known")
            new = new.join(settled.hint("merge"), same & (F.col("keeper") >= F.col("last_doc")), "left_anti")
        return new

    def add(self, lines: DataFrame) -> None:
        """Add a batch of ``(line, doc_id)``, one row per document and line."""
        new = lines.groupBy("line").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))
        self._push(0, self.unsettled(new))

    def close(self) -> None:
        """Take the runs out of the catalog."""
        for run in (run for level in self.levels for run in level):
            self.spark.sql(f"DROP TABLE {self._table(run)}")
        self.levels = []

    def _push(self, level: int, run: DataFrame) -> None:
        if level == len(self.levels):
            self.levels.append([])
        path = scratch_path(self.spark, "line_run")
        in_buckets = run.repartition(self.buckets, "line").write.bucketBy(self.buckets, "line").sortBy("line")
        in_buckets.option("path", path).saveAsTable(self._table(path))
        self.levels[level].append(path)
        if len(self.levels[level]) == self.fan_in:
            full, self.levels[level] = self.levels[level], []
            self._push(level + 1, self._merged(full))
            for old in full:
                self.spark.sql(f"DROP TABLE {self._table(old)}")

    @staticmethod
    def _table(run: str) -> str:
        return run.rsplit("/", 1)[1].replace("-", "_")

    def _merged(self, runs: list[str]) -> DataFrame:
        # Read as plain files: over a union of bucketed tables Spark leaves out a shuffle that the sums need.
        plain = self.spark.read.schema(self.spark.table(self._table(runs[0])).schema).parquet(*runs)
        return plain.groupBy("line").agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))


def latest_first(docs: DataFrame, batches: int) -> Column:
    """The batch of each ``doc_id``: ranges of numbers, greatest first, or even parts of other ids."""
    if not isinstance(docs.schema["doc_id"].dataType, NumericType):
        return F.pmod(F.xxhash64("doc_id"), F.lit(batches)).cast("int")
    first, last = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    width = ((last or 0) - (first or 0)) // batches + 1
    return F.coalesce(F.floor((F.lit(last) - F.col("doc_id")) / width), F.lit(batches - 1)).cast("int")


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 4, fan_in: int = 3
) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, plus ``n_lines`` (before) and ``n_dropped``.

    A line whose key has ``min_chars`` code points or more and occurs in ``min_docs``
    documents or more stays only in the document with the largest ``doc_id``. The
    documents enter the index in ``batches`` ranges of ``doc_id``, latest first.

    A null text is one empty line. Rows that repeat a ``doc_id`` count as documents
    of their own and share its decisions; rows without one never keep a repeated
    line that a document with an id holds. Columns named like a result are replaced.
    """

    def digests(parts):
        for batch in parts:
            ids, no_ids, lines = [], [], []
            for doc_id, text, no_id in rows(batch):
                found = {line_digest(line, min_chars) for line in (text or "").split("\n")} - {None}
                ids += [doc_id] * len(found)
                no_ids += [no_id] * len(found)
                lines += found
            columns = [pa.array(lines, pa.binary()), pa.array(ids, batch.schema.field(0).type), pa.array(no_ids, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["line", "doc_id", "no_id"])

    @F.arrow_udf("struct<text: string, n_lines: bigint, n_dropped: bigint>")
    def without(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        out = []
        for text, gone in zip(texts, repeated, strict=True):
            lines = (text.as_py() or "").split("\n")
            gone = set(gone.as_py() or ())
            kept = [x for x in lines if line_digest(x, min_chars) not in gone] if gone else lines
            out.append({"text": "\n".join(kept), "n_lines": len(lines), "n_dropped": len(lines) - len(kept)})
        return pa.array(out, pa.struct({"text": pa.string(), "n_lines": pa.int64(), "n_dropped": pa.int64()}))

    spark = docs.sparkSession
    # Rows without an id share one decision for each line, so their texts can stand in for ids.
    without_id = F.when(F.col("doc_id").isNull(), F.xxhash64("text"))
    lines = (
        docs.select("doc_id", "text", without_id.alias("no_id"))
        .mapInArrow(digests, f"line binary, doc_id {sql_type(docs, 'doc_id')}, no_id bigint")
        .withColumn("part", latest_first(docs, batches))
    )
    lines = stored(lines, "lines")
    runs = LineRuns(spark, min_docs, fan_in)
    for part in range(batches):
        runs.add(lines.where(F.col("part") == part))
    # Read from a table, this side needs no grouping, so Spark can split the join at a line that fills much of the corpus.
    repeated = stored(runs.counted().where(F.col("n_docs") >= min_docs), "repeated-lines")
    runs.close()
    at, no_id, gone, kept = (unused(name, docs) for name in ("at", "no_id", "gone", "kept"))
    dropped = (
        lines.join(repeated, "line")
        .where(~F.col("doc_id").eqNullSafe(F.col("last_doc")))
        .groupBy(F.col("doc_id").alias(at), F.col("no_id").alias(no_id))
        .agg(F.collect_set("line").alias(gone))
    )
    same = F.col("doc_id").eqNullSafe(F.col(at)) & without_id.eqNullSafe(F.col(no_id))
    whole = docs.join(dropped, same, "left").withColumn(kept, without("text", gone))
    return whole.withColumns({c: F.col(f"{kept}.{c}") for c in ("text", "n_lines", "n_dropped")}).drop(at, no_id, gone, kept)
