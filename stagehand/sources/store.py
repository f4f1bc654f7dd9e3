"""Parquet tables that jobs update batch by batch, in buckets of a key.

A batch writes the new rows of the buckets that changed and its other outputs, such as change
rows, to folders of its own, notes that they are due, and notes that it is done. From then on its
folder holds these buckets. A batch that stopped in between is finished from its note before the next
one starts, and a replayed one finds that it is done already. The notes also
hold the offset consumed upstream, and further jobs follow a table by reading them as a stream.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

NOTE = (
    "version bigint, feed_offset bigint, rows string, buckets array<int>, outputs map<string,string>, noted_at timestamp_ntz"
)
BUCKET = "_bucket"
BATCH = "batch"
#: Enough for tables of a few gigabytes; give large ones a bucket for each gigabyte or so.
BUCKETS = 8
#: Up to so many buckets, every task writes to all of them. With more, that would make too many small files, and the rows are sorted out first.
UNSORTED_BUCKETS = 16


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` kept for several passes and released afterwards, in as many partitions as its size asks for."""
    conf, adaptive = df.sparkSession.conf, "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    before = conf.get(adaptive, None)
    conf.set(adaptive, "true")
    try:
        df = df.persist()
    finally:
        conf.unset(adaptive) if before is None else conf.set(adaptive, before)
    try:
        yield df
    finally:
        df.unpersist()


def one_row(spark: SparkSession, ddl: str, values: dict) -> DataFrame:
    """A DataFrame of a single row, made without Python workers."""
    row = F.from_json(F.lit(json.dumps(values, default=str)), ddl)
    return spark.range(0, 1, 1, 1).select(row.alias("r")).select("r.*")


class BucketTable:
    """The table below ``root``. With ``key`` its rows lie in ``buckets`` partitions by the key's hash.

    Columns, key and number of buckets must stay the same for the life of a table, and one
    job at a time may write it. A bucket is the unit of rewriting, so their number should
    grow with the table. A DataFrame read from the table keeps showing it as it was then.
    """

    def __init__(self, spark: SparkSession, root: str, key: str | None = None, buckets: int = BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.buckets = buckets
        self._finished = False
        self._noted: tuple[set[str], list[dict]] = set(), []
        self._schema: StructType | None = None

    def _notes(self) -> list[dict]:
        """All notes, the newest batch first and its 'done' before its 'due'. They are fetched anew only when files were added."""
        try:
            notes = self.spark.read.schema(f"{NOTE}, step string").parquet(f"{self.root}/notes")
        except AnalysisException:
            return []
        files = set(notes.inputFiles())
        if files != self._noted[0]:
            found = [r.asDict() for r in notes.coalesce(1).collect()]
            self._noted = files, sorted(found, key=lambda n: (-n["version"], n["step"]))
        return self._noted[1]

    def _note(self, step: str, note: dict) -> None:
        one_row(self.spark, NOTE, note).write.mode("append").parquet(f"{self.root}/notes/step={step}")

    def _columns(self) -> StructType:
        if self._schema is None:
            self._schema = self.spark.read.parquet(f"{self.root}/columns").schema
        return self._schema

    def latest(self) -> dict | None:
        """The note of the newest batch that is done, or None for a table without any."""
        return next((n for n in self._notes() if n["step"] == "done"), None)

    def finish(self) -> None:
        """Finish a batch that an earlier run left half-way. Only the table's writer may do this."""
        if self._finished:
            return
        newest = next(iter(self._notes()), None)
        if newest is not None and newest["step"] == "due":
            self._publish(newest)
        self._finished = True

    def is_committed(self, version: int) -> bool:
        """Whether the writer has done a batch already."""
        self.finish()
        return any(n["version"] == version for n in self._notes())

    def next_version(self) -> int:
        self.finish()
        return self.latest()["version"] + 1

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int") if self.key else F.lit(0)

    def buckets_of(self, df: DataFrame) -> list[int]:
        """The buckets that the keys of ``df`` belong to."""
        return [r[0] for r in df.select(self.bucket()).distinct().collect()]

    def read(self, buckets: Collection[int] | None = None) -> DataFrame | None:
        """The table's rows, or those of some buckets; None if there is no table yet."""
        if self.latest() is None:
            return None
        held = self._held()
        rows = self._rows([f"{BATCH}={batch}" for batch in held])
        current = []
        for folder in {f.rpartition("/rows/")[2].rpartition("/")[0] for f in rows.inputFiles()}:
            batch, bucket = folder.removeprefix(f"{BATCH}=").split(f"/{BUCKET}=")
            if int(bucket) not in held[batch] and (buckets is None or int(bucket) in buckets):
                current.append(folder)
        return (self._rows(sorted(current)) if current else rows.limit(0)).drop(BATCH, BUCKET)

    def _held(self) -> dict[str, set[int]]:
        """The batches whose folders hold rows of the table, each with the buckets that later batches replaced."""
        held, replaced = {}, set()
        for note in self._notes():
            if note["step"] == "done" and note["rows"]:
                if note["buckets"] is None:
                    return held | {note["rows"]: replaced}
                if not replaced.issuperset(note["buckets"]):
                    held[note["rows"]] = replaced
                    replaced = replaced.union(note["buckets"])
        return held

    def _rows(self, folders: list[str]) -> DataFrame:
        schema = StructType([*self._columns(), StructField(BATCH, StringType()), StructField(BUCKET, IntegerType())])
        reader = self.spark.read.schema(schema).option("basePath", f"{self.root}/rows")
        return reader.parquet(*[f"{self.root}/rows/{f}" for f in folders])

    def output(self, name: str, after: int | None = None) -> DataFrame | None:
        """What the batches after version ``after`` wrote under ``name``; None if they wrote nothing."""
        done = [n for n in self._notes() if n["step"] == "done" and (after is None or n["version"] > after)]
        return self._written({n["outputs"][name] for n in done if name in n["outputs"]})

    def noted_output(self, notes: DataFrame, name: str) -> DataFrame | None:
        """What the batches of some notes wrote under ``name``."""
        return self._written({r[0] for r in notes.select(F.col("outputs")[name].alias("p")).where("p IS NOT NULL").collect()})

    def _written(self, paths: set[str]) -> DataFrame | None:
        return self.spark.read.parquet(*[f"{self.root}/{p}" for p in paths]) if paths else None

    def follow(self) -> DataFrame:
        """The notes of finished batches as a stream, for jobs that take the table's outputs further."""
        return self.spark.readStream.schema(NOTE).parquet(f"{self.root}/notes/step=done")

    def commit(
        self, version: int, table: DataFrame, offset: int | None = None,
        outputs: dict[str, DataFrame] | None = None, buckets: Iterable[int] | None = None,
    ) -> None:
        """Make ``table`` the table's rows, together with the other outputs.

        With ``buckets``, ``table`` holds the new rows of these buckets only and the
        others stay as they are.
        """
        self.finish()
        attempt = f"{version}-{uuid.uuid4().hex[:12]}"
        if not self._notes():
            table.limit(0).write.mode("overwrite").parquet(f"{self.root}/columns")
        note: dict = {
            "version": int(version), "feed_offset": offset, "rows": None, "outputs": {},
            "buckets": None if buckets is None else list(buckets), "noted_at": dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
        }
        for name, rows in (outputs or {}).items():
            note["outputs"][name] = f"{name}/{attempt}"
            rows.write.parquet(f"{self.root}/{note['outputs'][name]}")
        if note["buckets"] != []:
            note["rows"] = attempt
            rows = table.withColumn(BUCKET, self.bucket())
            if self.buckets > UNSORTED_BUCKETS:
                rows = rows.hint("rebalance", BUCKET)
            rows.write.partitionBy(BUCKET).parquet(f"{self.root}/rows/{BATCH}={attempt}")
        self._finished = False
        self._note("due", note)
        self._publish(note)
        self._finished = True

    def _publish(self, note: dict) -> None:
        """From here on the batch's rows are those of its buckets. Doing it again changes nothing."""
        self._note("done", note)

    def merge(
        self, version: int, source: DataFrame, merged: Callable[[DataFrame], DataFrame], offset: int | None = None,
        outputs: Callable[[DataFrame], dict[str, DataFrame]] | None = None, touched: Collection[int] | None = None,
    ) -> int:
        """Commit a keyed merge of ``source`` and return how many rows it changed.

        ``merged`` takes the rows of the buckets that ``source`` has keys in and returns
        them after the merge, with ``_op`` ('keep' for an unchanged row). Only buckets
        with changes are written. ``outputs`` derives the other outputs from that result.
        ``touched`` are the buckets of ``source``, if they are known already.
        """
        self.finish()
        current = self.read(buckets=self.buckets_of(source) if touched is None else touched)
        with cached(merged(current)) as rows:
            counts = rows.where("_op != 'keep'").groupBy(self.bucket().alias(BUCKET)).count().collect()
            changed = [r[BUCKET] for r in counts]
            table = rows.where(self.bucket().isin(changed)).select(*current.columns)
            self.commit(version, table, offset, outputs(rows) if outputs else None, changed)
        return sum(r["count"] for r in counts)
