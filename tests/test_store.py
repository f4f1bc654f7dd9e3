import pytest
from pyspark.sql import functions as F

from stagehand.sources.store import BucketTable, cached


def _upper(source):
    """A merge that gives matched rows the source's value."""

    def merged(rows):
        joined = rows.join(source.withColumnRenamed("v", "new"), "k", "left")
        return joined.select("k", F.coalesce("new", "v").alias("v"), F.when(F.col("new").isNull(), "keep").otherwise("update").alias("_op"))

    return merged


def _files(table):
    return {f.rpartition("_bucket=")[2] for f in table.read().inputFiles()}


def test_a_merge_writes_only_the_buckets_it_changes(spark, scratch):
    table = BucketTable(spark, scratch, "k", buckets=8)
    table.commit(0, spark.range(100).select(F.col("id").cast("string").alias("k"), F.lit("old").alias("v")))
    before = _files(table)
    source = spark.createDataFrame([("7", "new")], "k string, v string")
    assert table.merge(1, source, _upper(source), offset=3) == 1
    note = table.latest()
    assert note["buckets"] == table.buckets_of(source) and note["feed_offset"] == 3 and note["noted_at"] is not None
    assert {f[0] for f in before - _files(table)} == {str(note["buckets"][0])}
    rows = {r["k"]: r["v"] for r in table.read().collect()}
    assert len(rows) == 100 and [k for k, v in rows.items() if v == "new"] == ["7"]


def test_a_merge_without_changes_keeps_all_files(spark, scratch):
    table = BucketTable(spark, scratch, "k")
    table.commit(0, spark.createDataFrame([("a", "x")], "k string, v string"))
    before = _files(table)
    source = spark.createDataFrame([], "k string, v string")
    assert table.merge(1, source, _upper(source)) == 0
    assert table.latest()["version"] == 1
    assert _files(table) == before


def test_an_unfinished_attempt_is_not_seen(spark, scratch):
    table = BucketTable(spark, scratch)
    assert table.latest() is None and table.read() is None and table.output("changes") is None
    rows = spark.createDataFrame([("a", "x")], "k string, v string")
    rows.write.parquet(f"{scratch}/staged/0-stopped")
    table.commit(0, rows, outputs={"changes": rows})
    assert table.read().count() == table.output("changes").count() == 1
    assert table.output("changes", after=0) is None


def test_an_empty_table_has_its_columns(spark, scratch):
    table = BucketTable(spark, scratch, "k")
    table.commit(0, spark.createDataFrame([], "k string, v string"))
    assert table.read().columns == ["k", "v"] and table.read().count() == 0


@pytest.mark.parametrize("stops_in", ["_publish", "_note"])
def test_a_batch_that_stopped_half_way_is_finished(spark, scratch, monkeypatch, stops_in):
    """It stops before the rows are replaced, or after that but before the batch is noted as done."""
    table = BucketTable(spark, scratch, "k")
    table.commit(0, spark.createDataFrame([("a", "x"), ("b", "x")], "k string, v string"))
    source = spark.createDataFrame([("a", "new")], "k string, v string")
    note = table._note

    def stop(*args):
        if args[0] == "due":
            return note(*args)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(table, stops_in, stop)
        with pytest.raises(RuntimeError, match="stopped"):
            table.merge(1, source, _upper(source), outputs=lambda rows: {"changes": rows})
    again = BucketTable(spark, scratch, "k")
    assert again.is_committed(1) and again.latest()["version"] == 1
    assert sorted(map(tuple, again.read().collect())) == [("a", "new"), ("b", "x")]
    assert again.output("changes", after=0).where("_op = 'update'").count() == 1


def test_unchanged_notes_are_fetched_once(spark, scratch):
    table = BucketTable(spark, scratch, "k")
    rows = spark.createDataFrame([("a", "x")], "k string, v string")
    table.commit(0, rows)
    assert table.latest()["version"] == 0
    spark.sparkContext.setJobGroup(scratch, "looks at the notes")
    assert table.is_committed(0) and not table.is_committed(1) and table.latest()["version"] == 0 and table.next_version() == 1
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup(scratch)
    BucketTable(spark, scratch, "k").commit(1, rows)
    assert table.latest()["version"] == 1


def test_what_is_kept_for_several_passes_has_few_partitions_when_small(spark):
    rows = spark.range(100).withColumnRenamed("id", "k")
    with cached(rows.hint("merge").join(rows, "k", "full_outer")) as kept:
        assert kept.count() == 100 and kept.rdd.getNumPartitions() == 1


def test_rows_are_written_once_and_read_as_they_were(spark, scratch):
    table = BucketTable(spark, scratch, "k")
    table.commit(0, spark.range(100).select(F.col("id").cast("string").alias("k"), F.lit("old").alias("v")))
    before = table.read()
    source = spark.range(100).select(F.col("id").cast("string").alias("k"), F.lit("new").alias("v"))
    assert table.merge(1, source, _upper(source)) == 100
    assert {r["v"] for r in before.collect()} == {"old"} and {r["v"] for r in table.read().collect()} == {"new"}
    written = spark.read.option("recursiveFileLookup", "true").schema("k string, v string").parquet(scratch)
    assert written.where("v = 'new'").count() == 100
