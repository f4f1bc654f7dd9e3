"""Mixes the sources of a corpus to target weights by weighted fair queueing.

Every source sends its documents, shuffled, through its own queue. A document
finishes at the virtual time at which its source has sent that many words for its
target; sorting all documents by that time and cutting at the total budget gives
each source its share at any point of the mix. A source that is smaller than its
target is sent again, up to ``MAX_REPEATS`` times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagehand.llm.tables import WORD, unused
from stagehand.session import stored

MAX_REPEATS = 3
#: Running totals are summed in ranges: so many of a source's shuffled documents, and of one unit of virtual time.
RANGES = 1 << 12


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1)) -> DataFrame:
    """``(source, source_size, target)``: every source's words and its share of the words of all.

    ``weights`` go to the sources by code point, null last, over and over. A target
    stops at ``MAX_REPEATS`` times its source; the excess is shared by weight among
    the others until none is above. There is one row for each source, which is all
    that the windows here sort.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = per_source.withColumn("weight", F.get(cycle, place % len(weights))).withColumn(
        "cap", F.lit(float(MAX_REPEATS)) * F.col("source_size")
    )
    # Sources reach their caps in the order of cap over weight. While those before one
    # are full, a unit of weight is worth ``level``; the first source that this leaves
    # under its cap fixes the level; for those after it the quotient only falls.
    order = Window.orderBy((F.col("cap") / F.col("weight")).asc(), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = weighed.withColumn("level", left / weight_left)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    return levels.select(
        "source", "source_size", F.least("cap", F.max(fits).over(every) * F.col("weight")).alias("target")
    )


def finish_times(sizes: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """One row for each document and repeat with its virtual ``finish`` time.

    A source's running total is a sum within a range of the shuffled order and the
    totals of the ranges before it, so that no source is sorted in one task.
    """
    shuffled = sizes.withColumn("_at", F.xxhash64(F.lit(seed), "doc_id")).withColumn(
        "_range", F.floor((F.col("_at") / 2.0**64 + 0.5) * RANGES)
    )
    ranges = shuffled.groupBy("source", "_range").agg(F.sum("size").alias("_sum"))
    earlier = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        ranges.withColumn("_before", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)))
        .join(targets.withColumnRenamed("source", "_of"), F.col("source").eqNullSafe(F.col("_of")))
        .select(F.col("source").alias("_source"), F.col("_range").alias("_r"), "_before", "source_size", "target")
    )
    within = Window.partitionBy("source", "_range").orderBy("_at", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    sent = F.col("_before") + F.col("_within") + F.col("repeat") * F.col("source_size")
    return (
        shuffled.withColumn("_within", F.sum("size").over(within))
        .join(ranges, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_range") == F.col("_r")))
        .withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1))))
        .select("doc_id", "source", "size", "repeat", F.when(F.col("target") > 0, sent / F.col("target")).alias("finish"))
    )


def cut_at_budget(queue: DataFrame, budget: float) -> DataFrame:
    """The first rows of ``queue`` by finish time whose sizes add up to no more than ``budget``.

    Totals of ranges of time show in which one the budget ends; only that one is
    sorted. All time beyond twice the length of the mix is one range.
    """
    timed = queue.withColumn("_range", F.least(F.floor(F.col("finish") * RANGES), F.lit(2 * RANGES)))
    running = F.sum("_sum").over(Window.orderBy("_range"))
    over = (
        timed.groupBy("_range").agg(F.sum("size").alias("_sum")).withColumn("_total", running).where(F.col("_total") > budget)
    )
    last = over.orderBy("_range").select("_range", F.col("_total") - F.col("_sum")).first()
    if last is None:
        return queue
    order = Window.orderBy("finish", "source", "doc_id", "repeat")
    edge = timed.where(F.col("_range") == last[0]).withColumn("_total", last[1] + F.sum("size").over(order))
    return timed.where(F.col("_range") < last[0]).select(queue.columns).unionByName(
        edge.where(F.col("_total") <= budget).select(queue.columns)
    )


def mix_plan(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), seed: int = 0
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What a mix of ``docs`` takes, without moving any text: three tables.

    ``(doc_id, source, size)`` of every document, what ``source_targets`` returns, and
    ``(doc_id, source, size, repeat, finish)`` for each time a document is taken. A document's size is its
    number of words, 0 for a null text; documents without words are taken whenever
    their turn comes. Rows that repeat a ``doc_id`` within a source are one document
    and are taken together. The order depends on ``seed`` and the ids alone.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    sizes = docs.select("doc_id", "source", size.alias("size")).groupBy("doc_id", "source").agg(F.sum("size").alias("size"))
    sizes = stored(sizes, "sizes")
    targets = stored(source_targets(sizes, weights), "targets")
    queue = stored(finish_times(sizes, targets, seed).where("finish IS NOT NULL"), "queue")
    budget = sizes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    return sizes, targets, cut_at_budget(queue, budget)


def mix_report(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), seed: int = 0) -> DataFrame:
    """For every document its ``size``, its source's ``source_size`` and ``target``, and the words ``taken`` of it."""
    sizes, targets, taken = mix_plan(docs, weights, seed)
    words = taken.groupBy(F.col("doc_id").alias("_id"), F.col("source").alias("_of")).agg(F.sum("size").alias("taken"))
    targets = targets.withColumnRenamed("source", "_source")
    same = sizes["doc_id"].eqNullSafe(words["_id"]) & sizes["source"].eqNullSafe(words["_of"])
    return (
        sizes.join(words, same, "left")
        .join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .select("doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
    )


def mixed(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), seed: int = 0) -> DataFrame:
    """The rows of ``docs`` in the order of the mix, each as often as the mix takes it."""
    _, _, taken = mix_plan(docs, weights, seed)
    at, of, finish = (unused(name, docs) for name in ("at", "of", "finish"))
    taken = taken.select(F.col("doc_id").alias(at), F.col("source").alias(of), F.col("finish").alias(finish))
    same = F.col("doc_id").eqNullSafe(F.col(at)) & F.col("source").eqNullSafe(F.col(of))
    return docs.join(taken, same).orderBy(finish, at).select(docs.columns)
