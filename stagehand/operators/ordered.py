"""Order-dependent operators that stay parallel when one group holds most rows.

A plain ``lag`` over ``Window.partitionBy(group).orderBy(seq)`` sends a whole
group to one task, and a running maximum over ``Window.orderBy(seq)`` sends the
whole table to one task. Both operators here cut the sequence into fixed-width
buckets (``seq div span``): the window runs per (group, bucket), so a hot group
is spread over as many tasks as it spans buckets, and the rows at bucket edges
are completed from a per-bucket summary holding one row per (group, bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SPAN = 1 << 16


def previous_in_group(
    df: DataFrame,
    group: Sequence[str],
    seq: str,
    payload: Sequence[str],
    prefix: str = "prev_",
    span: int = DEFAULT_SPAN,
) -> DataFrame:
    """Add ``prefix + c`` for each payload column: its value on the previous row of the group.

    ``seq`` is an integer column unique within a group that defines the order.
    The first row of a group gets NULLs (and ``prefix + seq`` is NULL).
    """
    group = list(group)
    cols = [seq, *payload]
    bucket = F.floor(F.col(seq) / F.lit(span)).cast("bigint")
    b = df.withColumn("_bucket", bucket)
    in_bucket = Window.partitionBy(*group, "_bucket").orderBy(seq)
    prev_struct = F.lag(F.struct(*[F.col(c) for c in cols])).over(in_bucket)
    b = b.withColumn("_prev", prev_struct)

    summary = b.groupBy(*group, "_bucket").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(seq)).alias("_last"),
        F.min(seq).alias("_first_seq"),
    )
    across = Window.partitionBy(*group).orderBy("_bucket")
    summary = summary.select(
        *group, "_bucket", "_first_seq", F.lag("_last").over(across).alias("_prev_bucket_last")
    )
    joined = b.join(summary, [*group, "_bucket"], "left")
    chosen = F.when(F.col(seq) == F.col("_first_seq"), F.col("_prev_bucket_last")).otherwise(F.col("_prev"))
    out = joined.withColumn("_chosen", chosen)
    for c in cols:
        out = out.withColumn(prefix + c, F.col(f"_chosen.{c}"))
    return out.drop("_bucket", "_prev", "_first_seq", "_prev_bucket_last", "_chosen")


def running_max_before(
    df: DataFrame, seq: str, value: str, out: str, span: int = DEFAULT_SPAN
) -> DataFrame:
    """Add ``out``: the greatest ``value`` over all rows with a smaller ``seq`` (NULL for the first row).

    Windows run per bucket of ``seq``; the maxima of earlier buckets come from a
    summary with one row per bucket, whose running maximum is computed over that
    small summary only.
    """
    bucket = F.floor(F.col(seq) / F.lit(span)).cast("bigint")
    b = df.withColumn("_bucket", bucket)
    before_in_bucket = (
        Window.partitionBy("_bucket").orderBy(seq).rowsBetween(Window.unboundedPreceding, -1)
    )
    b = b.withColumn("_in_bucket", F.max(value).over(before_in_bucket))
    per_bucket = b.groupBy("_bucket").agg(F.max(value).alias("_bucket_max"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select("_bucket", F.max("_bucket_max").over(earlier).alias("_before_bucket"))
    joined = b.join(per_bucket, "_bucket", "left")
    return joined.withColumn(out, F.greatest("_in_bucket", "_before_bucket")).drop(
        "_bucket", "_in_bucket", "_before_bucket"
    )


def running_sum(
    df: DataFrame, group: Sequence[str], seq: str, value: str, out: str, span: int = DEFAULT_SPAN
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the group's rows up to and including this one, in order of ``seq``.

    ``group`` may be empty; its columns must not be NULL.
    """
    keys = [*group, "_bucket"]
    b = df.withColumn("_bucket", F.floor(F.col(seq) / F.lit(span)).cast("bigint"))
    in_bucket = Window.partitionBy(*keys).orderBy(seq).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = b.groupBy(*keys).agg(F.sum(value).alias("_bucket_sum")).select(
        *keys, F.coalesce(F.sum("_bucket_sum").over(earlier), F.lit(0)).alias("_before_bucket")
    )
    joined = b.withColumn("_in_bucket", F.sum(value).over(in_bucket)).join(per_bucket, keys)
    return joined.withColumn(out, F.col("_in_bucket") + F.col("_before_bucket")).drop(
        "_bucket", "_in_bucket", "_before_bucket"
    )
