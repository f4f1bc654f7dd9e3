"""What a table declaration imposes on rows: declared types, defaults, NOT NULL and a key.

Parquet enforces none of these, so rows are conformed before they are written:
columns are cast to their declared types (a value that cannot be cast becomes
NULL), omitted columns take their default, and rows breaking NOT NULL or
repeating the key are reported instead of failing the write.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def conform(
    df: DataFrame,
    schema: StructType,
    defaults: Mapping[str, Column] | None = None,
    not_null: Sequence[str] = (),
    key: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Return (rows, violations).

    ``rows`` has exactly ``schema``'s columns and types. ``violations`` holds one
    row per problem: ``rule`` ('not_null' or 'duplicate_key'), ``column`` and
    ``detail`` (the key as JSON for duplicates, with its row count).
    """
    defaults = defaults or {}
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            c = F.col(field.name).try_cast(field.dataType)
        else:
            c = defaults.get(field.name, F.lit(None)).cast(field.dataType)
        cols.append(c.alias(field.name))
    rows = df.select(*cols)
    nulls = [
        rows.where(F.col(c).isNull()).select(
            F.lit("not_null").alias("rule"), F.lit(c).alias("column"),
            F.to_json(F.struct(*[F.col(k) for k in key])).alias("detail") if key else F.lit(None).cast("string").alias("detail"),
        )
        for c in not_null
    ]
    violations = None
    for part in nulls:
        violations = part if violations is None else violations.unionByName(part)
    if key:
        dup = rows.groupBy(*key).count().where(F.col("count") > 1).select(
            F.lit("duplicate_key").alias("rule"), F.lit(",".join(key)).alias("column"),
            F.format_string("%s x%d", F.to_json(F.struct(*[F.col(k) for k in key])), F.col("count")).alias("detail"),
        )
        violations = dup if violations is None else violations.unionByName(dup)
    if violations is None:
        violations = df.sparkSession.createDataFrame([], "rule string, column string, detail string")
    return rows, violations
