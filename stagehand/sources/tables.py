"""Reading the pipeline's tables from a warehouse folder of ``<name>.parquet`` entries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """Read table ``name`` (a Parquet file or folder) from ``warehouse``."""
    return spark.read.parquet(f"{warehouse.rstrip('/')}/{name}.parquet")


def next_midnight(df: DataFrame, column: str) -> dt.datetime | None:
    """Start of the day after the greatest value of ``column``: the 'as of' time of a batch.

    Runs one small aggregate (a single scalar comes back to the driver).
    """
    row = df.agg(F.max(column).alias("m")).first()
    if row is None or row["m"] is None:
        return None
    last = row["m"]
    return dt.datetime(last.year, last.month, last.day) + dt.timedelta(days=1)


def ts_literal(value: dt.datetime | str):
    """A ``timestamp_ntz`` literal column for a fixed instant (one per statement)."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")
