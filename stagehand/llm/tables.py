"""Small helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: What separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"
#: One word, for Spark's (Java) regular expressions.
WORD = r"[^\x20\x09-\x0D]+"


def sql_type(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """The rows of a batch as Python tuples, one row in memory at a time."""
    columns = batch.columns
    for i in range(batch.num_rows):
        yield tuple(c[i].as_py() for c in columns)


def unused(name: str, *tables: DataFrame) -> str:
    """``name``, with underscores added until no column of ``tables`` is called that."""
    taken = {c.lower() for t in tables for c in t.columns}
    while name.lower() in taken:
        name += "_"
    return name
