"""Model completions that are kept, so that no call is made twice.

A model is any function that takes a list of chat messages (dicts with ``role`` and
``content``) and returns its reply. It runs inside Spark tasks, so it must be picklable
and reach its service from the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Model = Callable[[list[dict]], str]
Call = Callable[[DataFrame], DataFrame]


def completed(inputs: DataFrame, key: list[str], call: Call, path: str) -> DataFrame:
    """``inputs`` with ``response`` and ``model_error``; calls are made only for keys that ``path`` lacks.

    ``call`` adds the two columns to the rows it is given. What it returns is appended to
    the table at ``path``. A failed call stays on its row and is made again next time.
    """
    spark = inputs.sparkSession
    columns = [*key, "response", "model_error"]
    try:
        answered = spark.read.parquet(path).where("model_error IS NULL").select(*key)
        new = inputs.join(answered, key, "left_anti")
    except AnalysisException:  # nothing has been stored yet
        new = inputs
    call(new.dropDuplicates(key)).select(*columns).write.mode("append").parquet(path)
    result = F.max_by(F.struct("response", "model_error"), F.col("model_error").isNull()).alias("_r")
    replies = spark.read.parquet(path).groupBy(*key).agg(result).select(*key, "_r.*")
    return inputs.join(replies, key, "left")


def calling(model: Model) -> Call:
    """Sends the ``messages`` of each row to ``model``; an exception becomes the row's ``model_error``."""

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            replies, errors = [], []
            for messages in batch.column("messages").to_pylist():
                try:
                    reply, error = model(messages), None
                except Exception as e:  # one failed call doesn't stop the others
                    reply, error = None, str(e) or type(e).__name__
                replies.append(reply)
                errors.append(error)
            yield pa.RecordBatch.from_arrays(
                [batch.column("prompt"), pa.array(replies, pa.string()), pa.array(errors, pa.string())],
                ["prompt", "response", "model_error"],
            )

    return lambda rows: rows.select("prompt", "messages").mapInArrow(run, "prompt string, response string, model_error string")
