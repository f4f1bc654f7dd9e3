"""Exact nearest vectors by integer inner product: matrix products of tiles and a merge tree.

The query set and all vectors are cut into tiles. Each pair of tiles is one matrix
product, from which only the best few per query leave the task; lists of the same
query are then merged over groups of tiles until one is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagehand.session import stored

TILE = 2048
#: Lists merged at a time.
FAN_IN = 16
SCALE = 256


def usable(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~bad


def tiles(vectors: DataFrame, count: int, size: int = TILE) -> tuple[DataFrame, int]:
    """``(width, tile, ids, vectors)`` with about ``size`` of ``count`` vectors of one width in a tile, and the number of tiles."""
    n = max(1, -(-count // size))
    width = F.size("embedding").alias("width")
    tile = F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias("tile")
    made = vectors.groupBy(width, tile).agg(F.collect_list(F.struct("vec_id", "embedding")).alias("rows"))
    return made.select("width", "tile", F.col("rows.vec_id").alias("ids"), F.col("rows.embedding").alias("vectors")), n


def matrix(column: pa.Array, row: int, width: int) -> np.ndarray:
    """One row's list of vectors, in double precision."""
    return np.asarray(column[row].values.flatten(), dtype=np.float64).reshape(-1, width)


def best_of_tiles(k: int):
    """For rows that hold a tile of queries and one of vectors: each query's ``k`` best vectors of the tile."""

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            width, tile, query_ids, queries, ids, vectors = batch.columns
            for row in range(batch.num_rows):
                w = width[row].as_py()
                asked, known = np.asarray(query_ids[row].values), np.asarray(ids[row].values)
                order = np.argsort(known)
                known = known[order]
                left = np.floor(SCALE * matrix(queries, row, w))
                right = np.floor(SCALE * matrix(vectors, row, w))[order]
                # One number for score and place, so that ties go to the smaller id.
                n = len(known)
                rank = left @ right.T * n - np.arange(n)
                rank[asked[:, None] == known] = -np.inf
                best = np.argpartition(rank, n - k, axis=1)[:, n - k :] if n > k else np.tile(np.arange(n), (len(asked), 1))
                rank = np.take_along_axis(rank, best, axis=1)
                query, place = np.nonzero(rank > -np.inf)
                best, rank = best[query, place], rank[query, place]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(best), tile[row].as_py(), np.int32)),
                        pa.array(asked[query]),
                        pa.array(known[best]),
                        pa.array(((rank + best) / n).astype(np.int64)),
                    ],
                    ["tile", "query_id", "vec_id", "score"],
                )

    return run


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best other vectors for each row that ``is_query``.

    ``vectors`` has ``vec_id`` and ``embedding``; a component x counts as
    floor(256 * x), and scores stay exact up to 2**41. Ties go to the smaller id; there
    are fewer rows if there are fewer vectors. Vectors that are null or hold null or
    non-finite components take no part, and vectors of different widths don't meet. Rows that
    repeat an id are one vector, the least of them if they differ.
    """
    good = vectors.where(usable("embedding") & F.col("vec_id").isNotNull())
    good = stored(good.groupBy("vec_id").agg(F.min("embedding").alias("embedding")), "vectors")
    asked = good.where(is_query)
    known, n = tiles(good, good.count())
    queries, _ = tiles(asked, asked.count())
    queries = queries.select("width", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
    queries = queries.withColumn("tile", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    found = (
        queries.repartition(n, "width", "tile")
        .join(known.repartition(n, "width", "tile").hint("shuffle_hash"), ["width", "tile"])
        .select("width", "tile", "query_ids", "queries", "ids", "vectors")
        .mapInArrow(best_of_tiles(k), "tile int, query_id bigint, vec_id bigint, score bigint")
    )
    while True:
        order = Window.partitionBy("query_id", "tile").orderBy(F.desc("score"), "vec_id")
        n = -(-n // FAN_IN)
        found = found.withColumn("tile", F.floor(F.col("tile") / FAN_IN)).withColumn("rank", F.row_number().over(order))
        found = found.where(F.col("rank") <= k)
        if n == 1:
            return found.select("query_id", "rank", "vec_id", "score")
