"""Scores how good a text is, with subword embeddings learned from labelled documents.

Words, pairs of neighbouring words and character n-grams are hashed into buckets that
each have a small learned vector. A document is the mean of its vectors, and a softmax
layer over that mean gives the probability of the good label. Both are trained together
by stochastic gradient descent on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
BLOCK = 1 << 16
_POWERS = np.cumprod(np.r_[1, np.full(BLOCK, 0x9E3779B97F4A7C15 | 1, np.uint64)].astype(np.uint64))
_INVERSE = np.cumprod(np.r_[1, np.full(BLOCK, pow(0x9E3779B97F4A7C15 | 1, -1, 1 << 64), np.uint64)].astype(np.uint64))


def buckets(text: str) -> Iterator[np.ndarray]:
    """Bucket numbers of all features of a text, in blocks of 64 KB.

    A pair of words is hashed by the difference of their hashes: all repeated words
    share one bucket, whatever the word.
    """
    data = np.frombuffer(text.encode(), np.uint8)
    for at in range(0, len(data), BLOCK):
        block = data[at : at + BLOCK]
        wide = block.astype(np.uint32)
        for n in (3, 4):
            if len(block) >= n:
                grams = wide[: len(wide) - n + 1].copy()
                for i in range(1, n):
                    grams |= wide[i : len(wide) - n + 1 + i] << np.uint32(8 * i)
                grams *= np.uint32(0x9E3779B1)
                yield grams >> np.uint32(16)
        inside = np.r_[False, block > 32, False]
        starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(~inside[1:] & inside[:-1])
        sums = np.r_[np.uint64(0), np.cumsum((block + np.uint64(1)) * _POWERS[: len(block)], dtype=np.uint64)]
        words = (sums[ends] - sums[starts]) * _INVERSE[starts] * np.uint64(0xD6E8FEB86659FD93)
        yield (words >> np.uint64(48)).astype(np.uint32)
        yield ((words[1:] - words[:-1]) >> np.uint64(48)).astype(np.uint32)


def feature_counts(docs: DataFrame) -> DataFrame:
    """``(doc_id, label, buckets, counts)`` of each text, of no more than ``BUCKETS`` entries however long it is."""

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            found = []
            for text in batch.column("text"):
                counts = np.zeros(BUCKETS, np.int64)
                for part in buckets(text.as_py() or ""):
                    counts += np.bincount(part, minlength=BUCKETS)
                found.append((np.flatnonzero(counts), counts[counts > 0]))
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[:2],
                    pa.array([x for x, _ in found], pa.list_(pa.int32())),
                    pa.array([x for _, x in found], pa.list_(pa.int32())),
                ],
                ["doc_id", "label", "buckets", "counts"],
            )

    kept = docs.select(F.col("doc_id").cast("bigint"), F.col("label").cast("int"), "text")
    return kept.mapInArrow(run, "doc_id bigint, label int, buckets array<int>, counts array<int>")


def train(examples: pa.Table, dims: int = 8, epochs: int = 6, rate: float = 0.5, seed: int = 0) -> np.ndarray:
    """Learns from rows of ``feature_counts``; returns each bucket's part of the log-odds, then the bias.

    After training a bucket's vector only matters through its product with the
    softmax layer, so one number for each bucket is all that scoring needs.
    """
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (BUCKETS, dims))
    layer, bias = random.normal(0, 0.1, (dims, 2)), np.zeros(2)
    examples = examples.sort_by("doc_id").combine_chunks()  # whatever order the tasks ended in
    columns = [examples.column(c) for c in ("buckets", "counts", "label")]
    docs = [(np.asarray(b.values), np.asarray(c.values), y.as_py()) for b, c, y in zip(*columns, strict=True)]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in random.permutation(len(docs)):
            features, counts, label = docs[i]
            share = counts / max(1, counts.sum())
            mean = share @ vectors[features]
            odds = np.exp((z := mean @ layer + bias) - z.max())
            error = odds / odds.sum()
            error[label] -= 1
            # A feature's share of a text is small, so its vector takes larger steps than the layer.
            vectors[features] -= np.outer(share, 20 * step * (layer @ error))
            layer -= step * np.outer(mean, error)
            bias -= step * error
    return np.r_[vectors @ (layer[:, 1] - layer[:, 0]), bias[1] - bias[0]].astype(np.float32)


def learn(docs: DataFrame, labels: DataFrame, max_rows: int = 4000) -> np.ndarray:
    """A model from ``docs(doc_id, text)`` and ``labels(doc_id, label)`` with labels 0 and 1.

    It is fitted to the ``max_rows`` labelled rows whose ids hash lowest; their texts are
    read whole. Rows without a label or id don't count. Without any label every score is
    a half.
    """
    order = F.xxhash64("doc_id"), F.col("doc_id")
    known = labels.where("label IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "label")
    sample = known.orderBy(*order).limit(max_rows)
    return train(feature_counts(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")).toArrow())


def score(text: Column | str, model: np.ndarray) -> Column:
    """Probability of label 1 for each text; a null text is an empty one, which has the bias alone."""

    def one(text: str) -> float:
        total, n = 0.0, 0
        for part in buckets(text):
            total += float(model[part].sum(dtype=np.float64))
            n += len(part)
        return 1 / (1 + np.exp(-(total / max(1, n) + float(model[-1]))))

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array([one(t.as_py() or "") for t in texts], pa.float64())

    return scores(text)
