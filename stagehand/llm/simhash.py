"""Groups near-duplicate documents by SimHash fingerprints that differ in at most two bits.

Two fingerprints that differ in two bits have a half of 32 bits in which they differ
in at most one. Every half is therefore indexed 32 times, each time with another bit
left out: fingerprints within the distance agree on at least one such variant, so an
equality match finds them all and the full distance is then checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagehand.llm.tables import rows, sql_type
from stagehand.operators.components import connected_components
from stagehand.session import stored

MAX_BITS = 2
#: Groups of up to this many rows are compared together, larger ones one by one.
SMALL = 32
BITS = np.uint64(1) << np.arange(64, dtype=np.uint64)


def fingerprint(text: str, words: int = 3) -> int:
    """64-bit SimHash: a bit is set if it is set in over half of the hashes of all word shingles."""
    tokens = text.encode().lower().split()
    if not tokens:
        return 0
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(min(words, len(tokens)))), strict=False))
    hashes = (xxhash.xxh64_intdigest(s, 42) for s in shingles)
    total, ones = 0, np.zeros(64, np.int64)
    while len(part := np.fromiter(islice(hashes, 1 << 15), np.uint64)):
        total += len(part)
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(BITS[2 * ones > total].sum())


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` for each row; a null text has fingerprint zero, as one without words."""

    def run(parts):
        for batch in parts:
            ids, found = [], []
            for doc_id, text in rows(batch):
                ids.append(doc_id)
                found.append(fingerprint(text or "", words))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, batch.schema.field(0).type), pa.array(np.array(found, np.uint64).view(np.int64))],
                ["doc_id", "fingerprint"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {sql_type(docs, 'doc_id')}, fingerprint bigint")


def close_in_group(prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs of one group's distinct fingerprints within the distance.

    A large group is searched by flipping bits and looking the results up, which
    takes time in proportion to its size.
    """
    n = len(prints)
    varying = BITS[(np.bitwise_or.reduce(prints) & ~np.bitwise_and.reduce(prints) & BITS) > 0]
    flips = [*varying, *(a | b for a, b in combinations(varying, 2))] if n > 500 else []
    if n > len(flips) > 0:
        order = np.argsort(prints)
        ranked = prints[order]
        for flip in flips:
            at = np.minimum(np.searchsorted(ranked, ranked ^ flip), n - 1)
            hit = np.flatnonzero((ranked[at] == ranked ^ flip) & (ranked < ranked ^ flip))
            yield order[hit], order[at[hit]]
    else:
        for step in range(1, n):
            hit = np.flatnonzero(np.bitwise_count(prints[:-step] ^ prints[step:]) <= MAX_BITS)
            yield hit, hit + step


def _links(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of documents to link, from rows sorted by ``variant``; groups may span batches."""
    schema = pa.schema({"a": pa.int64(), "b": pa.int64()})

    def links(variant, prints, ids):
        starts = np.flatnonzero(np.r_[True, variant[1:] != variant[:-1]])
        sizes = np.diff(np.r_[starts, len(variant)])
        found = []
        small = np.repeat(sizes <= SMALL, sizes)
        for step in range(1, min(SMALL, sizes.max(initial=0))):
            same = (variant[:-step] == variant[step:]) & small[step:]
            hit = np.flatnonzero(same & (np.bitwise_count(prints[:-step] ^ prints[step:]) <= MAX_BITS))
            found.append((hit, hit + step))
        for start, size in zip(starts[sizes > SMALL], sizes[sizes > SMALL], strict=True):
            found += [(a + start, b + start) for a, b in close_in_group(prints[start : start + size])]
        if not found:
            return pa.RecordBatch.from_pylist([], schema)
        a, b = (np.concatenate(x) for x in zip(*found, strict=True))
        # A pair with an equal half meets in all 32 variants of it: keep the first.
        half = np.where(variant[a] >> 32 < 32, prints[a] ^ prints[b], (prints[a] ^ prints[b]) >> np.uint64(32))
        once = ((half & np.uint64(0xFFFFFFFF)) > 0) | ((variant[a] >> 32) % 32 == 0)
        return pa.RecordBatch.from_arrays([pa.array(ids[a[once]]), pa.array(ids[b[once]])], schema=schema)

    held: list[np.ndarray] = []
    for batch in parts:
        if not batch.num_rows:
            continue
        new = [np.asarray(c) for c in batch.columns]
        new[1] = new[1].view(np.uint64)
        held = [np.concatenate(x) for x in zip(held, new, strict=True)] if held else new
        whole = np.searchsorted(held[0], held[0][-1])  # the last group may go on in the next batch
        if whole:
            yield links(*(x[:whole] for x in held))
            held = [x[whole:] for x in held]
    if held:
        yield links(*held)


def fingerprint_links(distinct: DataFrame) -> DataFrame:
    """``(a, b)``: pairs of ``first`` among rows ``(fingerprint, first)`` whose fingerprints are within the distance."""
    half = "IF(bit < 32, fingerprint & 4294967295L, shiftrightunsigned(fingerprint, 32))"
    variants = distinct.withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(63)))).select(
        F.expr(f"({half} & ~shiftleft(1L, bit % 32)) | shiftleft(CAST(bit AS BIGINT), 32)").alias("variant"),
        "fingerprint",
        F.col("first").cast("bigint"),
    )
    return variants.repartition("variant").sortWithinPartitions("variant").mapInArrow(_links, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, words: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for each row of ``docs``.

    Fingerprints of ``words``-word shingles link at two or fewer differing bits;
    ``component_id`` is the smallest ``doc_id`` reachable over links. Equal
    fingerprints are folded before the search, so exact copies cost nothing there.
    Texts without words share fingerprint zero and link like any other. Rows without
    a ``doc_id`` take the component of documents with the same fingerprint, or null.
    """
    prints = stored(fingerprints(docs, words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).where("first IS NOT NULL")
    groups = connected_components(fingerprint_links(distinct))
    named = distinct.join(groups, F.col("first") == F.col("node"), "left").select(
        F.col("fingerprint").alias("_print"), F.coalesce("component", "first").alias("component_id")
    )
    named = stored(named, "groups")  # so that the join below can be split at a fingerprint with very many copies
    return prints.join(named, F.col("fingerprint") == F.col("_print"), "left").drop("_print")
