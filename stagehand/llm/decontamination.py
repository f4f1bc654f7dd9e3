"""Finds passages of benchmark items in documents, with one Aho-Corasick automaton.

An item's passages are all runs of ten consecutive words. The automaton reads numbers
of words instead of letters: a document is normalised and split once, every word that no
passage has is number 0, and one scan reports all passages. Places are mapped back to the
original text.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import groupby, repeat
from operator import or_

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from stagehand.llm.tables import rows, sql_type, unused
from stagehand.session import stored

#: What each byte of UTF-8 becomes: A-Z lower case, other ASCII except digits and a-z a space.
LETTERS = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
WORD = re.compile(rb"[0-9A-Za-z\x80-\xFF]+")
SPAN = "struct<start: int, end: int>"


def normalised(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text: runs of letters and digits, A-Z in lower case."""
    return (text or b"").translate(LETTERS).split()


class Passages:
    """An automaton over ``(passage, item)`` pairs; a passage is a string of normalised words.

    It travels as the pairs alone and is built by each worker process that scans with it.
    """

    def __init__(self, pairs: Iterable[tuple[bytes, object]]):
        self.pairs = [*pairs]

    @cached_property
    def automaton(self) -> tuple[dict[bytes, int], ahocorasick.Automaton]:
        """The numbers of the words, and the automaton over them."""
        items, numbers = defaultdict(list), {}
        for passage, item in self.pairs:
            items[passage].append(item)
        automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for passage, found in items.items():
            key = tuple(numbers.setdefault(w, len(numbers) + 1) for w in passage.split())
            automaton.add_word(key, (len(key), found))
        automaton.make_automaton()
        return numbers, automaton

    def scan(self, text: bytes | None) -> tuple[bytearray, set]:
        """For each word of a text whether it lies in a passage, and the items that have one there."""
        words, items = normalised(text), set()
        hit = bytearray(len(words))
        if self.pairs and words:
            numbers, automaton = self.automaton
            for last, (size, found) in automaton.iter(tuple(map(numbers.get, words, repeat(0)))):
                hit[last + 1 - size : last + 1] = b"\1" * size
                items.update(found)
        return hit, items


def places(text: bytes, hit: bytearray) -> Iterator[dict[str, int]]:
    """Start and end, in code points of the original text, of each run of words that are hit."""
    at = chars = 0
    for found, run in groupby(zip(hit, WORD.finditer(text), strict=True), lambda pair: pair[0]):
        if found:
            run = [m for _, m in run]
            start = chars + len(text[at : run[0].start()].decode())
            chars = start + len(text[run[0].start() : run[-1].end()].decode())
            at = run[-1].end()
            yield {"start": start, "end": chars}


def benchmark_passages(benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Distinct ``(passage, item_id)``: all runs of ``size`` words, or an item's fewer words as one passage."""

    def windows(batches):
        for batch in batches:
            passages, ids = [], []
            for item, text in rows(batch):
                words = normalised(text)
                found = {b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} - {b""}
                passages += found
                ids += [item] * len(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(passages, pa.binary()), pa.array(ids, batch.schema.field(0).type)], ["passage", "item_id"]
            )

    texts = benchmark.select("item_id", F.col("text").cast("binary"))
    return texts.mapInArrow(windows, f"passage binary, item_id {sql_type(benchmark, 'item_id')}").distinct()


def _scanner(shared: Broadcast, found_type: str, last: bool) -> Callable[..., Column]:
    """A function of (text, words hit before, items found before) that scans texts with one automaton."""
    arrow_type = to_arrow_type(DataType.fromDDL(found_type))

    @F.arrow_udf(found_type)
    def scan(texts: pa.Array, hits: pa.Array, items: pa.Array) -> pa.Array:
        out = []
        for text, before, known in zip(texts, hits, items, strict=True):
            text = text.as_py() or b""
            hit, found = shared.value.scan(text)
            if before := before.as_py():
                hit = bytearray(map(or_, hit, before))
            listed = sorted({*(known.as_py() or ()), *found} - {None})
            spans = [*places(text, hit)] if last and 1 in hit else []
            out.append({"n_words": len(hit), "n_hit": sum(hit), "hit": None if last else bytes(hit), "spans": spans, "items": listed})
        return pa.array(out, arrow_type)

    return scan


def find_passages(docs: DataFrame, benchmark: DataFrame, size: int = 10, block_pairs: int = 200_000) -> DataFrame:
    """``docs`` with the benchmark passages that ``text`` holds.

    Adds ``n_words``; ``n_hit``, the words inside any passage; ``spans``, where these lie in the
    text (code points, one span for words in a row); and ``items``, the ``item_id`` of every item
    that has a passage there. Columns with these names are replaced.

    The automaton is broadcast, so it holds at most about ``block_pairs`` pairs of a passage and an
    item. A larger benchmark is dealt into several automata, and each one reads all documents.

    Null and empty texts have no words. An item without words has no passages, repeated items count
    once, and an item without an id marks words but isn't listed.
    """
    pairs = stored(benchmark_passages(benchmark, size), "passages")
    n_blocks = math.ceil(pairs.count() / block_pairs) or 1
    item_type = sql_type(benchmark, "item_id")
    found_type = f"struct<n_words: bigint, n_hit: bigint, hit: binary, spans: array<{SPAN}>, items: array<{item_type}>>"
    found = unused("found", docs)
    docs = docs.withColumn(found, F.lit(None).cast(found_type))
    for block in range(n_blocks):
        part = pairs.where(F.pmod(F.xxhash64("passage", "item_id"), F.lit(n_blocks)) == block)
        shared = docs.sparkSession.sparkContext.broadcast(Passages(map(tuple, part.collect())))
        last = block == n_blocks - 1
        scan = _scanner(shared, found_type, last)
        docs = docs.withColumn(found, scan(F.col("text").cast("binary"), F.col(f"{found}.hit"), F.col(f"{found}.items")))
        if not last:  # so that no worker needs two automata at once
            docs = stored(docs, "scanned")
    return docs.withColumns({c: F.col(f"{found}.{c}") for c in ("n_words", "n_hit", "spans", "items")}).drop(found)
