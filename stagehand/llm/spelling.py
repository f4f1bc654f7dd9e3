"""Groups spelling variants: words one edit apart, and the much more frequent form each one stands for.

The pairs are what the composition of three machines accepts: the vocabulary's minimal
acceptor, a transducer that makes exactly one edit, and the acceptor again. The vocabulary is
sorted once by its words and once by the words read backwards, and cut into shards. Two words
that differ in their second half agree up to there, so they lie near each other in the first
order, all others in the second. A task composes the acceptor of one shard with that of the
words whose edits can lead into it.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched, chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagehand.llm.tables import rows
from stagehand.session import stored

FORWARD, BACKWARD = ">", "<"
BATCH = 10_000


class Acceptor:
    """The minimal acceptor of sorted, distinct words. It numbers the words in their order.

    ``edges[state]`` maps a letter to the next state and the number of words that come before
    those behind it; ``final`` tells whether a word ends in a state.
    """

    def __init__(self, words: Iterable[str]):
        self.edges: list[dict[str, tuple[int, int]]] = []
        self.final: list[bool] = []
        self.size: list[int] = []  # words accepted from each state on
        self.known: dict[tuple, int] = {}
        path: list[tuple[dict[str, int], list[bool]]] = [({}, [False])]  # states of the last word, which may still get edges
        last = ""
        for word in words:
            same = next((i for i, (a, b) in enumerate(zip(last, word, strict=False)) if a != b), min(len(last), len(word)))
            self._settle(path, last, same)
            path += [({}, [False]) for _ in range(len(word) - same)]
            path[-1][1][0] = True
            last = word
        self._settle(path, last, 0)
        self.start = self._state(*path[0])
        del self.known

    def _settle(self, path: list, word: str, length: int) -> None:
        """States beyond ``length`` get no more edges: each becomes a new state, or an equal one from before."""
        while len(path) > length + 1:
            edges, final = path.pop()
            path[-1][0][word[len(path) - 1]] = self._state(edges, final)

    def _state(self, edges: dict[str, int], final: list[bool]) -> int:
        key = final[0], *edges.items()
        if key not in self.known:
            self.known[key] = len(self.edges)
            before, numbered = int(final[0]), {}
            for letter, state in edges.items():
                numbered[letter] = state, before
                before += self.size[state]
            self.edges.append(numbered)
            self.final.append(final[0])
            self.size.append(before)
        return self.known[key]


def one_edit_apart(left: Acceptor, right: Acceptor, start: int) -> Iterator[tuple[int, int]]:
    """Numbers of a left and a right word that first differ at letter ``start`` or later, by one edit.

    The edit stands where the words first differ, so every pair comes once.
    """

    def same_rest(p: int, i: int, q: int, j: int) -> Iterator[tuple[int, int]]:
        todo = [(p, i, q, j)]
        while todo:
            p, i, q, j = todo.pop()
            if left.final[p] and right.final[q]:
                yield i, j
            others = right.edges[q]
            for a, (p2, di) in left.edges[p].items():
                if a in others:
                    q2, dj = others[a]
                    todo.append((p2, i + di, q2, j + dj))

    todo = [(left.start, 0, right.start, 0, 0)]
    while todo:
        p, i, q, j, depth = todo.pop()
        ours, others = left.edges[p], right.edges[q]
        for a, (p2, di) in ours.items():
            if a in others:
                q2, dj = others[a]
                todo.append((p2, i + di, q2, j + dj, depth + 1))
        if depth < start:
            continue
        for a, (p2, di) in ours.items():
            if left.final[p2] and right.final[q]:  # a is dropped from the end
                yield i + di, j
            behind = left.edges[p2]
            for b, (q2, dj) in others.items():
                if a != b:
                    yield from same_rest(p2, i + di, q2, j + dj)  # a becomes b
                    if b in behind:  # a is dropped before b
                        p3, dk = behind[b]
                        yield from same_rest(p3, i + di + dk, q2, j + dj)
        for b, (q2, dj) in others.items():
            if left.final[p] and right.final[q2]:  # b is added at the end
                yield i, j + dj
            behind = right.edges[q2]
            for a, (p2, di) in ours.items():
                if a != b and a in behind:  # b is added before a
                    q3, dk = behind[a]
                    yield from same_rest(p2, i + di, q3, j + dj + dk)


def word_of(key: str) -> str:
    return key[1:] if key[0] == FORWARD else key[:0:-1]


def agree(key: str, other: str) -> bool:
    """Whether two words, given as keys, are equal in the first word's first half."""
    half = (len(key) - 1) // 2
    return key[1 : half + 1] == other[1 : half + 1] if key[0] == FORWARD else key[len(key) - half :] == other[len(other) - half :]


class Router:
    """Finds the shards that words one edit away lie in. ``starts`` holds the first key of each shard."""

    def __init__(self, starts: list[str]):
        self.starts = starts
        self.within = lru_cache(10_000)(self._within)

    def __reduce__(self):
        return Router, (self.starts,)

    def shard(self, key: str) -> int:
        return max(0, bisect_right(self.starts, key) - 1)

    def _within(self, prefix: str) -> tuple[int, set[str]]:
        """The first shard that may hold keys with a prefix, and the next letters at which others begin."""
        first, last = self.shard(prefix), self.shard(prefix + chr(0x10FFFF))
        return first, {s[len(prefix)] for s in self.starts[first + 1 : last + 1]}

    def __call__(self, key: str) -> set[int]:
        """Shards for a key whose edit lies in the second half of its word, or in the first if it is read backwards."""
        half = (len(key) - 1) // 2
        found = set()
        for i in range(half + 1 if key[0] == FORWARD else len(key) - half, len(key) + 1):
            first, letters = self.within(key[:i])
            found.add(first)
            if not letters:  # all that follows lies there too
                break
            found.add(self.shard(key[:i] + key[i + 1 :]))
            # Between two of these letters no shard begins, so one letter stands for all of them.
            for letter in {x for c in letters for x in (c, chr(min(ord(c) + 1, 0x10FFFF)))}:
                found |= {self.shard(key[:i] + letter + key[i:]), self.shard(key[:i] + letter + key[i + 1 :])}
        return found


def near_words(vocabulary: DataFrame, min_chars: int, shard_words: int) -> DataFrame:
    """``(word, n_near, form, form_n)`` for words of ``vocabulary(word, n)`` that have others one edit away.

    ``form`` is the most frequent of them, the first in code-point order among equals.
    """
    spark = vocabulary.sparkSession
    both = F.array(F.concat(F.lit(FORWARD), "word"), F.concat(F.lit(BACKWARD), F.reverse("word")))
    keys = vocabulary.select(F.explode(both).alias("key"), "n")
    n_shards = 2 * vocabulary.count() // shard_words + 1
    ranges = keys.repartitionByRange(n_shards, "key").groupBy(F.spark_partition_id()).agg(F.min("key").alias("start"))
    router = spark.sparkContext.broadcast(Router(sorted(r["start"] for r in ranges.collect())))

    def routed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        route = router.value
        for part in parts:
            sent = [(s, False, key, n) for key, n in rows(part) for s in route(key)]
            sent += [(route.shard(key), True, key, n) for key, n in rows(part)]
            if sent:
                types = pa.int32(), pa.bool_(), pa.string(), pa.int64()
                columns = [pa.array(c, t) for c, t in zip(zip(*sent, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["shard", "own", "key", "n"])

    def composed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = chain.from_iterable(map(rows, parts))
        for _, shard in groupby(read, lambda row: row[0]):
            words: dict[bool, list[tuple[str, int]]] = {False: [], True: []}
            for _, own, key, n in shard:
                words[own].append((key, n))
            sent, own = words[False], words[True]
            near: dict[int, tuple[int, int, str]] = {}
            pairs = one_edit_apart(Acceptor(k for k, _ in sent), Acceptor(k for k, _ in own), 1 + min_chars // 2)
            for i, j in pairs:
                key, (other, n) = sent[i][0], own[j]
                if agree(key, other) == (key[0] == FORWARD):
                    count, less, form = near.get(i, (0, 0, ""))
                    near[i] = count + 1, *min((less, form), (-n, word_of(other)))
            for some in batched(near.items(), BATCH):
                found = [(word_of(sent[i][0]), *best) for i, best in some]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], ["word", "n_near", "less", "form"])

    sent = keys.mapInArrow(routed, "shard int, own boolean, key string, n bigint")
    sorted_shards = sent.repartition(n_shards, "shard").sortWithinPartitions("shard", "own", "key")
    parts = sorted_shards.mapInArrow(composed, "word string, n_near bigint, less bigint, form string")
    best = F.min(F.struct("less", "form")).alias("best")
    return parts.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", "best.form", (-F.col("best.less")).alias("form_n")
    )


def last_forms(links: DataFrame) -> DataFrame:
    """``(word, root)`` for ``links(word, form)`` without loops: where the forms lead to in the end.

    Each round doubles the steps taken, so their number grows with the logarithm of the longest chain.
    """
    roots = stored(links.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        if roots.where("next IS NOT NULL").isEmpty():
            return roots.drop("next")
        roots = roots.drop("next")


def spelling_forms(
    words: DataFrame, min_chars: int = 7, min_count: int = 2, ratio: int = 10, shard_words: int = 50_000
) -> DataFrame:
    """One row for each distinct ``word`` of at least ``min_chars`` letters that occurs ``min_count`` times or more.

    ``n`` counts its rows and ``n_near`` the other words that one inserted, deleted or replaced letter
    makes of it. ``form`` is the most frequent of these if it is at least ``ratio`` times as frequent as the
    word, with ``form_n`` rows, and null otherwise; ties go to the first in code-point order. ``root`` is
    where forms of forms lead to, the word itself if it has none. Nulls are no words, and letter case counts.

    A task holds about ``shard_words`` words and those whose edits lead to them, however many words share a beginning.
    """
    counted = words.where(F.char_length("word") >= max(1, min_chars)).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = stored(counted.where(F.col("n") >= min_count), "vocabulary")
    near = vocabulary.join(near_words(vocabulary, min_chars, shard_words), "word", "left")
    frequent = F.col("form_n") >= ratio * F.col("n")
    forms = stored(
        near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), *(F.when(frequent, F.col(c)).alias(c) for c in ("form", "form_n"))),
        "forms",
    )
    roots = last_forms(forms.where("form IS NOT NULL"))
    return forms.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
