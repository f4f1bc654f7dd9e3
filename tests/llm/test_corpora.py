"""Benchmark passages, the conversation trie and spelling variants against brute force. All rows are made up."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from stagehand.llm import decontamination, prefix_trie, spelling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def slow_passages(docs, items, size):
    """(n_words, hit words, items) of each text, comparing every run of words with every passage."""
    passages = defaultdict(set)
    for item, text in items:
        words = WORD.findall(lowered(text or ""))
        for i in range(max(1, len(words) - size + 1)) if words else ():
            passages[tuple(words[i : i + size])].add(item)
    for text in docs:
        words, hit, found = WORD.findall(lowered(text or "")), set(), set()
        for i in range(len(words)):
            for n in range(1, size + 1):
                if tuple(words[i : i + n]) in passages and i + n <= len(words):
                    hit |= {*range(i, i + n)}
                    found |= passages[tuple(words[i : i + n])]
        yield len(words), len(hit), sorted(found - {None})


@pytest.mark.parametrize("block_pairs", [200_000, 20])
def test_passages_equal_brute_force(spark, block_pairs):
    random = np.random.default_rng(3)
    words = ["Ab", "c", "é", "D1", "Ünd", "x", "７"]
    text = lambda n: "".join(str(w) + str(s) for w, s in zip(random.choice(words, n), random.choice([" ", "\n", ", ", "--", "_"], n), strict=True))
    items = [(i, text(3 + i)) for i in range(8)] + [(3, "Ab c"), (3, "Ab c"), (None, "x x x"), (20, None), (21, " ;"), (22, "É")]
    docs = [text(n) for n in range(0, 60, 3)] + [None, "", "...", "É", "é", items[5][1] * 3, text(20_000)]
    df = spark.createDataFrame([(t, "old", i) for i, t in enumerate(docs)], "text string, items string, found int")
    got = decontamination.find_passages(df, spark.createDataFrame(items, "item_id int, text string"), 4, block_pairs).collect()
    assert len(got) == len(docs)
    for r, want in zip(sorted(got, key=lambda r: r["found"]), slow_passages(docs, items, 4), strict=True):
        assert (r["n_words"], r["n_hit"], r["items"]) == want
        inside = " ".join((r["text"] or "")[s["start"] : s["end"]] for s in r["spans"])
        assert len(WORD.findall(lowered(inside))) == r["n_hit"]


def test_documents_without_a_benchmark(spark):
    docs = spark.createDataFrame([("a b",)], "text string")
    none = spark.createDataFrame([], "item_id int, text string")
    assert decontamination.find_passages(docs, none).select("n_words", "n_hit", "items").collect() == [(2, 0, [])]
    assert decontamination.find_passages(docs.limit(0), none).count() == 0


def slow_trie(rows, others):
    """Rows of the trie of ``(conv_id, turn, role, text)``, node by node from all conversations."""
    convs = defaultdict(list, {i: [] for i in others})
    for conv, turn, role, text in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[1] is not None, r[1] or 0)):
        convs[conv].append((role or "", text or ""))
    members = defaultdict(list)
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    below = {n: [m for m in members if m[: len(n)] == n] for n in members}
    for node, ids in members.items():
        ends = sorted(i for i in ids if len(convs[i]) == len(node))
        yield (
            min(ids),
            len(node),
            min(members[node[:-1]]) if node else None,
            len(ids),
            sum(len(m) == len(node) + 1 for m in below[node]),
            sum(len(below[m]) == 1 for m in below[node]),
            sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below[node] if m),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        )


@pytest.mark.parametrize("shards", [1, 7, 60])
def test_trie_equals_brute_force(spark, shards):
    """Copies of one conversation fill several shards, so that its nodes are added up from parts."""
    random = np.random.default_rng(shards)
    rows = [(c, t, "user", str(random.choice(["a", "é", "hello"]))) for c in range(150) for t in range(random.integers(1, 6))]
    rows += [(c, t, "bot", f"same {t}") for c in range(200, 300) for t in range(4)] + [(7000, t, None, "long" * t) for t in range(400)]
    rows += [(500, None, None, None), (500, 2, "user", "x"), (501, 1, "", ""), (501, 1, "", ""), (None, 0, "user", "a")]
    others = [0, 900, 901]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", str(shards))
    try:
        turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
        found = prefix_trie.conversation_trie(turns, spark.createDataFrame([(i,) for i in others], "conv_id bigint"))
        assert Counter(map(tuple, found.collect())) == Counter(slow_trie(rows, others))
        assert prefix_trie.conversation_trie(turns.limit(0)).count() == 0
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def slow_forms(words, min_chars, min_count, ratio):
    """Rows of the spelling forms, from comparing all pairs of words."""

    def one_edit(a, b):
        if len(a) > len(b):
            a, b = b, a
        i = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
        return a != b and (a[i + 1 :] == b[i + 1 :] if len(a) == len(b) else a[i:] == b[i + 1 :])

    n = {w: c for w, c in Counter(w for w in words if w).items() if len(w) >= min_chars and c >= min_count}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: v if v and n[v] >= ratio * n[w] else None for w, v in form.items()}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        yield w, n[w], len(near[w]), form[w], n.get(form[w]), root


@pytest.mark.parametrize("min_chars, shard_words", [(1, 40), (4, 5000), (7, 25)])
def test_spelling_forms_equal_brute_force(spark, min_chars, shard_words):
    """Many words share their first letters, so that shards are cut right through them."""
    random = np.random.default_rng(min_chars)
    word = lambda: "".join(random.choice(list("abé"), random.integers(1, 5)))
    words = [x for _ in range(350) for x in [random.choice(["", "commonstart", "ü"]) + word() + random.choice(["", "ending"])] * int(3 ** random.integers(0, 5))]
    words += [None, "", *["z" * 3000] * 2, *["z" * 2999] * 30, "é", "é"]
    found = spelling.spelling_forms(spark.createDataFrame([(w,) for w in words], "word string"), min_chars, 2, 3, shard_words)
    want = Counter(slow_forms(words, min_chars, 2, 3))
    assert any(w[5] not in (w[0], w[3]) for w in want)
    assert Counter((r["word"], r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in found.collect()) == want


def test_no_words(spark):
    assert spelling.spelling_forms(spark.createDataFrame([], "word string")).count() == 0
