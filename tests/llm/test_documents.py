"""Line dedup, near duplicates, mixing, personal data and encoding against brute force. All texts are made up."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from stagehand.llm import bpe, line_dedup, mixing, pii, simhash
from stagehand.operators.components import connected_components

SPACES = " \t\n\x0b\x0c\r"
SCHEMA = "doc_id bigint, text string, source string, n_lines string"  # one name clashes with a result
SHARED = "This sentence is the same in very many documents."
LONG = " ".join(f"word{i % 977}" for i in range(30_000))


@pytest.fixture(scope="module")
def rows():
    made = [(i, f"own line {i}\n\t{SHARED.upper() if i % 2 else SHARED} \nshort", f"s{i % 3}", "x") for i in range(9)]
    odd = [(20, None, None, None), (21, "", "s0", None), (22, LONG, "s1", None), (23, LONG + " end", "s1", None), (24, "\n\n é ", None, None)]
    return made + odd + [(None, SHARED, "s0", None), (30, "same", "s2", None), (30, "same", "s2", None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


@pytest.mark.parametrize("batches", [1, 5])
def test_repeated_lines_stay_in_the_last_document(docs, rows, batches):
    got = line_dedup.drop_repeated_lines(docs, batches=batches, fan_in=2).collect()
    assert len(got) == len(rows) and got[0].__fields__ == ["doc_id", "text", "source", "n_lines", "n_dropped"]
    holders = defaultdict(list)
    for doc_id, text, *_ in rows:
        for key in {lowered(x.strip(SPACES)) for x in (text or "").split("\n")}:
            holders[key].append(doc_id)
    last = {k: max(i for i in ids if i is not None) for k, ids in holders.items() if len(k) >= 40 and len(ids) >= 5}
    assert last == {SHARED.lower(): 8}
    want = Counter()
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if last.get(lowered(x.strip(SPACES)), doc_id) == doc_id]
        want[doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    assert Counter((r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in got) == want


def test_ids_may_be_texts_and_any_column_name_may_be_taken(spark):
    taken = ("at", "no_id", "gone", "kept", "line", "_gone", "_kept", "_doc_id")
    made = [(f"d{i}", f"{i}\n{SHARED}", *taken) for i in range(8)] + [(None, f"x\n{SHARED}", *taken), (None, None, *taken)]
    df = spark.createDataFrame(made, ["doc_id", "text", *taken])
    got = line_dedup.drop_repeated_lines(df).collect()
    assert {(r["doc_id"], r["text"], *(r[c] for c in taken)) for r in got} == {
        *((f"d{i}", str(i), *taken) for i in range(7)), ("d7", f"7\n{SHARED}", *taken), (None, "x", *taken), (None, "", *taken)
    }


def test_runs_are_compacted_and_joined_without_a_shuffle(spark):
    runs = line_dedup.LineRuns(spark, min_docs=2, fan_in=3)
    batch = lambda first, doc_id: spark.range(first, first + 100).select(
        F.col("id").cast("string").cast("binary").alias("line"), F.lit(doc_id).alias("doc_id")
    )
    for start in (0, 50, 80, 90):
        runs.add(batch(start, 1000 - start))
    assert [len(level) for level in runs.levels] == [1, 1]
    new = batch(0, 5).groupBy("line").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))
    left = runs.unsettled(new)
    assert left._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1  # that of the new lines
    assert {int(r["line"]) for r in left.collect()} == {*range(50)}
    counts = {int(r["line"]): (r["n_docs"], r["last_doc"]) for r in runs.counted().collect()}
    assert (counts[10], counts[60], counts[189]) == ((1, 1000), (2, 1000), (1, 910)) and len(counts) == 190
    runs.close()


def slow_fingerprint(text):
    words = [w for w in re.split("[\x20\x09-\x0d]+", lowered(text or "")) if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(docs, rows):
    got = [(r["doc_id"], r["fingerprint"] % 2**64, r["component_id"]) for r in simhash.near_duplicate_groups(docs).collect()]
    assert Counter(g[:2] for g in got) == Counter((i, slow_fingerprint(t)) for i, t, *_ in rows)
    component = {i: c for i, _, c in got}
    assert component[21] == component[20] == 20  # texts without words
    assert component[23] == component[22] == 22 and component[30] == 30


@pytest.mark.parametrize("near", [40, 700])
def test_all_pairs_within_two_bits_are_linked(spark, near):
    """Random fingerprints, and a dense group around one of them that is also searched by flipping bits."""
    random = np.random.default_rng(near)
    prints = random.integers(0, 2**64, 60, dtype=np.uint64)
    flips = simhash.BITS[random.integers(0, 64, (near, 3))]
    prints = np.unique(np.r_[prints, prints[0] ^ np.bitwise_or.reduce(flips[:, :2], axis=1), prints[0] ^ np.bitwise_or.reduce(flips, axis=1)])
    rows = [(i, int(p.view(np.int64))) for i, p in enumerate(prints)]
    links = simhash.fingerprint_links(spark.createDataFrame(rows, "first bigint, fingerprint bigint"))
    got = {tuple(sorted(r)) for r in links.collect()}
    a, b = np.nonzero(np.triu(np.bitwise_count(prints[:, None] ^ prints) <= 2, 1))
    assert got == set(zip(a.tolist(), b.tolist(), strict=True))


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    links = [*chain, (5, 7), (7, 6), (9, 9), (None, 3)] + [(1, i) for i in range(200, 260)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    want = {i: 100 for i in range(100, 161)} | {5: 5, 6: 5, 7: 5, 9: 9, 1: 1} | {i: 1 for i in range(200, 260)}
    assert got == want


def test_mix_follows_its_targets(spark):
    rows = [(i, "w " * (1 + i % 7), "abcd"[min(3, i % 11)], 0) for i in range(4000)] + [(9001, None, "a", 0), (9002, "x y", None, 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, size int")
    report = mixing.mix_report(docs).collect()
    assert len(report) == len(rows)
    sizes, taken, targets = Counter(), Counter(), {}
    for r in report:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        targets[r["source"]] = r["target"]
        assert r["taken"] <= 3 * r["size"]
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    assert targets["a"] == 3 * sizes["a"] and targets[None] == 3 * 2  # too small for their weights
    assert targets["d"] == pytest.approx(5 * targets["c"])
    assert all(abs(taken[s] - targets[s]) <= 7 for s in targets)
    again = mixing.mixed(docs.repartition(3)).groupBy("doc_id").count().collect()
    assert {r["doc_id"]: r["count"] for r in again if r["doc_id"] != 9001} == {r["doc_id"]: r["taken"] // r["size"] for r in report if r["taken"]}


def test_columns_of_the_mix_may_have_any_name(spark):
    taken = ("at", "of", "finish", "_id", "_of", "_finish")
    df = spark.createDataFrame([(i, "a b", "s", *taken) for i in range(20)], ["doc_id", "text", "source", *taken])
    assert {tuple(r)[3:] for r in mixing.mixed(df).collect()} == {taken}


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    other = " ".join(f"other{i}" for i in range(50))
    lone = " ".join(f"lone{i}" for i in range(50))
    made = [(1, LONG), (1, LONG), (2, LONG), (None, LONG), (2, other), (None, lone), (None, lone)]
    docs = spark.createDataFrame([(*m, "mine", "mine") for m in made], "doc_id bigint, text string, row string, digest string")
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "").collect()
    assert Counter(map(tuple, kept)) == Counter((*m, "mine", "mine") for m in [(1, LONG), (2, other), (None, lone)])


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert line_dedup.drop_repeated_lines(none).count() == 0
    assert simhash.near_duplicate_groups(none).count() == 0
    assert mixing.mixed(none).count() == 0


# Numbers that pass their checks but belong to nobody.
PII = [
    ("mail a.b@c-d.example.com, x@y", [("email", 5, 24)]),
    ("aa@b@c.org@d.net", [("email", 3, 10)]),
    ("at 10.0.0.255 and 10.0.0.256 or 1.2.3.4.5.6.7.8", [("ip", 3, 13), ("ip", 32, 39), ("ip", 40, 47)]),
    ("card 4111 1111 1111 1111, not 4111 1111 1111 1112", [("card", 5, 24)]),
    ("é +1 (555) 010-9999 or +12", [("phone", 2, 19)]),
    ("IBAN GB82 WEST 1234 5698 7654 32 OK", [("iban", 5, 32)]),
    ("ssn 078-05-1120", [("ssn", 4, 15)]),
    ("078-05-1120 is my SSN", [("ssn", 0, 11)]),
    ("part 078-05-1120", []),
    ("1" * 100_000 + "@" * 1000 + "+" * 1000, []),
    ("", []),
]


@pytest.mark.parametrize("text, spans", PII)
def test_personal_data(text, spans):
    assert [(s["kind"], s["start"], s["end"]) for s in pii.find(text)] == spans


TEXTS = ["", None, "I'm ΑΣ Σ we'll<|endoftext|> x<|startoftext|>", "controls \x00\x01 a\x7fb ñandú 😀😀 İ", "a" * 5000, "Don't  stop!!! 12 ½", LONG]


def test_encoding_equals_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.no_truncation()
    encode, decode = bpe.tokenizer(spark, path)
    df = spark.createDataFrame(list(enumerate(TEXTS)), "n int, text string").withColumn("ids", encode("text"))
    for r in df.withColumn("back", decode(F.col("ids"))).collect():
        want = library.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["ids"] == want
        assert hashlib.md5(r["back"].encode()).digest() == hashlib.md5(library.decode(want, skip_special_tokens=False).encode()).digest()


def test_texts_are_encoded_once(spark):
    encode, decode = bpe.tokenizer(spark)
    ids = spark.createDataFrame([("a b",)], "text string").select(encode("text").alias("ids"))
    plan = ids.select(F.size("ids"), F.hash("ids"), decode("ids"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("encode(") == 1
