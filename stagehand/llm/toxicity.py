"""Scores toxic language with a grammar of weighted finite-state transducers.

One transducer turns words into the symbols insult, threat, target, negation and
report. The others read symbols and rewrite them: an insult or threat that is negated,
aimed at somebody or reported as another's words becomes a symbol of its own. Composed,
they are one machine that reads a clause forwards; what is aimed at somebody named after it is
found by the last one on the way back. A document's score adds the weights of what its
clauses turned into, so a word counts by how it is used.

The words that insult differ between corpora: they are learned as word beginnings from
labelled documents, beside a short list to start from, and so are the weights.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagehand.session import stored

#: Word lists to start from, in English, German, French and Spanish.
INSULTS = ("asshole", "bastard", "bitch", "dumbass", "idiot", "imbecile", "moron", "retard", "scum", "arschloch", "connard", "pendejo")
WORDS = {
    "threat": ("kill", "murder", "strangle", "stab", "umbringen", "tuer", "matar"),
    "target": ("you", "your", "he", "she", "they", "him", "her", "them", "du", "sie", "tu", "vous", "il", "usted"),
    "negation": ("not", "never", "no", "isn't", "aren't", "nicht", "kein", "keine", "pas", "jamais", "nunca"),
    "report": ("said", "says", "called", "wrote", "quoted", "sagte", "nannte", "dit", "dijo"),
}
#: What a harmful word can turn into, and its weight before anything is learned.
OUTPUTS = {
    "insult": 2.5, "insult targeted": 4.0, "insult negated": 1.0, "insult reported": 1.5,
    "threat": 0.3, "threat targeted": 1.5, "threat negated": 0.0, "threat reported": 0.3,
}
BIAS = -2.0
#: A negation reaches this many words ahead, a target as many both ways, a report to the end of its clause.
REACH = 3

CLAUSE_END = re.compile(r"[.!?;:\n]")
WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
#: Letters of the word beginnings that are learned.
SHORTEST, LONGEST = 4, 9


class Transducer:
    """Reads symbols; from each state a symbol leads to a state and is written as another one or as itself."""

    def __init__(self, moves: dict[tuple[int, str], tuple[int, str]], states: int):
        self.moves, self.states = moves, states

    def step(self, state: int, symbol: str) -> tuple[int, str]:
        return self.moves.get((state, symbol), (max(0, state - 1) if state <= REACH else state, symbol))

    def written(self, symbols: Iterable[str]) -> list[str]:
        """What the machine writes for a clause."""
        state, out = 0, []
        for symbol in symbols:
            state, symbol = self.step(state, symbol)
            out.append(symbol)
        return out

    def then(self, other: Transducer) -> Transducer:
        """The machine that feeds this one's output to ``other``."""
        symbols = {*WORDS, "insult", "word", *OUTPUTS}
        moves = {}
        for a in range(self.states):
            for b in range(other.states):
                for symbol in symbols:
                    to, written = self.step(a, symbol)
                    on, final = other.step(b, written)
                    moves[a * other.states + b, symbol] = (to * other.states + on, final)
        return Transducer(moves, self.states * other.states)


def marks(trigger: str, change: str, lasting: bool = False) -> Transducer:
    """After ``trigger``, plain insults and threats are written as changed ones."""
    armed = REACH + 1 if lasting else REACH
    moves = {(state, trigger): (armed, trigger) for state in range(armed + 1)}
    for state in range(1, armed + 1):
        for harm in ("insult", "threat"):
            moves[state, harm] = (state if lasting else state - 1, f"{harm} {change}")
    return Transducer(moves, armed + 1)


AIMED = marks("target", "targeted")
#: What is reported is not marked as negated or aimed as well: the first change stays.
GRAMMAR = marks("report", "reported", lasting=True).then(marks("negation", "negated")).then(AIMED)


class Lexicon:
    """Finds the words that insult or threaten, and reads the clauses around them."""

    def __init__(self, insults: list[str]):
        starts = sorted({*INSULTS, *insults}, key=len, reverse=True)
        self.insult = re.compile("|".join(map(re.escape, starts)))
        self.symbols = {word: symbol for symbol, words in WORDS.items() for word in words}
        # Any word with a harmful beginning; only clauses with one are read by the grammar.
        harmful = [*map(re.escape, starts), *(rf"{w}(?![^\W\d_])" for w in WORDS["threat"])]
        self.harmful = re.compile(rf"(?<![^\W\d_])(?:{'|'.join(harmful)})")

    def symbol(self, word: str) -> str:
        return self.symbols.get(word) or ("insult" if self.insult.match(word) else "word")

    def read(self, text: str) -> Counter:
        """How often each output of the grammar occurs in a text."""
        text, found, at = text.lower(), Counter(), 0
        while hit := self.harmful.search(text, at):
            start = max(at, *(text.rfind(c, at, hit.start()) + 1 for c in ".!?;:\n"))
            end = m.start() if (m := CLAUSE_END.search(text, hit.end())) else len(text)
            clause = GRAMMAR.written(self.symbol(word[0]) for word in WORD.finditer(text, start, end))
            found.update(symbol for symbol in AIMED.written(reversed(clause)) if symbol in OUTPUTS)
            at = end
        return found


def occurrences(docs: DataFrame) -> DataFrame:
    """``(doc_id, word, context)`` for every word of four letters or more; the context is a hash of its neighbours."""

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            for doc_id, text in zip(*batch.columns, strict=True):
                words = ["", *WORD.findall((text.as_py() or "").lower()), ""]
                kept = [i for i, w in enumerate(words) if len(w) >= SHORTEST]
                near = [zlib.crc32(f"{words[i - 1]} {words[i + 1]}".encode()) for i in kept]
                columns = [pa.array([doc_id.as_py()] * len(kept), pa.int64()), pa.array([words[i] for i in kept], pa.string())]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(near, pa.int64())], ["doc_id", "word", "context"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, word string, context bigint")


def found_in(docs: DataFrame, starts: frozenset[str]) -> DataFrame:
    """``(start, docs)``: in how many texts some word begins with each of ``starts``."""

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in parts:
            for text in batch.column("text"):
                words = set(WORD.findall((text.as_py() or "").lower()))
                counts.update({w[:n] for w in words for n in range(SHORTEST, LONGEST + 1)} & starts)
        yield pa.RecordBatch.from_arrays([pa.array([*counts], pa.string()), pa.array([*counts.values()], pa.int64())], ["start", "docs"])

    return docs.select("text").mapInArrow(run, "start string, docs bigint").groupBy("start").agg(F.sum("docs").alias("docs"))


def harmful_beginnings(toxic: DataFrame, others: DataFrame, least_share: float = 0.01, clean_share: float = 0.15) -> list[str]:
    """Word beginnings that hardly occur but in toxic texts: in at most ``clean_share`` as many others.

    They must occur in six toxic texts, or in ``least_share`` of them if that is more,
    and between as many different neighbours: words that a copied text brings along
    stand between the same ones each time. Of beginnings of the same words the longest
    is kept, and none that another one covers.
    """
    least = max(6, int(least_share * toxic.count()))
    lengths = F.sequence(F.lit(SHORTEST), F.least(F.lit(LONGEST), F.char_length("word")))
    starts = occurrences(toxic).withColumn("n", F.explode(lengths)).withColumn("start", F.expr("left(word, n)"))
    support = (
        starts.groupBy("start")
        .agg(F.count_distinct("doc_id").alias("docs"), F.count_distinct("context").alias("contexts"))
        .where((F.col("docs") >= least) & (F.col("contexts") >= least))
    )
    toxic_docs = {r["start"]: r["docs"] for r in support.collect()}
    other_docs = {r["start"]: r["docs"] for r in found_in(others, frozenset(toxic_docs)).collect()}
    harmful = {s: n for s, n in toxic_docs.items() if other_docs.get(s, 0) <= clean_share * n}
    shorter = {s[:-1] for s, n in harmful.items() if n >= 0.9 * harmful.get(s[:-1], n + n)}
    kept = set(harmful) - shorter
    return sorted(s for s in kept if not any(s[:n] in kept for n in range(SHORTEST, len(s))))


def strength(counts: Iterable[int]) -> np.ndarray:
    """How much each output counts for: once is one, and every doubling adds about one more, without an end."""
    return np.log2(1 + np.array([*counts], float))


def fit(counts: list[tuple[Counter, int]], steps: int = 400) -> dict[str, float]:
    """Weights and bias by logistic regression that starts from, and is held near, the ones above."""
    names = list(OUTPUTS)
    prior = np.array([*OUTPUTS.values(), BIAS])
    if not counts:
        return dict(zip([*names, "bias"], prior, strict=True))
    x = np.array([[*strength(c[n] for n in names), 1] for c, _ in counts])
    y = np.array([label for _, label in counts], float)
    weights = prior.copy()
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (p - y) + 0.02 * (weights - prior)
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.02 * np.eye(len(prior))
        move = np.linalg.solve(curve, slope)
        weights = weights - move / max(1, np.abs(move).max())
        if np.abs(move).max() < 1e-6:
            break
    weights[:-1] = np.maximum(weights[:-1], 0)
    return dict(zip([*names, "bias"], weights, strict=True))


def learn(docs: DataFrame, labels: DataFrame, max_rows: int = 1500) -> tuple[list[str], dict[str, float]]:
    """Insults and weights from ``docs(doc_id, text)`` and ``labels(doc_id, label)`` (1: toxic).

    Both are fitted to the ``max_rows`` toxic and four times as many other labelled
    documents whose ids hash lowest; their texts are read whole. Rows without a label
    or id don't count; without any, the lists and weights above are all there is.
    """
    order = F.xxhash64("doc_id"), F.col("doc_id")
    known = labels.where("label IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("label").cast("int"))
    sample = [known.where(F.col("label") == x).orderBy(*order).limit(n) for x, n in ((1, max_rows), (0, 4 * max_rows))]
    texts = docs.select("doc_id", "text").join(F.broadcast(sample[0].unionByName(sample[1])), "doc_id")
    texts = stored(texts, "labelled")
    insults = harmful_beginnings(texts.where("label = 1"), texts.where("label = 0"))
    lexicon = Lexicon(insults)

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            read = [lexicon.read(t.as_py() or "") for t in batch.column("text")]
            counts = pa.array([[c[n] for n in OUTPUTS] for c in read], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("label"), counts], ["label", "counts"])

    found = texts.select("label", "text").mapInArrow(run, "label int, counts array<int>").groupBy("label", "counts").count()
    rows = sorted((tuple(r["counts"]), r["label"], r["count"]) for r in found.collect())
    return insults, fit([(Counter(dict(zip(OUTPUTS, c, strict=True))), label) for c, label, n in rows for _ in range(n)])


def score(text: Column | str, insults: list[str], weights: dict[str, float]) -> Column:
    """Probability that each text is toxic; a null or empty text has what the bias alone gives."""
    lexicon = Lexicon(insults)
    by_output = np.array([weights[name] for name in OUTPUTS])

    def one(text: str) -> float:
        found = lexicon.read(text)
        return float(1 / (1 + np.exp(-weights["bias"] - by_output @ strength(found[name] for name in OUTPUTS))))

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array([one(t.as_py() or "") for t in texts], pa.float64())

    return scores(text)
