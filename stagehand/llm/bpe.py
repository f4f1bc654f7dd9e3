"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

For a vocabulary made by merges, the encoding of every prefix of a word ends in one
definite token, and it is the encoding of a shorter prefix plus that token. An
automaton over the vocabulary lists the tokens that end at each position; the one
whose neighbour on the left would also stand beside it after all merges is stored.
Following the stored tokens back from the end gives the ids. Merges are never run.

Reads vocabulary files of the ``tokenizers`` library with word ends, whose text is
lower-cased and split into words first.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Added to the character of a word's last byte: it carries the word's end with it.
LAST = 0x400
NEVER = 1 << 60
#: Encoded words kept by each worker process. When there are more, those not asked for since the last time go.
CACHED_WORDS = 200_000
CACHED_PAIRS = 500_000


def byte_letters() -> list[str]:
    """The printable character that stands for each byte: itself, or the next one free from U+0100 on."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(others)) for b in range(256)]


class Apart(dict):
    """Whether two tokens stay side by side, by ``left << 20 | right``.

    They do if no merge across their border comes up while both of its parts are there.
    """

    def __init__(self, edges: tuple[dict, dict], ranks: dict[tuple[int, int], int]):
        self.edges, self.ranks = edges, ranks

    def __missing__(self, pair: int) -> bool:
        apart = True
        for a, a_ends in self.edges[1][pair >> 20]:
            for b, b_ends in self.edges[0][pair & 0xFFFFF]:
                rank = self.ranks.get((a, b))
                if rank is not None and rank < a_ends and rank <= b_ends:
                    apart = False
        if len(self) >= CACHED_PAIRS:
            self.clear()
        self[pair] = apart
        return apart


class Vocabulary(dict):
    """Maps a word to its ids, as bytes of int32; words are encoded when first asked for."""

    def __init__(self, text: str):
        spec = json.loads(text)
        model, suffix = spec["model"], spec["model"]["end_of_word_suffix"]
        self.special = {t["content"]: np.int32(t["id"]).tobytes() for t in spec["added_tokens"]}
        self.ids = model["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = pa.array(sorted(self.ids, key=self.ids.get))
        self.letters = byte_letters()
        split = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split)
        self.specials = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.ranks: dict[tuple[int, int], int] = {}
        made = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair = self.ids[left], self.ids[right]
            self.ranks[pair] = rank
            made[self.ids[left + right]] = (*pair, rank)
        # What stands at a token's left (right) edge while it is merged, with the rank of the merge that ends it.
        self.edges: tuple[dict, dict] = ({}, {})
        self.automaton = ahocorasick.Automaton()
        for token, i in model["vocab"].items():
            for side, edges in enumerate(self.edges):
                at, until, edge = i, NEVER, []
                while True:
                    edge.append((at, until))
                    if at not in made:
                        break
                    until, at = made[at][2], made[at][side]
                edges[i] = edge
            letters = token.removesuffix(suffix) or token
            key = letters if letters == token else self._ended(letters)
            self.automaton.add_word(key, (len(key), i))
        self.automaton.make_automaton()
        self.apart = Apart(self.edges, self.ranks)
        self.older: dict[str, bytes] = {}

    @staticmethod
    def _ended(letters: str) -> str:
        return letters[:-1] + chr(ord(letters[-1]) + LAST)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.older = dict(self)
            self.clear()
        if found := self.older.pop(word, None):
            self[word] = found
            return found
        plain = word.isascii() and word.isprintable()  # then every byte stands for itself
        letters = self._ended(word if plain else "".join([self.letters[b] for b in word.encode()]))
        n = len(letters)
        last = [-1] * n  # the last token of the prefix that ends at each letter, as the left half of a pair
        sizes = [0] * n
        apart = self.apart
        for end, (size, token) in self.automaton.iter(letters):
            if last[end] < 0 and (size > end or apart[last[end - size] | token]):
                last[end], sizes[end] = token << 20, size
        ids, n = [], n - 1
        while n >= 0:
            ids.append(last[n] >> 20)
            n -= sizes[n]
        self[word] = found = array("i", reversed(ids)).tobytes()
        return found

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, as bytes of int32."""
        if not self.specials.search(text):
            return self._encode_plain(text)
        parts, at = [], 0
        for m in self.specials.finditer(text):
            parts += [self._encode_plain(text[at : m.start()]), self.special[m[0]]]
            at = m.end()
        return b"".join([*parts, self._encode_plain(text[at:])])

    def _encode_plain(self, text: str) -> bytes:
        # A capital sigma becomes the same small one everywhere, also at a word's end.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return b"".join(map(self.__getitem__, self.words.findall(text)))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """For each list of ids the tokens' texts with a space between; the vocabulary names no other decoder."""
        tokens = self.tokens.take(ids.flatten())
        starts = pa.array(np.r_[0, np.cumsum(pc.fill_null(pc.list_value_length(ids), 0))], pa.int32())
        return pc.binary_join(pa.ListArray.from_arrays(starts, tokens), " ")


@lru_cache(2)
def _vocabulary(text: str) -> Vocabulary:
    return Vocabulary(text)


def tokenizer(spark: SparkSession, path: str | None = None) -> tuple[Callable, Callable]:
    """``(encode, decode)`` for columns: texts to arrays of ids and back.

    ``path`` names a vocabulary file, by default ``word_bpe_49k.json`` in the folder of
    the environment variable TOKENIZER_DIR. Only the caller reads it; a vocabulary's
    few megabytes are broadcast. Null texts are encoded as empty ones, and null or
    empty arrays of ids decode to the empty text. Special tokens written out in a text become
    their ids, as in the ``tokenizers`` library, and are kept on decoding.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast(f.read())

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        vocabulary = _vocabulary(shared.value)
        ids = [vocabulary.encode(t.as_py() or "") for t in texts]
        offsets = np.cumsum([0, *map(len, ids)]) // 4
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))

    # Otherwise Spark repeats the encoding for each later expression that reads the ids.
    encode = encode.asNondeterministic()

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return _vocabulary(shared.value).decode(ids)

    def encoded(text: Column | str) -> Column:
        return encode(text)

    def decoded(ids: Column | str) -> Column:
        return decode(ids)

    return encoded, decoded
