"""Byte-pair encoding and decoding by speculation and verification.

Greedy longest match proposes the tokens of a word.  A token sequence is the
one that merging yields exactly if every pair of neighbours is, on its own,
what merging makes of their joined text; so one look-up per pair verifies a
proposal, and only words with a failing pair are merged step by step.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORD_END = "\0"
_MOST_WORDS = 600_000


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary.

    Printable Latin-1 bytes stand for themselves; the others follow from
    U+0100 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class WordCodec:
    """Encoder and decoder of a word-end BPE vocabulary in a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, self.suffix = spec["model"], spec["model"]["end_of_word_suffix"]
        inner = lambda token: token.removesuffix(self.suffix) + _WORD_END if token.endswith(self.suffix) else token
        self.vocab = {inner(token): i for token, i in model["vocab"].items()}
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.tokens = {i: token for token, i in [*model["vocab"].items(), *self.special.items()]}
        self.texts = {i: token for token, i in self.vocab.items()}
        self.ranks = {tuple(map(inner, pair)): rank for rank, pair in enumerate(model["merges"])}
        self.longest = max(map(len, self.vocab))
        self.letters = byte_letters()
        self.cut_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.cut_words = regex.compile(split.replace(r"\s", r"\p{White_Space}"))
        self.pairs: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}

    def merged(self, word: str) -> list[int]:
        """Merge the characters of a word step by step, lowest rank first."""
        parts: list[str | None] = list(word)
        if parts[-1] == _WORD_END and len(parts) > 1:
            parts[-2:] = [parts[-2] + _WORD_END]
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        queue = [(self.ranks[p], i, p) for i, p in enumerate(zip(parts, parts[1:])) if p in self.ranks]
        heapq.heapify(queue)
        while queue:
            _, i, pair = heapq.heappop(queue)
            j = after[i]
            if parts[i] != pair[0] or j >= len(parts) or parts[j] != pair[1]:
                continue
            parts[i], parts[j], after[i] = pair[0] + pair[1], None, after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < len(parts) and (p := (parts[k], parts[after[k]])) in self.ranks:
                    heapq.heappush(queue, (self.ranks[p], k, p))
        return [self.vocab[p] for p in parts if p is not None]

    def _proposed(self, word: str) -> list[int]:
        out, i, last = [], 0, len(word) - 1
        while i < len(word):
            for j in range(min(len(word), i + self.longest), i, -1):
                # A word end is never left over, since it is no token by itself.
                if j != last and (token := self.vocab.get(word[i:j])) is not None:
                    out.append(token)
                    i = j
                    break
        return out

    def _fits(self, key: int) -> bool:
        a, b = divmod(key, len(self.vocab))
        if (fits := self.pairs.get(key)) is None:
            fits = self.pairs[key] = self.merged(self.texts[a] + self.texts[b]) == [a, b]
        return fits

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Token ids of words in the vocabulary's letters, word end included."""
        found = [self._proposed(w) for w in words]
        ids = np.array([t for f in found for t in f], np.int64)
        owner = np.repeat(np.arange(len(found)), [len(f) for f in found])
        keys = ids[:-1] * len(self.vocab) + ids[1:]
        inside = owner[:-1] == owner[1:]
        distinct, at = np.unique(keys[inside], return_inverse=True)
        fits = np.fromiter(map(self._fits, distinct.tolist()), bool, len(distinct))
        for k in np.unique(owner[:-1][inside][~fits[at]]).tolist():
            found[k] = self.merged(words[k])
        return found

    def _learn(self, parts: list[str]) -> None:
        """Add the ids of space-free pieces of text to the known ones."""
        words, counts = [], []
        for part in parts:
            # Every character is lower-cased by itself, so a final sigma has no form of its own.
            plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            cut = ["".join(map(self.letters.__getitem__, w.encode())) + _WORD_END for w in self.cut_words.findall(plain)]
            words += cut
            counts.append(len(cut))
        encoded = iter(self.encode_words(words))
        for part, n in zip(parts, counts):
            self.known[part] = np.array([t for _ in range(n) for t in next(encoded)], np.uint32).tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit numbers."""
        out = []
        for section in self.cut_special.split(text or ""):
            if section in self.special:
                out.append(np.uint32(self.special[section]).tobytes())
                continue
            parts = section.replace("\n", " ").split(" ")
            new = [p for p in dict.fromkeys(parts) if p not in self.known]
            if len(self.known) + len(new) > _MOST_WORDS:
                self.known, new = {}, list(dict.fromkeys(parts))
            if new:
                self._learn(new)
            out.append(b"".join(map(self.known.__getitem__, parts)))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The vocabulary's text of each id, special ones included, by spaces."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, np.uint32).tolist()))


@lru_cache(maxsize=2)
def word_codec(path: str) -> WordCodec:
    """The codec of this Python process, so that later tasks know its words."""
    return WordCodec(path)


def _each(path: str, method: str) -> Callable:
    kind = pa.binary() if method == "encode" else pa.large_string()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert = getattr(word_codec(path), method)
        for batch in batches:
            for i in range(0, len(batch), 256):
                part = batch.slice(i, 256)
                values = pa.array([convert(x) for x in part.column(0).to_pylist()], kind)
                yield pa.RecordBatch.from_arrays([*part.columns[1:], values], [*part.schema.names[1:], "made"])

    return run


def encode_texts(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every whole text: ``doc_id`` and ``ids`` (binary, 32-bit).

    Null and empty texts have no ids.  Special tokens written in a text count
    as such.  Other columns are ignored; an empty table gives an empty table.
    """
    rows = docs.select(F.col(text).alias("text"), F.col(doc_id).cast("long").alias("doc_id"))
    return rows.mapInArrow(_each(tokenizer_file, "encode"), "doc_id long, made binary").withColumnRenamed("made", "ids")


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add the decoded ``text`` to rows of :func:`encode_texts`."""
    rows = encoded.select("ids", "doc_id", F.col("ids").alias("kept"))
    out = rows.mapInArrow(_each(tokenizer_file, "decode"), "doc_id long, kept binary, made string")
    return out.select("doc_id", F.col("kept").alias("ids"), F.col("made").alias("text"))
