"""Token ids of whole texts by a byte-level tokenizer file, word by word."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import Split

from crease.llm.bpe import byte_letters

_CUT = b"\xff"  # no byte of UTF-8, so it marks a cut in any text
#: White space whose grouping depends on what stands on both sides of a space.
_LONG_GAP = r"[\pZ\pC] (?:[\pZ\pC]|$)"
#: Letters in every version of Unicode: Latin, Greek and Cyrillic.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁҊ-ԯ"
_WORD = re.compile(f" ?[{_LETTERS}]+").fullmatch
_MARK = "!"  # stands between words, which hold none
_MOST_WORDS = 400_000
_GROUP_CHARS = 2_000_000

#: Ids of several strings in a row, and where those of each string begin and end.
Ids = tuple[np.ndarray, np.ndarray]


def _join(parts: pa.ListArray, encode: Callable[[pa.Array], Ids]) -> Ids:
    """The ids of every list of strings; equal strings are encoded once."""
    coded = parts.values.dictionary_encode()
    ids, bounds = encode(coded.dictionary)
    at = coded.indices.to_numpy()
    lengths = np.diff(bounds)[at]
    ends = np.append(0, np.cumsum(lengths))
    place = np.arange(ends[-1]) + np.repeat(bounds[at] - ends[:-1], lengths)
    return ids[place], ends[parts.offsets.to_numpy()]


class TokenReader:
    """Encodes texts, remembering the ids of words seen before.

    The tokenizer never joins a space to what stands before it, nor a letter to
    a punctuation mark or line end after it, so a text can be cut there and the
    parts encoded on their own.  Where white space is longer, only its first
    space is cut off from the word before.  The new parts of many texts are
    encoded in one call.  ``_MOST_WORDS`` bounds the memory, not the result: a
    full table starts anew.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # The same merges for words that are already cut and spelt in the vocabulary's letters.
        self.merger = Tokenizer(self.tokenizer.model)
        self.merger.pre_tokenizer = Split(_MARK, "isolated")
        self.letters = dict(enumerate(byte_letters()))
        self.known: dict[str, bytes] = {}

    def _learn(self, parts: list[str]) -> None:
        if len(self.known) > _MOST_WORDS:
            self.known = {}
        words, rest = [], []
        for part in parts:
            if part not in self.known:
                (words if _WORD(part) else rest).append(part)
        # One long text of words and marks takes half the time of as many texts.
        letters = _MARK.join([*words, ""]).encode().decode("latin-1").translate(self.letters)
        ids = np.array(self.merger.encode_batch_fast([letters], add_special_tokens=False)[0].ids, np.uint32)
        marks = ids == self.merger.token_to_id(_MARK)
        self._keep(words, ids[~marks], np.flatnonzero(marks) - np.arange(len(words)))
        if rest:
            found = self.tokenizer.encode_batch([rest], is_pretokenized=True, add_special_tokens=False)[0]
            lengths = np.bincount(np.array(found.word_ids, np.int64), minlength=len(rest))
            self._keep(rest, np.array(found.ids, np.uint32), np.cumsum(lengths))

    def _keep(self, parts: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        data, stops = ids.tobytes(), (4 * ends).tolist()
        self.known.update((part, data[a:b]) for part, a, b in zip(parts, [0, *stops], stops))

    def _encode_parts(self, parts: pa.Array) -> Ids:
        strings = parts.to_numpy(zero_copy_only=False).tolist()
        self._learn(strings)
        found = [self.known[s] for s in strings]
        return np.frombuffer(b"".join(found), np.uint32), np.append(0, np.cumsum([len(x) // 4 for x in found], dtype=np.int64))

    def _encode_words(self, words: pa.Array) -> Ids:
        marked = pc.replace_substring_regex(words, f"([{_LETTERS}])([.,;:!?\n])", rb"\1" + _CUT + rb"\2")
        return _join(pc.split_pattern(marked, _CUT), self._encode_parts)

    def _encode_group(self, group: list[str]) -> Iterator[np.ndarray]:
        texts = pa.array(group, pa.large_string())
        gaps = pc.match_substring_regex(texts, _LONG_GAP)
        marked = pc.replace_substring(texts, " ", _CUT + b" ")
        careful = pc.replace_substring_regex(texts.filter(gaps), r"([^\pZ\pC]) ", rb"\1" + _CUT + b" ")
        ids, ends = _join(pc.split_pattern(pc.replace_with_mask(marked, gaps, careful), _CUT), self._encode_words)
        for a, b in zip(ends, ends[1:]):
            yield ids[a:b]

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text in turn, as unsigned 32-bit numbers."""
        group, chars = [], 0
        for text in texts:
            group.append(text or "")
            chars += len(group[-1])
            if chars >= _GROUP_CHARS:
                yield from self._encode_group(group)
                group, chars = [], 0
        if group:
            yield from self._encode_group(group)

    def forget_words(self) -> None:
        """Give back the memory of the words seen so far."""
        self.known = {}


@lru_cache(maxsize=2)
def token_reader(path: str) -> TokenReader:
    """The reader of this Python process, so that later tasks need not load it.

    A task that ends should have it forget its words: idle processes stay.
    """
    return TokenReader(path)
