"""Hashed character n-grams of texts and bounded samples to learn from."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.words import mix

_CHUNK_CHARS = 1 << 18
_SPACE = 32


@lru_cache(maxsize=1)
def _folded() -> np.ndarray:
    """Lower-case form of each letter below U+20000, a space for the rest."""
    lower = lambda c: ord(c.lower()) if len(c.lower()) == 1 else ord(c)
    return np.array([lower(chr(i)) if chr(i).isalpha() else _SPACE for i in range(0x20000)], np.uint32)


def letters(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased letters of all texts, one space for whatever lies between.

    Every text starts and ends with a space.  Returns code points and the
    n + 1 offsets between texts.
    """
    raw = np.frombuffer(" ".join(["", *((t or "") for t in texts), ""]).encode("utf-32-le", "replace"), np.uint32)
    codes = np.where(raw < 0x20000, _folded()[np.minimum(raw, 0x1FFFF)], raw)
    if len(high := np.unique(raw[raw >= 0x20000])):
        codes[np.isin(raw, [c for c in high if not chr(c).isalpha()])] = _SPACE
    starts = np.concatenate([[0], np.cumsum([len(t or "") + 1 for t in texts])])
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != _SPACE) | (codes[:-1] != _SPACE)
    keep[starts] = True
    return codes[keep], np.concatenate([[0], np.cumsum(keep)])[starts]


def buckets(codes: np.ndarray, sizes: tuple[int, int], bits: int) -> Iterator[np.ndarray]:
    """For each n-gram length, the bucket of the n-gram that starts at each place."""
    hashes = np.zeros(len(codes), np.uint64)
    for n in range(1, sizes[1] + 1):
        hashes = mix(hashes[: len(codes) - n + 1] + codes[n - 1 :] * np.uint64(0x9E3779B97F4A7C15)) if len(codes) >= n else hashes[:0]
        if n >= sizes[0]:
            yield (hashes >> np.uint64(64 - bits)).astype(np.int64)


def groups(texts: list[str | None]) -> Iterator[list[str | None]]:
    """Cut a list into lists of whole texts of limited total length."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text or "")
        if size >= _CHUNK_CHARS:
            yield held
            held, size = [], 0
    if held:
        yield held


def mean_weights(texts: list[str | None], weights: np.ndarray, sizes: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Mean weight vector of each text's n-grams, and whether it has letters."""
    codes, ends = letters(texts)
    bits = int(np.log2(len(weights)))
    total, count = np.zeros((len(texts), weights.shape[1])), np.zeros(len(texts))
    for found in buckets(codes, sizes, bits):
        lost = len(codes) - len(found)
        stop = np.maximum(ends[1:] - lost, ends[:-1])  # an n-gram ends within its text
        for k in range(weights.shape[1]):
            sums = np.concatenate([[0.0], np.cumsum(weights[found, k], dtype=np.float64)])
            total[:, k] += sums[np.minimum(stop, len(found))] - sums[np.minimum(ends[:-1], len(found))]
        count += np.maximum(stop - ends[:-1], 0)
    lettered = np.add.reduceat((codes != _SPACE).astype(np.int64), ends[:-1]) > 0
    return total / np.maximum(count, 1)[:, None], lettered


def text_rates(text: str | None, sizes: tuple[int, int], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets of one text and their shares of its n-grams."""
    codes, _ = letters([text])
    codes = codes[:-1]
    found = np.concatenate([*buckets(codes, sizes, bits)])
    distinct, counts = np.unique(found, return_counts=True)
    return distinct.astype(np.int32), (counts / max(1, len(found))).astype(np.float32)


def bounded_sample(rows: DataFrame, label: Column, key: Column, most: int) -> DataFrame:
    """About ``most`` rows of each label, chosen by a hash of their key.

    The choice depends on the data alone, so a repeated run learns from the
    same rows.  Rows without a label are left out.
    """
    rows = rows.withColumn("label", label).where("label is not null")
    spread = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) / (1 << 30)
    sizes = rows.groupBy("label").count().collect()
    share = F.lit(0.0)
    for row in sizes:
        share = F.when(F.col("label") == row["label"], min(1.0, most / row["count"])).otherwise(share)
    return rows.where(spread < share)
