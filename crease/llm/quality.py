"""Quality rules: fixed limits, then robust outliers of text statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.llm import words
from crease.session import stage

_SYMBOLS = np.zeros(256, np.int64)
_SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = 1
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_WINDOW = 5

#: Spread of each transformed statistic that is normal within any source.
_SPREADS = (0.5, 0.1, 0.25, 0.5, 0.5)
_KEPT_SHARE = 0.75
#: That quantile of the chi-squared distribution with five degrees of freedom.
_EXPECTED = 6.626


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The five counts of every text."""
    for batch in batches:
        out = np.zeros((len(_COUNTS), len(batch)), np.int64)
        for i, j, data, ends in words.chunks(batch.column(1)):
            starts, stops, rows = words.word_spans(data, ends)
            bounds = np.searchsorted(rows, np.arange(j - i + 1))
            chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            symbols = np.concatenate([[0], np.cumsum(_SYMBOLS[data])])
            inside = np.concatenate([[0], np.cumsum(chars[stops] - chars[starts])])
            out[0, i:j] = np.diff(bounds)
            out[1, i:j] = np.diff(inside[bounds])
            out[2, i:j] = np.diff(symbols[ends])
            windows = words.runs(words.word_hashes(data, starts, stops, lower=False), _WINDOW)
            for k in range(j - i):
                seen: set[bytes] = set()
                for line in data[ends[k] : ends[k + 1]].tobytes().split(b"\n"):
                    if line.strip():
                        out[3, i + k] += line in seen
                        seen.add(line)
                a, b = int(bounds[k]), int(bounds[k + 1]) - _WINDOW + 1
                if b - a > 1:
                    _, at, counts = np.unique(windows[a:b], return_inverse=True, return_counts=True)
                    again = (counts > 1)[at].astype(np.int64)
                    edges = np.zeros(b - a + _WINDOW, np.int64)
                    edges[: b - a] += again
                    edges[_WINDOW:] -= again
                    out[4, i + k] = (np.cumsum(edges) > 0).sum()
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *map(pa.array, out)], ["doc_id", "peers", *_COUNTS])


def _features() -> list[Column]:
    """The statistics on scales on which ordinary texts spread evenly."""
    share = lambda c, of: F.log1p(100 * F.col(c) / F.greatest(F.col(of), F.lit(1)))
    return [
        F.log1p("n_words"),
        F.log(F.greatest("word_chars", F.lit(1)) / F.greatest("n_words", F.lit(1))),
        share("n_symbols", "word_chars"),
        share("n_repeat_words", "n_words"),
        F.log1p("n_dup_lines"),
    ]


_SIZE = len(_SPREADS)


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _inverse(centre: pd.Series, products: pd.Series) -> pd.Series:
    """Inverse covariance, row by row, from means and mean products."""
    own = np.diag(np.square(_SPREADS))
    return pd.Series([np.linalg.inv(np.reshape(p, (_SIZE, _SIZE)) - np.outer(c, c) + own).ravel() for c, p in zip(centre, products)])


def _shape(rows: DataFrame) -> DataFrame:
    """Centre and inverse covariance of each group of peers."""
    x = [F.col(f"x{i}") for i in range(_SIZE)]
    sums = rows.groupBy("peers").agg(F.array(*map(F.avg, x)).alias("centre"), F.array(*(F.avg(a * b) for a in x for b in x)).alias("products"))
    return stage(sums.select("peers", "centre", _inverse("centre", "products").alias("inverse")), "peer-shapes")


def _distances(rows: DataFrame, shapes: DataFrame) -> DataFrame:
    """Add each row's squared Mahalanobis distance from the centre of its peers."""
    gap = [F.col(f"x{i}") - F.col("centre")[i] for i in range(_SIZE)]
    terms = (gap[i] * gap[j] * F.col("inverse")[i * _SIZE + j] for i in range(_SIZE) for j in range(_SIZE))
    return rows.join(shapes, "peers", "left").withColumn("distance", sum(terms, F.lit(0.0))).drop("centre", "inverse")


def quality_verdicts(docs: DataFrame, cutoff: float = 60.0, steps: int = 3, doc_id: str = "doc_id", text: str = "text", language: str = "lang", source: str = "source") -> DataFrame:
    """Count text statistics and keep documents that resemble their peers.

    Returns ``doc_id``, ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier
    line), ``n_repeat_words`` (words in five-word windows that occur again),
    ``base_failed`` (under 10 words, or over a fifth of them repeated),
    ``distance`` and ``kept``.

    Peers are the documents of one language and source, nulls being values of
    their own.  For each group, the minimum-covariance-determinant estimate
    starts at the medians and takes ``steps`` concentration steps: centre and
    covariance of the three quarters of its rows that lie nearest.  A document
    is kept if it passes the fixed limits and its squared Mahalanobis distance,
    scaled to a normal sample's, is at most ``cutoff``.  Null texts count as
    empty and fail.  Groups of any size are summed up map-side; groups of a few
    rows are judged by the spreads that are normal anywhere.  An empty table
    gives an empty table; other columns are ignored.
    """
    peers = F.to_json(F.struct(F.col(language).cast("string").alias("a"), F.col(source).cast("string").alias("b")))
    texts = docs.select(F.col(doc_id).cast("long"), F.col(text).alias("text"), peers.alias("peers"))
    counted = stage(texts.mapInArrow(_count, "doc_id long, peers string, " + ", ".join(f"{c} long" for c in _COUNTS)), "text-counts")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rows = counted.withColumn("base_failed", failed).withColumns({f"x{i}": x for i, x in enumerate(_features())})
    sound = rows.where("not base_failed")

    middle = F.array(*(F.percentile_approx(f"x{i}", 0.5) for i in range(_SIZE))).alias("centre")
    start = sound.groupBy("peers").agg(middle)
    square = F.array(*(F.col("centre")[i] * F.col("centre")[j] for i in range(_SIZE) for j in range(_SIZE)))
    shapes = stage(start.select("peers", "centre", _inverse("centre", square).alias("inverse")), "peer-shapes")
    limit = F.percentile_approx("distance", _KEPT_SHARE).alias("limit")
    for _ in range(steps):
        near = _distances(sound, shapes)
        limits = near.groupBy("peers").agg(limit)
        shapes = _shape(near.join(limits, "peers").where("distance <= limit"))
    scale = _distances(sound, shapes).groupBy("peers").agg(F.greatest(limit / _EXPECTED, F.lit(1.0)).alias("scale"))
    judged = _distances(rows, shapes).join(scale, "peers", "left").withColumn("distance", F.col("distance") / F.col("scale"))
    kept = ~F.col("base_failed") & (F.col("distance") <= cutoff)
    return judged.select("doc_id", *_COUNTS, "base_failed", "distance", F.coalesce(kept, F.lit(False)).alias("kept"))
