"""Toxicity scores by a linear classifier on naive Bayes scaled n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm import ngrams

_SIZES = (3, 6)
_BITS = 20
_SCALE = 1000.0


def _chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def _likelihood(held: np.ndarray, of: np.ndarray) -> np.ndarray:
    """Greatest log-likelihood of ``held`` texts out of ``of`` holding an n-gram."""
    part = lambda n: n * np.log(np.maximum(n, 1) / of)
    return part(held) + part(of - held)


@dataclass
class ToxicityModel:
    """Weights of n-gram buckets, naive Bayes ratios included, and bias."""

    weights: np.ndarray
    bias: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability of each text being toxic."""
        means, _ = ngrams.mean_weights(texts, self.weights, _SIZES)
        return _chance(means[:, 0] + self.bias)


def fit_toxicity(texts: list[str], toxic: np.ndarray, share: float, smoothing: float = 1.0, evidence: float = 5.0, penalty: float = 1e-6, steps: int = 800) -> ToxicityModel:
    """Fit the classifier; ``share`` is the share of toxic texts to expect.

    An n-gram's feature is its share of the text's n-grams, scaled by the log
    of how much more often toxic texts hold it than others.  The ratio counts as
    zero where a likelihood ratio test finds the difference to be worth less
    than ``evidence`` standard errors; n-grams that only toxic texts hold pass
    it with few texts.  Logistic loss with an L2 penalty is minimised by
    accelerated gradient steps.
    """
    held = np.zeros((2, 1 << _BITS))
    for text, label in zip(texts, toxic):
        held[label, ngrams.text_rates(text, _SIZES, _BITS)[0]] += 1
    sizes = np.bincount(toxic, minlength=2)[:, None]
    strength = 2 * (_likelihood(held, sizes).sum(0) - _likelihood(held.sum(0), sizes.sum()))
    held += smoothing
    ratio = np.diff(np.log(held / (sizes + 2 * smoothing)), axis=0)[0]
    ratio[strength < evidence**2] = 0
    # Counting again costs less than keeping every n-gram of every text.
    rates = (ngrams.text_rates(text, _SIZES, _BITS) for text in texts)
    parts = [(found[used], portion[used]) for found, portion in rates for used in [ratio[found] != 0]]
    rows = np.repeat(np.arange(len(texts)), [len(p[0]) for p in parts])
    seen, cols = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    values = np.concatenate([p[1] for p in parts]) * ratio[seen][cols] * _SCALE
    weight = np.where(toxic == 1, share / max(toxic.mean(), 1e-9), (1 - share) / max(1 - toxic.mean(), 1e-9)) / len(texts)
    w, b, ahead = np.full(len(seen), 0.1), float(np.log(share / (1 - share))), 1.0
    v, vb = w, b
    rate = 4 / float((weight * (np.bincount(rows, values * values, len(texts)) + 1)).sum())
    for _ in range(steps):
        error = weight * (_chance(np.bincount(rows, values * v[cols], len(texts)) + vb) - toxic)
        new, newb = v - rate * (np.bincount(cols, values * error[rows], len(seen)) + penalty * v), vb - rate * error.sum()
        follow = (1 + np.sqrt(1 + 4 * ahead * ahead)) / 2
        v, vb = new + (ahead - 1) / follow * (new - w), newb + (ahead - 1) / follow * (newb - b)
        w, b, ahead = new, newb, follow
    weights = np.zeros((1 << _BITS, 1), np.float32)
    weights[seen, 0] = w * ratio[seen] * _SCALE
    return ToxicityModel(weights, float(b))


def train_toxicity_model(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows_per_label: int = 2000) -> ToxicityModel:
    """Learn from labelled documents; both tables are joined by ``doc_id``.

    About ``rows_per_label`` documents of each label (0 and 1) are brought to
    Spark's driver, whatever the tables hold.  Null labels and texts are left
    out.  Unless texts of both labels occur there is nothing to tell apart, and
    every text gets the same score, below one half.
    """
    known = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    sample = ngrams.bounded_sample(known, F.col("label"), F.col("doc_id"), rows_per_label)
    found = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(sample), "doc_id").select("doc_id", "text", "label").toArrow().to_pydict()
    if len(set(found["label"])) < 2:
        return ToxicityModel(np.zeros((1 << _BITS, 1), np.float32), -1.0)
    order = np.argsort(found["doc_id"])
    toxic = np.array(found["label"])[order]
    return fit_toxicity([found["text"][k] for k in order], toxic, counts[1] / (counts[0] + counts[1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with the toxicity of every whole text, from 0 to 1, in ``score``.

    A column of that name is replaced; all others stay as they are.  A null or
    empty text has no n-grams and gets the score that the share of toxic texts
    gives.  An empty table gives an empty table.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(np.concatenate([*map(shared.value.score, ngrams.groups(texts.tolist())), []]))

    return docs.withColumn(score, scored(F.coalesce(F.col(text), F.lit(""))))
