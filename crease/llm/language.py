"""Language identification by sparse multinomial logistic regression."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm import ngrams

_SIZES = (1, 4)
_BITS = 17
_SCALE = 100.0
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Languages, weights of n-gram buckets (IDF included) and temperature."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and probability of each text."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        means, lettered = ngrams.mean_weights(texts, self.weights, _SIZES)
        chances = _softmax((means + self.bias) / self.temperature)
        best = chances.argmax(1)
        return [self.languages[k] if ok else UNKNOWN for k, ok in zip(best, lettered)], np.where(lettered, chances.max(1), 0.0)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def _ftrl(rows: list, labels: np.ndarray, classes: int, alpha: float, l1: float, l2: float, passes: int, batch: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """Follow the regularised leader with elastic-net penalties.

    The last feature is the bias and carries no penalty.
    """
    size = (1 << _BITS) + 1
    z, n, w = np.zeros((size, classes)), np.zeros((size, classes)), np.zeros((size, classes))
    penalty = np.full((size, 1), l1)
    penalty[-1] = 0
    order = np.random.default_rng(5)
    for _ in range(passes):
        shuffled = order.permutation(len(rows))
        for at in range(0, len(rows), batch):
            pick = shuffled[at : at + batch]
            touched, where = np.unique(np.concatenate([np.append(rows[k][0], size - 1) for k in pick]), return_inverse=True)
            x = np.zeros((len(pick), len(touched)))
            x[np.repeat(np.arange(len(pick)), [len(rows[k][0]) + 1 for k in pick]), where] = np.concatenate([np.append(rows[k][1], 1.0) for k in pick])
            error = _softmax(x @ w[touched])
            error[np.arange(len(pick)), labels[pick]] -= 1
            g = x.T @ error / len(pick)
            grown = n[touched] + g * g
            z[touched] += g - (np.sqrt(grown) - np.sqrt(n[touched])) / alpha * w[touched]
            n[touched] = grown
            zt, p = z[touched], penalty[touched]
            w[touched] = np.where(np.abs(zt) <= p, 0, (np.sign(zt) * p - zt) / ((1 + np.sqrt(grown)) / alpha + l2))
    return w[:-1], w[-1]


def train_language_model(docs: DataFrame, language: str = "lang", text: str = "text", key: Column | None = None, rows_per_language: int = 1000, alpha: float = 0.5, l1: float = 1e-3, l2: float = 1e-3, passes: int = 4) -> LanguageModel:
    """Learn languages from labelled texts.

    About ``rows_per_language`` rows of each language are brought to Spark's
    driver, whatever the table holds; rows without text or language are left
    out.  One row in five of them sets the temperature that turns scores into
    probabilities.  Features are TF-IDF values of hashed character n-grams.
    One language alone is always predicted.  Without any labelled row the model
    knows no language and finds every text unknown.
    """
    labelled = docs.where(F.col(text).isNotNull())
    sample = ngrams.bounded_sample(labelled, F.col(language), F.col("doc_id") if key is None else key, rows_per_language)
    found = sample.select("label", F.col(text).alias("text")).toArrow().to_pydict()
    if not found["label"]:
        return LanguageModel([], np.zeros((1 << _BITS, 0), np.float32), np.zeros(0), 1.0)
    order = sorted(range(len(found["label"])), key=lambda k: (found["label"][k], found["text"][k]))
    languages = sorted(set(found["label"]))
    labels = np.array([languages.index(found["label"][k]) for k in order])
    rates = [ngrams.text_rates(found["text"][k], _SIZES, _BITS) for k in order]
    df = np.bincount(np.concatenate([r[0] for r in rates]), minlength=1 << _BITS)
    idf = np.log((1 + len(rates)) / (1 + df)) + 1
    rows = [(b, share * idf[b] * _SCALE) for b, share in rates]
    held = np.arange(len(rows)) % 5 == 4
    fit = np.flatnonzero(~held)
    weights, bias = _ftrl([rows[k] for k in fit], labels[fit], len(languages), alpha, l1, l2, passes)
    check = np.flatnonzero(held) if held.any() else fit
    scores = np.array([rows[k][1] @ weights[rows[k][0]] + bias for k in check])
    loss = lambda t: -np.log(np.maximum(_softmax(scores / t)[np.arange(len(check)), labels[check]], 1e-12)).mean()
    return LanguageModel(languages, (weights * (idf * _SCALE)[:, None]).astype(np.float32), bias, min(np.geomspace(0.05, 20, 61), key=loss))


def _predict(model) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for texts in ngrams.groups(batch.column(1).to_pylist()):
                name, score = model.value.predict(texts)
                names += name
                scores.append(score)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(np.concatenate([*scores, []]))], ["doc_id", "lang_pred", "score"])

    return run


def identify_language(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Predict the language of every whole text.

    Returns ``doc_id``, ``lang_pred`` and ``score``, the calibrated probability
    of that language.  Texts that are null or hold no letter get ``und`` and 0.
    Other columns are ignored; an empty table gives an empty table.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(doc_id).cast("long"), F.col(text).alias("text"))
    return rows.mapInArrow(_predict(shared), "doc_id long, lang_pred string, score double")
