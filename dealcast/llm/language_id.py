"""Language of a text from its character n-grams.

A sparse multinomial logistic regression over hashed TF-IDF n-grams. Document
frequencies come from all labelled texts; the weights from a bounded sample of
them, learned online by follow-the-regularised-leader with an elastic-net penalty,
which leaves most weights at exactly zero. A temperature fitted on texts kept out
of the training then turns the scores into probabilities that can be trusted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 15
CHUNK = 1 << 20
UNDETERMINED = "und"


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str) -> np.ndarray | None:
    """Counts of the hashed 2- and 3-grams of a text; None if it has no letter.

    Lower case; whatever lies between words counts as one space. Long texts are
    read in chunks, so memory stays bounded.
    """
    counts, any_letter = np.zeros(BUCKETS, np.int64), False
    tail = np.array([32], np.uint32)
    for start in range(0, len(text), CHUNK):
        codes = np.frombuffer(text[start : start + CHUNK].lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = _letters()[codes]
        any_letter |= bool(letter.any())
        codes = np.concatenate([tail, np.where(letter, codes, np.uint32(32))])
        codes = codes[np.append(True, (codes[1:] != 32) | (codes[:-1] != 32))]
        pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA77)
        triples = pairs[:-1] * np.uint32(0x27D4EB2F) + codes[2:] * np.uint32(0xC2B2AE3D)
        for grams in (pairs, triples):
            counts += np.bincount(grams >> np.uint32(17), minlength=BUCKETS)
        tail = codes[-2:]
    return counts if any_letter else None


def weighted(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and TF-IDF values, of length 1, of one text."""
    at = np.flatnonzero(counts)
    values = np.log1p(counts[at]) * idf[at]
    return at, (values / max(np.linalg.norm(values), 1e-12)).astype(np.float32)


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_weights(
    rows: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    n_labels: int,
    epochs: int = 3,
    alpha: float = 0.5,
    beta: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.1,
) -> np.ndarray:
    """Follow the regularised leader, one text after the other.

    ``z`` sums the gradients, ``n`` their squares; a weight is zero while its sum
    stays within the ``l1`` penalty.
    """
    z, n = np.zeros((BUCKETS, n_labels)), np.zeros((BUCKETS, n_labels))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        beyond = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -beyond / ((beta + np.sqrt(n[at])) / alpha + l2)

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, values = rows[i]
            w = weights(at)
            error = _softmax(values @ w)
            error[labels[i]] -= 1
            gradient = values[:, None] * error
            step = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / alpha
            z[at] += gradient - step * w
            n[at] += gradient**2
    return weights(slice(None)).astype(np.float32)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores that makes the labels most likely."""
    tried = np.geomspace(0.3, 5, 60)
    losses = [-np.log(_softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in tried]
    return float(tried[int(np.argmin(losses))])


@dataclass(frozen=True)
class LanguageModel:
    """Languages, the weight of every bucket for each, inverse document frequencies and temperature."""

    languages: list[str]
    weights: np.ndarray
    idf: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        counts = ngram_counts(text) if text and self.languages else None
        if counts is None:
            return UNDETERMINED, 0.0
        at, values = weighted(counts, self.idf)
        chances = _softmax((values @ self.weights[at]) / self.temperature)
        best = int(np.argmax(chances))
        return self.languages[best], float(chances[best])


def train(labelled: DataFrame, sample_docs: int = 3000) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of ``labelled``; rows that lack either, or have no letter, are left out.

    Document frequencies count every text. The weights are fitted on about
    ``sample_docs`` texts, as many of each language as there are, chosen by a hash of
    their text, copies once; a fifth of them sets the temperature. Without any labelled text the
    model finds every text undetermined.
    """
    spark = labelled.sparkSession
    texts = labelled.where("text is not null and lang is not null").select("text", "lang")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for text in batch.column("text"):
                counts = ngram_counts(text.as_py())
                if counts is not None:
                    found += counts > 0
                    n += 1
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(at, -1)), pa.array(np.append(found[at], n))], ["bucket", "n"])

    per_bucket = texts.select("text").mapInArrow(frequencies, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    document_counts = {row["bucket"]: row["n"] for row in per_bucket.toLocalIterator()}
    n_docs = document_counts.pop(-1, 0)
    idf = np.full(BUCKETS, np.log(n_docs + 1.0) + 1)
    for bucket, n in document_counts.items():
        idf[bucket] = np.log((n_docs + 1) / (n + 1)) + 1

    place = F.shiftrightunsigned(F.xxhash64("text"), 11) / F.lit(float(1 << 53))
    sizes = texts.select("lang", place.alias("place")).distinct().groupBy("lang").count()
    languages = sorted(row["lang"] for row in sizes.toLocalIterator())
    if not languages or not n_docs:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), idf, 1.0)
    share = F.lit(sample_docs / len(languages)) / F.col("count")
    sample = texts.join(F.broadcast(sizes), "lang").where(place < share).select("lang", "text", place.alias("place"))
    sample = sample.dropDuplicates(["lang", "place"])

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for lang, text, place in zip(*(batch.column(c).to_pylist() for c in ("lang", "text", "place")), strict=True):
                counts = ngram_counts(text)
                if counts is not None:
                    at, values = weighted(counts, idf)
                    rows.append({"lang": lang, "place": place, "at": at.astype(np.int32).tobytes(), "value": values.tobytes()})
            yield pa.RecordBatch.from_pylist(rows, pa.schema({"lang": "string", "place": "float64", "at": "binary", "value": "binary"}))

    drawn = sample.mapInArrow(features, "lang string, place double, at binary, value binary").collect()
    drawn.sort(key=lambda row: (row["place"], row["lang"]))
    rows = [(np.frombuffer(r["at"], np.int32), np.frombuffer(r["value"], np.float32)) for r in drawn]
    labels = np.array([languages.index(r["lang"]) for r in drawn], np.int64)
    aside = np.arange(len(rows)) % 5 == 4
    weights = fit_weights([r for r, a in zip(rows, aside, strict=True) if not a], labels[~aside], len(languages))
    scores = np.array([values @ weights[at] for (at, values), a in zip(rows, aside, strict=True) if a])
    return LanguageModel(languages, weights, idf, fit_temperature(scores, labels[aside]) if len(scores) else 1.0)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every row of ``docs``: ``row`` (a struct of all its columns), ``lang_pred`` and ``score``.

    Only ``text`` is looked at, all of it. ``score`` is the probability of ``lang_pred``.
    A missing text, and one without a letter, is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def language(texts):
        import pandas as pd

        return pd.DataFrame([shared.value.predict(text) for text in texts], columns=["lang_pred", "score"])

    found = docs.select(F.struct("*").alias("row"), language("text").alias("language"))
    return found.select("row", "language.lang_pred", "language.score")
