"""Toxicity scores by logistic regression over hashed word n-grams and skip-grams.

A document is the set of its words, their stems, neighbouring word pairs and pairs with
one word between, hashed to a fixed number of coordinates. Stems, the first letters of
words, let rare inflected forms count together. The weights are learned with the
FTRL-proximal rule: every coordinate has its own rate, and an L1 penalty keeps most
weights at exactly zero, so the model that goes to the tasks is small.

Null and empty texts have no n-grams and get the score of the intercept alone. If nothing
is labelled every text scores 0.5. Equal texts score alike; a labelled row that is repeated is
learned from as often as it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from .common import bounded_sample, stored, text_slices

WORDS = regex.compile(r"\p{L}+")
# Numbers of first letters that are taken as a word's stem.
STEMS = (4, 5)


def ngrams(text: str, bits: int) -> np.ndarray:
    """Coordinates of the words, stems, pairs and skip-pairs of a text; repeats are kept."""
    words = WORDS.findall(text.lower())
    hashed = np.fromiter(map(xxh32_intdigest, words), np.uint64, len(words))
    parts = [hashed * np.uint64(0x9E3779B97F4A7C15)]
    for length in STEMS:
        stems = np.fromiter((xxh32_intdigest(w[:length]) for w in words), np.uint64, len(words))
        parts.append((stems + np.uint64(length)) * np.uint64(0xD6E8FEB86659FD93))
    for gap, salt in ((1, 0xC2B2AE3D27D4EB4F), (2, 0x165667B19E3779F9)):
        parts.append((hashed[:-gap] * np.uint64(0x9E3779B97F4A7C15) + hashed[gap:] + np.uint64(gap)) * np.uint64(salt))
    return (np.concatenate(parts) >> np.uint64(64 - bits)).astype(np.int32)


def logistic(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


class Ftrl:
    """FTRL-proximal state of a logistic regression over coordinates that are on or off."""

    def __init__(self, size: int, alpha: float, beta: float, l1: float, l2: float) -> None:
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros(size), np.zeros(size)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(self, at: np.ndarray, label: float) -> None:
        """One example; ``at`` holds distinct coordinates."""
        w = self.weights(at)
        gradient = logistic(w.sum()) - label
        n = self.n[at]
        self.z[at] += gradient - (np.sqrt(n + gradient**2) - np.sqrt(n)) / self.alpha * w
        self.n[at] = n + gradient**2


@dataclass(frozen=True)
class ToxicityModel:
    """The non-zero weights by coordinate, and the intercept."""

    bits: int
    coordinates: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: str | Column) -> Column:
        """Probability that a text is toxic."""
        model = self

        @F.arrow_udf("double")
        def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            dense = np.zeros(1 << model.bits)
            dense[model.coordinates] = model.weights
            known = dense != 0
            for batch in batches:
                found = []
                for text in (t for texts in text_slices(batch) for t in texts):
                    at = ngrams(text, model.bits)
                    found.append(dense[np.unique(at[known[at]])].sum() + model.intercept)
                yield pa.array(logistic(np.array(found, float)), pa.float64())

        return scores(text)


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                   bits: int = 20, epochs: int = 4, alpha: float = 2.0, beta: float = 1.0, l1: float = 8.0, l2: float = 1.0,
                   max_labelled: int = 20_000) -> ToxicityModel:
    """A model from documents labelled 0 or 1.

    About ``max_labelled`` of them at most, chosen by a hash of their id, are used. One
    task learns from them in a fixed order; it keeps nothing but their coordinates.
    """
    chosen = bounded_sample(labels.filter(F.col(label_col).isNotNull()), id_col, max_labelled)
    chosen = chosen.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))

    @F.arrow_udf("array<int>")
    def coordinates(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([np.unique(ngrams(t, bits)) for texts in text_slices(batch) for t in texts], pa.list_(pa.int32()))

    # The sample's size is bounded, so the documents stay where they are.
    known = stored(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
                   .select("id", "label", coordinates("text").alias("at")))

    def fitted(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.assign(turn=pd.util.hash_array(rows["id"].to_numpy())).sort_values(["turn", "id"])
        state = Ftrl((1 << bits) + 1, alpha, beta, l1, l2)
        last = np.array([1 << bits], np.int32)
        examples = [(np.concatenate([at, last]), label) for at, label in zip(rows["at"], rows["label"], strict=True)]
        for _ in range(epochs):
            for at, label in examples:
                state.learn(at, label)
        weights = state.weights()
        kept = np.flatnonzero(weights)
        return pd.DataFrame({"at": kept, "weight": weights[kept]})

    found = known.withColumn("all", F.lit(0)).groupBy("all").applyInPandas(fitted, "at long, weight double").toPandas()
    intercept = found.loc[found["at"] == 1 << bits, "weight"].sum()
    found = found[found["at"] < 1 << bits]
    return ToxicityModel(bits, found["at"].to_numpy(np.int64), found["weight"].to_numpy(float), float(intercept))
