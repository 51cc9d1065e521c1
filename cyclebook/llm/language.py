"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A run of three letters is the product of
its letters' vectors, the first two permuted by their place, so that order counts. The sum
over all runs of a text is its profile; the sum of the profiles of known texts of a
language, each scaled to length one, is the language's prototype. A text gets the language
whose prototype has the largest cosine with its profile.

A text in none of the known languages is still a little like one of them. What known texts
of its length score at least tells it from a text that is in one.

Null texts and texts without a letter have no language (``und``, score 0). Without any
known text all texts are ``und``. Of equally close languages the first by name is taken.
Equal texts get the same language; a known text that is repeated counts as often as it occurs.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import text_slices

UNKNOWN = "und"
SYMBOLS = 64
# Trigram vectors made at a time; bounds the memory of texts with many scripts.
BLOCK = 4096
# Lengths of texts are told apart by powers of two.
LENGTHS = 32
# Steps between 0 and 1 in which scores are counted; bounds the memory of their quantiles.
SCORE_STEPS = 10_000


@lru_cache(maxsize=1)
def _symbol_of() -> np.ndarray:
    """Symbol of every code point: 0 for what is no letter, a-z their own, others shared."""
    symbols = np.zeros(sys.maxunicode + 1, np.uint32)
    letters = np.array([c for c in range(sys.maxunicode + 1) if chr(c).isalpha()], np.uint64)
    symbols[letters] = 27 + (letters * np.uint64(2654435761) >> np.uint64(7)) % np.uint64(SYMBOLS - 27)
    symbols[ord("a"):ord("z") + 1] = np.arange(1, 27)
    return symbols


@lru_cache(maxsize=2)
def _letters(dimensions: int, seed: int) -> np.ndarray:
    """Vectors of the letters at the three places of a run."""
    base = np.random.default_rng(seed).choice(np.array([-1, 1], np.int8), (SYMBOLS, dimensions))
    return np.stack([np.roll(base, 2, axis=1), np.roll(base, 1, axis=1), base])


def profiles(texts: list[str], dimensions: int, seed: int) -> np.ndarray:
    """Profile of each text as a row of unit length; zeros for a text without letters."""
    symbols, letters = _symbol_of(), _letters(dimensions, seed)
    runs = []
    for text in texts:
        s = symbols[np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)]
        runs.append((s[:-2] * SYMBOLS * SYMBOLS + s[1:-1] * SYMBOLS + s[2:])[s[1:-1] > 0])
    seen = np.zeros(SYMBOLS**3, bool)
    for r in runs:
        seen[r] = True
    present = np.flatnonzero(seen)
    column = np.zeros(SYMBOLS**3, np.int64)
    column[present] = np.arange(len(present))
    total = np.zeros((len(texts), dimensions), np.float32)
    counts = np.stack([np.bincount(column[r], minlength=len(present)) for r in runs]).astype(np.float32)
    for start in range(0, len(present), BLOCK):
        own = present[start:start + BLOCK]
        bound = letters[0][own // SYMBOLS**2] * letters[1][own // SYMBOLS % SYMBOLS] * letters[2][own % SYMBOLS]
        total += counts[:, start:start + BLOCK] @ bound.astype(np.float32)
    length = np.linalg.norm(total, axis=1, keepdims=True)
    return np.divide(total, length, out=np.zeros_like(total), where=length > 0)


@dataclass(frozen=True)
class LanguageModel:
    """Prototypes of the learned languages, one row each, of unit length."""

    languages: tuple[str, ...]
    prototypes: np.ndarray
    seed: int

    def predict(self, text: str | Column) -> Column:
        """``lang`` and ``score`` (the cosine, 0 to 1) of every text."""
        model = self

        @F.arrow_udf("struct<lang:string,score:double>")
        def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                langs, scores = [], []
                for texts in text_slices(batch):
                    if not model.languages:
                        langs += [UNKNOWN] * len(texts)
                        scores += [0.0] * len(texts)
                        continue
                    found = profiles(texts, model.prototypes.shape[1], model.seed)
                    cosine = found @ model.prototypes.T
                    best = cosine.argmax(axis=1)
                    known = found.any(axis=1)
                    langs += [model.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]
                    scores += np.where(known, cosine.max(axis=1).clip(0, 1), 0).astype(float).tolist()
                yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                                 ["lang", "score"])

        return predicted(text)


def learn_languages(known: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    dimensions: int = 1024, seed: int = 11) -> LanguageModel:
    """Prototypes from all texts of known language.

    Each task sums the profiles of its texts by language before anything is moved.
    """
    texts = known.filter(F.col(lang_col).isNotNull()).select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, at = batch.column("lang").to_pylist(), 0
            for part in text_slices(batch.column("text")):
                for lang, profile in zip(langs[at:at + len(part)], profiles(part, dimensions, seed), strict=True):
                    sums[lang] = sums.get(lang, 0) + profile.astype(float)
                at += len(part)
        yield pa.RecordBatch.from_pydict({"lang": list(sums), "profile": [s.tolist() for s in sums.values()]},
                                         pa.schema([("lang", pa.string()), ("profile", pa.list_(pa.float64()))]))

    sums = (texts.mapInArrow(summed, "lang string, profile array<double>").select("lang", F.posexplode("profile").alias("at", "part"))
            .groupBy("lang", "at").agg(F.sum("part").alias("part")).collect())
    totals: dict[str, np.ndarray] = {}
    for row in sums:
        totals.setdefault(row.lang, np.zeros(dimensions))[row["at"]] = row.part
    languages = tuple(sorted(lang for lang, total in totals.items() if total.any()))
    if not languages:
        return LanguageModel((), np.zeros((0, dimensions), np.float32), seed)
    prototypes = np.array([totals[lang] for lang in languages])
    prototypes /= np.linalg.norm(prototypes, axis=1, keepdims=True)
    return LanguageModel(languages, prototypes.astype(np.float32), seed)


def _length_class(text: Column) -> Column:
    return F.least(F.floor(F.log2(F.greatest(F.length(text), F.lit(1)))), F.lit(LENGTHS - 1)).cast("int")


def least_score(model: LanguageModel, known: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Column:
    """The score that a text of ``text_col`` needs to count as written in a known language.

    It lies a tenth below the lowest score of all known texts of about the same length; one in a
    thousand of them may score less, so that a few wrongly labelled ones don't matter. A
    length that no known text has takes the value of the next shorter one.
    """
    texts = known.filter(F.col(lang_col).isNotNull())
    scored = texts.select(_length_class(F.col(text_col)).alias("length"), model.predict(text_col).alias("found"))
    # The aggregate leaves texts without a language out. A filter before it would have Spark predict
    # each text twice, once for the filter.
    lowest = F.expr(f"percentile_disc(0.001) WITHIN GROUP (ORDER BY floor(found.score * {SCORE_STEPS}) / {SCORE_STEPS}) "
                    f"FILTER (WHERE found.lang <> '{UNKNOWN}')").alias("score")
    found = {r.length: r.score for r in scored.groupBy("length").agg(lowest).collect() if r.score is not None}
    least = [0.0]
    for length in range(LENGTHS):
        least.append(0.9 * found[length] if length in found else least[-1])
    return F.element_at(F.array(*map(F.lit, least[1:])), _length_class(F.col(text_col)) + 1)
