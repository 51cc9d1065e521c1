"""Quality scores of documents by kernel ridge regression on statistics of their form.

Random Fourier features approximate a Gaussian kernel over the standardised statistics.
The ridge weights solve normal equations that every task sums over its own documents; the
sums are added up before they are collected. Isotonic regression on documents kept apart
turns the ridge score into the probability of a good document.

Null and empty texts have statistics of 0 and a score like any other. If nothing is
labelled every text scores 0.5; if all labels agree every text scores that label. Equal texts
score alike; a labelled row that is repeated counts as often as it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import stored, text_slices
from .statistics import NAMES, document_statistics

# Tasks that sum the normal equations, and strips of the equations in which their sums are added up.
FIT_TASKS, STRIPS = 32, 16
# Steps of the ridge score in which calibration documents are counted, and the scores told apart.
SCORE_STEPS, SCORE_RANGE = 100_000, (-1.0, 2.0)


def statistics_of(text: str | Column) -> Column:
    """The form statistics of every text as ``array<double>``."""

    @F.arrow_udf("array<double>")
    def rows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([document_statistics(t) for texts in text_slices(batch) for t in texts], pa.list_(pa.float64()))

    return rows(text)


def isotonic(scores: np.ndarray, labels: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing fit of labels to scores: knots and their values, by pooling violators.
    With ``counts``, a score stands for so many documents, and ``labels`` has their sum."""
    order = np.argsort(scores, kind="stable")
    counts = np.ones(len(scores)) if counts is None else counts
    blocks: list[list[float]] = []  # sum, count, first score, last score
    for score, label, count in zip(scores[order], labels[order], counts[order], strict=True):
        blocks.append([float(label), count, score, score])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            total, count, _, last = blocks.pop()
            blocks[-1][0] += total
            blocks[-1][1] += count
            blocks[-1][3] = last
    knots = [(x, b[0] / b[1]) for b in blocks for x in (b[2], b[3])]
    return np.array([k[0] for k in knots]), np.array([k[1] for k in knots])


@dataclass(frozen=True)
class KernelModel:
    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    values: np.ndarray

    def features(self, rows: np.ndarray) -> np.ndarray:
        x = np.clip((rows - self.mean) / self.scale, -8, 8)
        waves = np.cos(x @ self.frequencies + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, x, np.ones((len(x), 1))])

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.features(rows) @ self.weights, self.knots, self.values)

    def score(self, text: str | Column) -> Column:
        """Probability of a good document for every text."""
        model = self

        @F.arrow_udf("double")
        def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                found = [model.probability(np.array([document_statistics(t) for t in texts])) for texts in text_slices(batch)]
                yield pa.array(np.concatenate(found) if found else [], pa.float64())

        return scores(text)


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                  n_features: int = 384, width: float = 4.0, ridge: float = 1e-3, seed: int = 5) -> KernelModel:
    """A model from all documents labelled 0 or 1; a third of them only calibrates the scores."""
    labelled = labels.filter(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
    # Statistics are taken where the documents lie, so that no text is moved.
    known = stored(docs.select(F.col(id_col).alias("id"), statistics_of(text_col).alias("x")).join(labelled, "id").select("id", "label", "x"))
    columns = [F.col("x")[i] for i in range(len(NAMES))]
    summary = known.agg(F.avg("label"), *map(F.avg, columns), *map(F.stddev_pop, columns)).first()
    mean, scale = np.array(summary[1:len(NAMES) + 1], float), np.array(summary[len(NAMES) + 1:], float)
    rng = np.random.default_rng(seed)
    frequencies, phases = rng.normal(0, 1 / width, (len(NAMES), n_features)), rng.uniform(0, 2 * np.pi, n_features)
    size = n_features + len(NAMES) + 1
    if summary[0] is None or summary[0] in (0.0, 1.0):
        constant = 0.5 if summary[0] is None else summary[0]
        return KernelModel(np.zeros(len(NAMES)), np.ones(len(NAMES)), frequencies, phases, np.zeros(size), np.zeros(1), np.full(1, constant))
    model = KernelModel(mean, np.where(scale > 0, scale, 1), frequencies, phases, np.zeros(size), np.zeros(1), np.zeros(1))

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            rows = model.features(np.stack(batch.column("x").to_numpy(zero_copy_only=False)))
            total += rows.T @ np.column_stack([rows, batch.column("label").to_numpy()])
        strips = [part.tobytes() for part in np.array_split(total, STRIPS)]
        yield pa.RecordBatch.from_pydict({"strip": list(range(STRIPS)), "task": [TaskContext.get().partitionId()] * STRIPS, "sums": strips})

    def added(parts: pd.DataFrame) -> pd.DataFrame:
        # In the order of the tasks, so that they are always rounded alike.
        total = sum(np.frombuffer(part) for part in parts.sort_values("task")["sums"])
        return pd.DataFrame({"strip": parts["strip"].iloc[:1], "sums": [total.tobytes()]})

    apart = F.pmod(F.xxhash64("id", F.lit("calibration")), F.lit(3)) == 0
    sums = (known.filter(~apart).coalesce(FIT_TASKS).mapInArrow(equations, "strip long, task long, sums binary")
            .groupBy("strip").applyInPandas(added, "strip long, sums binary").collect())
    total = np.concatenate([np.frombuffer(r.sums) for r in sorted(sums)]).reshape(size, size + 1)
    penalty = ridge * total[-1, -2] * np.eye(size)
    penalty[-1, -1] = 1e-9
    weights = np.linalg.solve(total[:, :-1] + penalty, total[:, -1])

    def raw_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = model.features(np.stack(batch.column("x").to_numpy(zero_copy_only=False))) @ weights
            steps = np.rint(np.clip(raw, *SCORE_RANGE) * SCORE_STEPS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(steps), batch.column("label")], ["step", "label"])

    counted = (known.filter(apart).select("label", "x").mapInArrow(raw_scores, "step long, label double")
               .groupBy("step").agg(F.sum("label").alias("label"), F.count(F.lit(1)).alias("n")).orderBy("step").toArrow().to_pandas())
    if counted.empty:
        return KernelModel(model.mean, model.scale, frequencies, phases, weights, np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    fit = isotonic(counted["step"].to_numpy() / SCORE_STEPS, counted["label"].to_numpy(), counted["n"].to_numpy())
    return KernelModel(model.mean, model.scale, frequencies, phases, weights, *fit)
