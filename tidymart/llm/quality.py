"""A quality classifier over document statistics: random Fourier features, ridge, isotonic calibration.

Each text is reduced to a dozen statistics of its characters, words and lines. Random Fourier features
of the standardised statistics approximate a Gaussian kernel, so a linear model on them bends like a
kernel machine while its training stays a sum over rows: every partition adds up its part of the
normal equations, and only the sums travel. The sums are kept in two halves; a model of each half
scores the other one, and isotonic regression on those scores turns them into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymart.llm.texts import map_texts

FEATURES = 256
WIDTH = 3.0  # of the Gaussian kernel, in standard deviations
RIDGE = 1.0
SEED = 7
SCORE_BINS = 2000  # calibration sees scores rounded to this many steps

CLASSES = {
    "upper": bytes(range(65, 91)), "digits": bytes(range(48, 58)), "beyond_ascii": bytes(range(128, 256)),
    "sentence": b".,;:?'\"-()", "exclamations": b"!", "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
}
STATISTICS = ("size", "words", "word_length", "distinct_words", "distinct_lines", "line_length", "ended_words", *CLASSES)


def statistics(text: bytes | None) -> list[float]:
    """The values of STATISTICS for a whole text; zeros for one without words."""
    found = text.split() if text else []
    if not found:
        return [0.0] * len(STATISTICS)
    lines = text.split(b"\n")
    letters = len(text) - text.count(b" ")
    # The constants below keep single marks in short texts from looking like a habit.
    shares = [(len(text) - len(text.translate(None, chars))) / (letters + 20) for chars in CLASSES.values()]
    return [log1p(len(text)), log1p(len(found)), (letters + 20) / (len(found) + 4), (len(set(found)) + 4) / (len(found) + 4) ** 0.9,
            len(set(lines)) / len(lines), log1p(len(text) / len(lines)), text.count(b". ") / (len(found) + 4), *shares]


def text_statistics(text: Column) -> Column:
    """The values of STATISTICS for ``text`` as an array; zeros for missing and wordless texts."""
    return map_texts(text, "array<double>", lambda: lambda values: map(statistics, values))


def fourier_features(rows: np.ndarray, center: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Random Fourier features of standardised statistics, with a constant in front."""
    rng = np.random.Generator(np.random.PCG64(SEED))
    waves = rng.normal(0, 1 / WIDTH, (rows.shape[1], FEATURES))
    shift = rng.uniform(0, 2 * np.pi, FEATURES)
    standard = np.clip((rows - center) / scale, -8, 8)
    return np.hstack([np.ones((len(rows), 1)), np.cos(standard @ waves + shift) * np.sqrt(2 / FEATURES)])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), len(STATISTICS))


def isotonic(scores: np.ndarray, means: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising steps fitted to ``means`` by pooling neighbours that fall: their centres and values."""
    pools: list[list[float]] = []
    for score, mean, weight in zip(scores, means, weights):
        pools.append([score, mean, weight])
        while len(pools) > 1 and pools[-2][1] >= pools[-1][1]:
            last, before = pools.pop(), pools[-1]
            total = before[2] + last[2]
            pools[-1] = [(before[k] * before[2] + last[k] * last[2]) / total for k in (0, 1)] + [total]
    return np.array([p[0] for p in pools]), np.array([p[1] for p in pools])


@dataclass
class QualityModel:
    """Statistics to probability: standardise, expand, weigh, calibrate."""

    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    steps: tuple[np.ndarray, np.ndarray]

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return fourier_features(rows, self.center, self.scale) @ self.weights

    def score(self, statistics_column: Column) -> Column:
        """The probability that a text with these statistics has label 1."""
        @F.arrow_udf("double")
        def apply(column: pa.Array) -> pa.Array:
            return pa.array(np.interp(self.raw(_matrix(column)), *self.steps))
        return apply(statistics_column)


def fit(labelled: DataFrame) -> QualityModel:
    """Learn from the columns ``statistics`` (array), ``label`` (0 or 1) and ``half`` (0 or 1).

    Every labelled row counts. Without any row the model gives every text 0.5.
    """
    size, width = len(STATISTICS), FEATURES + 1
    moments = labelled.agg(*[f(F.get("statistics", F.lit(n))) for f in (F.avg, F.stddev_pop) for n in range(size)]).first()
    center, scale = (np.array([m or 0.0 for m in moments[k * size:(k + 1) * size]]) for k in (0, 1))
    scale = np.maximum(scale, 1e-3)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, width, width + 1))
        for batch in batches:
            features = fourier_features(_matrix(batch.column("statistics")), center, scale)
            label, half = (batch.column(name).to_numpy() for name in ("label", "half"))
            for k in (0, 1):
                part = features[half == k]
                sums[k] += part.T @ np.hstack([part, label[half == k, None]])
        yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()], pa.binary())], ["sums"])

    parts = labelled.mapInArrow(add_up, "sums binary").rdd.map(lambda row: np.frombuffer(row["sums"]))
    sums = parts.treeAggregate(np.zeros(2 * width * (width + 1)), np.add, np.add).reshape(2, width, width + 1)
    penalty = RIDGE * np.diag([1e-6] + [1.0] * FEATURES)
    solve = lambda s: np.linalg.solve(s[:, :-1] + penalty, s[:, -1])
    first, second, whole = (QualityModel(center, scale, solve(s), (np.zeros(1), np.full(1, 0.5)))
                            for s in (sums[0], sums[1], sums.sum(axis=0)))

    @F.arrow_udf("double")
    def other_half(column: pa.Array, half: pa.Array) -> pa.Array:
        rows = _matrix(column)
        return pa.array(np.where(half.to_numpy() == 0, second.raw(rows), first.raw(rows)))

    # Scores far outside of 0 to 1 count at the edge.
    place = F.round(other_half("statistics", "half") * (SCORE_BINS // 4))
    bins = (labelled.select(F.greatest(F.lit(-SCORE_BINS), F.least(F.lit(SCORE_BINS), place)).alias("bin"), "label")
            .groupBy("bin").agg(F.avg("label").alias("mean"), F.count(F.lit(1)).alias("n")).orderBy("bin").collect())
    if bins:
        whole.steps = isotonic(*(np.array([row[k] for row in bins], float) / (SCORE_BINS // 4 if k == 0 else 1) for k in range(3)))
    return whole


def labelled_statistics(statistics_by_id: DataFrame, labels: DataFrame, id_column: str, label_column: str) -> DataFrame:
    """The training rows: statistics of the documents that have a label of 0 or 1."""
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("label")).where("label in (0, 1)")
    return (statistics_by_id.join(known, "id")
            .select("statistics", "label", F.pmod(F.xxhash64("id"), F.lit(2)).cast("int").alias("half")))
