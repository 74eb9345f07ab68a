"""A quality score from document statistics.

Random Fourier features approximate a Gaussian kernel over the statistics, so a
ridge regression on them is a kernel method whose normal equations are sums over
rows: every task adds up its own, and only a matrix of fixed size is solved on
the driver.  Isotonic calibration on labelled rows that the regression has not
seen turns its values into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from indicator_mart.llm.quality_rules import measured

FEATURES = 256
RIDGE = 1e-3
REDUCERS = 32
STEP = 0.002                     # width of the calibration's score bins


def statistics(found: dict[str, np.ndarray]) -> np.ndarray:
    """Scale-free statistics of every text; a text without words has zeros."""
    words, letters, lines = (np.maximum(1, found[n]).astype(float) for n in ("n_words", "n_letters", "n_lines"))
    return np.column_stack([
        np.log1p(found["n_words"]) / 4, found["word_chars"] / words / 4, np.minimum(1, found["n_symbols"] / words) * 4,
        np.minimum(1, found["n_marks"] / words) * 4, found["n_upper"] / letters * 4, found["n_dup_lines"] / lines * 3,
        found["n_repeat_words"] / words * 4, np.log1p(words / lines) / 4])


@F.arrow_udf(ArrayType(DoubleType()))
def text_statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield pa.array(list(statistics(measured(texts))), pa.list_(pa.float64()))


def _kernel_features(stats: np.ndarray, seed: int = 11) -> np.ndarray:
    """Cosines at random frequencies, and a constant."""
    random = np.random.Generator(np.random.PCG64(seed))
    frequencies = random.normal(size=(stats.shape[1], FEATURES))
    phases = random.uniform(0, 2 * np.pi, FEATURES)
    return np.column_stack([np.sqrt(2 / FEATURES) * np.cos(stats @ frequencies + phases), np.ones(len(stats))])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and the calibration curve."""

    weights: np.ndarray
    values: np.ndarray
    chances: np.ndarray

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return _kernel_features(stats) @ self.weights if len(stats) else np.zeros(0)

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(stats), self.values, self.chances), 0, 1)


def isotonic(values: np.ndarray, counts: np.ndarray, positives: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators: the rising curve nearest to the share of positives."""
    blocks: list[list[float]] = []
    for value, count, positive in zip(values, counts, positives):
        blocks.append([value * count, count, positive])
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][1] >= blocks[-1][2] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    total = np.array(blocks)
    return total[:, 0] / total[:, 1], total[:, 2] / total[:, 1]


def fit(labelled: DataFrame, calibrates: Column, stats_col: str = "stats", label_col: str = "label") -> QualityModel:
    """Learn from all rows; those where ``calibrates`` holds shape the calibration only.

    Rows with a null label or null statistics are left out.  Without any labelled
    row every score is 0.5.
    """
    rows = labelled.select(F.col(stats_col).alias("stats"), F.col(label_col).cast("double").alias("label"), calibrates.alias("held")).dropna()
    size = FEATURES + 2

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                both = np.column_stack([_kernel_features(_matrix(part.column(0))), part.column(1).to_numpy()])
                total += both.T @ both
        yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId() % REDUCERS]), pa.array([total.tobytes()])], names=["at", "sums"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size)
        for batch in batches:
            for part in batch.column(1):
                total += np.frombuffer(part.as_py())
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["sums"])

    parts = (rows.where("not held").select("stats", "label").mapInArrow(sums, "at long, sums binary")
             .repartition(REDUCERS, "at").mapInArrow(added, "sums binary").collect())
    total = np.sum([np.frombuffer(r[0]) for r in parts], axis=0).reshape(size, size)
    if not total[-2, -2]:
        return QualityModel(np.zeros(FEATURES + 1), np.array([0.0]), np.array([0.5]))
    products = total[:-1, :-1]
    weights = np.linalg.solve(products + RIDGE * total[-2, -2] / FEATURES * np.eye(FEATURES + 1), total[:-1, -1])
    plain = QualityModel(weights, np.array([0.0, 1.0]), np.array([0.0, 1.0]))

    @F.arrow_udf(DoubleType())
    def value(stats: pa.Array) -> pa.Array:
        return pa.array(np.round(plain.raw(_matrix(stats)) / STEP) * STEP if len(stats) else np.zeros(0))

    bins = (rows.where("held").select(F.greatest(F.lit(-1.0), F.least(F.lit(2.0), value("stats"))).alias("value"), "label")
            .groupBy("value").agg(F.count("*").alias("n"), F.sum("label").alias("positive")).orderBy("value").collect())
    if not bins:
        return plain
    return QualityModel(weights, *isotonic(*np.array([tuple(r) for r in bins], float).T))


def score(stats: DataFrame, model: QualityModel, stats_col: str = "stats") -> DataFrame:
    """Replace the statistics by ``score``, the chance (0 to 1) that a text is good."""
    sent = stats.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(DoubleType())
    def chance(column: pa.Array) -> pa.Array:
        return pa.array(sent.value.score(_matrix(column)) if len(column) else np.zeros(0))

    return stats.withColumn("score", chance(stats_col)).drop(stats_col)
