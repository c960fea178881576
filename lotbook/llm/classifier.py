"""A quality classifier: kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, which reduces
training to a fixed-size linear system. The normal equations are aggregated across partitions, so
all labelled rows are used. Isotonic regression on leave-one-out scores then maps a score to a
probability without needing a holdout set.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    stddev_pop,
)

from lotbook.llm.text_statistics import STATISTICS, text_statistics
from lotbook.llm.texts import BATCH_BYTES
from lotbook.operators.skew import salted_join
from lotbook.session import limit_arrow_batches, materialize

# Minimum rows aggregated per task, so that its partial sums are smaller than its input.
ROWS_PER_SUM = 20_000
# Bin width and clipping range for scores, which bound the rows collected to the driver.
SCORE_STEP, SCORE_LIMITS = 0.005, (-1.0, 2.0)


@dataclass(frozen=True)
class FourierFeatures:
    """Maps statistics to features whose inner products approximate a Gaussian kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, length_scales: np.ndarray, n_features: int, seed: int
    ) -> "FourierFeatures":
        """Sample ``n_features`` features for a kernel with the given length scale per statistic."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(length_scales), n_features))
            / length_scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, statistics: pa.ListArray) -> np.ndarray:
        """Return one feature row per text, with a trailing constant for the intercept."""
        matrix = statistics.flatten().to_numpy().reshape(len(statistics), -1)
        features = np.cos(matrix @ self.frequencies + self.phases) * math.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack((features, np.ones(len(matrix))))


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` over ``features``, with an isotonic calibration from ``scores`` to ``chances``."""

    features: FourierFeatures
    weights: np.ndarray
    scores: np.ndarray
    chances: np.ndarray

    def probability(self, statistics: Column | str = "statistics") -> Column:
        """Return the probability that a text with these :func:`text_statistics` has label 1."""

        @arrow_udf("double")
        def calibrated_score(batch: pa.Array) -> pa.Array:
            ridge_scores = self.features(batch) @ self.weights
            return pa.array(np.interp(ridge_scores, self.scores, self.chances))

        return calibrated_score(statistics)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on ``labels`` and return the ``doc_id`` and ``score`` of every row in ``docs``.

    The score depends only on ``text``, with null treated as empty. Duplicate rows and null ids are
    allowed.
    """
    limit_arrow_batches(docs.sparkSession, BATCH_BYTES)
    doc_stats = materialize(
        docs.select("doc_id", text_statistics().alias("statistics"))
    )
    return doc_stats.select(
        "doc_id", fit(doc_stats, labels).probability().alias("score")
    )


def fit(
    doc_stats: DataFrame,
    labels: DataFrame,
    n_features: int = 256,
    bandwidth: float = 1.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a quality model. With no usable labels, the model predicts 0.5 for every text.

    Args:
        doc_stats: Rows with ``doc_id`` and ``statistics``. All rows, labelled or not, are used to
            scale the statistics.
        labels: Rows with ``doc_id`` and a ``label`` from 0 to 1. Null labels and unknown ids are
            ignored, and multiple labels for the same id are averaged.
        n_features: Number of Fourier features to sample.
        bandwidth: Kernel bandwidth, in units of the texts' root mean square distance from the mean.
        ridge: L2 regularization strength.
        seed: Random seed for sampling the features.
    """
    stddev_exprs = (stddev_pop(col("statistics")[i]) for i in range(len(STATISTICS)))
    stddevs = np.array(doc_stats.agg(*stddev_exprs).first(), dtype=float)
    length_scales = (
        bandwidth * math.sqrt(len(STATISTICS)) * np.where(stddevs > 1e-9, stddevs, 1.0)
    )
    features = FourierFeatures.draw(length_scales, n_features, seed)

    labels_by_doc = labels.select("doc_id", "label").dropna().groupBy("doc_id")
    joined = salted_join(
        doc_stats, labels_by_doc.agg(avg("label").alias("label")), ["doc_id"], "inner"
    )
    examples = materialize(joined.select("statistics", "label"))
    examples = examples.coalesce(max(1, examples.count() // ROWS_PER_SUM))

    gram = _normal_equations(examples, features)
    # A plain inverse would use threaded LU, which can deadlock in a process that has forked a JVM.
    eigenvalues, eigenvectors = np.linalg.eigh(gram[:-1, :-1])
    inverse = eigenvectors / (eigenvalues + ridge) @ eigenvectors.T
    weights = inverse @ gram[:-1, -1]

    @arrow_udf("double")
    def leave_one_out_score(statistics: pa.Array, label: pa.Array) -> pa.Array:
        feature_matrix = features(statistics)
        leverage = np.einsum("ij,ij->i", feature_matrix @ inverse, feature_matrix)
        return pa.array(
            (feature_matrix @ weights - leverage * label.to_numpy()) / (1 - leverage)
        )

    return QualityModel(
        features, weights, *_fit_calibration(examples, leave_one_out_score)
    )


def isotonic_regression(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the closest non-decreasing sequence, using the pool adjacent violators algorithm."""
    blocks = []
    for value, weight in zip(values, weights):
        total, counts = value * weight, 1
        while blocks and blocks[-1][0] / blocks[-1][1] >= total / weight:
            total, weight, counts = np.add(blocks.pop(), (total, weight, counts))
        blocks.append((total, weight, counts))
    totals, weights, counts = np.array(blocks).T
    return np.repeat(totals / weights, counts.astype(int))


def _normal_equations(examples: DataFrame, features: FourierFeatures) -> np.ndarray:
    """Compute the Gram matrix of the features, with the label as the last row and column."""
    size = len(features.phases) + 2

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((size, size))
        for batch in batches:
            augmented = np.column_stack(
                (features(batch["statistics"]), batch["label"].to_numpy())
            )
            gram += augmented.T @ augmented
        cells = np.flatnonzero(np.triu(gram))
        yield pa.record_batch({"cell": cells, "value": gram.flat[cells]})

    partial_sums = examples.mapInArrow(compute_partial_gram, "cell long, value double")
    cells, values = partial_sums.groupBy("cell").sum("value").toArrow().columns
    upper = np.zeros((size, size))
    upper.flat[cells.to_numpy()] = values.to_numpy()
    return upper + np.triu(upper, 1).T


def _fit_calibration(
    examples: DataFrame, score_udf: Callable[[str, str], Column]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the binned scores in ascending order and the probability of label 1 for each."""
    low, high = map(lit, SCORE_LIMITS)
    score_bin = F.round(
        least(greatest(score_udf("statistics", "label"), low), high) / SCORE_STEP
    )
    bin_stats = sorted(
        examples.groupBy(score_bin).agg(avg("label"), count("*")).collect()
    )
    bins, means, counts = np.array(bin_stats or [(0, 0.5, 1)], dtype=float).T
    return bins * SCORE_STEP, isotonic_regression(means, counts).clip(0, 1)
