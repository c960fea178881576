"""Test that the quality classifier uses only text features and is evaluated on held-out labels."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lotbook.llm import queries
from lotbook.llm.classifier import FourierFeatures, isotonic_regression, score_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    random_words,
)


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).standard_normal((30, 3))
    bandwidths = np.array([1.0, 2.0, 4.0])
    features = FourierFeatures.draw(bandwidths, 20_000, seed=0)(
        pa.array(points.tolist())
    )[:, :-1]
    squared_distances = (((points[:, None] - points) / bandwidths) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 2), abs=0.04
    )


def test_isotonic_regression_pools_by_weight():
    values = np.array([0.1, 0.6, 0.8, 0.0, 0.9])
    weights = np.array([1, 1, 1, 2, 1])
    assert isotonic_regression(values, weights) == pytest.approx(
        [0.1, 0.35, 0.35, 0.35, 0.9]
    )


def test_predicts_held_out_labels_without_leakage(spark, snapshot, tmp_path):
    labels = pq.read_table(f"{snapshot}/labels.parquet").to_pylist()
    held_out = [
        row for row in labels if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    ]
    scored_by_id = {
        row["doc_id"]: row
        for row in collect_sorted_by_id(queries.quality_scores(spark, snapshot))
    }
    for quality in (0, 1):
        rows = [
            scored_by_id[row["doc_id"]] for row in held_out if row["quality"] == quality
        ]
        assert all(row["held_out"] for row in rows)
        assert np.mean([row["predicted"] == quality for row in rows]) >= (
            0.95 if quality else 0.6
        )

    for row in held_out:
        row["quality"] = 1 - row["quality"]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    texts = pq.read_table(f"{snapshot}/documents.parquet", columns=["doc_id", "text"])
    pq.write_table(texts, tmp_path / "documents.parquet")
    rerun_scores = [
        row["score"]
        for row in collect_sorted_by_id(queries.quality_scores(spark, str(tmp_path)))
    ]
    assert rerun_scores == pytest.approx(
        [row["score"] for row in scored_by_id.values()]
    )


def test_learns_nonlinear_decision_boundary(spark):
    lengths = np.random.default_rng(0).choice([8, 60, 400], 150).tolist()
    texts = [
        " ".join(random_words(n, length)) for n, length in enumerate(lengths)
    ] + EDGE_CASE_TEXTS
    train_labels = [(n, int(length == 60)) for n, length in enumerate(lengths[:100])]
    labels_df = spark.createDataFrame(
        [*train_labels, *train_labels, (None, 1), (1, None)], "doc_id long, label int"
    )
    scores = [
        row["score"]
        for row in collect_sorted_by_id(
            score_quality(documents(spark, texts), labels_df)
        )
    ]
    assert len(scores) == len(texts) and all(0 <= score <= 1 for score in scores)
    assert (
        np.mean([(s > 0.5) == (n == 60) for s, n in zip(scores[100:], lengths[100:])])
        >= 0.95
    )


def test_scores_default_to_half_without_labels(spark):
    docs_df = documents(spark, ["a", "a", None], [1, 1, None])
    label_schema = "doc_id long, label int"
    scores_df = score_quality(docs_df, spark.createDataFrame([], label_schema))
    assert [row.score for row in scores_df.collect()] == [0.5] * 3
