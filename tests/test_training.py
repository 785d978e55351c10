"""Tests for model training: holdout metrics, early stopping and resuming after an interruption."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from driftlens.plans import pictures


class SimulatedInterruption(Exception):
    pass


def make_toy_samples(spark, holdout_label_shift: int = 0):
    """Generate three Gaussian clusters; a label shift makes the holdout contradict the training set."""
    labels = np.arange(600) % 3
    features = np.random.default_rng(0).normal(size=(600, 6)) + 3 * np.eye(6)[labels]
    rows = [
        (
            i,
            int(label + holdout_label_shift * (i >= 480)) % 3,
            values.tolist(),
            i >= 480,
        )
        for i, (label, values) in enumerate(zip(labels, features))
    ]
    return spark.createDataFrame(
        rows, "id int, label int, features array<float>, held_out boolean"
    )


def loss_ratio_to_baseline(scored_pdf: pd.DataFrame) -> float:
    """Return the holdout log loss divided by that of a baseline predicting the training class priors."""
    for _, group in scored_pdf.groupby("label"):
        assert group.held_out.sum() == len(group) // 5
    probabilities = np.stack(scored_pdf.probabilities)
    assert probabilities.min() >= 0 and np.allclose(
        probabilities.sum(axis=1), 1, 0, 1e-12
    )
    holdout_pdf = scored_pdf[scored_pdf.held_out]
    class_priors = scored_pdf.label[~scored_pdf.held_out].value_counts(normalize=True)
    loss = -np.mean(
        [np.log(row.probabilities[int(row.label)]) for row in holdout_pdf.itertuples()]
    )
    return loss / -np.log(class_priors[holdout_pdf.label]).mean()


def test_feature_sets_are_compared_on_same_holdout(spark, small_tables, tmp_path):
    metrics_pdf = pictures.compare_feature_sets(
        spark, small_tables, output=str(tmp_path)
    ).toPandas()
    class_sizes = pictures.class_mean_image(spark, small_tables).toPandas().images
    holdout_sizes = class_sizes // 5
    train_sizes = class_sizes - class_sizes // 5
    assert sorted(metrics_pdf.feature_set) == ["hog", "resize", "sobel"]
    assert set(zip(metrics_pdf.train_images, metrics_pdf.holdout_images)) == {
        (train_sizes.sum(), holdout_sizes.sum())
    }
    baseline_loss = np.average(
        -np.log(train_sizes / train_sizes.sum()), weights=holdout_sizes
    )
    np.testing.assert_allclose(metrics_pdf.baseline_log_loss, baseline_loss)
    assert (metrics_pdf.log_loss < 0.65 * baseline_loss).all() and (
        metrics_pdf.accuracy > 0.4
    ).all()
    holdout_pdf = spark.read.parquet(str(tmp_path / "holdout.parquet")).toPandas()
    assert set(holdout_pdf.groupby("image_id").size()) == {3}
