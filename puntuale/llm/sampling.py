"""Bounded samples of labelled texts, and the logistic fit that turns features into probabilities."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int):
    """Fold of a document, from the crc32 of its id written as text."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int,
                    max_chars: int) -> list[tuple[str, int]]:
    """Up to ``per_class`` (text, label) pairs of each class 0 and 1, the same ones on every run.

    Labels outside 0 and 1, documents without text, and texts longer than
    ``max_chars`` are left out, so at most ``2 * per_class * max_chars``
    characters reach the driver.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("_label")).where(F.col("doc_id").isNotNull())
    order = [F.xxhash64("doc_id"), F.col("doc_id"), F.col("_label")]
    chosen = [known.where(F.col("_label") == value).orderBy(*order).limit(per_class) for value in (0, 1)]
    ids = chosen[0].unionByName(chosen[1])
    texts = documents.select("doc_id", "text").where(F.length("text") <= max_chars)
    rows = texts.join(F.broadcast(ids), "doc_id").select("doc_id", "text", "_label").collect()
    return [(r["text"], r["_label"]) for r in sorted(rows, key=lambda r: (r["doc_id"], r["text"], r["_label"]))]


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1.0, steps: int = 60) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression, by Newton steps that are halved until the loss falls."""
    def loss(w):
        z = features @ w
        return np.logaddexp(0, z).sum() - labels @ z + 0.5 * penalty * w @ w

    weights = np.zeros(features.shape[1])
    current = loss(weights)
    for _ in range(steps):
        p = sigmoid(features @ weights)
        gradient = features.T @ (labels - p) - penalty * weights
        curvature = (features * (p * (1 - p))[:, None]).T @ features + penalty * np.eye(len(weights))
        step = np.linalg.solve(curvature, gradient)
        while loss(weights + step) > current and np.abs(step).max() > 1e-9:
            step /= 2
        weights = weights + step
        previous, current = current, loss(weights)
        if previous - current < 1e-7 * max(1.0, previous):
            break
    return weights


def sigmoid(z: np.ndarray) -> np.ndarray:
    """Logistic function, safe for large arguments."""
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))
