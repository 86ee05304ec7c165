"""Bounded samples of labelled documents, and a small logistic calibration."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 3
HELD_OUT_FOLD = 1


def fold(doc_id: Column) -> Column:
    """The document's fold: the CRC-32 of its id as text, modulo three."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS


def held_out(doc_id: Column) -> Column:
    """Whether labels of this document are kept out of training."""
    return fold(doc_id) == HELD_OUT_FOLD


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """``doc_id, text, y`` of at most ``per_class`` training documents of each class.

    Rows of the held-out fold, rows without a label and documents without
    text are left out. The choice is by a hash of the id, so reruns agree.
    """
    known = labels.where(~held_out(F.col("doc_id")) & F.col(label).isin(0, 1)).select(
        "doc_id", F.col(label).cast("int").alias("y")
    )
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = None
    for y in (0, 1):
        part = known.where(F.col("y") == y).orderBy(*order).limit(per_class)
        chosen = part if chosen is None else chosen.unionByName(part)
    # at most 2 * per_class ids, so the broadcast is bounded by the parameter
    texts = documents.select("doc_id", "text").where(F.length("text") > 0)
    return texts.join(F.broadcast(chosen), "doc_id")


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-2, steps: int = 50) -> list[float]:
    """Weights (intercept first) of a ridge logistic regression, classes weighing the same.

    With one class only, the weights give that class's side for every input.
    """
    if len(y) == 0 or y.min() == y.max():
        side = 0.0 if len(y) == 0 else (2.0 if y[0] else -2.0)
        return [side] + [0.0] * x.shape[1]
    a = np.column_stack([np.ones(len(x)), x])
    weight = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1)) * len(y)
    ridge = np.full(a.shape[1], penalty)
    ridge[0] = 1e-6
    w = np.zeros(a.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        gradient = a.T @ (weight * (p - y)) + ridge * w
        curvature = (a * (weight * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ a + np.diag(ridge)
        step = np.linalg.solve(curvature, gradient)
        w -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return w.tolist()


def logistic(x: np.ndarray, weights: list[float]) -> np.ndarray:
    z = weights[0] + x @ np.asarray(weights[1:])
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))
