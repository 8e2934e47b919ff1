"""Shared classifier utilities: bounded training samples and probability calibration."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from tillsight.llm.columns import text_or_empty
from tillsight.runtime import materialize

_HASH_RANGE = 2**62


def bounded_sample(df: DataFrame, key: Column, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows deterministically by hashing ``key``.

    ``df`` is scanned twice. Only about ``2 * max_rows`` rows are ever shuffled.
    """
    key_hash = pmod(xxhash64(key), lit(_HASH_RANGE))
    fraction = min((2 * max_rows + 100) / max(df.count(), 1), 1.0)
    return materialize(
        df.filter(key_hash < int(fraction * _HASH_RANGE))
        .orderBy(key_hash)
        .limit(max_rows)
    )


def sample_labels(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Return the ``doc_id`` and ``label`` of at most ``max_examples`` labelled documents.

    Labels other than 0 and 1, and those without a matching document, are dropped. Conflicting
    labels for a document resolve to 1.
    """
    valid_labels = labels.select("doc_id", col("label").try_cast("int")).filter(
        "label IN (0, 1)"
    )
    deduplicated = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    matched = materialize(
        deduplicated.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    return bounded_sample(matched, col("doc_id"), max_examples)


def join_texts(docs: DataFrame, sample: DataFrame, *columns: str) -> DataFrame:
    """Add ``text`` and ``columns`` to a `bounded_sample`, broadcast to avoid a corpus shuffle."""
    texts = docs.select("doc_id", text_or_empty().alias("text"), *columns)
    return texts.join(broadcast(sample), "doc_id")


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: a logistic mapping from margins to probabilities (Platt, 1999)."""

    slope: float
    intercept: float

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> Calibration:
        """Fit the curve, smoothing labels by class size so that separable data also converges."""
        n_positive = int(labels.sum())
        n_negative = len(labels) - n_positive
        targets = np.where(
            labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        design = np.column_stack([margins, np.ones(len(margins))])

        def log_loss(weights: np.ndarray) -> float:
            logits = design @ weights
            return np.sum(np.logaddexp(0, logits) - targets * logits)

        weights = np.zeros(2)
        for _ in range(100):
            probs = sigmoid(design @ weights)
            hessian = (design.T * probs * (1 - probs)) @ design + 1e-9 * np.eye(2)
            step = np.linalg.solve(hessian, design.T @ (probs - targets))
            while log_loss(weights - step) > log_loss(weights):
                step /= 2
            weights -= step
            if np.abs(step).max() < 1e-9:
                break
        return cls(*weights.tolist())

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * margins + self.intercept)
