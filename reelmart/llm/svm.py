"""Linear support vector machines (SVMs) and one-vs-one multiclass classification."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

TOLERANCE = 0.05
MAX_EPOCHS = 200
# A decision value d maps to the confidence 1 / (1 + exp(-SIGMOID_SLOPE * d)), which is 0.98 at the margin.
SIGMOID_SLOPE = 4.0


def fit_svm(
    examples: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    num_features: int,
    cost: float,
) -> np.ndarray:
    """Fit a linear SVM on sparse ``(indices, values)`` examples labelled 1 or -1 and return its weights.

    Uses dual coordinate descent for the squared hinge loss (Hsieh et al., 2008). Class weights are balanced, so both
    classes contribute equally regardless of their size.
    """
    class_frequency = np.where(labels > 0, np.mean(labels > 0), np.mean(labels < 0))
    regularization = (class_frequency / cost).tolist()
    squared_norms = [float(values @ values) for _, values in examples]
    weights = np.zeros(num_features)
    duals = [0.0] * len(examples)
    labels = labels.tolist()
    rng = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        max_violation = 0.0
        for i in rng.permutation(len(examples)).tolist():
            indices, values = examples[i]
            gradient = (
                labels[i] * float(weights.take(indices) @ values)
                - 1
                + regularization[i] * duals[i]
            )
            if duals[i] > 0 or gradient < 0:
                max_violation = max(max_violation, abs(gradient))
                delta = max(
                    -duals[i], -gradient / (squared_norms[i] + regularization[i])
                )
                duals[i] += delta
                weights[indices] += delta * labels[i] * values
        if max_violation < TOLERANCE:
            break
    return weights


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One binary SVM per pair of classes, stored as rows of ``weights`` in ``itertools.combinations`` order."""

    classes: Sequence[str]
    weights: np.ndarray

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's predicted class index and that class's lowest pairwise confidence.

        The class with the most votes is chosen; ties go to the higher confidence, then to the first class.
        """
        num_classes = len(self.classes)
        first, second = (
            np.array(list(combinations(range(num_classes), 2)), int).reshape(-1, 2).T
        )
        decisions = np.full(
            (len(features), num_classes, num_classes), np.inf, np.float32
        )
        # Unlike a matrix product, vecdot sums each row in the same order regardless of the rest of the batch.
        decisions[:, first, second] = np.vecdot(features[:, None, :], self.weights)
        decisions[:, second, first] = -decisions[:, first, second]
        confidence = (
            1 + np.tanh(decisions.min(axis=2).astype(np.float64) * SIGMOID_SLOPE / 2)
        ) / 2
        predictions = ((decisions > 0).sum(axis=2) + confidence / 2).argmax(axis=1)
        return predictions, confidence[np.arange(len(features)), predictions]
