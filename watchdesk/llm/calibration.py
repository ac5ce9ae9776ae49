"""Platt scaling: logistic calibration of model scores to probabilities."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class Calibration:
    slope: float
    intercept: float

    @classmethod
    def constant(cls, probability: float) -> Calibration:
        return cls(0.0, math.log(probability / (1 - probability)))

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> Calibration:
        """Fit with Newton's method. Label smoothing keeps the slope finite when the classes are perfectly separable."""
        num_positives = np.sum(labels == 1)
        num_negatives = np.sum(labels == 0)
        targets = np.where(
            labels == 1,
            (num_positives + 1) / (num_positives + 2),
            1 / (num_negatives + 2),
        )
        design_matrix = np.column_stack([scores, np.ones(len(scores))])
        coefficients = np.zeros(2)
        for _ in range(30):
            probs = sigmoid(design_matrix @ coefficients)
            hessian = design_matrix.T * (
                probs * (1 - probs)
            ) @ design_matrix + 1e-6 * np.eye(2)
            coefficients += np.linalg.solve(
                hessian, design_matrix.T @ (targets - probs)
            )
        return cls(*coefficients.tolist())

    def probability(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * scores + self.intercept)
