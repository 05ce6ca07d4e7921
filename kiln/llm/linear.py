"""Logistic regression on dense feature rows, for several labels at once."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def fit_logistic(x: np.ndarray, y: np.ndarray, l2: float = 1e-4, steps: int = 300) -> tuple[np.ndarray, np.ndarray]:
    """Weights (features x labels) and intercepts for labels ``y`` of -1 and 1.

    Accelerated gradient steps on the mean logistic loss. The rows of ``x``
    have length 1 at most, which bounds the curvature and so sets the step."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    w = np.zeros((x.shape[1], y.shape[1]), x.dtype)
    ahead, rate = w, 1 / (0.5 + l2)
    for step in range(steps):
        slope = x.T @ (-y * sigmoid(-y * (x @ ahead))) / len(x) + l2 * ahead
        new = ahead - rate * slope
        ahead = new + step / (step + 3) * (new - w)
        w = new
    return w[:-1], w[-1]


def fit_calibration(margin: np.ndarray, y: np.ndarray, steps: int = 100) -> tuple[float, float]:
    """Slope and shift that turn margins into probabilities of ``y`` = 1.

    Newton steps on the logistic loss, with the label shares smoothed so that
    perfectly separated margins keep a finite slope."""
    positive = y > 0
    target = np.where(positive, (positive.sum() + 1) / (positive.sum() + 2), 1 / ((~positive).sum() + 2))
    rows = np.column_stack([margin, np.ones(len(margin))]).astype(np.float64)
    w = np.array([1.0, 0.0])
    for _ in range(steps):
        p = sigmoid(rows @ w)
        slope = rows.T @ (p - target)
        curve = (rows * (p * (1 - p))[:, None]).T @ rows + 1e-6 * np.eye(2)
        move = np.linalg.solve(curve, slope)
        w = w - move / max(1.0, np.abs(move).max())
        if np.abs(move).max() < 1e-8:
            break
    return float(w[0]), float(w[1])
