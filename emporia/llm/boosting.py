"""Gradient-boosted trees for small tables of yes/no features.

Fitted on a bounded sample and small enough to travel with a task.
"""

from __future__ import annotations

import numpy as np

TREES, DEPTH, RATE, PENALTY = 30, 3, 0.3, 1.0


def _leaf(gradient: np.ndarray, weight: np.ndarray) -> float:
    return float(gradient.sum() / (weight.sum() + PENALTY))


def _grow(x: np.ndarray, gradient: np.ndarray, weight: np.ndarray, depth: int) -> tuple | float:
    """A split ``(feature, without, with)``, or a leaf's value."""
    if depth == 0 or len(x) < 4:
        return _leaf(gradient, weight)
    g1, h1, g, h = gradient @ x, weight @ x, gradient.sum(), weight.sum()
    gain = g1**2 / (h1 + PENALTY) + (g - g1) ** 2 / (h - h1 + PENALTY) - g**2 / (h + PENALTY)
    best = int(gain.argmax())
    has = x[:, best]
    if gain[best] <= 1e-6 or has.all() or not has.any():
        return _leaf(gradient, weight)
    return best, *(_grow(x[part], gradient[part], weight[part], depth - 1) for part in (~has, has))


def _value(tree: tuple | float, row: list[bool]) -> float:
    while isinstance(tree, tuple):
        tree = tree[2 if row[tree[0]] else 1]
    return tree


class BoostedTrees:
    """Log-odds of the label as a sum of small trees."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        x, y = x.astype(bool), y.astype(float)
        mean = np.clip(y.mean() if len(y) else 0.0, 1e-3, 1 - 1e-3)
        self.bias, self.trees = float(np.log(mean / (1 - mean))), []
        score = np.full(len(y), self.bias)
        for _ in range(TREES if len(y) else 0):
            p = 1 / (1 + np.exp(-score))
            tree = _grow(x, y - p, p * (1 - p), DEPTH)
            self.trees.append(tree)
            score += RATE * np.array([_value(tree, row) for row in x.tolist()])

    def score(self, row: list[bool]) -> float:
        return self.bias + RATE * sum(_value(tree, row) for tree in self.trees)
