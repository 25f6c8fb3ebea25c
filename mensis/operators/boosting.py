"""A small gradient-boosted tree classifier for per-series fits inside grouped pandas.

Each group is one area's training rows for one fold (a few hundred rows at
most), far below what a distributed learner pays off for, and there may be
thousands of such groups. Trees are grown greedily on the log-loss gradient
with exact thresholds and Newton leaf values; the model is a list of small
arrays and never leaves the task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Tree:
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        node = np.zeros(len(x), dtype=int)
        for _ in range(64):
            inner = self.feature[node] >= 0
            if not inner.any():
                break
            f = self.feature[node[inner]]
            go_left = x[inner, f] <= self.threshold[node[inner]]
            node[inner] = np.where(go_left, self.left[node[inner]], self.right[node[inner]])
        return self.value[node]


def best_split(x: np.ndarray, r: np.ndarray, min_leaf: int):
    """Feature, threshold and gain of the best squared-error split of residuals ``r``."""
    m = len(r)
    if m < 2 * min_leaf:
        return None
    order = np.argsort(x, axis=0, kind="stable")
    xs = np.take_along_axis(x, order, axis=0)
    rs = r[order]
    left_sum = np.cumsum(rs, axis=0)[:-1]
    total = rs.sum(axis=0)
    n_left = np.arange(1, m)[:, None]
    n_right = m - n_left
    gain = left_sum**2 / n_left + (total - left_sum) ** 2 / n_right - total**2 / m
    valid = (xs[1:] > xs[:-1]) & (n_left >= min_leaf) & (n_right >= min_leaf)
    gain = np.where(valid, gain, -np.inf)
    flat = int(np.argmax(gain))
    i, f = divmod(flat, x.shape[1])
    if not np.isfinite(gain[i, f]) or gain[i, f] <= 1e-12:
        return None
    return f, (xs[i, f] + xs[i + 1, f]) / 2.0


def grow_tree(x: np.ndarray, r: np.ndarray, hess: np.ndarray, depth: int, min_leaf: int) -> Tree:
    feature, threshold, left, right, value = [], [], [], [], []

    def leaf_value(idx):
        h = hess[idx].sum()
        return float(r[idx].sum() / h) if h > 1e-12 else 0.0

    def build(idx, level):
        node = len(feature)
        feature.append(-1)
        threshold.append(0.0)
        left.append(-1)
        right.append(-1)
        value.append(leaf_value(idx))
        if level < depth:
            split = best_split(x[idx], r[idx], min_leaf)
            if split is not None:
                f, t = split
                mask = x[idx, f] <= t
                feature[node], threshold[node] = f, t
                left[node] = build(idx[mask], level + 1)
                right[node] = build(idx[~mask], level + 1)
        return node

    build(np.arange(len(r)), 0)
    return Tree(np.array(feature), np.array(threshold), np.array(left), np.array(right), np.array(value))


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(z, -50, 50)))


def fit_predict_proba(
    x_train: np.ndarray,
    y_train: np.ndarray,
    x_test: np.ndarray,
    rounds: int = 200,
    depth: int = 3,
    rate: float = 0.05,
    min_leaf: int = 1,
) -> np.ndarray:
    """Probability of label 1 for ``x_test`` after boosting on (x_train, y_train)."""
    prior = np.clip(y_train.mean(), 1e-12, 1 - 1e-12)
    f_train = np.full(len(y_train), np.log(prior / (1 - prior)))
    f_test = np.full(len(x_test), f_train[0] if len(f_train) else 0.0)
    for _ in range(rounds):
        p = sigmoid(f_train)
        residual = y_train - p
        tree = grow_tree(x_train, residual, p * (1 - p), depth, min_leaf)
        f_train += rate * tree.predict(x_train)
        f_test += rate * tree.predict(x_test)
    return sigmoid(f_test)
