"""Gradient-boosted regression trees (squared loss) for short daily series.

Each fit sees one series of a few hundred to a few thousand rows, so it runs in
memory inside a Spark task; Spark spreads the series and backtest folds over
the cluster. Trees are complete binary trees of fixed depth, grown node by node
from rows sorted by each feature, with row subsampling per tree. Split candidates
are the midpoints between distinct values, however many there are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    base: float
    learning_rate: float
    depth: int
    feature: np.ndarray  # (trees, internal nodes)
    threshold: np.ndarray  # (trees, internal nodes); go right when x >= threshold
    leaf: np.ndarray  # (trees, leaves)

    def predict(self, x: np.ndarray) -> np.ndarray:
        x = np.asarray(x, dtype=float)
        if x.ndim == 1:
            x = x[None, :]
        trees = self.feature.shape[0]
        rows = np.arange(x.shape[0])[None, :]
        node = np.zeros((trees, x.shape[0]), dtype=np.int64)
        t_idx = np.arange(trees)[:, None]
        for level in range(self.depth):
            idx = (1 << level) - 1 + node
            f = self.feature[t_idx, idx]
            right = x[rows, f] >= self.threshold[t_idx, idx]
            node = 2 * node + right
        return self.base + self.learning_rate * self.leaf[t_idx, node].sum(axis=0)


def _edges(x: np.ndarray) -> np.ndarray:
    u = np.unique(x)
    return (u[:-1] + u[1:]) / 2.0


def fit(
    x: np.ndarray,
    y: np.ndarray,
    n_trees: int = 350,
    learning_rate: float = 0.05,
    depth: int = 3,
    subsample: float = 0.9,
    seed: int = 0,
    min_leaf: int = 1,
) -> BoostedTrees:
    """Fit ``n_trees`` trees of depth ``depth`` to ``y``.

    Every node keeps its sampled rows in the order of each feature, so a running sum of
    their gradients gives the gain of all its splits.
    """
    x, y = np.asarray(x, dtype=float), np.asarray(y, dtype=float)
    n, p = x.shape
    edges = [np.append(_edges(column), np.inf) for column in x.T]
    bins = np.stack([np.searchsorted(e[:-1], column, side="right") for e, column in zip(edges, x.T, strict=True)]).astype(np.int32)
    order = np.argsort(bins, axis=1, kind="stable")
    nth = np.arange(p)[:, None] * n  # where each feature starts in the flat bins
    rng = np.random.default_rng(seed)
    take = max(1, round(subsample * n)) if subsample < 1.0 else n
    n_int = (1 << depth) - 1
    feature = np.zeros((n_trees, n_int), dtype=np.int64)
    threshold = np.full((n_trees, n_int), np.inf)
    leaf = np.zeros((n_trees, 1 << depth))
    base = float(y.mean())
    pred = np.full(n, base)
    # No index is out of range; numpy takes twice as fast when it need not raise for one ("clip").
    every, sampled = np.arange(n), np.ones(n, dtype=bool)
    for t in range(n_trees):
        grad = y - pred
        nodes = [order]
        if take < n:
            sampled = np.zeros(n, dtype=bool)
            sampled[rng.choice(n, size=take, replace=False)] = True
            nodes = [_pick(order, sampled.take(order, mode="clip"))]
        right = np.zeros((n_int, n), dtype=bool)
        for i in range(n_int):
            rows = nodes[i]
            found = _best_split(grad.take(rows, mode="clip"), bins.take(rows + nth, mode="clip"), min_leaf)
            if found:
                feature[t, i], cut = found
                threshold[t, i] = edges[feature[t, i]][cut]
                np.greater(bins[feature[t, i]], cut, out=right[i])
            if 2 * i + 1 < n_int:
                goes = right[i].take(rows, mode="clip")
                nodes += [_pick(rows, ~goes), _pick(rows, goes)]
        # All rows go through the new tree, those outside its sample too.
        node = np.zeros(n, dtype=np.int64)
        for level in range(depth):
            node = 2 * node + right.take((node + ((1 << level) - 1)) * n + every, mode="clip")
        count = np.bincount(node, sampled, 1 << depth)
        leaf[t] = np.bincount(node, grad * sampled, 1 << depth) / np.maximum(count, 1)
        pred += learning_rate * leaf[t].take(node)
    return BoostedTrees(base, learning_rate, depth, feature, threshold, leaf)


def _pick(rows: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The wanted rows of a node, in the order of each feature (every feature has the same ones)."""
    return rows.ravel().compress(wanted.ravel()).reshape(len(rows), -1)


def _best_split(grad: np.ndarray, bins: np.ndarray, min_leaf: int) -> tuple[int, int] | None:
    """The feature and last left bin of the split with the greatest gain, from a node's rows in each feature's order."""
    n = grad.shape[1]
    if n < 2 * min_leaf:
        return None
    left = np.arange(1.0, n + 1)
    total = grad[0].sum()
    grad -= total / n
    sums = np.cumsum(grad, axis=1, out=grad)
    # Around the node's mean, the gain of a split is n * sum^2 / (n_left * n_right).
    weight = np.zeros(n)
    inner = slice(min_leaf - 1, n - min_leaf)
    weight[inner] = n / (left[inner] * (n - left[inner]))
    sums *= sums
    sums *= weight
    gain, at = sums.ravel(), bins.ravel()
    gain[:-1] *= at[1:] != at[:-1]  # equal values stay together
    # Of splits that part the rows alike, whose gains differ by rounding only, the first feature's counts.
    best = int((gain >= gain.max() * (1 - 1e-10)).argmax())
    return (best // n, int(at[best])) if gain[best] > 1e-12 * (abs(total) + 1.0) else None


def fit_many(xs: list[np.ndarray], ys: list[np.ndarray], *args, **kwargs) -> list[BoostedTrees]:
    """One model per (x, y) pair, each with the parameters of ``fit``."""
    return [fit(x, y, *args, **kwargs) for x, y in zip(xs, ys, strict=True)]
