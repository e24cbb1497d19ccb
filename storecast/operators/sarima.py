"""Seasonal ARIMA (0,1,1)(0,1,1) period 7, the "airline" model, fitted by
conditional sum of squares (Box and Jenkins).

    z[t] = y[t] - y[t-1] - y[t-7] + y[t-8]                        t >= 8
    e[t] = z[t] - a e[t-1] - b e[t-7] - a b e[t-8]                e = 0 before t = 8
    prediction[t] = y[t] - e[t]          (one step ahead, from actual values)

Parameters minimise the sum of e[t]^2 over a fold's training rows, searched on a
grid over [-0.99, 0.99]^2 and refined around the best cell. The recursion runs
for all candidate parameter pairs at once as vector operations; one call
handles one series, and Spark runs one series per task.
"""

from __future__ import annotations

import numpy as np

BOUND = 0.99


def _differenced(y: np.ndarray) -> np.ndarray:
    z = np.zeros_like(y)
    z[8:] = y[8:] - y[7:-1] - y[1:-7] + y[:-8]
    return z


def sse_at_cutoffs(y: np.ndarray, a: np.ndarray, b: np.ndarray, cutoffs: list[int]) -> np.ndarray:
    """Sum of e[t]^2 over 8 <= t < c for each cutoff c and each pair (a, b).

    Returns an array of shape (len(cutoffs), len(a)).
    """
    z = _differenced(y)
    k = len(a)
    ab = a * b
    ring = np.zeros((8, k))
    sse = np.zeros(k)
    out = np.zeros((len(cutoffs), k))
    wanted = {c: i for i, c in enumerate(cutoffs)}
    last = max(cutoffs)
    for t in range(8, last):
        et = z[t] - a * ring[(t - 1) % 8] - b * ring[(t - 7) % 8] - ab * ring[t % 8]
        ring[t % 8] = et
        sse += et * et
        if t + 1 in wanted:
            out[wanted[t + 1]] = sse
    return out


def errors(y: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One-step errors e[t] for every pair (a, b); shape (len(a), len(y))."""
    z = _differenced(y)
    n = len(y)
    e = np.zeros((len(a), n))
    ab = a * b
    for t in range(8, n):
        e[:, t] = z[t] - a * e[:, t - 1] - b * e[:, t - 7] - ab * e[:, t - 8]
    return e


def _grid(center: np.ndarray, half: float, points: int) -> tuple[np.ndarray, np.ndarray]:
    """Square grids around each centre, clipped to the bound; one block per centre."""
    offs = np.linspace(-half, half, points)
    ga, gb = np.meshgrid(offs, offs, indexing="ij")
    a = np.clip(center[:, None, 0] + ga.ravel()[None, :], -BOUND, BOUND)
    b = np.clip(center[:, None, 1] + gb.ravel()[None, :], -BOUND, BOUND)
    return a, b


def fit_folds(y: np.ndarray, cutoffs: list[int]) -> np.ndarray:
    """Least-squares (a, b) for each training cutoff; shape (len(cutoffs), 2)."""
    coarse = np.linspace(-BOUND, BOUND, 100)
    ga, gb = np.meshgrid(coarse, coarse, indexing="ij")
    a, b = ga.ravel(), gb.ravel()
    sse = sse_at_cutoffs(y, a, b, cutoffs)
    best = np.argmin(sse, axis=1)
    params = np.column_stack([a[best], b[best]])
    half = coarse[1] - coarse[0]
    for _ in range(4):
        la, lb = _grid(params, half, 21)
        folds, cand = la.shape
        sse = sse_at_cutoffs(y, la.ravel(), lb.ravel(), cutoffs)
        # Each fold picks among its own block of candidates, at its own cutoff.
        block = sse[np.arange(folds)[:, None], np.arange(folds)[:, None] * cand + np.arange(cand)[None, :]]
        pick = np.argmin(block, axis=1)
        params = np.column_stack([la[np.arange(folds), pick], lb[np.arange(folds), pick]])
        half /= 10.0
    return params


def backtest(y: np.ndarray, test_size: int = 84, refit_every: int = 14) -> np.ndarray | None:
    """One-step-ahead predictions for the last ``test_size`` values.

    Holdout step i uses the parameters fitted on rows before
    start + refit_every * (i // refit_every); errors run from the series start
    with actual values, so the state updates daily. None when the series is too
    short to leave any training rows after differencing.
    """
    n = len(y)
    start = n - test_size
    if start <= 9:
        return None
    folds = -(-test_size // refit_every)
    cutoffs = [start + refit_every * f for f in range(folds)]
    params = fit_folds(y, cutoffs)
    e = errors(y, params[:, 0], params[:, 1])
    steps = np.arange(test_size)
    rows = start + steps
    return y[rows] - e[steps // refit_every, rows]


def order_errors(y: np.ndarray, params: np.ndarray) -> np.ndarray:
    """One-step errors with autoregressive terms too; shape (len(params), len(y)).

    A row of ``params`` is (f, g, a, b): the regular and seasonal autoregressive, then
    the regular and seasonal moving-average parameter.

        e[t] = z[t] - f z[t-1] - g z[t-7] + f g z[t-8] - a e[t-1] - b e[t-7] - a b e[t-8]
    """
    z = _differenced(y)
    f, g, a, b = params.T
    e = np.zeros((len(y), len(params)))
    ab, fg = a * b, f * g
    for t in range(8, len(y)):
        e[t] = z[t] - f * z[t - 1] - g * z[t - 7] + fg * z[t - 8] - a * e[t - 1] - b * e[t - 7] - ab * e[t - 8]
    return e.T


def fit_order(y: np.ndarray, cutoffs: list[int], order: tuple[int, int, int, int], starts: int = 3) -> np.ndarray:
    """Least-squares (f, g, a, b) for each training cutoff; those with order 0 stay 0.

    The best points of a coarse grid are each refined by a small grid around them that
    halves in width, so a second valley of the sum of squares is not missed.
    """
    free = np.flatnonzero(order)
    if not len(free):
        return np.zeros((len(cutoffs), 4))

    def block(points: int) -> np.ndarray:
        axes = np.meshgrid(*[np.linspace(-1, 1, points)] * len(free), indexing="ij")
        offsets = np.zeros((points ** len(free), 4))
        offsets[:, free] = np.column_stack([axis.ravel() for axis in axes])
        return offsets

    def squares(params: np.ndarray) -> np.ndarray:
        """Sums of squares up to each cutoff, a bounded number of candidates at a time."""
        parts = np.array_split(params, -(-len(params) // 4096))
        sums = [np.cumsum(order_errors(y[: max(cutoffs)], part) ** 2, axis=1)[:, np.array(cutoffs) - 1] for part in parts]
        return np.concatenate(sums).T

    coarse = BOUND * block(9)
    best = np.argsort(squares(coarse), axis=1)[:, :starts]
    centre = coarse[best.ravel()]
    folds = np.repeat(np.arange(len(cutoffs)), best.shape[1])
    around, half = block(3 if len(free) > 2 else 5), BOUND / 4
    least = np.full(len(centre), np.inf)
    while half > 1e-4:
        tried = np.clip(centre[:, None, :] + half * around, -BOUND, BOUND)
        sums = squares(tried.reshape(-1, 4))[np.repeat(folds, len(around)), np.arange(tried.shape[0] * tried.shape[1])]
        sums = sums.reshape(len(centre), -1)
        pick = sums.argmin(axis=1)
        better = sums[np.arange(len(centre)), pick]
        moved = (np.abs(around[pick]).max(axis=1) > 0) & (better < least * (1 - 1e-9))
        centre, least = tried[np.arange(len(centre)), pick], np.minimum(better, least)
        if not moved.any():
            half /= 2
    least = least.reshape(len(cutoffs), -1)
    return centre.reshape(len(cutoffs), -1, 4)[np.arange(len(cutoffs)), least.argmin(axis=1)]


def order_backtest(y: np.ndarray, order: tuple[int, int, int, int], test_size: int = 84, refit_every: int = 14) -> np.ndarray:
    """``backtest`` with the given regular and seasonal autoregressive, then moving-average orders (0 or 1)."""
    if order == (0, 0, 1, 1):
        return backtest(y, test_size, refit_every)
    start = len(y) - test_size
    cutoffs = list(range(start, len(y), refit_every))
    e = order_errors(y, fit_order(y, cutoffs, order))
    steps = np.arange(test_size)
    return y[start:] - e[steps // refit_every, start + steps]
