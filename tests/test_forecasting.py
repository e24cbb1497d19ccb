"""Forecasting: literal MAE cases, no look-ahead, recursion against a plain loop,
aligned backtests, the gate on a seasonal series, and the forward forecast."""

from __future__ import annotations

import datetime as dt
import tracemalloc

import numpy as np
import pandas as pd
import pytest

from storecast.operators import backtest, boosting, features, sarima, series

KEYS = ["segment"]
SERIES = "segment string, date date, sales double, promo_rate double, open_stores bigint"


def seasonal_series(days: int = 420, seed: int = 3) -> pd.DataFrame:
    """A trending series with a weekly pattern and promotion weeks."""
    rng = np.random.default_rng(seed)
    start = dt.date(2021, 1, 4)
    weekday = np.array([1.20, 1.05, 1.00, 1.00, 1.10, 0.85, 0.30])
    rows = []
    for t in range(days):
        d = start + dt.timedelta(days=t)
        promo = 0.5 if (t // 14) % 2 == 0 else 0.0
        level = 100000 * (1 + 0.3 * t / days) * weekday[d.weekday()] * (1 + 0.15 * promo)
        rows.append(("total", d, float(level * rng.normal(1, 0.03)), promo, 50))
    return pd.DataFrame(rows, columns=["segment", "date", "sales", "promo_rate", "open_stores"])


@pytest.fixture(scope="module")
def seasonal(spark):
    return spark.createDataFrame(seasonal_series(), SERIES)


def test_mae_literals(spark):
    rows = [("total", "m", dt.date(2022, 1, d + 1), float(a), float(p), "x") for d, (a, p) in enumerate([(1, 1), (2, 2), (3, 3)])]
    rows += [("total", "seasonal_naive", dt.date(2022, 1, d + 1), float(a), float(p), "x") for d, (a, p) in enumerate([(0, 5), (10, 5)])]
    df = spark.createDataFrame(rows, "segment string, model string, forecast_date date, actual_sales double, predicted_sales double, x string")
    got = {r["model"]: r["mae"] for r in backtest.forecast_metrics(df, KEYS).collect()}
    assert got == {"m": 0.0, "seasonal_naive": 5.0}


def test_seasonal_naive_is_value_seven_rows_earlier(seasonal):
    pdf = seasonal.toPandas().sort_values("date").reset_index(drop=True)
    out = backtest.seasonal_naive(seasonal, KEYS, test_size=56).toPandas().sort_values("forecast_date")
    assert len(out) == 56
    expected = pdf.sales.to_numpy()[-56 - 7 : -7]
    assert np.allclose(out.predicted_sales.to_numpy(), expected)


def test_short_series_gives_no_naive_rows(spark):
    short = spark.createDataFrame(seasonal_series(days=91), SERIES)
    assert backtest.seasonal_naive(short, KEYS).count() == 0


def test_features_do_not_look_ahead(spark, seasonal):
    pdf = seasonal.toPandas()
    base = features.with_features(seasonal, KEYS).toPandas().sort_values("date").reset_index(drop=True)
    assert base.lag_1.iloc[1] == pdf.sales.iloc[0]
    assert pd.isna(base.lag_1.iloc[0])
    assert base.lag_7.iloc[7] == pdf.sales.iloc[0]
    changed = pdf.copy()
    changed.loc[300:, "sales"] = changed.loc[300:, "sales"] * 5
    again = features.with_features(spark.createDataFrame(changed, SERIES), KEYS).toPandas().sort_values("date")
    again = again.reset_index(drop=True)
    cols = [c for c in features.SUPERVISED_COLUMNS if c not in ("date", "sales")]
    pd.testing.assert_frame_equal(base.loc[:300, cols], again.loc[:300, cols])


def test_supervised_rows_start_at_trend_28(seasonal):
    sup = features.supervised_features(seasonal, KEYS).toPandas()
    assert len(sup) == 420 - 28 and sup.trend.min() == 28


def test_sarima_recursion_matches_plain_loop():
    rng = np.random.default_rng(0)
    y = np.cumsum(rng.normal(size=120)) + 10 * np.sin(np.arange(120) * 2 * np.pi / 7)
    a, b = -0.4, -0.6
    e = [0.0] * 120
    for t in range(8, 120):
        z = y[t] - y[t - 1] - y[t - 7] + y[t - 8]
        e[t] = z - a * e[t - 1] - b * e[t - 7] - a * b * e[t - 8]
    got = sarima.errors(y, np.array([a]), np.array([b]))[0]
    assert np.allclose(got, e)
    sse = sarima.sse_at_cutoffs(y, np.array([a]), np.array([b]), [60, 120])
    assert sse[0, 0] == pytest.approx(sum(v * v for v in e[:60]))
    assert sse[1, 0] == pytest.approx(sum(v * v for v in e))


def test_sarima_fit_is_at_least_as_good_as_a_fine_grid():
    y = seasonal_series().sales.to_numpy()
    cut = len(y) - 84
    params = sarima.fit_folds(y, [cut])
    grid = np.linspace(-0.99, 0.99, 199)
    ga, gb = np.meshgrid(grid, grid, indexing="ij")
    brute = sarima.sse_at_cutoffs(y, ga.ravel(), gb.ravel(), [cut])[0].min()
    ours = sarima.sse_at_cutoffs(y, params[:, 0], params[:, 1], [cut])[0, 0]
    assert ours <= brute * (1 + 1e-9)


def test_three_backtests_are_aligned_and_finite(seasonal):
    feats = features.supervised_features(seasonal, KEYS)
    frames = [
        backtest.seasonal_naive(seasonal, KEYS, test_size=28),
        backtest.sarima_backtest(seasonal, KEYS, test_size=28),
        backtest.gbm_backtest(feats, KEYS, test_size=28),
    ]
    dates = None
    for f in frames:
        pdf = f.toPandas().sort_values("forecast_date")
        assert len(pdf) == 28
        assert np.isfinite(pdf.predicted_sales).all()
        if dates is None:
            dates = list(pdf.forecast_date)
        assert list(pdf.forecast_date) == dates


def test_folds_train_only_on_earlier_rows(seasonal):
    folds = features.walk_forward_folds(features.supervised_features(seasonal, KEYS), KEYS).toPandas()
    assert len(folds) == 84 and folds.fold.max() == 11
    assert (folds.train_end_date < folds.forecast_date).all()
    assert (folds.train_rows == folds.train_rows.min() + 7 * folds.fold).all()


def test_keyed_run_equals_separate_runs(spark):
    a = seasonal_series(days=200, seed=1).assign(segment="a")
    b = seasonal_series(days=150, seed=2).assign(segment="b")
    both = spark.createDataFrame(pd.concat([a, b]), SERIES)
    keyed = backtest.sarima_backtest(both, KEYS).toPandas()
    for part in (a, b):
        alone = backtest.sarima_backtest(spark.createDataFrame(part, SERIES), KEYS).toPandas()
        mine = keyed[keyed.segment == part.segment.iloc[0]].sort_values("forecast_date")
        assert np.allclose(mine.predicted_sales.to_numpy(), alone.sort_values("forecast_date").predicted_sales.to_numpy())


def test_batched_fits_equal_single_fits():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 4))
    x[:, 1] = rng.integers(0, 7, 300)
    y = 2 * x[:, 0] + 0.5 * x[:, 1] + rng.normal(0, 0.1, 300)
    cuts = [200, 230, 260, 290]
    together = boosting.fit_many([x[:c] for c in cuts], [y[:c] for c in cuts], n_trees=60)
    for c, model in zip(cuts, together):
        alone = boosting.fit(x[:c], y[:c], n_trees=60)
        assert np.array_equal(alone.predict(x[-10:]), model.predict(x[-10:]))
    holdout = together[0].predict(x[200:])
    assert np.mean(np.abs(holdout - y[200:])) < 0.5 * np.mean(np.abs(y[200:] - y[:200].mean()))


def test_trees_split_where_the_squared_error_falls_most():
    rng = np.random.default_rng(5)
    for min_leaf in (1, 4):
        x, y = rng.integers(0, 12, (40, 3)).astype(float), rng.normal(size=40)
        tree = boosting.fit(x, y, n_trees=1, learning_rate=1.0, depth=1, subsample=1.0, min_leaf=min_leaf)
        errors = []
        for column in x.T:
            for cut in np.unique(column)[1:]:
                parts = y[column < cut], y[column >= cut]
                if min(map(len, parts)) >= min_leaf:
                    errors.append(sum(((part - part.mean()) ** 2).sum() for part in parts))
        assert ((y - tree.predict(x)) ** 2).sum() == pytest.approx(min(errors))


def test_fitting_many_models_stays_in_the_processor_cache():
    """Larger working sets make fits on all cores of a machine wait for its memory."""
    rng = np.random.default_rng(6)
    x, y = rng.normal(size=(900, 9)), rng.normal(size=900)
    tracemalloc.start()
    boosting.fit_many([x] * 13, [y] * 13, n_trees=3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 2 << 20
