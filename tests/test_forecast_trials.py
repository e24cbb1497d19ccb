"""Order search, trial forecasts, coherent forecasts and short histories on invented series."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from storecast.operators import backtest, features, sarima, series
from storecast.plans.forecasting import ChainForecast, coherent_forecasts

D0 = dt.date(2021, 1, 4)
SERIES = "segment string, date date, sales double, promo_rate double, open_stores long"


def chain(spark, sales):
    rows = [("chain", D0 + dt.timedelta(days=i), float(v), (i % 14 < 5) / 1.0, 3) for i, v in enumerate(sales)]
    return spark.createDataFrame(rows, SERIES)


def weekly(n: int, seed: int = 1) -> np.ndarray:
    rng = np.random.default_rng(seed)
    days = np.arange(n)
    return np.round(1000 + 200 * np.sin(days * 2 * np.pi / 7) + 2 * days + rng.normal(0, 30, n))


def test_order_search_contains_the_fixed_models(spark):
    sales = weekly(200)
    rows = {tuple(r)[:4]: (r.mae, r.baseline_mae) for r in backtest.sarima_order_search(chain(spark, sales)).collect()}
    held = slice(116, 200)
    y = sales
    plain = np.abs(y[held] - (y[115:199] + y[109:193] - y[108:192])).mean()
    assert len(rows) == 16
    assert rows[0, 0, 0, 0] == (plain, np.abs(y[held] - y[109:193]).mean())
    assert rows[0, 1, 0, 1][0] == np.abs(y[held] - sarima.backtest(y)).mean()
    assert backtest.sarima_order_search(chain(spark, sales[:112])).isEmpty()


@pytest.mark.parametrize("order", [(1, 0, 0, 0), (1, 0, 1, 0), (1, 1, 1, 1), (0, 0, 1, 1)])
def test_fitted_orders_have_the_least_squares(order):
    """No random point, nor one near the fitted one, is better; for two terms the fixed model's grid agrees."""
    y, cutoff = weekly(160, seed=3), 150
    fitted = sarima.fit_order(y, [cutoff], order)[0]
    rng = np.random.default_rng(0)
    free = np.array(order)
    others = np.concatenate([rng.uniform(-0.99, 0.99, (3000, 4)), np.clip(fitted + rng.normal(0, 0.01, (500, 4)), -0.99, 0.99)]) * free
    squares = (sarima.order_errors(y[:cutoff], np.vstack([fitted, others])) ** 2).sum(axis=1)
    assert squares[0] <= squares[1:].min() * (1 + 1e-4)
    if order == (0, 0, 1, 1):
        assert fitted[2:] == pytest.approx(sarima.fit_folds(y, [cutoff])[0], abs=0.01)


def test_held_back_sales_change_no_trial_forecast(spark):
    sales = weekly(150)
    changed = np.concatenate([sales[:-42], 9 * sales[-42:]])
    found = []
    for values in (sales, changed):
        plan = ChainForecast(None, gbm_params={"n_trees": 5})
        plan.series = chain(spark, values)
        found.append({(r.segment, r.step): (r.predicted_sales, r.naive_sales) for r in plan.trial_forecasts().collect()})
    assert len(found[0]) == 7 * 42
    assert found[0] == found[1]
    assert found[0]["84", 1][1] == sales[150 - 84 - 7]


def test_horizon_backtest_counts_only_known_days(spark):
    plan = ChainForecast(None, gbm_params={"n_trees": 5})
    plan.series = chain(spark, weekly(150)).where(F.col("date") != F.lit(D0 + dt.timedelta(days=149)))
    rows = sorted(plan.horizon_backtest().collect())
    assert [r.days_ahead for r in rows] == list(range(1, 43))
    assert [r.n_forecasts for r in rows] == [7] * 42
    assert all(r.mae > 0 and r.naive_mae > 0 and 0 <= r.band_coverage <= 1 for r in rows)
    short = ChainForecast(None, gbm_params={"n_trees": 5})
    short.series = chain(spark, weekly(112))
    assert short.trial_forecasts().isEmpty()


def test_store_and_format_forecasts_add_up_to_the_chain(spark):
    days = [D0, D0 + dt.timedelta(days=1), D0 + dt.timedelta(days=2)]
    total = spark.createDataFrame([(days[0], 900.0), (days[1], 100.0), (days[2], 7.0)], "forecast_date date, predicted_sales double")
    own = [(1, days[0], 10.0), (2, days[0], 20.0), (9, days[0], 0.0), (1, days[1], 0.0), (2, days[1], 0.0), (1, dt.date(2030, 1, 1), 5.0)]
    stores = spark.createDataFrame(own, "store_key long, forecast_date date, predicted_sales double")
    formats = spark.createDataFrame([(1, "a"), (2, " A")], "store_key long, store_type string")
    rows = {tuple(r)[:4]: r.predicted_sales for r in coherent_forecasts(total, stores, formats).collect()}
    assert rows == {
        (days[0], "total", None, None): 900.0, (days[1], "total", None, None): 100.0, (days[2], "total", None, None): 7.0,
        (days[0], "store", "a", 1): 300.0, (days[0], "store", " A", 2): 600.0, (days[0], "store", None, 9): 0.0,
        (days[0], "store_type", "a", None): 300.0, (days[0], "store_type", " A", None): 600.0, (days[0], "store_type", None, None): 0.0,
        (days[1], "store", "a", 1): 50.0, (days[1], "store", " A", 2): 50.0,
        (days[1], "store_type", "a", None): 50.0, (days[1], "store_type", " A", None): 50.0,
    }


def test_store_forecasts_are_computed_once_to_be_divided(spark):
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    columns = "store_key long, forecast_date date, predicted_sales double"
    stores = spark.createDataFrame([(i, D0, 1.0 * i) for i in range(6)], columns).mapInArrow(count, columns)
    total = spark.createDataFrame([(D0, 30.0)], "forecast_date date, predicted_sales double")
    formats = spark.createDataFrame([(1, "a")], "store_key long, store_type string")
    assert coherent_forecasts(total, stores, formats).count() == 9
    assert computed.value == 6
