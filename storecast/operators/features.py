"""Leakage-free time-series features over daily series.

Every feature is a window over ``partitionBy(keys).orderBy(date)`` whose frame
ends before the current row (lags and rolling statistics) or is the row itself
(calendar terms), so changing a later row never changes an earlier feature.
Lags and windows count rows, not calendar days.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storecast.functions.calendar import weekday0
from storecast.operators.series import SERIES_CTES

LAGS = [1, 7, 14, 21, 28]
GBM_FEATURES = [
    "roll_mean_7",
    "roll_mean_28",
    "dow",
    "month",
    "doy_sin",
    "doy_cos",
    "trend",
    "promo_rate",
    "open_stores",
]
SUPERVISED_COLUMNS = [
    "date",
    "sales",
    "promo_rate",
    "open_stores",
    *[f"lag_{k}" for k in LAGS],
    "roll_mean_7",
    "roll_mean_28",
    "roll_std_7",
    "samedow_mean_4",
    "dow",
    "month",
    "doy",
    "doy_sin",
    "doy_cos",
    "trend",
]


def _order(keys: list[str]) -> Window:
    return Window.partitionBy(*keys).orderBy("date")


def lag_columns(keys: list[str]) -> list[F.Column]:
    w = _order(keys)
    return [F.lag("sales", k).over(w).alias(f"lag_{k}") for k in LAGS]


def rolling_mean(keys: list[str], n: int) -> F.Column:
    """Mean of the ``n`` rows before the current one; null until ``n`` precede."""
    frame = _order(keys).rowsBetween(-n, -1)
    return F.when(F.count("sales").over(frame) == n, F.avg("sales").over(frame))


def rolling_std(keys: list[str], n: int) -> F.Column:
    """Sample standard deviation of the ``n`` rows before the current one."""
    frame = _order(keys).rowsBetween(-n, -1)
    return F.when(F.count("sales").over(frame) == n, F.stddev_samp("sales").over(frame))


def same_weekday_mean() -> F.Column:
    """Mean of the lags 7, 14, 21 and 28 (null when any is null)."""
    return (F.col("lag_7") + F.col("lag_14") + F.col("lag_21") + F.col("lag_28")) / 4.0


def date_terms(d: F.Column) -> list[F.Column]:
    """Weekday, month, and day of the year with its yearly sine and cosine."""
    doy = F.dayofyear(d)
    angle = F.lit(2.0 * math.pi) * doy / F.lit(365.25)
    return [
        weekday0(d).alias("dow"),
        F.month(d).alias("month"),
        doy.alias("doy"),
        F.sin(angle).alias("doy_sin"),
        F.cos(angle).alias("doy_cos"),
    ]


def calendar_columns(keys: list[str]) -> list[F.Column]:
    return [*date_terms(F.col("date")), (F.row_number().over(_order(keys)) - 1).cast("int").alias("trend")]


def with_features(series: DataFrame, keys: list[str]) -> DataFrame:
    """The series with all lags, rolling statistics and calendar terms."""
    base = series.select(
        *keys,
        "date",
        "sales",
        "promo_rate",
        "open_stores",
        *lag_columns(keys),
        rolling_mean(keys, 7).alias("roll_mean_7"),
        rolling_mean(keys, 28).alias("roll_mean_28"),
        rolling_std(keys, 7).alias("roll_std_7"),
        *calendar_columns(keys),
    )
    return base.withColumn("samedow_mean_4", same_weekday_mean()).select(*keys, *SUPERVISED_COLUMNS)


def supervised_features(series: DataFrame, keys: list[str]) -> DataFrame:
    """Feature rows with every feature present; the first 28 rows of a series drop."""
    feats = with_features(series, keys)
    return feats.na.drop(subset=[c for c in SUPERVISED_COLUMNS if c != "date"])


def walk_forward_folds(
    features: DataFrame, keys: list[str], test_size: int = 84, refit_every: int = 7
) -> DataFrame:
    """For each holdout row: its fold and the expanding training window.

    The holdout is the last ``test_size`` rows; holdout step i belongs to fold
    i // refit_every, whose model trains on the first start + refit_every * fold
    rows, where start = n - test_size.
    """
    w = _order(keys)
    indexed = features.select(
        *keys,
        "date",
        (F.row_number().over(w) - 1).alias("idx"),
        F.count(F.lit(1)).over(Window.partitionBy(*keys)).alias("n"),
    )
    start = F.col("n") - test_size
    hold = indexed.filter((F.col("idx") >= start) & (start > 0)).select(
        *keys,
        (F.col("idx") - start).cast("int").alias("step"),
        F.col("date").alias("forecast_date"),
        F.floor((F.col("idx") - start) / refit_every).cast("int").alias("fold"),
        start.alias("start"),
    )
    hold = hold.withColumn("train_rows", (F.col("start") + refit_every * F.col("fold")).cast("int"))
    ends = indexed.select(*keys, (F.col("idx") + 1).alias("train_rows"), F.col("date").alias("train_end_date"))
    return hold.join(ends.withColumn("train_rows", F.col("train_rows").cast("int")), [*keys, "train_rows"]).select(
        *keys, "step", "forecast_date", "fold", "train_rows", "train_end_date"
    )


FEATURES_SQL_BODY = """
SELECT date, sales, promo_rate, open_stores,
       lag(sales, 1) OVER w AS lag_1, lag(sales, 7) OVER w AS lag_7, lag(sales, 14) OVER w AS lag_14,
       lag(sales, 21) OVER w AS lag_21, lag(sales, 28) OVER w AS lag_28,
       CASE WHEN count(sales) OVER w7 = 7 THEN avg(sales) OVER w7 END AS roll_mean_7,
       CASE WHEN count(sales) OVER w28 = 28 THEN avg(sales) OVER w28 END AS roll_mean_28,
       CASE WHEN count(sales) OVER w7 = 7 THEN stddev_samp(sales) OVER w7 END AS roll_std_7,
       CAST(isodow(date) - 1 AS INTEGER) AS dow, CAST(month(date) AS INTEGER) AS month,
       CAST(dayofyear(date) AS INTEGER) AS doy,
       sin(2 * pi() * dayofyear(date) / 365.25) AS doy_sin,
       cos(2 * pi() * dayofyear(date) / 365.25) AS doy_cos,
       CAST(row_number() OVER w - 1 AS INTEGER) AS trend
FROM series
WINDOW w AS (ORDER BY date),
       w7 AS (ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
       w28 AS (ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
"""

FEATURE_CTES = f"""{SERIES_CTES},
feats AS ({FEATURES_SQL_BODY}),
full_feats AS (SELECT *, (lag_7 + lag_14 + lag_21 + lag_28) / 4.0 AS samedow_mean_4 FROM feats)
"""

LAG_FEATURES_SQL = f"WITH {FEATURE_CTES} SELECT date, sales, lag_1, lag_7, lag_14, lag_21, lag_28 FROM full_feats"
ROLLING_MEANS_SQL = f"WITH {FEATURE_CTES} SELECT date, roll_mean_7, roll_mean_28 FROM full_feats"
ROLLING_STD_SQL = f"WITH {FEATURE_CTES} SELECT date, roll_std_7 FROM full_feats"
SAME_WEEKDAY_MEAN_SQL = f"WITH {FEATURE_CTES} SELECT date, samedow_mean_4 FROM full_feats"
CALENDAR_FEATURES_SQL = f"WITH {FEATURE_CTES} SELECT date, dow, month, doy, doy_sin, doy_cos, trend FROM full_feats"
SUPERVISED_FEATURES_SQL = f"""
WITH {FEATURE_CTES}
SELECT date, sales, promo_rate, open_stores, lag_1, lag_7, lag_14, lag_21, lag_28,
       roll_mean_7, roll_mean_28, roll_std_7, samedow_mean_4, dow, month, doy, doy_sin, doy_cos, trend
FROM full_feats
WHERE lag_28 IS NOT NULL AND roll_mean_28 IS NOT NULL AND roll_std_7 IS NOT NULL
"""
WALK_FORWARD_FOLDS_SQL = f"""
WITH {FEATURE_CTES},
sup AS (SELECT date, row_number() OVER (ORDER BY date) - 1 AS idx FROM full_feats
        WHERE lag_28 IS NOT NULL AND roll_mean_28 IS NOT NULL AND roll_std_7 IS NOT NULL),
n AS (SELECT COUNT(*) - 84 AS start FROM sup),
hold AS (SELECT CAST(idx - start AS INTEGER) AS step, date AS forecast_date,
                CAST((idx - start) // 7 AS INTEGER) AS fold,
                CAST(start + 7 * ((idx - start) // 7) AS INTEGER) AS train_rows
         FROM sup, n WHERE idx >= start)
SELECT h.step, h.forecast_date, h.fold, h.train_rows, s.date AS train_end_date
FROM hold h JOIN sup s ON s.idx = h.train_rows - 1
"""
