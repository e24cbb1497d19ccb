"""Approximate quantiles keep their rank guarantee per store format."""

from __future__ import annotations

import math

import numpy as np
import pytest

from storecast import queries as q


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_quantiles_are_group_values_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = q.sales_quantiles_approx(spark, data_dir).toPandas()
    opened = q.fact_store_join(spark, data_dir).filter("open_flag = 1").toPandas()
    assert len(got) == opened.store_type.nunique(dropna=False)
    for _, row in got.iterrows():
        group = opened[opened.store_type.isna()] if row.store_type is None else opened[opened.store_type == row.store_type]
        values = np.sort(group.sales.astype(float).to_numpy())
        n = len(values)
        assert row.n_open_days == n
        for qq, value in ((0.5, row.p50), (0.9, row.p90)):
            ranks = np.flatnonzero(values == value) + 1
            assert len(ranks) > 0
            target = math.ceil(qq * n)
            assert np.min(np.abs(ranks - target)) <= 0.01 * n
