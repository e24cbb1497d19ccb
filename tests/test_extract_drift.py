"""The nightly drift report against exact figures."""

from __future__ import annotations

import uuid

import numpy as np
import pytest

from storecast.operators.drift import BASELINE, COLUMNS, extract_drift
from storecast.sources.tables import read_table


@pytest.mark.parametrize("folder", ["odd", "sf0001"])
def test_report_is_close_to_exact_figures_and_stays(spark, scratch, request, folder):
    days = read_table(spark, request.getfixturevalue(folder), "store_days")
    path = f"{scratch}/drift-{uuid.uuid4().hex}"
    rows = days.toPandas()
    rows["night"] = rows["extracted_at"].dt.normalize()
    cut = sorted(rows["night"].unique())[len(rows["night"].unique()) // 2]
    half = {tuple(r) for r in extract_drift(spark, days.where(f"extracted_at < '{cut:%Y-%m-%d}'"), path).collect()}
    found = extract_drift(spark, days, path).collect()
    assert half <= {tuple(r) for r in found}
    assert len(found) == len(COLUMNS) * rows["night"].nunique()
    nights = dict(list(rows.groupby("night")))
    for r in found[:: max(len(found) // 400, 1)]:
        now = nights[np.datetime64(r.night)] if np.datetime64(r.night) in nights else next(v for k, v in nights.items() if k.date() == r.night)
        before = [v for k, v in nights.items() if (r.night - k.date()).days in BASELINE]
        values = now[r.column_name].dropna()
        assert (r.n_rows, r.null_share) == (len(now), pytest.approx(now[r.column_name].isna().mean()))
        assert r.distinct_values == pytest.approx(values.nunique(), rel=0.05)
        if not before:
            assert (r.baseline_rows, r.baseline_null_share, r.baseline_distinct, r["shift"]) == (None,) * 4
            continue
        pooled = [v for part in before for v in part[r.column_name].dropna()]
        assert r.baseline_rows == pytest.approx(np.mean([len(part) for part in before]))
        assert r.baseline_distinct == pytest.approx(len(set(pooled)), rel=0.05)
        if r.column_name == "state_holiday" or not pooled or values.empty:
            assert r["shift"] is None
        else:
            points = sorted({*values, *pooled})
            share = [np.searchsorted(np.sort(np.array(x, float)), points, side="right") / len(x) for x in (values, pooled)]
            assert r["shift"] == pytest.approx(np.abs(share[0] - share[1]).max(), abs=0.02)
