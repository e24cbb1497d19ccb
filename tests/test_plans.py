"""Plan shapes that matter at scale: pruned scans, no cartesian products."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from storecast import queries as q


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize(
    "name",
    [
        "daily_sales",
        "store_summary",
        "kpi",
        "scalar_attach",
        "daily_recent",
        "store_day_grid",
        "daily_series",
        "daily_series_marts",
        "quality_suite",
    ],
)
def test_no_cartesian_products(spark, sf0001, name):
    text = plan_text(getattr(q, name)(spark, sf0001))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text


def test_daily_sales_scans_the_extract_once(spark, sf0001):
    text = plan_text(q.daily_sales(spark, sf0001))
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, re.M)) == 1


def test_checks_do_not_multiply_fact_rows(spark, sf0001):
    text = plan_text(q.check_relationships(spark, sf0001))
    assert "explode" not in text and "Expand" not in text
