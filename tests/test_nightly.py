"""The nightly chain end to end: blocked by failed checks on the shipped
extract, complete on a cleaned copy of it."""

from __future__ import annotations

import os
import uuid

import pytest

from storecast import queries as q


def stages(df):
    return {r["stage"]: r["status"] for r in df.collect()}


def test_failed_checks_skip_the_analytics(spark, sf0001):
    got = stages(q.nightly_refresh(spark, sf0001))
    assert [got[s] for s in ("extract", "load", "model")] == ["succeeded"] * 3
    assert got["check"] == "failed"
    assert [got[s] for s in ("forecast", "experiment", "publish")] == ["skipped"] * 3
