"""Alerts for silent stores do not depend on how the extract is cut into batches."""

from __future__ import annotations

import datetime as dt
import os
import random
import time
import uuid

from pyspark.sql import functions as F

from storecast.schemas import STORE_DAYS
from storecast.sources.tables import read_table
from storecast.streaming.alerts import judge_batch, silent_store_alerts

D0 = dt.date(2022, 5, 1)


def landed(store, night, day):
    """A row that lands on ``night`` for ``day``; its figures are made up."""
    at = dt.datetime.combine(D0 + dt.timedelta(days=night), dt.time(3))
    return (store, 1, D0 + dt.timedelta(days=day), 1, 1, 1, 0, "0", 0, at)


def expected_alerts(rows):
    latest, silent, out = {}, {}, set()
    nights = sorted({r[9].date() for r in rows})
    for night in nights[:-1]:
        for r in rows:
            if r[9].date() == night:
                latest[r[0]] = max(latest.get(r[0], r[2]), r[2])
        for store, day in latest.items():
            now = (max(latest.values()) - day).days >= 3
            if now and not silent.get(store):
                out.add((store, night, day))
            silent[store] = now
    return out


def test_any_batches_and_replays_give_the_same_alerts(spark, scratch):
    for seed in range(3):
        rng = random.Random(seed)
        rows = [landed(s, n, n - rng.choice([1, 1, 2, 5])) for n in range(1, 25) for s in range(6) if rng.random() < (0.3 if s % 2 else 0.9)]
        cuts = sorted(rng.sample(range(1, len(rows)), 3))
        root = f"{scratch}/silent-{uuid.uuid4().hex}"
        for i, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(rows)], strict=True)):
            batch = spark.createDataFrame(rows[a:b], STORE_DAYS)
            judge_batch(spark, batch, i, root)
            judge_batch(spark, batch, i, root)
        found = [tuple(r) for r in spark.read.parquet(f"{root}/alerts").drop("batch").collect()]
        assert len(found) == len(set(found)) and set(found) == expected_alerts(rows)


def test_stream_goes_on_after_a_stop(spark, scratch, odd):
    days = read_table(spark, odd, "store_days").withColumn("part", F.year("extracted_at"))
    run = f"{scratch}/silent-{uuid.uuid4().hex}"
    os.makedirs(f"{run}/source")
    for year in [r[0] for r in days.select("part").distinct().orderBy("part").collect()]:
        days.where(F.col("part") == year).drop("part").coalesce(1).write.parquet(f"{run}/{year}")
        file = next(f for f in os.listdir(f"{run}/{year}") if f.endswith(".parquet"))
        os.link(f"{run}/{year}/{file}", f"{run}/source/{year}.parquet")
        found = {tuple(r) for r in silent_store_alerts(spark, f"{run}/source", f"{run}/job").collect()}
        time.sleep(0.1)
    whole = {tuple(r) for r in silent_store_alerts(spark, f"{run}/source", f"{run}/again").collect()}
    assert found == whole
