"""Published CSV outputs: one name always reads the latest files, and earlier readers keep theirs."""

from __future__ import annotations

import uuid

from storecast.sources import catalog


def test_second_output_replaces_the_first_for_new_readers(spark, scratch):
    table = f"extracts.t{uuid.uuid4().hex}"
    first = catalog.publish_csv(spark, spark.createDataFrame([(1, " a "), (2, None)], "id long, name string"), table, f"{scratch}/{uuid.uuid4().hex}")
    rows = first.collect()
    second = catalog.publish_csv(spark, spark.createDataFrame([(3, "b")], "id long, name string"), table, f"{scratch}/{uuid.uuid4().hex}")
    assert sorted(map(tuple, rows)) == [(1, " a "), (2, None)]
    assert [tuple(r) for r in second.collect()] == [tuple(r) for r in spark.table(table).collect()] == [(3, "b")]
    wider = catalog.publish_csv(spark, spark.createDataFrame([(4, 0.5)], "id long, share double"), table, f"{scratch}/{uuid.uuid4().hex}")
    assert [tuple(r) for r in wider.collect()] == [(4, 0.5)]
