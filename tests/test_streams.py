"""Streaming jobs, restarted wave after wave, end equal to their batch counterparts."""

from __future__ import annotations

import datetime as dt
from shoplake.plans.silver import latest_orders, readable_clicks, type_clicks, type_orders
from shoplake.sources.feeds import rate_lines
from shoplake.streaming.batches import read_batches, write_batches

WAVES = 3


def _same(a, b):
    b = b.select(*a.columns)
    assert a.count() == b.count() > 0
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def test_repeated_batch_counts_once(spark, tmp_path):
    rows = spark.range(3).withColumnRenamed("id", "n")
    rows.write.parquet(f"{tmp_path}/in")
    for attempt in ("first", "second"):  # a new checkpoint folder makes the stream repeat its batch
        stream = spark.readStream.schema(rows.schema).parquet(f"{tmp_path}/in")
        write_batches(stream, f"{tmp_path}/out", f"{tmp_path}/{attempt}", lambda batch: batch).awaitTermination()
        assert sorted(r.n for r in read_batches(spark, f"{tmp_path}/out").collect()) == [0, 1, 2]
