"""Bad orders, clicks and files are set aside with their reasons, and clean rows are kept beside them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from shoplake.jobs import clicks, orders
from shoplake.operators.sizing import set_aside
from tests import golden


def _write(root, **tables):
    for name, rows in tables.items():
        rows.write.parquet(f"{root}/{name}.parquet")


def test_bad_orders(spark, tmp_path):
    order = golden.landing_tables(spark)[0].limit(1).withColumns({
        "currency": F.lit("EUR"), "status": F.lit("Shipped"), "payment_method": F.lit("Card"),
    })
    times = {"2024-02-29T10:00:00.5": None, "1704067200": None, "2024-02-30 10:00:00": 1, "0000-00-00 00:00:00": 1, "soon": 1}
    rows = None
    for text in times:  # made up for the test
        row = order.withColumns({"order_date": F.lit(text), "order_id": F.lit(text)})
        rows = row if rows is None else rows.unionByName(row)
    _write(tmp_path, order_feed=rows.unionByName(order.withColumns({
        "order_id": F.lit("codes"), "order_date": F.lit("1704067200"), "currency": F.lit("eur"), "status": F.lit(None).cast("string"),
    })))
    found = {r.order_id: r.reasons for r in orders.quarantine_bad_orders(spark, str(tmp_path)).collect()}
    assert found == {t: ["bad_order_date"] for t, bad in times.items() if bad} | {"codes": ["bad_currency", "bad_status"]}


def test_bad_clicks_and_files(spark, tmp_path):
    events = golden.landing_tables(spark)[1]
    bad = events.limit(1).withColumn("timestamp", F.lit("2024-02-30T10:00:00"))  # made up for the test
    time = dt.datetime(2024, 1, 2)
    bodies = {"whole.json": "[]", "broken.json": "[{}] and more"}
    files = [(i, name, golden.D1, time, body) for i, (name, body) in enumerate(bodies.items())]
    payloads = spark.createDataFrame(files, golden.PAYLOAD_SCHEMA)
    _write(tmp_path, click_events=events.unionByName(bad).unionByName(bad), click_payloads=payloads)
    found = clicks.quarantine_bad_clicks(spark, str(tmp_path))
    added = [tuple(r)[2:] for r in found.where("timestamp LIKE '2024-02-30%'").collect()]
    assert added == [("2024-02-30T10:00:00", "bad_timestamp")] * 2
    assert [tuple(r) for r in found.where("source = 'arrays'").collect()] == [("arrays", "broken.json", None, "invalid_json")]


def test_rows_are_not_sorted_to_set_some_aside(spark, monkeypatch):
    setting, seen = "spark.sql.maxConcurrentOutputFileWriters", []
    write, before = DataFrameWriter.parquet, spark.conf.get(setting)
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *a, **k: (seen.append(int(spark.conf.get(setting))), write(self, *a, **k)))
    assert sorted(r.id for r in set_aside(spark.range(100), F.col("id") % 40 == 1, "mixed").collect()) == [1, 41, 81]
    assert seen[0] >= 2  # one file of each kind is open at once
    assert spark.conf.get(setting) == before


def test_nothing_to_set_aside(spark):
    assert set_aside(spark.range(3), F.col("id") > 5, "clean").count() == 0
    assert set_aside(spark.range(0), F.col("id") > 5, "empty").count() == 0
