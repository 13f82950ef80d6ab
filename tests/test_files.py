"""Landed files read back to exactly their source rows; partitions appear only after a refresh."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shoplake.jobs import landing
from shoplake.sources import files as lf
from shoplake.sources.feeds import click_array_records, rate_lines
from shoplake.sources.tables import feeds


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def test_round_trips(spark, tiny_root):
    out = tempfile.mkdtemp(prefix="landed-")
    landing.land_history(spark, tiny_root, out)
    order_feed, click_events, click_payloads, rate_files = feeds(
        spark, tiny_root, "order_feed", "click_events", "click_payloads", "rate_files"
    )
    _same(lf.read_order_files(spark, f"{out}/orders"), order_feed.select(*lf.ORDER_EXPORT_COLUMNS, "event_date"))
    _same(
        lf.read_click_line_files(spark, f"{out}/clickstream_lines"),
        click_events.select(
            "event_id", "user_id", "event_type", "timestamp",
            F.col("payload_event_date").alias("event_date_field"), "device", "event_date",
        ),
    )
    records, quarantine = lf.read_click_array_files(spark, f"{out}/clickstream_arrays")
    _same(records, click_array_records(click_payloads).select(*records.columns))
    _same(
        lf.read_rate_files(spark, f"{out}/rates"),
        rate_lines(rate_files).select("file_id", "raw_currency", "raw_rate", "raw_date", "event_date"),
    )


def test_nanosecond_order_times_read_like_microseconds(spark):
    root = tempfile.mkdtemp(prefix="nanos-")
    t = dt.datetime(2024, 1, 1, 20, 38, 6, 883473)
    for unit in ("ns", "us"):
        folder = os.path.join(root, unit, "event_date=2024-01-01")
        os.makedirs(folder)
        table = pa.table({
            "order_id": ["731be7b6-4002-4ac0-9142-5b8cd595c229"],
            "customer_id": pa.array([9], pa.int64()),
            "order_date": pa.array([t], pa.timestamp(unit)),
            "total_amount": pa.array([36.94], pa.float64()).cast(pa.decimal128(10, 2)),
            "currency": ["NOK"], "status": ["Shipped"], "payment_method": ["Mobile Wallet"],
        })
        pq.write_table(table, os.path.join(folder, "orders.parquet"))
    spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    try:
        nanos = lf.read_order_files(spark, os.path.join(root, "ns"), order_date_type="nanos_as_long").first()
    finally:
        spark.conf.unset("spark.sql.legacy.parquet.nanosAsLong")
    micros = lf.read_order_files(spark, os.path.join(root, "us"), order_date_type="timestamp").first()
    assert nanos.order_date == micros.order_date == "2024-01-01 20:38:06.883473"
    assert nanos.event_date == micros.event_date == dt.date(2024, 1, 1)


def test_new_folders_need_a_refresh(spark, tiny_root):
    out = tempfile.mkdtemp(prefix="bronze-")
    (order_feed,) = feeds(spark, tiny_root, "order_feed")
    early = order_feed.where(F.col("event_date") <= F.lit(dt.date(2024, 1, 10)))
    lf.land_orders(early, f"{out}/orders")
    tables = landing.register_raw_tables(spark, out, "vis_test")
    landing.refresh_partitions(spark, tables)
    before = spark.table(tables["orders"]).count()
    assert before == early.count()
    lf.land_orders(order_feed.where(F.col("event_date") > F.lit(dt.date(2024, 1, 10))), f"{out}/orders")
    assert spark.table(tables["orders"]).count() == before
    landing.refresh_partitions(spark, tables)
    assert spark.table(tables["orders"]).count() == order_feed.count()


def test_land_day_replaces_only_that_day_and_skips_missing(spark, tiny_root):
    out = tempfile.mkdtemp(prefix="day-")
    day = dt.date(2024, 1, 5)
    tables = dict(zip(
        ("orders", "clickstream_lines", "clickstream_arrays", "rates"),
        feeds(spark, tiny_root, "order_feed", "click_events", "click_payloads", "rate_files"),
    ))
    expected = {feed: t.where(F.col("event_date") == F.lit(day)).count() for feed, t in tables.items()}
    first = {r.feed: r for r in landing.land_day(spark, tiny_root, out, day).collect()}
    assert {k: (v.rows_landed, v.skipped) for k, v in first.items()} == {k: (n, n == 0) for k, n in expected.items()}
    again = {r.feed: r for r in landing.land_day(spark, tiny_root, out, day).collect()}
    assert {k: v.rows_landed for k, v in first.items()} == {k: v.rows_landed for k, v in again.items()}
    assert lf.read_order_files(spark, f"{out}/orders").count() == expected["orders"]
    # another day lands beside it without touching it
    landing.land_day(spark, tiny_root, out, dt.date(2024, 1, 6))
    assert lf.read_order_files(spark, f"{out}/orders").where(F.col("event_date") == F.lit(day)).count() == expected["orders"]
    missing = {r.feed: r for r in landing.land_day(spark, tiny_root, out, dt.date(2023, 6, 1)).collect()}
    assert all(r.skipped and r.rows_landed == 0 for r in missing.values())


def test_rewritten_folders_hold_only_the_new_rows(spark):
    out = tempfile.mkdtemp(prefix="again-")
    day = dt.date(2024, 1, 5)
    columns = ", ".join(f"'x' AS {c}" for c in lf.ORDER_EXPORT_COLUMNS if c not in ("order_id", "customer_id", "total_amount"))
    for order_id in ("o1", "o2"):
        rows = spark.sql(
            f"SELECT '{order_id}' AS order_id, 1L AS customer_id, CAST(1 AS DECIMAL(10,2)) AS total_amount, {columns}, DATE'{day}' AS event_date"
        )
        lf.write_orders(rows, lf.day_folder(out, "written", day))
        lf.land_orders(rows, f"{out}/landed")
        for feed in ("written", "landed"):
            assert [r.order_id for r in lf.read_order_files(spark, f"{out}/{feed}").collect()] == [order_id]
    for file_id in (1, 2):
        lf.write_whole_files(spark.createDataFrame([(file_id, "[]")], "file_id long, body string"), f"{out}/bodies")
        assert [r.file_id for r in lf.read_whole_files(spark, f"{out}/bodies").collect()] == [file_id]


def test_whole_files_keep_every_character(spark):
    out = tempfile.mkdtemp(prefix="bodies-")
    bodies = ["[]", "[]\n", "[1]\n\n", "a,b\r\n1,2\r\n", "1.5", "\n", "café", "x😀"]
    rows = [(i, b) for i, b in enumerate(bodies)] + [(0, "[]")]
    lf.write_whole_files(spark.createDataFrame(rows, "file_id long, body string"), out)
    found = [(r.file_id, r.body) for r in lf.read_whole_files(spark, out).collect()]
    assert sorted(found) == sorted(rows)


def test_export_reads_back_and_events_are_sorted(spark, tiny_root):
    out = tempfile.mkdtemp(prefix="export-")
    report = {r.format: r for r in landing.export_daily_files(spark, tiny_root, dt.date(2024, 1, 5), out).collect()}
    assert set(report) == {"parquet", "json_lines", "csv"}
    for r in report.values():
        assert r.rows == r.readback_rows > 0
    paths = sorted(
        os.path.join(dp, f) for dp, _, fs in os.walk(f"{out}/clickstream") for f in fs if f.startswith("part-")
    )
    times = []
    for p in paths:
        with open(p) as fh:
            times += [line.split('"timestamp":"')[1].split('"')[0] for line in fh if '"timestamp":"' in line]
    assert times == sorted(times) and times
