"""Jobs on small made-up landing tables, with answers worked by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shoplake.jobs import clicks, models, reports
from shoplake.operators.incremental import insert_if_absent
from shoplake.sources.feeds import json_elements

ORDERS = (
    "order_id string, customer_id long, order_date string, total_amount decimal(10,2), currency string, status string,"
    " payment_method string, event_date date, file_name string, landed_at timestamp"
)
EVENTS = (
    "event_id string, user_id string, event_type string, timestamp string, payload_event_date string, device string,"
    " event_date date, file_name string, landed_at timestamp"
)
FILES = "file_id long, file_name string, event_date date, landed_at timestamp, body string"
DAY, LANDED = dt.date(2024, 1, 9), dt.datetime(2024, 1, 10, 2)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Five orders and four checkouts."""
    folder = str(tmp_path_factory.mktemp("landing"))
    times = ["2024-01-01 10:00:00", "2024-01-01 11:30:00", "2024-01-08 10:05:00", "2024-01-09 10:00:00", "2024-01-03 09:00:00"]
    orders = [(f"o{i}", i + 1, t, 10, "EUR" if i == 4 else "USD", "Pending", "Credit Card", DAY, "f", LANDED) for i, t in enumerate(times)]
    seen = [(1, "2024-01-01T07:30:00"), (2, "2024-01-01T08:00:00"), (2, "2024-01-01T10:59:00"), (3, "2024-01-08T06:00:00")]
    events = [(f"e{i}", str(u), "checkout", f"{t}.000000Z", None, "mobile", DAY, "c", LANDED) for i, (u, t) in enumerate(seen)]
    spark.createDataFrame([(*o[:3], *o[4:]) for o in orders], ORDERS.replace(" total_amount decimal(10,2),", "")).withColumn(
        "total_amount", F.lit(10).cast("decimal(10,2)")
    ).write.parquet(os.path.join(folder, "order_feed.parquet"))
    spark.createDataFrame(events, EVENTS).write.parquet(os.path.join(folder, "click_events.parquet"))
    spark.createDataFrame([], FILES).write.parquet(os.path.join(folder, "click_payloads.parquet"))
    rates = [(1, "r", dt.date(2024, 1, 3), LANDED, "currency,rate,date\nEUR,0.5,2024-01-03\n")]
    spark.createDataFrame(rates, FILES).write.parquet(os.path.join(folder, "rate_files.parquet"))
    return folder


@pytest.mark.parametrize("minutes, matched", [(60, {"o1": 31}), (180, {"o0": 150, "o1": 31}), (300, {"o0": 150, "o1": 31, "o2": 245})])
def test_attribution_reaches_back_as_far_as_asked(spark, root, minutes, matched):
    rows = clicks.click_to_order_attribution(spark, root, window_minutes=minutes).collect()
    assert {r.order_id: r.minutes_before for r in rows if r.attributed} == matched and len(rows) == 5


def test_weekday_days_count_all_dates_of_that_weekday(spark, root):
    rows = {(r.weekday, r.hour): (r.orders, r.days) for r in reports.hourly_order_profile(spark, root).collect()}
    assert rows == {("Mon", 10): (2, 2), ("Mon", 11): (1, 2), ("Tue", 10): (1, 1), ("Wed", 9): (1, 1)}


def test_forecast_starts_after_the_whole_history(spark, root):
    rows = models.daily_revenue_forecast(spark, root).collect()
    first = {c: min(r.day for r in rows if r.currency == c) for c in ("USD", "EUR")}
    assert first == {"USD": dt.date(2024, 1, 10), "EUR": dt.date(2024, 1, 10)} and len(rows) == 28


def test_only_one_whole_array_is_valid(spark):
    one = '[{"event_id": "e", "user_id": 1}]'
    cases = {one: True, "[]": True, f"\n {one}\n": True, f"{one} x": False, one + one: False, one[:-3]: False, "{}": False, "": False}
    cases |= {f'{one}, "a": 1': False, f"{one}, {one}": False, f"{one}]": False, "[1, 2]": True, '[{"a": NaN}]': False}
    rows = spark.createDataFrame(list(cases.items()), "body string, want boolean").withColumn("got", json_elements(F.col("body")).isNotNull())
    assert [r for r in rows.collect() if r.want != r.got] == []


def test_a_repeated_key_is_inserted_once(spark):
    batch = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4), (None, 5)], "k string, v int")
    assert sorted(str(r.k) for r in insert_if_absent(None, batch, ["k"]).collect()) == ["None", "None", "a", "b"]
    old = spark.createDataFrame([("a", 0)], "k string, v int")
    assert {r.v for r in insert_if_absent(old, batch, ["k"]).where("k = 'a'").collect()} == {0}
