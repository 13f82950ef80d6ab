"""Backlog, checkouts without an order, schema drift and completed rates on made-up rows with answers worked by hand."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from decimal import Decimal

import pytest

from shoplake.jobs import clicks, orders, reports
from tests import golden

NOON = dt.datetime(2024, 1, 1, 12)


@pytest.fixture(scope="module")
def write(spark):
    """Writes rows as a landing table into a new folder."""

    def to(root, name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")

    return to


def test_backlog_equals_a_day_by_day_simulation(spark, write):
    rng, root, rows = random.Random(4), tempfile.mkdtemp(prefix="backlog-"), []
    for i in range(60):
        for day in sorted(rng.sample(range(12), rng.randint(1, 4))):
            for landed in range(rng.randint(1, 2)):
                status = rng.choice([" pending", "SHIPPED", "Delivered", None])
                rows.append((f"o{i}", 1, "2024-01-01 10:00:00", Decimal(1), "EUR", status, "x", golden.D1 + dt.timedelta(day), "f", NOON + dt.timedelta(hours=landed)))
    rows = [r for r in rows if r[7].day != 5] + rows[:5]  # one day without exports, some rows twice
    write(root, "order_feed", rows, golden.ORDER_SCHEMA)
    want, before = {}, {}
    for n in range((max(r[7] for r in rows) - min(r[7] for r in rows)).days + 1):
        day = min(r[7] for r in rows) + dt.timedelta(n)
        now = {}
        for r in sorted((r for r in rows if r[7] <= day), key=lambda r: (r[7], r[9])):
            now[r[0]] = r[5] and r[5].strip().capitalize()
        for order, status in now.items():
            held = want.setdefault((day, status), [0, 0])
            held[0] += 1
            held[1] += order not in before or before[order] != status
        before = now
    got = {(r.day, r.status): [r.orders, r.entered] for r in orders.order_backlog_daily(spark, root).collect()}
    assert got == want


def test_orders_within_the_hour_follow_a_checkout(spark, write):
    root = tempfile.mkdtemp(prefix="checkout-")
    times = {1: "11:00:00", 2: "11:00:01", 3: "10:00:00", 4: "09:59:59", 5: "10:30:00", 7: None}
    write(root, "order_feed", [(f"o{c}", c, t and f"2024-01-01 {t}", Decimal(1), "EUR", "Cancelled", "x", golden.D1, "f", NOON) for c, t in times.items()], golden.ORDER_SCHEMA)
    click = lambda user, time, kind="checkout", event="e": (event, user, kind, f"2024-01-01T{time}Z", "2024-01-01", "mobile", golden.D1, "f", NOON)
    events = [click(str(c), "10:00:00") for c in (1, 2, 3, 4, 7, 8)] + [click("5", "10:29:59.5"), click("5", "10:30:01"), click("8", "10:00:00")]
    events += [click("9", "10:00:00", " CHECKOUT"), click("10", "10:00:00", "login"), click(None, "10:00:00"), click("11", "25:00:00"), click("01", "10:00:00")]
    write(root, "click_events", events, golden.CLICK_SCHEMA)
    body = '[{"event_id":"a","user_id":12,"event_type":"checkout","timestamp":"2024-01-01T23:30:00Z","device":"tablet"}]'
    write(root, "click_payloads", [(1, "f", golden.D1, NOON, body)], golden.PAYLOAD_SCHEMA)
    got = sorted((r.user_id, str(r.checkout_time)[11:]) for r in clicks.checkout_without_order(spark, root).collect())
    assert got == sorted([(u, "10:00:00") for u in ("2", "4", "7", "8", "9", "01")] + [("5", "10:30:01"), ("12", "23:30:00")])


def test_fields_and_types_of_app_files(spark, write):
    root = tempfile.mkdtemp(prefix="drift-")
    bodies = ['[{"a": 1, "A ": "x"}, {"a": "1"}, 5]', '[{"a": 2.5e3, "b": null, "c": {"d": [1]}, "e": [1, "x"], "f": true}]', '[{"a": 1}', "[]"]
    write(root, "click_payloads", [(i, "f", golden.D1 + dt.timedelta(i), NOON, b) for i, b in enumerate(bodies)], golden.PAYLOAD_SCHEMA)
    got = {(r.field, r.json_type): (r.records, r.share, r.first_date.day, r.last_date.day) for r in clicks.click_schema_drift(spark, root).collect()}
    once = {("A ", "string"): 1, ("a", "string"): 1, ("b", "null"): 2, ("c", "object"): 2, ("e", "array"): 2, ("f", "boolean"): 2}
    assert got == {("a", "number"): (2, 0.5, 1, 2)} | {k: (1, 0.25, d, d) for k, d in once.items()}


def test_missing_rates_come_from_the_service(spark, write):
    root = tempfile.mkdtemp(prefix="recover-")
    lines = "currency,rate,date\n" + '"eur",0.9,2024-01-01\nGBP,n/a,2024-01-01\nCHF,0,2024-01-01\nJPY,,2024-01-01\nPLN,4,junk\n'
    write(root, "rate_files", [(1, "f", golden.D1, NOON, lines)], golden.RATE_SCHEMA)
    doc = lambda second, quotes: '{"success":true,"timestamp":%d,"source":"USD","quotes":%s}' % (1704067200 + second, quotes)
    docs = [doc(0, '{"USDEUR":0.5,"USDGBP":0.7,"USDCHF":"0.8"}'), doc(60, '{"USDGBP":0.75,"USDCHF":0}'), doc(60, '{"USDGBP":0.74}'), '{"success":false,"error":{}}', doc(86400, '{"USDPLN":4.1}')]
    write(root, "quote_docs", [(i, NOON, d) for i, d in enumerate(docs)], "doc_id bigint, fetched_at timestamp_ntz, body string")
    got = {(r.rate_date.day, r.currency): (r.exchange_rate_to_usd and float(r.exchange_rate_to_usd), r.source) for r in reports.recover_rates_from_quotes(spark, root).collect()}
    assert got == {(1, "EUR"): (0.9, "feed"), (1, "GBP"): (0.75, "quotes"), (1, "CHF"): (0.8, "quotes"), (1, "JPY"): (None, "none"), (2, "PLN"): (4.1, "quotes")}


def test_order_times_rules_and_dollars(spark, write):
    from shoplake.functions.parsing import order_time

    late = [1704067200002000000 + 1_000_000 * i for i in range(40)]
    got = spark.createDataFrame([(str(n),) for n in late], "t string").select(order_time("t").alias("t")).collect()
    assert [r.t for r in got] == [dt.datetime(2024, 1, 1) + dt.timedelta(milliseconds=2 + i) for i in range(40)]
    root = tempfile.mkdtemp(prefix="rules-")
    rows = [(f"o{i}", 1, t, Decimal(2), "USD", "Pending", "x", golden.D1, "f", NOON) for i, t in enumerate(["2024-02-30 10:00:00", "", "1704067200", None, "2024-01-01T10:00:00"])]
    write(root, "order_feed", rows, golden.ORDER_SCHEMA)
    rules = {r.rule: r.failures for r in orders.check_order_constraints(spark, root).collect()}
    assert len(rules) == 14 and rules["order_date_format"] == 2 and rules["not_null_order_date"] == 1
    write(root, "rate_files", [], golden.RATE_SCHEMA)
    usd = {r.order_day: (r.unconverted, r.revenue_usd) for r in reports.revenue_usd_asof_rate(spark, root).collect()}
    assert usd == {None: (0, Decimal("6.00")), golden.D1: (0, Decimal("4.00"))}
