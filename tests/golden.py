"""A three-day landing history with hand-worked answers (all rows made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

ORDER_SCHEMA = (
    "order_id string, customer_id bigint, order_date string, total_amount decimal(10,2), currency string, "
    "status string, payment_method string, event_date date, file_name string, landed_at timestamp_ntz"
)
CLICK_SCHEMA = (
    "event_id string, user_id string, event_type string, timestamp string, payload_event_date string, "
    "device string, event_date date, file_name string, landed_at timestamp_ntz"
)
PAYLOAD_SCHEMA = "file_id bigint, file_name string, event_date date, landed_at timestamp_ntz, body string"
RATE_SCHEMA = "file_id bigint, file_name string, event_date date, landed_at timestamp_ntz, body string"

D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)


def _landed(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day + dt.timedelta(days=1), dt.time(2, 0))


def _order(oid, cust, when, amount, cur, status, day):
    return (oid, cust, when, Decimal(amount), cur, status, "Credit Card", day,
            f"core_system/event_date={day}/orders.parquet", _landed(day))


def _click(eid, user, ts, day):
    return (eid, user, "page_view", ts, day.isoformat(), "mobile", day,
            f"clickstream/event_date={day}/clickstream.jsonl", _landed(day))


def _rates(fid, day, lines):
    return (fid, f"context_api/event_date={day}/exchange_rate.csv", day, _landed(day),
            "currency,rate,date\n" + "".join(line + "\n" for line in lines))


ORDERS = [
    _order("o1", 1, "2024-01-01 10:00:00", "10.00", "EUR", "Pending", D1),
    _order("o2", 2, "2024-01-01 11:00:00", "30.00", "PLN", "Shipped", D1),
    _order("o1", 1, "2024-01-01 10:00:00", "10.00", "EUR", "Shipped", D2),
    _order("o3", 4, "2024-01-02 09:00:00", "5.00", "BTC", "Pending", D2),
    _order("o4", 4, "2024-01-02 12:00:00", "9.00", "EUR", "Cancelled", D2),
    _order("o5", 5, "garbage", "1.00", "EUR", "Pending", D3),
]
CLICKS = [
    _click("event-1", "2", "2024-01-01T10:55:00Z", D1),
    _click("event-1", "3", "2024-01-02T00:03:00Z", D1),
    _click("event-2", "1", "2024-01-02T08:00:00Z", D2),
    _click("event-3", "4", "2024-01-03T07:00:00Z", D3),
    _click(None, None, "2024-01-03T08:00:00Z", D3),
]
RATES = [
    _rates(1, D1, ["EUR,0.8,2024-01-01", "PLN,4.0,2024-01-01"]),
    _rates(2, D2, ["EUR,0.9,2024-01-02", "BTC,2.3e-05,2024-01-02"]),
    _rates(3, D3, ["EUR,0.95,2024-01-02", "GBP,n/a,2024-01-03"]),
]


def landing_tables(spark):
    return (
        spark.createDataFrame(ORDERS, ORDER_SCHEMA),
        spark.createDataFrame(CLICKS, CLICK_SCHEMA),
        spark.createDataFrame([], PAYLOAD_SCHEMA),
        spark.createDataFrame(RATES, RATE_SCHEMA),
    )
