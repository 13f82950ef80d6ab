"""Silver models: typed, incremental tables, one function per run.

Each function takes the raw batch visible to the run and the table's prior state
(None on a first run) and returns the table's new state. High-water-mark
filtering, deduplication of the batch and the upsert or append all happen here;
storage is left to :mod:`shoplake.plans.storage`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.parsing import click_time, order_time, rate_date, rate_decimal
from shoplake.operators.dedupe import latest_per_key, latest_per_key_keep_null
from shoplake.operators.incremental import above_mark, append, high_water_mark, upsert

SILVER_ORDERS_COLUMNS = (
    "order_id",
    "customer_id",
    "order_date",
    "total_amount",
    "currency",
    "status",
    "payment_method",
    "event_date",
)
SILVER_CLICKSTREAM_COLUMNS = ("event_id", "user_id", "event_type", "event_timestamp", "device", "event_date")
SILVER_RATE_COLUMNS = ("currency", "exchange_rate_to_usd", "rate_date", "event_date")

# Preference when one key has several rows: latest folder, then latest arrival.
ORDER_PREFERENCE = ("event_date", "landed_at", "file_name")
RATE_PREFERENCE = ("event_date", "landed_at", "line_no")


def latest_orders(order_rows: DataFrame) -> DataFrame:
    """One raw row per order_id: latest event_date, then later landed_at; identical repeats collapse."""
    return latest_per_key(order_rows, ["order_id"], list(ORDER_PREFERENCE))


def type_orders(order_rows: DataFrame) -> DataFrame:
    """Silver order columns: ``order_date`` parsed leniently, everything else as stored."""
    return order_rows.select(
        "order_id",
        "customer_id",
        order_time("order_date").alias("order_date"),
        "total_amount",
        "currency",
        "status",
        "payment_method",
        "event_date",
    )


def silver_orders(batch: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """One run of the silver order table, upserted on order_id.

    Rows whose order_date cannot be read stay, with a NULL time.
    """
    new = above_mark(batch, high_water_mark(target))
    return upsert(target, type_orders(latest_orders(new)), ["order_id"])


def type_clicks(records: DataFrame) -> DataFrame:
    """Silver click columns from raw click records of either layout."""
    return records.select(
        "event_id",
        "user_id",
        "event_type",
        click_time("timestamp").alias("event_timestamp"),
        "device",
        "event_date",
    )


def readable_clicks(records: DataFrame) -> DataFrame:
    """Click records whose time is readable or absent; the others belong in quarantine."""
    return records.where(F.col("timestamp").isNull() | click_time("timestamp").isNotNull())


def silver_clickstream(records: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """One run of the append-only silver click table over both layouts' records.

    Records with an unreadable time are left out here.
    """
    new = above_mark(readable_clicks(records), high_water_mark(target))
    return append(target, type_clicks(new))


def type_rates(lines: DataFrame) -> DataFrame:
    """Typed rate lines; keeps the ordering columns needed to pick the latest line."""
    return lines.select(
        F.col("raw_currency").alias("currency"),
        rate_decimal("raw_rate").alias("exchange_rate_to_usd"),
        rate_date("raw_date").alias("rate_date"),
        "event_date",
        "landed_at",
        "line_no",
    )


def latest_rates(typed: DataFrame) -> DataFrame:
    """Per (rate_date, currency) the latest folder's line, then later arrival, then later line.

    Lines with a NULL date or currency never match and are all kept.
    """
    return latest_per_key_keep_null(typed, ["rate_date", "currency"], list(RATE_PREFERENCE))


def silver_exchange_rate(lines: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """One run of the silver rate table, upserted on (rate_date, currency)."""
    new = above_mark(lines, high_water_mark(target))
    batch = latest_rates(type_rates(new)).select(*SILVER_RATE_COLUMNS)
    return upsert(target, batch, ["rate_date", "currency"])
