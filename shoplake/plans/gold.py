"""Gold star schema: two facts and three dimensions linked by hashed keys.

Facts compute their dimension keys by hashing, never by joining, so loading a
fact needs no shuffle beyond its own upsert. Each function is one run: the batch
visible to it and the table's prior state (None on a first run).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.calendar import calendar_parts
from shoplake.functions.keys import date_id, surrogate_key
from shoplake.operators.incremental import above_mark, append, high_water_mark, upsert

# Customer profiles, in the order they are decided.
PROFILES = ("both_systems", "core_system_only", "clickstream_only")
CALENDAR_START = dt.date(2024, 1, 1)
CALENDAR_DAYS = 2557

DIM_CUSTOMER_COLUMNS = ("customer_sk", "customer_id", "has_orders", "has_clickstream", "customer_profile", "loaded_at")
FACT_ORDERS_COLUMNS = (
    "order_id",
    "customer_sk",
    "date_id",
    "rate_sk",
    "customer_id",
    "order_date",
    "status",
    "payment_method",
    "currency",
    "original_amount",
    "event_date",
)
FACT_CLICKSTREAM_COLUMNS = (
    "event_id",
    "customer_sk",
    "customer_id",
    "date_id",
    "event_timestamp",
    "event_type",
    "device",
    "event_date",
)
DIM_RATE_COLUMNS = ("rate_sk", "date_id", "rate_date", "currency", "exchange_rate_to_usd", "event_date")


def customer_profile(has_orders, has_clickstream):
    """``both_systems``, else ``core_system_only``, else ``clickstream_only``."""
    return (
        F.when(has_orders & has_clickstream, F.lit(PROFILES[0]))
        .when(has_orders, F.lit(PROFILES[1]))
        .otherwise(F.lit(PROFILES[2]))
    )


def customers_seen(silver_orders_batch: DataFrame, silver_clicks_batch: DataFrame) -> DataFrame:
    """Distinct ids of each feed, as text, met by a full outer join on equal ids.

    Distinct runs before the join (partial aggregation), so a busy buyer is one
    row by the time it is shuffled. NULL ids never match and come out with both
    flags false.
    """
    o = silver_orders_batch.select(F.col("customer_id").cast("string").alias("oid")).distinct()
    c = silver_clicks_batch.select(F.col("user_id").cast("string").alias("cid")).distinct()
    return o.join(c, o.oid == c.cid, "full_outer").select(
        F.coalesce("oid", "cid").alias("customer_id"),
        F.col("oid").isNotNull().alias("has_orders_now"),
        F.col("cid").isNotNull().alias("has_clickstream_now"),
    )


def dim_customer(
    silver_orders_table: DataFrame,
    silver_clicks_table: DataFrame,
    target: DataFrame | None,
    run_date: dt.date,
) -> DataFrame:
    """One run of the type-1 customer dimension; flags, once true, stay true.

    Reads silver rows later than the dimension's greatest ``loaded_at`` (all on a
    first run), looks up the dimension's own prior flags and upserts on
    customer_id with ``loaded_at = run_date``. Customers not seen keep their row.
    """
    mark = high_water_mark(target, "loaded_at")
    seen = customers_seen(above_mark(silver_orders_table, mark), above_mark(silver_clicks_table, mark))
    if target is None:
        flags = seen.select(
            "customer_id",
            F.col("has_orders_now").alias("has_orders"),
            F.col("has_clickstream_now").alias("has_clickstream"),
        )
    else:
        prior = target.select(
            "customer_id", F.col("has_orders").alias("_po"), F.col("has_clickstream").alias("_pc")
        )
        flags = seen.join(prior, "customer_id", "left").select(
            "customer_id",
            (F.col("has_orders_now") | F.coalesce("_po", F.lit(False))).alias("has_orders"),
            (F.col("has_clickstream_now") | F.coalesce("_pc", F.lit(False))).alias("has_clickstream"),
        )
    batch = flags.select(
        surrogate_key("customer_id").alias("customer_sk"),
        "customer_id",
        "has_orders",
        "has_clickstream",
        customer_profile(F.col("has_orders"), F.col("has_clickstream")).alias("customer_profile"),
        F.lit(run_date).cast("date").alias("loaded_at"),
    )
    return upsert(target, batch, ["customer_id"])


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, days: int = CALENDAR_DAYS) -> DataFrame:
    """Calendar of ``days`` consecutive days from ``start``, one row per day.

    ``spark.range`` numbers the days in parallel, so no single-partition window
    is needed.
    """
    day = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(days).select(day.alias("d")).select(
        date_id("d").alias("date_id"),
        F.col("d").cast("timestamp_ntz").alias("date_day"),
        *calendar_parts("d"),
    )


def rate_dimension_rows(silver_rates: DataFrame) -> DataFrame:
    """Rate dimension columns of silver rate rows: hashed day-and-currency key and date key."""
    return silver_rates.select(
        surrogate_key(date_id("rate_date"), "currency").alias("rate_sk"),
        date_id("rate_date").alias("date_id"),
        "rate_date",
        "currency",
        "exchange_rate_to_usd",
        "event_date",
    )


def dim_exchange_rates(silver_rates: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """One run of the append-only rate dimension: silver rows above its mark are added."""
    new = above_mark(silver_rates, high_water_mark(target))
    return append(target, rate_dimension_rows(new))


def order_fact_rows(silver_orders_rows: DataFrame) -> DataFrame:
    """Order fact columns of silver order rows; amounts stay in their own currency."""
    day = date_id("order_date")
    return silver_orders_rows.select(
        "order_id",
        surrogate_key("customer_id").alias("customer_sk"),
        day.alias("date_id"),
        surrogate_key(day, "currency").alias("rate_sk"),
        "customer_id",
        "order_date",
        "status",
        "payment_method",
        "currency",
        F.col("total_amount").alias("original_amount"),
        "event_date",
    )


def fact_orders(silver_orders_table: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """One run of the order fact, upserted on order_id."""
    new = above_mark(silver_orders_table, high_water_mark(target))
    return upsert(target, order_fact_rows(new), ["order_id"])


def click_fact_rows(silver_clicks_rows: DataFrame) -> DataFrame:
    """Click fact columns; ``date_id`` is the folder date even for events past midnight."""
    return silver_clicks_rows.select(
        "event_id",
        surrogate_key("user_id").alias("customer_sk"),
        F.col("user_id").alias("customer_id"),
        date_id("event_date").alias("date_id"),
        "event_timestamp",
        "event_type",
        "device",
        "event_date",
    )


def fact_clickstream(silver_clicks_table: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """One run of the append-only click fact."""
    new = above_mark(silver_clicks_table, high_water_mark(target))
    return append(target, click_fact_rows(new))


def latest_rate_per_key(dim_rates: DataFrame) -> DataFrame:
    """Per rate_sk the row of the latest event_date (ties: larger rate), so restated rates do not double orders."""
    from shoplake.operators.dedupe import latest_per_key

    return latest_per_key(dim_rates, ["rate_sk"], ["event_date", "exchange_rate_to_usd"])
