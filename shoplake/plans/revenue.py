"""Revenue in US dollars and the order and rate views it rests on.

Shared rules:

* current orders keep, per order_id, the export of the latest folder (then the
  later arrival); ``order_time`` parses ``order_date`` leniently and
  ``order_day`` is its date;
* silver rates over all files keep, per (rate_date, currency), the line of the
  latest folder, then later arrival, then later line;
* an order converts with the rate of its own day and exactly its currency text:
  ``usd = amount / rate`` rounded half up to cents; rates are units of currency
  per dollar, so dividing is right, and ``USD`` always converts at 1. A missing,
  NULL or zero rate leaves the order unconverted.

The rate side has one row per day and currency, so it is broadcast after a size
check; orders are never shuffled to meet it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.parsing import order_time
from shoplake.operators.dedupe import latest_per_key
from shoplake.operators.sizing import with_known_size
from shoplake.plans.silver import SILVER_RATE_COLUMNS, latest_rates, type_rates
from shoplake.sources.feeds import rate_lines

USD = "USD"
MONEY = "decimal(38,2)"


ORDER_FIELDS = ("customer_id", "order_date", "total_amount", "currency", "status", "payment_method")


def current_orders(order_feed: DataFrame, fields: tuple[str, ...] = ORDER_FIELDS) -> DataFrame:
    """Latest export per order_id with ``order_time`` and ``order_day`` added.

    Only ``fields`` (plus the key and the ordering columns) are carried through
    the deduplication, so the scan reads no other column. Rows that agree on
    order_id, folder, arrival and file are copies, so no further tie-break is needed.
    """
    wanted = ["order_id", "event_date", "landed_at", "file_name"] + [f for f in fields if f != "order_id"]
    if "order_date" not in wanted:
        wanted.append("order_date")
    latest = latest_per_key(
        order_feed.select(*wanted), ["order_id"], ["event_date", "landed_at", "file_name"], tie_break_all=False
    )
    t = order_time("order_date")
    return latest.withColumn("order_time", t).withColumn("order_day", F.to_date(t))


def silver_rates_all(rate_files: DataFrame) -> DataFrame:
    """Silver rates as one first run over every rate file."""
    return latest_rates(type_rates(rate_lines(rate_files))).select(*SILVER_RATE_COLUMNS)


def rate_lookup(silver_rates: DataFrame) -> DataFrame:
    """Rates keyed by (rate_date, currency); rows with a NULL key part cannot match and are left out."""
    return silver_rates.where(F.col("rate_date").isNotNull() & F.col("currency").isNotNull()).select(
        "rate_date", "currency", F.col("exchange_rate_to_usd").alias("rate")
    )


def usd_value(amount: Column, rate: Column, currency: Column) -> Column:
    """Amount in dollars, half up to cents; NULL when it cannot be converted."""
    converted = F.round(amount / rate, 2)
    return (
        F.when(currency == F.lit(USD), amount.cast(MONEY))
        .when(rate.isNull() | (rate == 0), F.lit(None).cast(MONEY))
        .otherwise(converted.cast(MONEY))
    )


def orders_in_usd(orders: DataFrame, silver_rates: DataFrame) -> DataFrame:
    """Orders with ``rate`` (same day, same currency text) and ``usd`` added."""
    rates = with_known_size(rate_lookup(silver_rates), "rates")
    joined = orders.join(
        rates,
        (orders["order_day"] == rates["rate_date"]) & (orders["currency"] == rates["currency"]),
        "left",
    ).drop(rates["currency"]).drop("rate_date")
    return joined.withColumn("usd", usd_value(F.col("total_amount"), F.col("rate"), F.col("currency")))


def money_sum(c: str | Column) -> Column:
    """Sum of dollar amounts as decimal(38,2), 0.00 when nothing converted."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY)


def star_revenue_by_day(fact_orders: DataFrame, dim_rates: DataFrame) -> DataFrame:
    """Revenue per ``date_id`` from the star: the fact joined to the latest rate per rate_sk.

    Every status counts. One row per date_id, NULL included.
    """
    from shoplake.plans.gold import latest_rate_per_key

    rates = with_known_size(
        latest_rate_per_key(dim_rates).select("rate_sk", F.col("exchange_rate_to_usd").alias("rate")), "rates"
    )
    priced = fact_orders.join(rates, "rate_sk", "left").withColumn(
        "usd", usd_value(F.col("original_amount"), F.col("rate"), F.col("currency"))
    )
    return priced.groupBy("date_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count_if(F.col("usd").isNull()).alias("unconverted_count"),
        money_sum("usd").alias("revenue_usd"),
    )
