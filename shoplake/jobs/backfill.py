"""Load files that came too late for the daily runs into the stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.parsing import click_time
from shoplake.operators.incremental import replay_runs
from shoplake.operators.sizing import with_known_size
from shoplake.plans import history
from shoplake.plans.catch_up import FEEDS, refreshed
from shoplake.plans.gold import click_fact_rows, customer_profile, customers_seen, order_fact_rows, rate_dimension_rows
from shoplake.plans.revenue import silver_rates_all
from shoplake.plans.silver import latest_orders, readable_clicks, type_clicks, type_orders, type_rates
from shoplake.plans.storage import Warehouse, upsert_partitioned
from shoplake.functions.keys import surrogate_key
from shoplake.sources.feeds import click_records, invalid_click_files
from shoplake.sources.tables import feeds

BACKFILLED = ("silver_orders", "silver_clickstream", "silver_exchange_rate", "fact_orders", "fact_clickstream")


def load_late_files(wh: Warehouse, landed: list[DataFrame]) -> None:
    """Load exactly the files that no daily run loads; ``landed`` has the feeds in the order of ``FEEDS``.

    Every table is changed only on the days that late rows touch. An order keeps
    its row of the latest folder, so late files never override newer ones. Loading the same files again changes nothing.
    """
    order_feed, click_events, click_payloads, rate_files = landed
    late = ~F.col("loaded")
    orders = type_orders(latest_orders(history.order_runs(order_feed).where(late).drop("landing_day", "mark_before", "loaded")))
    orders = orders.persist()
    for name, rows in (("silver_orders", orders), ("fact_orders", order_fact_rows(orders))):
        upsert_partitioned(wh, name, rows, ["order_id"], newest="event_date")

    # whole days are written again from their files, so repeats stay and none is doubled
    records = click_records(click_events, click_payloads)
    unreadable = F.col("timestamp").isNotNull() & click_time("timestamp").isNull()
    arrivals = records.select(F.to_date("landed_at").alias("landed_at"), "event_date", unreadable.alias("unreadable")).distinct()
    arrivals = with_known_size(arrivals, "click-arrivals")  # bounded by the calendar, and all that the run rule needs
    days = _days(replay_runs(arrivals.where("NOT unreadable")).where(late))
    clicks = type_clicks(readable_clicks(records))
    wh.replace_days("silver_clickstream", clicks, days)
    wh.replace_days("fact_clickstream", click_fact_rows(clicks), days)
    wh.replace_days("quarantine_clicks", records.where(unreadable), _days(replay_runs(arrivals.where("unreadable")).where(late)) + days)
    wh.rebuild("quarantine_files", invalid_click_files(click_payloads))

    lines = type_rates(history.rate_runs(rate_files).where(late))
    stored = wh.read("silver_exchange_rate")
    replaced = stored.join(lines.select("rate_date", "currency").distinct(), ["rate_date", "currency"], "left_semi")
    rate_days = sorted({*_days(lines), *_days(replaced)})
    rates = silver_rates_all(rate_files)
    wh.replace_days("silver_exchange_rate", rates, rate_days)
    _add_rates(wh, rate_dimension_rows(rates.where(F.col("event_date").isin(rate_days))))
    _add_customers(wh, orders, clicks.where(F.col("event_date").isin(days)))
    orders.unpersist()


def _days(rows: DataFrame) -> list:
    """The folder dates of these rows, which are bounded by the calendar."""
    return [r[0] for r in rows.select("event_date").distinct().orderBy("event_date").collect()]


def _add_rates(wh: Warehouse, rates: DataFrame) -> None:
    """Append the rates that the dimension does not hold yet."""
    held = wh.read("dim_exchange_rates")
    new = rates.select(*held.columns).subtract(held).persist()
    days = _days(new)
    wh.replace_days("dim_exchange_rates", held.union(new), days)
    new.unpersist()


def _add_customers(wh: Warehouse, orders: DataFrame, clicks: DataFrame) -> None:
    """Add customers known only from late rows, and what those rows say about known ones."""
    held = wh.read("dim_customer")
    late = customers_seen(orders, clicks).where("customer_id IS NOT NULL")
    met = held.join(late, "customer_id", "full_outer")
    has_orders = F.coalesce("has_orders", F.lit(False)) | F.coalesce("has_orders_now", F.lit(False))
    has_clicks = F.coalesce("has_clickstream", F.lit(False)) | F.coalesce("has_clickstream_now", F.lit(False))
    last = held.agg(F.max("loaded_at")).first()[0]
    wh.rebuild("dim_customer", met.select(
        surrogate_key("customer_id").alias("customer_sk"), "customer_id", has_orders.alias("has_orders"), has_clicks.alias("has_clickstream"),
        customer_profile(has_orders, has_clicks).alias("customer_profile"), F.coalesce("loaded_at", F.lit(last)).alias("loaded_at"),
    ))


def _rows_per_day(wh: Warehouse, name: str) -> DataFrame:
    tables = [wh.read(t).groupBy("event_date").agg(F.count("*").alias(name)).withColumn("table_name", F.lit(t)) for t in BACKFILLED]
    return reduce(DataFrame.unionByName, tables)


def backfill_late_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Rows per table and day before and after late files are loaded into the tables of the daily runs."""
    wh, landed = refreshed(spark, root), feeds(spark, root, *FEEDS)
    before = _rows_per_day(wh, "rows_before")  # keeps showing the versions read here
    load_late_files(wh, landed)
    none = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return before.join(_rows_per_day(wh, "rows_after"), ["table_name", "event_date"], "full_outer").select(
        "table_name", "event_date", none("rows_before"), none("rows_after")
    )
