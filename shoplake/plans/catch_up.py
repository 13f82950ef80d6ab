"""Bring stored tables up to date with a whole landing history.

A warehouse that lacks many landing days need not run them one by one. All but
the last are caught up in one pass that gives every row to the run that would
have loaded it (:mod:`shoplake.plans.history`). The last landing day then runs
through the daily chain's own loads, on the tables as stored.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.incremental import replay_runs
from shoplake.operators.sizing import with_known_size
from shoplake.plans import history
from shoplake.plans.gold import click_fact_rows, dim_date, order_fact_rows
from shoplake.plans.refresh import LOADS, SILVER_TABLES, RawFeeds, daily_refresh, load_tables
from shoplake.plans.silver import readable_clicks
from shoplake.plans.storage import Warehouse
from shoplake.session import work_dir
from shoplake.sources.feeds import click_records
from shoplake.sources.tables import feeds

FEEDS = ("order_feed", "click_events", "click_payloads", "rate_files")

# The tables that must be stored before a run can load each of these.
NEEDS = {
    "dim_customer": ("silver_orders", "silver_clickstream"),
    "dim_exchange_rates": ("silver_exchange_rate",),
    "fact_orders": ("silver_orders",),
    "fact_clickstream": ("silver_clickstream",),
}


def stored_click_runs(click_events: DataFrame, click_payloads: DataFrame) -> DataFrame:
    """As :func:`history.click_runs`, with the records read and checked once, however many tables follow from them."""
    columns = ("event_id", "user_id", "event_type", "timestamp", "device", "event_date", "landed_at")
    records = readable_clicks(click_records(click_events, click_payloads)).select(*columns)
    return replay_runs(with_known_size(records, "readable-clicks"))


def catch_up(wh: Warehouse, landed: Sequence[DataFrame], names: Sequence[str]) -> None:
    """Write these tables as the daily runs leave them after everything in ``landed``, given in the order of ``FEEDS``."""
    orders, lines, arrays, rates = landed
    clicks = cache(lambda: stored_click_runs(lines, arrays))
    makers = {
        "silver_orders": lambda: history.silver_orders_final(orders),
        "silver_clickstream": lambda: history.silver_clickstream_final(lines, arrays, clicks()),
        "silver_exchange_rate": lambda: history.silver_rates_final(rates),
        "dim_customer": lambda: history.dim_customer_final(orders, lines, arrays, clicks_tagged=clicks()),
        "dim_date": lambda: dim_date(wh.spark),
        "dim_exchange_rates": lambda: history.dim_exchange_rates_final(rates),
        "fact_orders": lambda: order_fact_rows(wh.read("silver_orders")),
        "fact_clickstream": lambda: click_fact_rows(wh.read("silver_clickstream")),
    }
    for name, rows in makers.items():
        if name in names:
            wh.rebuild(name, rows(), None if name in ("dim_customer", "dim_date") else "event_date")


def refreshed(
    spark: SparkSession, root: str, names: Sequence[str] = tuple(LOADS), stop_after_silver: bool = False
) -> Warehouse:
    """A new warehouse with these tables as they stand after the last landing day's run.

    With all tables, that run ends with the star's checks. With
    ``stop_after_silver`` it is stopped after its silver loads and started again.
    """
    wh, landed = Warehouse(spark, work_dir(spark, "warehouse")), feeds(spark, root, *FEEDS)
    needed = {*names, *(n for name in names for n in NEEDS.get(name, ()))}
    read = [i for i, silver in enumerate(("silver_orders", "silver_clickstream", "silver_clickstream", "silver_exchange_rate")) if silver in needed]
    day = F.to_date("landed_at")
    last = max((d for i in read if (d := landed[i].agg(F.max(day)).first()[0]) is not None), default=None)
    catch_up(wh, [t.where(day < F.lit(last)) for t in landed], needed)
    raw = RawFeeds.from_landing(*landed)
    if stop_after_silver:
        load_tables(wh, raw.landed_by(last), SILVER_TABLES)
    if needed.issuperset(LOADS):
        daily_refresh(spark, raw, wh.root, last)
    else:
        load_tables(wh, raw.landed_by(last), needed)
    return wh
