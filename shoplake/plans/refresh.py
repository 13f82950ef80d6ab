"""The daily chain on stored tables: one entry point per run date.

A run reads the raw feeds visible to it, loads the three silver tables above
their high-water marks, then the customer and rate dimensions and the two facts
above theirs, builds the calendar if it is missing, and finally runs the star's
quality checks. Every step reads its target's mark from storage and changes its
table in one step. So a run stopped at any point is finished by starting it
again with the same run date; a finished run repeated changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.parsing import click_time
from shoplake.operators.incremental import above_mark
from shoplake.operators.quality import quality_report
from shoplake.plans import gold, silver
from shoplake.plans.storage import Warehouse, add_partitions, upsert_partitioned
from shoplake.sources.feeds import click_records, rate_lines

SILVER_TABLES = ("silver_orders", "silver_clickstream", "silver_exchange_rate")
REPORT_SCHEMA = "table_name string, column_name string, check_name string, failures bigint, passed boolean"
GOLD_TABLES = ("dim_customer", "dim_date", "dim_exchange_rates", "fact_orders", "fact_clickstream")


@dataclass
class RawFeeds:
    """The raw feeds a run can see: order rows, click records of both layouts, rate lines."""

    orders: DataFrame
    clicks: DataFrame
    rate_lines: DataFrame

    @classmethod
    def from_landing(
        cls, order_feed: DataFrame, click_events: DataFrame, click_payloads: DataFrame, rate_files: DataFrame
    ) -> "RawFeeds":
        return cls(order_feed, click_records(click_events, click_payloads), rate_lines(rate_files))

    def landed_by(self, day: dt.date) -> "RawFeeds":
        """Only what had arrived by the end of ``day``."""
        seen = F.to_date("landed_at") <= F.lit(day)
        return RawFeeds(self.orders.where(seen), self.clicks.where(seen), self.rate_lines.where(seen))


def run_date_of(wh: Warehouse) -> dt.date | None:
    """The greatest event_date the order and click loads have reached."""
    marks = [m for m in (wh.mark("silver_orders"), wh.mark("silver_clickstream")) if m is not None]
    return max(marks) if marks else None


def _load_orders(wh: Warehouse, raw: RawFeeds) -> None:
    new = above_mark(raw.orders, wh.mark("silver_orders"))
    _upsert(wh, "silver_orders", silver.type_orders(silver.latest_orders(new)), ["order_id"])


def _load_clicks(wh: Warehouse, raw: RawFeeds) -> None:
    new = above_mark(raw.clicks, wh.mark("silver_clickstream"))
    unreadable = new.where(F.col("timestamp").isNotNull() & click_time("timestamp").isNull())
    _append(wh, "quarantine_clicks", unreadable)
    _append(wh, "silver_clickstream", silver.type_clicks(silver.readable_clicks(new)))


def _load_rates(wh: Warehouse, raw: RawFeeds) -> None:
    new = silver.type_rates(above_mark(raw.rate_lines, wh.mark("silver_exchange_rate")))
    _upsert(wh, "silver_exchange_rate", silver.latest_rates(new).select(*silver.SILVER_RATE_COLUMNS), ["rate_date", "currency"])


def _load_customers(wh: Warehouse, raw: RawFeeds) -> None:
    orders, clicks, prior = (wh.read(n) for n in ("silver_orders", "silver_clickstream", "dim_customer"))
    if orders is None or clicks is None:
        return
    reached, mark = run_date_of(wh), None if prior is None else wh.mark("dim_customer", "loaded_at")
    if mark is None or reached > mark:
        wh.rebuild("dim_customer", gold.dim_customer(orders, clicks, prior, reached))


def _load_calendar(wh: Warehouse, raw: RawFeeds) -> None:
    if wh.read("dim_date") is None:
        wh.rebuild("dim_date", gold.dim_date(wh.spark))


def _follow(name: str, source: str, rows, keys: tuple[str, ...] = ()):
    """The load of a gold table from the silver rows above its own mark."""

    def load(wh: Warehouse, raw: RawFeeds) -> None:
        silver_table = wh.read(source)
        if silver_table is not None:
            batch = rows(above_mark(silver_table, wh.mark(name)))
            _upsert(wh, name, batch, keys) if keys else _append(wh, name, batch)

    return load


def _upsert(wh: Warehouse, name: str, batch: DataFrame, keys: Sequence[str]) -> None:
    batch = batch.persist()
    if not batch.isEmpty():
        upsert_partitioned(wh, name, batch, list(keys))
    batch.unpersist()


def _append(wh: Warehouse, name: str, batch: DataFrame) -> None:
    if not batch.isEmpty():
        add_partitions(wh, name, batch)


# How a run changes each table, in the order of a run.
LOADS = {
    "silver_orders": _load_orders,
    "silver_clickstream": _load_clicks,
    "silver_exchange_rate": _load_rates,
    "dim_customer": _load_customers,
    "dim_date": _load_calendar,
    "dim_exchange_rates": _follow("dim_exchange_rates", "silver_exchange_rate", gold.rate_dimension_rows),
    "fact_orders": _follow("fact_orders", "silver_orders", gold.order_fact_rows, ("order_id",)),
    "fact_clickstream": _follow("fact_clickstream", "silver_clickstream", gold.click_fact_rows),
}


def load_tables(wh: Warehouse, raw: RawFeeds, names: Sequence[str] = tuple(LOADS)) -> None:
    """Load these tables above their own marks from what ``raw`` shows."""
    for name, load in LOADS.items():
        if name in names:
            load(wh, raw)


def stored_tables(wh: Warehouse) -> dict[str, DataFrame]:
    """Every stored table that exists, by name."""
    out = {}
    for name in SILVER_TABLES + GOLD_TABLES:
        df = wh.read(name)
        if df is not None:
            out[name] = df
    return out


def daily_refresh(spark: SparkSession, raw: RawFeeds, warehouse_root: str, run_date: dt.date) -> DataFrame:
    """Run the chain for one run date: silver, then gold, then the star's quality report.

    The report is returned, and kept in the table ``quality_results`` as the run's only one.
    """
    wh = Warehouse(spark, warehouse_root)
    load_tables(wh, raw.landed_by(run_date))
    tables = stored_tables(wh)
    if not all(t in tables for t in GOLD_TABLES):
        return spark.createDataFrame([], REPORT_SCHEMA)
    report = quality_report(spark, tables).withColumn("landing_day", F.lit(run_date))
    wh.change("quality_results", report, "landing_day")
    return wh.read("quality_results").where(F.col("landing_day") == F.lit(run_date)).drop("landing_day")


def landing_days(raw: RawFeeds) -> list[dt.date]:
    """Every day on which some file landed, in order; one run per day."""
    days = (
        raw.orders.select(F.to_date("landed_at").alias("d"))
        .union(raw.clicks.select(F.to_date("landed_at").alias("d")))
        .union(raw.rate_lines.select(F.to_date("landed_at").alias("d")))
        .distinct()
        .orderBy("d")
    )
    return [r["d"] for r in days.collect()]


def refresh_history(spark: SparkSession, raw: RawFeeds, warehouse_root: str, until: dt.date | None = None) -> DataFrame:
    """Run the chain for every landing day in order (up to ``until``); returns the last quality report."""
    report = None
    for day in landing_days(raw):
        if until is not None and day > until:
            break
        report = daily_refresh(spark, raw, warehouse_root, day)
    return report
