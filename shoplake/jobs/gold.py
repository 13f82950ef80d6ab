"""Jobs over the whole star: quality reports, profile counts and changes, refresh summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.quality import offending_values, quality_report
from shoplake.plans import history
from shoplake.plans.catch_up import FEEDS, refreshed
from shoplake.plans.check_history import check_history
from shoplake.plans.gold import click_fact_rows, dim_customer, dim_date, order_fact_rows, rate_dimension_rows
from shoplake.plans.refresh import SILVER_TABLES, run_date_of, stored_tables
from shoplake.plans.revenue import silver_rates_all
from shoplake.plans.silver import latest_orders, readable_clicks, type_clicks, type_orders
from shoplake.plans.storage import Warehouse
from shoplake.session import work_dir
from shoplake.sources.feeds import click_records
from shoplake.sources.tables import feeds

TABLE_ORDER = (
    "silver_orders",
    "silver_clickstream",
    "silver_exchange_rate",
    "dim_customer",
    "dim_date",
    "dim_exchange_rates",
    "fact_orders",
    "fact_clickstream",
)


def replayed_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Every silver and gold table as it stands after the last landing day's run."""
    order_feed, click_events, click_payloads, rate_files = feeds(
        spark, root, "order_feed", "click_events", "click_payloads", "rate_files"
    )
    return {
        "silver_orders": history.silver_orders_final(order_feed),
        "silver_clickstream": history.silver_clickstream_final(click_events, click_payloads),
        "silver_exchange_rate": history.silver_rates_final(rate_files),
        "dim_customer": history.dim_customer_final(order_feed, click_events, click_payloads),
        "dim_date": dim_date(spark),
        "dim_exchange_rates": history.dim_exchange_rates_final(rate_files),
        "fact_orders": history.fact_orders_final(order_feed),
        "fact_clickstream": history.fact_clickstream_final(click_events, click_payloads),
    }


def gold_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The five gold tables after the last daily run, each computed once and checkpointed.

    Order rows and click records are tagged with their loading run once and
    checkpointed, so the replay and the JSON parsing are not repeated for every
    table derived from them; the checks then read each checkpointed table.
    Checkpoints go to the shared checkpoint folder and survive executor loss.
    """
    order_feed, click_events, click_payloads, rate_files = feeds(
        spark, root, "order_feed", "click_events", "click_payloads", "rate_files"
    )
    orders_tagged = history.order_runs(order_feed).checkpoint()
    clicks_tagged = history.click_runs(click_events, click_payloads).checkpoint()
    dim = history.dim_customer_final(order_feed, click_events, click_payloads, orders_tagged, clicks_tagged)
    return {
        "dim_customer": dim.checkpoint(),
        "dim_date": dim_date(spark),
        "dim_exchange_rates": history.dim_exchange_rates_final(rate_files).checkpoint(),
        "fact_orders": order_fact_rows(history.silver_orders_final(order_feed, orders_tagged)).checkpoint(),
        "fact_clickstream": click_fact_rows(
            history.silver_clickstream_final(click_events, click_payloads, clicks_tagged)
        ).checkpoint(),
    }


def gold_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The 18 declared star checks after the last daily run, with failures and pass flags."""
    return quality_report(spark, gold_tables(spark, root))


def quality_offending_rows(spark: SparkSession, root: str) -> DataFrame:
    """For each failing star check, the offending values and how many rows carry each."""
    return offending_values(gold_tables(spark, root))


def table_summary(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Row count and failing-check count per table, for refresh and rebuild reports."""
    report = quality_report(spark, tables)
    failed = report.where(~F.col("passed")).groupBy("table_name").agg(F.count(F.lit(1)).alias("failed_checks"))
    counts = None
    for name in TABLE_ORDER:
        part = tables[name].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        counts = part if counts is None else counts.unionByName(part)
    return counts.join(failed, "table_name", "left").select(
        "table_name", "rows", F.coalesce("failed_checks", F.lit(0)).cast("bigint").alias("failed_checks")
    )


def rebuild_all(spark: SparkSession, landed: Sequence[DataFrame], wh: Warehouse) -> None:
    """Replace every table by that of one first run over all of ``landed``, given in the order of ``FEEDS``."""
    order_feed, click_events, click_payloads, rate_files = landed
    wh.rebuild("silver_orders", type_orders(latest_orders(order_feed)), "event_date")
    clicks = readable_clicks(click_records(click_events, click_payloads))
    wh.rebuild("silver_clickstream", type_clicks(clicks), "event_date")
    wh.rebuild("silver_exchange_rate", silver_rates_all(rate_files), "event_date")
    orders, clicks, rates = (wh.read(n) for n in SILVER_TABLES)
    wh.rebuild("dim_customer", dim_customer(orders, clicks, None, run_date_of(wh)))
    wh.rebuild("dim_date", dim_date(spark))
    wh.rebuild("dim_exchange_rates", rate_dimension_rows(rates), "event_date")
    wh.rebuild("fact_orders", order_fact_rows(orders), "event_date")
    wh.rebuild("fact_clickstream", click_fact_rows(clicks), "event_date")


def quality_report_per_run(spark: SparkSession, root: str) -> DataFrame:
    """The 18 star checks after every daily run, as kept in the table ``quality_results``.

    The runs that were caught up in one pass get their results in one pass too;
    the last run stores its own, as every daily run does.
    """
    wh, landed = refreshed(spark, root), feeds(spark, root, *FEEDS)
    last = wh.mark("quality_results", "landing_day")
    earlier = check_history([t.where(F.to_date("landed_at") < F.lit(last)) for t in landed])
    wh.change("quality_results", earlier, "landing_day")
    return wh.read("quality_results").select("landing_day", "table_name", "column_name", "check_name", "failures", "passed")


def daily_refresh_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows and failing checks per table after the daily chain has run for every landing day.

    Earlier landing days are replayed in one pass and the last one runs through
    the stored daily chain; the summary reads the written tables.
    """
    return table_summary(spark, stored_tables(refreshed(spark, root)))


def resume_daily_refresh(spark: SparkSession, root: str) -> DataFrame:
    """As :func:`daily_refresh_summary`, with the last run stopped after its silver loads and started again."""
    return table_summary(spark, stored_tables(refreshed(spark, root, stop_after_silver=True)))


def full_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Rows and failing checks per table after one first run over every folder, late ones included.

    Every table is replaced in a warehouse under the checkpoint folder and the
    summary reads the written tables.
    """
    wh = Warehouse(spark, work_dir(spark, "rebuild"))
    rebuild_all(spark, feeds(spark, root, *FEEDS), wh)
    return table_summary(spark, stored_tables(wh))


def customer_profile_counts(spark: SparkSession, root: str) -> DataFrame:
    """Customers per profile in the dimension after the last run, and how many have a NULL id."""
    order_feed, click_events, click_payloads = feeds(spark, root, "order_feed", "click_events", "click_payloads")
    dim = history.dim_customer_final(
        order_feed, click_events, click_payloads,
        history.order_runs(order_feed).checkpoint(),
        history.click_runs(click_events, click_payloads).checkpoint(),
    )
    return dim.groupBy("customer_profile").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("customer_id").isNull()).alias("with_null_id")
    )


def customer_profile_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each run's new customers and profile changes in the customer dimension."""
    from pyspark.sql import Window

    order_feed, click_events, click_payloads = feeds(spark, root, "order_feed", "click_events", "click_payloads")
    states = history.customer_profile_history(
        order_feed, click_events, click_payloads,
        history.order_runs(order_feed).checkpoint(),
        history.click_runs(click_events, click_payloads).checkpoint(),
    )
    w = Window.partitionBy("customer_id").orderBy("run_date")
    with_prev = states.select(
        "customer_id", "run_date", F.lag("customer_profile").over(w).alias("old_profile"),
        F.col("customer_profile").alias("new_profile"),
    )
    return with_prev.where(F.col("old_profile").isNull() | (F.col("old_profile") != F.col("new_profile")))
