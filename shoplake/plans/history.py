"""Tables as they stand after replaying every landing day's run, computed in one pass.

The daily chain runs once per landing day and each run only loads folders above
its table's high-water mark (see :mod:`shoplake.operators.incremental`). Rather
than executing hundreds of small runs, these functions tag every raw row with
the run that loads it (:func:`replay_runs`) and build each final table with one
aggregate. They equal the result of running :mod:`shoplake.plans.refresh` day
after day, which the tests check on small histories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.keys import surrogate_key
from shoplake.operators.dedupe import latest_per_key, latest_per_key_keep_null
from shoplake.operators.incremental import replay_runs, run_marks
from shoplake.operators.sizing import with_known_size
from shoplake.plans.gold import (
    DIM_CUSTOMER_COLUMNS,
    click_fact_rows,
    customer_profile,
    order_fact_rows,
    rate_dimension_rows,
)
from shoplake.plans.silver import (
    ORDER_PREFERENCE,
    RATE_PREFERENCE,
    SILVER_RATE_COLUMNS,
    latest_orders,
    latest_rates,
    readable_clicks,
    type_clicks,
    type_orders,
    type_rates,
)
from shoplake.sources.feeds import click_records, rate_lines


def order_runs(order_feed: DataFrame) -> DataFrame:
    """Order rows tagged with their landing day, that run's mark and whether it loads them."""
    return replay_runs(order_feed)


def click_runs(click_events: DataFrame, click_payloads: DataFrame) -> DataFrame:
    """Readable click records of both layouts, tagged as in :func:`order_runs`.

    Both layouts feed one table, so they share one high-water mark.
    """
    return replay_runs(readable_clicks(click_records(click_events, click_payloads)))


def rate_runs(rate_files: DataFrame) -> DataFrame:
    """Rate CSV lines tagged as in :func:`order_runs`."""
    return replay_runs(rate_lines(rate_files))


def silver_orders_final(order_feed: DataFrame, tagged: DataFrame | None = None) -> DataFrame:
    """Silver orders after the last run: latest loaded row per order_id, typed.

    ``tagged`` may pass the order rows already tagged by :func:`order_runs`.
    """
    tagged = order_runs(order_feed) if tagged is None else tagged
    loaded = tagged.where("loaded").drop("landing_day", "mark_before", "loaded")
    return type_orders(latest_orders(loaded))


def silver_clickstream_final(
    click_events: DataFrame, click_payloads: DataFrame, tagged: DataFrame | None = None
) -> DataFrame:
    """Silver clickstream after the last run: every loaded readable record (``tagged`` as from :func:`click_runs`)."""
    tagged = click_runs(click_events, click_payloads) if tagged is None else tagged
    return type_clicks(tagged.where("loaded"))


def silver_rates_final(rate_files: DataFrame) -> DataFrame:
    """Silver rates after the last run: latest loaded line per (rate_date, currency)."""
    loaded = rate_runs(rate_files).where("loaded")
    return latest_rates(type_rates(loaded)).select(*SILVER_RATE_COLUMNS)


def dim_exchange_rates_final(rate_files: DataFrame) -> DataFrame:
    """Rate dimension after the last run: each run appends its own surviving silver rows.

    A rate restated by a later run therefore appears twice under one rate_sk.
    """
    loaded = rate_runs(rate_files).where("loaded")
    # the run that loads a line is the day it landed
    typed = type_rates(loaded).withColumn("_run", F.to_date("landed_at"))
    per_run = latest_per_key_keep_null(typed, ["_run", "rate_date", "currency"], list(RATE_PREFERENCE))
    return rate_dimension_rows(per_run)


def fact_orders_final(order_feed: DataFrame) -> DataFrame:
    """Order fact after the last run: one row per final silver order."""
    return order_fact_rows(silver_orders_final(order_feed))


def fact_clickstream_final(click_events: DataFrame, click_payloads: DataFrame) -> DataFrame:
    """Click fact after the last run: one row per final silver click, repeats kept."""
    return click_fact_rows(silver_clickstream_final(click_events, click_payloads))


def _customer_thresholds(spark, runs: DataFrame) -> DataFrame:
    """Per landing day: the run date and the dimension's mark before that run.

    ``runs`` holds one row per landing day with ``run_date`` (greatest event_date
    loaded so far) and ``batch_max`` (greatest event_date loaded by that run). A
    run changes the dimension only when ``batch_max`` exceeds the mark, and then
    the mark becomes its run date. The schedule has one row per landing day, so
    this small recurrence is evaluated on the driver.
    """
    rows = runs.orderBy("landing_day").collect()
    out = []
    mark = None
    for r in rows:
        out.append((r["landing_day"], mark, r["run_date"]))
        if r["batch_max"] is not None and (mark is None or r["batch_max"] > mark):
            mark = r["run_date"]
    return spark.createDataFrame(out, "landing_day date, threshold date, run_date date")


def visible_customer_rows(
    order_feed: DataFrame,
    click_events: DataFrame,
    click_payloads: DataFrame,
    orders_tagged: DataFrame | None = None,
    clicks_tagged: DataFrame | None = None,
) -> DataFrame:
    """Ids each dimension run reads, once per folder date, with the run's date and the side (``o`` or ``c``) that saw them."""
    spark = order_feed.sparkSession
    orders_tagged = order_runs(order_feed) if orders_tagged is None else orders_tagged
    clicks_tagged = click_runs(click_events, click_payloads) if clicks_tagged is None else clicks_tagged
    orders = orders_tagged.where("loaded")
    # each run's silver upsert keeps one row per order
    orders = latest_per_key(
        orders.select("landing_day", "order_id", "customer_id", *ORDER_PREFERENCE), ["landing_day", "order_id"], list(ORDER_PREFERENCE)
    ).select("landing_day", "event_date", F.col("customer_id").cast("string").alias("cid"), F.lit("o").alias("side"))
    clicks = clicks_tagged.where("loaded").select(
        "landing_day", "event_date", F.col("user_id").alias("cid"), F.lit("c").alias("side")
    )
    batch_rows = with_known_size(orders.unionByName(clicks).distinct(), "customers-by-run")
    loaded_marks = run_marks(batch_rows.withColumn("landed_at", F.col("landing_day").cast("timestamp_ntz")))
    per_run = batch_rows.groupBy("landing_day").agg(F.max("event_date").alias("batch_max"))
    schedule = loaded_marks.join(per_run, "landing_day", "left").select(
        "landing_day", F.col("mark_after").alias("run_date"), "batch_max"
    )
    thresholds = F.broadcast(_customer_thresholds(spark, schedule))
    return batch_rows.join(thresholds, "landing_day").where(
        F.col("threshold").isNull() | (F.col("event_date") > F.col("threshold"))
    )


def dim_customer_final(
    order_feed: DataFrame,
    click_events: DataFrame,
    click_payloads: DataFrame,
    orders_tagged: DataFrame | None = None,
    clicks_tagged: DataFrame | None = None,
) -> DataFrame:
    """Customer dimension after the last run.

    Each run reads silver rows above the dimension's mark, which is the greatest
    ``loaded_at``; ``run_date`` is the greatest event_date loaded so far by the
    order and click loads together. A non-null id ends with the flags of every
    batch it appeared in, OR-ed, and ``loaded_at`` of its last batch; each batch
    with a NULL id adds one row with both flags false.
    """
    visible = visible_customer_rows(order_feed, click_events, click_payloads, orders_tagged, clicks_tagged)
    known = visible.where(F.col("cid").isNotNull()).groupBy(F.col("cid").alias("customer_id")).agg(
        F.max(F.col("side") == "o").alias("has_orders"),
        F.max(F.col("side") == "c").alias("has_clickstream"),
        F.max("run_date").alias("loaded_at"),
    )
    unknown = visible.where(F.col("cid").isNull()).select("run_date", "side").distinct().select(
        F.lit(None).cast("string").alias("customer_id"),
        F.lit(False).alias("has_orders"),
        F.lit(False).alias("has_clickstream"),
        F.col("run_date").alias("loaded_at"),
    )
    return known.unionByName(unknown).select(
        surrogate_key("customer_id").alias("customer_sk"),
        "customer_id",
        "has_orders",
        "has_clickstream",
        customer_profile(F.col("has_orders"), F.col("has_clickstream")).alias("customer_profile"),
        "loaded_at",
    ).select(*DIM_CUSTOMER_COLUMNS)


def customer_profile_history(
    order_feed: DataFrame,
    click_events: DataFrame,
    click_payloads: DataFrame,
    orders_tagged: DataFrame | None = None,
    clicks_tagged: DataFrame | None = None,
) -> DataFrame:
    """Profile each non-null customer holds after every run whose batch included it.

    One row per (customer_id, run_date). The per-customer window spans only the
    runs that customer appeared in, bounded by the number of landing days.
    """
    visible = visible_customer_rows(
        order_feed, click_events, click_payloads, orders_tagged, clicks_tagged
    ).where(F.col("cid").isNotNull())
    per_run_flags = visible.groupBy(F.col("cid").alias("customer_id"), "run_date").agg(
        F.max(F.col("side") == "o").alias("o_now"), F.max(F.col("side") == "c").alias("c_now")
    )
    upto = Window.partitionBy("customer_id").orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0)
    return per_run_flags.select(
        "customer_id",
        "run_date",
        customer_profile(F.max("o_now").over(upto), F.max("c_now").over(upto)).alias("customer_profile"),
    )
