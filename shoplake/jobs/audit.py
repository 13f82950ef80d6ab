"""Audits of the landing history: high-water marks, lost late files, missing days, path dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.incremental import replay_runs, run_marks
from shoplake.functions.parsing import click_time
from shoplake.plans.catch_up import refreshed
from shoplake.plans.refresh import SILVER_TABLES
from shoplake.sources.feeds import click_array_records, click_records, invalid_click_files, rate_lines
from shoplake.sources.tables import feeds

SPAN_START = dt.date(2024, 1, 1)
SPAN_END = dt.date(2024, 3, 31)


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Every landed file upload: feed, file_name, event_date, landed_at and its record count.

    Feeds are ``orders``, ``clickstream`` (both layouts) and ``rates``. Records
    are rows for row feeds, array elements of app files (0 for ``[]`` or invalid
    files) and CSV data lines for rate files. One row per upload, so a file
    uploaded twice appears twice.
    """
    order_feed, click_events, click_payloads, rate_files = feeds(
        spark, root, "order_feed", "click_events", "click_payloads", "rate_files"
    )
    upload = ["file_name", "event_date", "landed_at"]
    orders = order_feed.groupBy(*upload).agg(F.count(F.lit(1)).alias("records")).withColumn("feed", F.lit("orders"))
    lines = click_events.groupBy(*upload).agg(F.count(F.lit(1)).alias("records")).withColumn(
        "feed", F.lit("clickstream")
    )
    elements = click_array_records(click_payloads).groupBy("file_id").agg(F.count(F.lit(1)).alias("records"))
    arrays = click_payloads.join(elements, "file_id", "left").select(
        *upload, F.coalesce("records", F.lit(0)).alias("records"), F.lit("clickstream").alias("feed")
    )
    rate_counts = rate_lines(rate_files).groupBy("file_id").agg(F.count(F.lit(1)).alias("records"))
    rates = rate_files.join(rate_counts, "file_id", "left").select(
        *upload, F.coalesce("records", F.lit(0)).alias("records"), F.lit("rates").alias("feed")
    )
    return orders.unionByName(lines).unionByName(arrays).unionByName(rates).select("feed", *upload, "records")


def _marks_per_feed(files: DataFrame) -> DataFrame:
    parts = []
    for feed in ("orders", "clickstream", "rates"):
        parts.append(run_marks(files.where(F.col("feed") == feed)).withColumn("feed", F.lit(feed)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def high_water_marks(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and landing day: the mark before and after that day's run and how many folders it loaded."""
    files = landed_files(spark, root)
    marks = _marks_per_feed(files)
    tagged = files.withColumn("landing_day", F.to_date("landed_at")).join(marks, ["feed", "landing_day"])
    loaded = F.col("mark_before").isNull() | (F.col("event_date") > F.col("mark_before"))
    return tagged.groupBy("feed", "landing_day", "mark_before", "mark_after").agg(
        F.count_distinct(F.when(loaded, F.col("event_date"))).alias("folders_loaded")
    ).select("feed", "landing_day", "mark_before", "mark_after", "folders_loaded")


def late_partition_audit(spark: SparkSession, root: str) -> DataFrame:
    """Files no high-water-mark run ever loads: their feed, folder, first arrival, the mark that hid them, records."""
    files = landed_files(spark, root)
    per_feed = []
    for feed in ("orders", "clickstream", "rates"):
        per_feed.append(replay_runs(files.where(F.col("feed") == feed)))
    tagged = per_feed[0]
    for p in per_feed[1:]:
        tagged = tagged.unionByName(p)
    per_file = tagged.groupBy("feed", "file_name").agg(
        F.max(F.col("loaded").cast("int")).alias("_any_loaded"),
        F.min_by(F.struct("event_date", "landed_at", "mark_before", "records"), "landed_at").alias("_first"),
    )
    return per_file.where(F.col("_any_loaded") == 0).select(
        "feed",
        "file_name",
        F.col("_first.event_date").alias("event_date"),
        F.col("_first.landed_at").alias("landed_at"),
        F.col("_first.mark_before").alias("mark"),
        F.col("_first.records").cast("bigint").alias("rows"),
    )


def _outcomes(feed: str, records: DataFrame, counts: F.Column, quarantined: F.Column, stored: DataFrame) -> DataFrame:
    """What became of each record of a feed, counted per folder; ``stored`` has the rows kept of each folder.

    ``counts`` tells which records reach the table and so move its mark.
    """
    marks = run_marks(records.withColumn("_marking", F.when(counts, F.col("event_date"))), event_col="_marking")
    tagged = replay_runs(records, marks=marks)
    outcome = tagged.groupBy("event_date").agg(
        F.count("*").alias("records"), F.count_if(~F.col("loaded")).alias("never_loaded"),
        F.count_if(F.col("loaded") & quarantined).alias("quarantined"),
    )
    return outcome.join(stored.groupBy("event_date").agg(F.count("*").alias("stored")), "event_date", "left").select(
        F.lit(feed).alias("feed"), "event_date", "records", F.coalesce("stored", F.lit(0)).cast("bigint").alias("stored"),
        (F.col("records") - F.coalesce("stored", F.lit(0)) - F.col("quarantined") - F.col("never_loaded")).alias("replaced"),
        "quarantined", "never_loaded",
    )


def reconcile_raw_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """What became of every landed record after the daily loads, per feed and folder.

    A record is stored, replaced by another of its key, quarantined, or was never
    loaded because its folder came too late. The stored rows are counted in the
    silver tables themselves, so a row that a load lost or doubled shows as a
    wrong number of replaced records (clicks must have none).
    """
    order_feed, click_events, click_payloads, rate_files = feeds(
        spark, root, "order_feed", "click_events", "click_payloads", "rate_files"
    )
    silver = refreshed(spark, root, SILVER_TABLES)
    orders, clicks, rates = (silver.read(name) for name in SILVER_TABLES)
    yes, no = F.lit(True), F.lit(False)
    readable = F.col("timestamp").isNull() | click_time("timestamp").isNotNull()
    records = click_records(click_events, click_payloads).select("event_date", "landed_at", readable.alias("readable"))
    files = invalid_click_files(click_payloads).select("event_date", "landed_at", no.alias("readable"))
    return (
        _outcomes("orders", order_feed.select("event_date", "landed_at"), yes, no, orders)
        .union(_outcomes("clickstream", records.union(files), F.col("readable"), ~F.col("readable"), clicks))
        .union(_outcomes("rates", rate_lines(rate_files).select("event_date", "landed_at"), yes, no, rates))
    )


def missing_feed_days(spark: SparkSession, root: str, start: dt.date = SPAN_START, end: dt.date = SPAN_END) -> DataFrame:
    """Per feed, days of the span whose folder received no row or file at all, late files included."""
    order_feed, click_events, click_payloads, rate_files = feeds(
        spark, root, "order_feed", "click_events", "click_payloads", "rate_files"
    )
    present = (
        order_feed.select(F.lit("orders").alias("feed"), F.col("event_date").alias("day"))
        .unionByName(click_events.select(F.lit("clickstream").alias("feed"), F.col("event_date").alias("day")))
        .unionByName(click_payloads.select(F.lit("clickstream").alias("feed"), F.col("event_date").alias("day")))
        .unionByName(rate_files.select(F.lit("rates").alias("feed"), F.col("event_date").alias("day")))
        .distinct()
    )
    span = F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))
    grid = spark.createDataFrame([("orders",), ("clickstream",), ("rates",)], "feed string").select(
        "feed", F.explode(span).alias("day")
    )
    return grid.join(present, ["feed", "day"], "left_anti")


def partition_date_from_path(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct landed file: the date in its ``event_date=`` path segment, its rows' date, and whether they agree."""
    order_feed, click_events, click_payloads, rate_files = feeds(
        spark, root, "order_feed", "click_events", "click_payloads", "rate_files"
    )
    files = (
        order_feed.select(F.lit("orders").alias("feed"), "file_name", "event_date")
        .unionByName(click_events.select(F.lit("clickstream_lines").alias("feed"), "file_name", "event_date"))
        .unionByName(click_payloads.select(F.lit("clickstream_arrays").alias("feed"), "file_name", "event_date"))
        .unionByName(rate_files.select(F.lit("rates").alias("feed"), "file_name", "event_date"))
    )
    per_file = files.groupBy("feed", "file_name").agg(F.min("event_date").alias("event_date"))
    segment = F.substring(F.split_part(F.col("file_name"), F.lit("event_date="), F.lit(2)), 1, 10)
    path_date = F.when(F.col("file_name").contains("event_date="), F.try_to_date(segment, "yyyy-MM-dd"))
    return per_file.select(
        "feed",
        "file_name",
        path_date.alias("path_date"),
        "event_date",
        F.coalesce(path_date == F.col("event_date"), F.lit(False)).alias("matches"),
    )


# Reference SQL (DuckDB) stating the results of some audits above.
MISSING_FEED_DAYS_SQL = """
WITH present AS (
    SELECT 'orders' AS feed, event_date AS day FROM order_feed
    UNION SELECT 'clickstream', event_date FROM click_events
    UNION SELECT 'clickstream', event_date FROM click_payloads
    UNION SELECT 'rates', event_date FROM rate_files
), grid AS (
    SELECT feed, CAST(day AS DATE) AS day
    FROM (VALUES ('orders'), ('clickstream'), ('rates')) f(feed),
         generate_series(DATE '2024-01-01', DATE '2024-03-31', INTERVAL 1 DAY) g(day)
)
SELECT feed, day FROM grid EXCEPT SELECT feed, day FROM present
"""

PARTITION_DATE_FROM_PATH_SQL = """
WITH files AS (
    SELECT 'orders' AS feed, file_name, min(event_date) AS event_date FROM order_feed GROUP BY 1, 2
    UNION ALL SELECT 'clickstream_lines', file_name, min(event_date) FROM click_events GROUP BY 1, 2
    UNION ALL SELECT 'clickstream_arrays', file_name, min(event_date) FROM click_payloads GROUP BY 1, 2
    UNION ALL SELECT 'rates', file_name, min(event_date) FROM rate_files GROUP BY 1, 2
)
SELECT feed, file_name, path_date, event_date, coalesce(path_date = event_date, false) AS matches FROM (
    SELECT *, CASE WHEN contains(file_name, 'event_date=') THEN
                  CAST(try_strptime(substr(split_part(file_name, 'event_date=', 2), 1, 10), '%Y-%m-%d') AS DATE) END AS path_date
    FROM files)
"""
