"""Landing jobs: put feeds into date folders, register them as partitioned raw tables, read them back."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.session import work_dir
from shoplake.sources import files as lf
from shoplake.sources.feeds import rate_lines
from shoplake.sources.tables import feeds


def latest_folder_day(spark: SparkSession, root: str) -> dt.date:
    """The latest folder date of any feed, the default run day of single-day jobs."""
    tables = feeds(spark, root, "order_feed", "click_events", "click_payloads", "rate_files")
    dates = tables[0].select("event_date")
    for t in tables[1:]:
        dates = dates.unionByName(t.select("event_date"))
    return dates.agg(F.max("event_date").alias("d")).first()["d"]


def land_day(spark: SparkSession, root: str, out_root: str, day: dt.date) -> DataFrame:
    """Write one run day of each feed into its ``feed/event_date=day`` folder and report it.

    Only that day's folder is replaced; a feed with nothing for the day is
    skipped and reported with ``skipped = true``. Counts are of source rows (or
    files, for the two whole-file feeds) that were written.
    """
    order_feed, click_events, click_payloads, rate_files = feeds(
        spark, root, "order_feed", "click_events", "click_payloads", "rate_files"
    )
    on_day = F.col("event_date") == F.lit(day)
    sources = {
        "orders": order_feed.where(on_day),
        "clickstream_lines": click_events.where(on_day),
        "clickstream_arrays": click_payloads.where(on_day),
        "rates": rate_files.where(on_day),
    }
    report = []
    for feed, rows in sources.items():
        n = rows.count()
        if n:
            path = lf.day_folder(out_root, feed, day)
            if feed == "orders":
                lf.write_orders(rows, path)
            elif feed == "clickstream_lines":
                lf.write_click_lines(rows, path)
            else:
                lf.write_whole_files(rows, path)
        report.append((feed, day, n, n == 0))
    return spark.createDataFrame(report, "feed string, event_date date, rows_landed bigint, skipped boolean")


def land_daily_feeds(spark: SparkSession, root: str, day: dt.date | None = None, out_root: str | None = None) -> DataFrame:
    """Land the feeds of one run day (default: the latest folder date) and report per feed."""
    day = day or latest_folder_day(spark, root)
    return land_day(spark, root, out_root or work_dir(spark, "landing"), day)


def land_history(spark: SparkSession, root: str, out_root: str) -> str:
    """Land every folder of every feed under ``out_root`` with one partitioned write per feed."""
    order_feed, click_events, click_payloads, rate_files = feeds(
        spark, root, "order_feed", "click_events", "click_payloads", "rate_files"
    )
    lf.land_orders(order_feed, f"{out_root}/orders")
    lf.land_click_lines(click_events, f"{out_root}/clickstream_lines")
    lf.land_whole_files(click_payloads, f"{out_root}/clickstream_arrays")
    lf.land_whole_files(rate_files, f"{out_root}/rates")
    return out_root


# Raw table definitions: data columns as declared, partition columns from folder names.
RAW_TABLE_DDL = {
    "orders": (
        "order_id STRING, customer_id BIGINT, order_date STRING, total_amount DECIMAL(10,2), currency STRING, "
        "status STRING, payment_method STRING, event_date DATE",
        "parquet", "", "event_date",
    ),
    "clickstream_lines": (
        "event_id STRING, user_id STRING, event_type STRING, timestamp STRING, device STRING, event_date DATE",
        "json", "", "event_date",
    ),
    "clickstream_arrays": ("value STRING, event_date DATE, file_id BIGINT", "text", "wholetext 'true'", "event_date, file_id"),
    "rates": (
        "raw_currency STRING, raw_rate STRING, raw_date STRING, event_date DATE, file_id BIGINT",
        "csv", "header 'true', escape '\"'", "event_date, file_id",
    ),
}


def register_raw_tables(spark: SparkSession, landed_root: str, prefix: str) -> dict[str, str]:
    """Register one partitioned raw table per feed over its landed folders; returns feed to table name.

    Partitions are tracked by the catalog, so folders added later stay invisible
    until :func:`refresh_partitions` runs.
    """
    names = {}
    for feed, (cols, fmt, options, parts) in RAW_TABLE_DDL.items():
        name = f"{prefix}_{feed}"
        opts = f"OPTIONS ({options})" if options else ""
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING {fmt} {opts} "
            f"PARTITIONED BY ({parts}) LOCATION '{landed_root}/{feed}'"
        )
        names[feed] = name
    return names


def refresh_partitions(spark: SparkSession, tables: dict[str, str]) -> None:
    """Make every folder present now visible in the raw tables (partition discovery on request).

    A feed whose root folder has not been created yet has nothing to discover.
    """
    for name in tables.values():
        try:
            spark.catalog.recoverPartitions(name)
        except Exception as exc:
            if "FileNotFoundException" not in str(exc) and "does not exist" not in str(exc):
                raise


def partition_inventory(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Per feed and visible folder date: files in the folder and records read from them."""
    from shoplake.sources.feeds import json_elements

    parts = []
    for feed, name in tables.items():
        t = spark.table(name)
        if feed == "clickstream_arrays":
            records = F.coalesce(F.array_size(json_elements(F.col("value"))), F.lit(0))
        else:
            records = F.lit(1)
        parts.append(
            t.groupBy("event_date").agg(
                F.count_distinct(F.col("_metadata.file_path")).alias("files"), F.sum(records).alias("rows")
            ).select(F.lit(feed).alias("feed"), "event_date", "files", F.col("rows").cast("bigint").alias("rows"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh_bronze_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Land every feed, register the raw tables, refresh their partitions and list what is visible."""
    landed = land_history(spark, root, work_dir(spark, "bronze"))
    tables = register_raw_tables(spark, landed, f"raw_{uuid.uuid4().hex[:8]}")
    refresh_partitions(spark, tables)
    return partition_inventory(spark, tables)


def read_order_exports(spark: SparkSession, root: str) -> DataFrame:
    """Order export files read back with the declared raw schema; order_date stays text."""
    landed = work_dir(spark, "bronze")
    (order_feed,) = feeds(spark, root, "order_feed")
    lf.land_orders(order_feed, f"{landed}/orders")
    return lf.read_order_files(spark, f"{landed}/orders")


def read_click_lines(spark: SparkSession, root: str) -> DataFrame:
    """JSON Lines click files read back, every field text, folder date beside the record's own."""
    landed = work_dir(spark, "bronze")
    (click_events,) = feeds(spark, root, "click_events")
    lf.land_click_lines(click_events, f"{landed}/clickstream_lines")
    return lf.read_click_line_files(spark, f"{landed}/clickstream_lines")


def read_click_arrays(spark: SparkSession, root: str) -> DataFrame:
    """App click files read back one row per array element; invalid files are left to the quarantine."""
    landed = work_dir(spark, "bronze")
    (click_payloads,) = feeds(spark, root, "click_payloads")
    lf.land_whole_files(click_payloads, f"{landed}/clickstream_arrays")
    records, _ = lf.read_click_array_files(spark, f"{landed}/clickstream_arrays")
    return records


def read_rate_csv(spark: SparkSession, root: str) -> DataFrame:
    """Rate CSV files read back as three positional text columns with file_id and folder date."""
    landed = work_dir(spark, "bronze")
    (rate_files,) = feeds(spark, root, "rate_files")
    lf.land_whole_files(rate_files, f"{landed}/rates")
    return lf.read_rate_files(spark, f"{landed}/rates")


def export_daily_files(spark: SparkSession, root: str, day: dt.date | None = None, out_root: str | None = None) -> DataFrame:
    """Write one day's orders (Parquet), time-sorted events (JSON Lines) and rates (headed CSV); count each back."""
    day = day or latest_folder_day(spark, root)
    out = out_root or work_dir(spark, "export")
    order_feed, click_events, rate_files = feeds(spark, root, "order_feed", "click_events", "rate_files")
    on_day = F.col("event_date") == F.lit(day)
    orders = order_feed.where(on_day)
    events = click_events.where(on_day)
    rates = rate_lines(rate_files.where(on_day)).select(
        F.col("raw_currency").alias("currency"), F.col("raw_rate").alias("rate"), F.col("raw_date").alias("date")
    )
    lf.write_orders(orders, f"{out}/orders")
    lf.write_click_lines(events, f"{out}/clickstream", sort=True)
    lf.write_rates_csv(rates, f"{out}/rates")
    back_orders = spark.read.parquet(f"{out}/orders").count()
    back_events = spark.read.schema(lf.CLICK_LINE_SCHEMA).json(f"{out}/clickstream").count()
    back_rates = spark.read.schema("currency string, rate string, date string").option("header", "true").csv(f"{out}/rates").count()
    report = [
        ("parquet", orders.count(), back_orders),
        ("json_lines", events.count(), back_events),
        ("csv", rates.count(), back_rates),
    ]
    return spark.createDataFrame(report, "format string, rows bigint, readback_rows bigint")
