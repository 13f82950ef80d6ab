"""Landed files: writing each feed under ``<root>/<feed>/event_date=YYYY-MM-DD/`` and reading it back.

Layouts, one folder per feed:

* ``orders``: Parquet exports with the seven declared columns, split over as many files as their size asks for;
* ``clickstream_lines``: JSON Lines, one event object per line, every field text, split likewise;
* ``clickstream_arrays``: app files, each one JSON array kept whole, under ``file_id=<id>/``;
* ``rates``: CSV files with a ``currency,rate,date`` header, under ``file_id=<id>/``.

Readers declare every schema and infer nothing. The folder date is parsed from
each file's path (``_metadata.file_path``), so a record's own ``event_date`` field
never competes with the folder's; recursive lookup turns partition discovery off
for that reason. Whole-file layouts (arrays) cannot be split, so their
parallelism comes from the number of files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.parsing import whole_micros
from shoplake.sources.feeds import RATE_LINE_SCHEMA, click_objects, json_elements

FEEDS = ("orders", "clickstream_lines", "clickstream_arrays", "rates")
ORDER_EXPORT_COLUMNS = ("order_id", "customer_id", "order_date", "total_amount", "currency", "status", "payment_method")
ORDER_FILE_SCHEMA = (
    "order_id string, customer_id bigint, order_date string, total_amount decimal(10,2), "
    "currency string, status string, payment_method string"
)
CLICK_LINE_FIELDS = ("event_id", "user_id", "event_type", "timestamp", "event_date", "device")
CLICK_LINE_SCHEMA = ", ".join(f"{f} string" for f in CLICK_LINE_FIELDS)


def folder_date(path: Column) -> Column:
    """Date in the ``event_date=YYYY-MM-DD`` segment of a path; NULL if absent or invalid."""
    segment = F.substring(F.split_part(path, F.lit("event_date="), F.lit(2)), 1, 10)
    return F.when(path.contains("event_date="), F.try_to_date(segment, "yyyy-MM-dd"))


def path_file_id(path: Column) -> Column:
    """The ``file_id=<n>`` segment of a path as a number."""
    return F.regexp_extract(path, r"file_id=(-?[0-9]+)", 1).try_cast("bigint")


def day_folder(root: str, feed: str, day: dt.date) -> str:
    return f"{root.rstrip('/')}/{feed}/event_date={day.isoformat()}"


def write_orders(rows: DataFrame, path: str) -> None:
    """Write order export rows as Parquet under ``path``, replacing what was there."""
    rows.select(*ORDER_EXPORT_COLUMNS).hint("rebalance").write.mode("overwrite").parquet(path)


def click_line_text(rows: DataFrame) -> Column:
    """One click event as a JSON object whose ``event_date`` is the record's own date text; NULL fields omitted."""
    return F.to_json(
        F.struct(
            "event_id", "user_id", "event_type", "timestamp",
            F.col("payload_event_date").alias("event_date"), "device",
        )
    )


def write_click_lines(rows: DataFrame, path: str, sort: bool = False) -> None:
    """Write click events as JSON Lines under ``path`` (one day's folder).

    With ``sort`` the records are range-partitioned and sorted by time text (then
    the other fields), so files read in name order are non-decreasing in time.
    """
    if sort:
        out = rows.orderBy(
            *[F.col(c).asc_nulls_first() for c in ("timestamp", "event_id", "user_id", "event_type", "payload_event_date", "device")]
        )
        out.select(click_line_text(out).alias("value")).write.mode("overwrite").text(path)
        return
    rows.select(click_line_text(rows).alias("value")).hint("rebalance").write.mode("overwrite").text(path)


def land_orders(order_feed: DataFrame, feed_root: str) -> None:
    """Land order exports under ``feed_root/event_date=<day>/``, replacing the whole folders of the days written."""
    order_feed.select(*ORDER_EXPORT_COLUMNS, "event_date").hint("rebalance", "event_date").write.mode(
        "overwrite"
    ).option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(feed_root)


def land_click_lines(click_events: DataFrame, feed_root: str) -> None:
    """Land click events as JSON Lines under ``event_date=<day>/``, replacing the whole folders of the days written."""
    click_events.select(click_line_text(click_events).alias("value"), "event_date").hint(
        "rebalance", "event_date"
    ).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date").text(feed_root)


def land_whole_files(files: DataFrame, feed_root: str) -> None:
    """Land all whole-text files of a feed (app arrays, rate CSVs) per folder date and file_id, replacing the feed."""
    _write_bodies(files, feed_root, "event_date", "file_id")


def write_whole_files(rows: DataFrame, path: str) -> None:
    """Write each row's ``body`` as its own file under ``path/file_id=<id>/``, replacing what was there."""
    _write_bodies(rows, path, "file_id")


def _write_bodies(files: DataFrame, path: str, *folders: str) -> None:
    """Write every ``body`` to a file of its own, character for character.

    The text writer ends each row with a separator, so a body's own last
    character serves as one. That takes one write per distinct last character,
    of which such files have few. An empty body becomes a single newline.
    """
    body = F.when(F.length("body") > 0, F.col("body")).otherwise("\n")
    ends = files.select(*folders, F.expr("left(body, length(body) - 1)").alias("text"), F.right(body, F.lit(1)).alias("end"))
    mode = "overwrite"
    for end in sorted(r["end"] for r in ends.select("end").distinct().collect()):
        ends.where(F.col("end") == end).drop("end").write.mode(mode).options(
            lineSep=end, maxRecordsPerFile=1, partitionOverwriteMode="static"
        ).partitionBy(*folders).text(path)
        mode = "append"


def write_rates_csv(lines: DataFrame, path: str) -> None:
    """Write rate rows (currency, rate, date) as headed UTF-8 CSV under ``path``."""
    lines.select("currency", "rate", "date").write.mode("overwrite").options(
        header=True, escape='"', encoding="UTF-8"
    ).csv(path)


def read_order_files(spark: SparkSession, path: str, order_date_type: str = "string") -> DataFrame:
    """Order exports with the declared raw schema and the folder date.

    ``order_date_type`` names the physical type of ``order_date`` in the files:
    ``string`` (text exports) or ``timestamp`` (microsecond or nanosecond
    timestamps, rendered as ``yyyy-MM-dd HH:mm:ss.SSSSSS`` text). Nanosecond
    columns are read as epoch numbers, which Spark allows when
    ``spark.sql.legacy.parquet.nanosAsLong`` is on; that setting is the caller's.
    """
    if order_date_type == "string":
        df = spark.read.schema(ORDER_FILE_SCHEMA).option("recursiveFileLookup", "true").parquet(path)
        text = F.col("order_date")
    elif order_date_type == "timestamp":
        schema = ORDER_FILE_SCHEMA.replace("order_date string", "order_date timestamp_ntz")
        df = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)
        text = F.date_format("order_date", "yyyy-MM-dd HH:mm:ss.SSSSSS")
    elif order_date_type == "nanos_as_long":
        schema = ORDER_FILE_SCHEMA.replace("order_date string", "order_date bigint")
        df = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)
        text = F.date_format(
            F.timestamp_add("MICROSECOND", whole_micros("order_date"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")),
            "yyyy-MM-dd HH:mm:ss.SSSSSS",
        )
    else:
        raise ValueError("order_date_type must be string, timestamp or nanos_as_long")
    return df.select(
        "order_id", "customer_id", text.alias("order_date"), "total_amount", "currency", "status", "payment_method",
        folder_date(F.col("_metadata.file_path")).alias("event_date"),
    )


def read_click_line_files(spark: SparkSession, path: str) -> DataFrame:
    """JSON Lines click files: one row per line, fields as text, and the folder date.

    ``multiLine`` stays off: with it, a JSON Lines file would silently yield only
    its first record.
    """
    df = spark.read.schema(CLICK_LINE_SCHEMA).option("multiLine", "false").option(
        "recursiveFileLookup", "true"
    ).json(path)
    return df.select(
        "event_id", "user_id", "event_type", "timestamp",
        F.col("event_date").alias("event_date_field"), "device",
        folder_date(F.col("_metadata.file_path")).alias("event_date"),
    )


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file: ``file_id`` and folder date from the path, and the full ``body`` text."""
    df = spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True)
    p = F.col("_metadata.file_path")
    return df.select(path_file_id(p).alias("file_id"), p.alias("file_path"), folder_date(p).alias("event_date"), F.col("value").alias("body"))


def read_click_array_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """App click files: (one row per array element, quarantine of files that are not one valid JSON array)."""
    files = read_whole_files(spark, path)
    records = files.select("file_id", "event_date", F.explode(click_objects(F.col("body"))).alias("e")).select(
        "file_id",
        F.col("e.event_id").alias("event_id"),
        F.col("e.user_id").alias("user_id"),
        F.col("e.event_type").alias("event_type"),
        F.col("e.timestamp").alias("timestamp"),
        F.col("e.event_date").alias("event_date_field"),
        F.col("e.device").alias("device"),
        "event_date",
    )
    quarantine = files.where(json_elements(F.col("body")).isNull()).select("file_id", F.col("file_path").alias("file_name"), "event_date")
    return records, quarantine


def read_rate_files(spark: SparkSession, path: str) -> DataFrame:
    """Rate CSV files: header skipped per file, three positional text columns, file_id and folder date."""
    df = spark.read.schema(RATE_LINE_SCHEMA).options(header="true", escape='"', recursiveFileLookup="true").csv(path)
    p = F.col("_metadata.file_path")
    return df.select(path_file_id(p).alias("file_id"), "raw_currency", "raw_rate", "raw_date", folder_date(p).alias("event_date"))
