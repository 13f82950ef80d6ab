"""Bronze views of the raw feeds, derived from the landing tables with native expressions.

* order rows pass through as exported;
* click records come from two layouts: JSON Lines rows and pretty-printed JSON
  array files, whose elements are flattened one row each (a body that is not one
  valid JSON array yields no rows and is reported by :func:`invalid_click_files`);
* rate lines are the CSV lines of each rate file after its header, bound by
  position with double-quote quoting honoured;
* quote rows unpivot stored rate-service responses.

All parsing happens inside the JVM (``from_json``, ``from_csv``, ``split``), per
file or per row, so the work spreads over as many tasks as there are files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions.parsing import epoch_ntz

# Fields of one click event object; every field is read as text (numbers keep their digits).
CLICK_FIELDS = ("event_id", "user_id", "event_type", "timestamp", "event_date", "device")
CLICK_OBJECT_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in CLICK_FIELDS])
RATE_LINE_SCHEMA = "raw_currency string, raw_rate string, raw_date string"
QUOTE_DOC_SCHEMA = "success boolean, timestamp bigint, source string, quotes map<string,string>"

CLICK_RECORD_COLUMNS = (
    "source",
    "event_id",
    "user_id",
    "event_type",
    "timestamp",
    "event_date_field",
    "device",
    "event_date",
    "file_name",
    "landed_at",
    "file_id",
)


def json_elements(body: Column) -> Column:
    """The elements of one JSON array as texts, or NULL when the text is anything but one valid array.

    A text that goes on after its array may fit into an object or into an array,
    but never into both. So it has to be a field's value and an array's only element.
    """
    schema = "events array<string>, _invalid string"
    parsed = F.from_json(F.concat(F.lit('{"events":'), body, F.lit("}")), schema, {"columnNameOfCorruptRecord": "_invalid"})
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    return F.when(alone & parsed["_invalid"].isNull(), parsed["events"])


def click_objects(body: Column) -> Column:
    """The event objects of an app file; an element of another type has no fields."""
    return F.transform(json_elements(body), lambda e: F.from_json(e, CLICK_OBJECT_SCHEMA))


def click_line_records(click_events: DataFrame) -> DataFrame:
    """Click records of the JSON Lines feed, one per row, fields as text."""
    return click_events.select(
        F.lit("lines").alias("source"),
        "event_id",
        "user_id",
        "event_type",
        "timestamp",
        F.col("payload_event_date").alias("event_date_field"),
        "device",
        "event_date",
        "file_name",
        "landed_at",
        F.lit(None).cast("bigint").alias("file_id"),
    )


def click_array_records(click_payloads: DataFrame) -> DataFrame:
    """Click records of the JSON-array feed, one per element of each valid file.

    An empty array yields no rows; invalid files yield none either.
    """
    parsed = click_payloads.select(
        "file_id",
        "file_name",
        "event_date",
        "landed_at",
        click_objects(F.col("body")).alias("events"),
    )
    return parsed.select(
        F.lit("arrays").alias("source"),
        "file_id",
        "file_name",
        "event_date",
        "landed_at",
        F.explode("events").alias("e"),
    ).select(
        "source",
        F.col("e.event_id").alias("event_id"),
        F.col("e.user_id").alias("user_id"),
        F.col("e.event_type").alias("event_type"),
        F.col("e.timestamp").alias("timestamp"),
        F.col("e.event_date").alias("event_date_field"),
        F.col("e.device").alias("device"),
        "event_date",
        "file_name",
        "landed_at",
        "file_id",
    )


def click_records(click_events: DataFrame, click_payloads: DataFrame) -> DataFrame:
    """All click records of both layouts with one schema (see ``CLICK_RECORD_COLUMNS``)."""
    return click_line_records(click_events).unionByName(click_array_records(click_payloads))


def invalid_click_files(click_payloads: DataFrame) -> DataFrame:
    """App files whose body is not one valid JSON array."""
    return click_payloads.where(json_elements(F.col("body")).isNull()).select(
        "file_id", "file_name", "event_date", "landed_at"
    )


def rate_lines(rate_files: DataFrame) -> DataFrame:
    """CSV data lines of every rate file, fields bound by position.

    The first line of each file is its header and is skipped, as are empty lines.
    CR LF and LF line ends read alike. ``line_no`` is the line's position in its file.
    """
    lines = rate_files.select(
        "file_id",
        "file_name",
        "event_date",
        "landed_at",
        F.posexplode(F.split("body", "\n")).alias("line_no", "line"),
    ).select(
        "file_id",
        "file_name",
        "event_date",
        "landed_at",
        "line_no",
        F.regexp_replace("line", "\r$", "").alias("line"),
    )
    return lines.where((F.col("line_no") > 0) & (F.length("line") > 0)).select(
        "file_id",
        "file_name",
        "event_date",
        "landed_at",
        "line_no",
        F.from_csv("line", RATE_LINE_SCHEMA).alias("f"),
    ).select(
        "file_id",
        "file_name",
        "event_date",
        "landed_at",
        "line_no",
        "f.raw_currency",
        "f.raw_rate",
        "f.raw_date",
    )


def quote_entries(quote_docs: DataFrame) -> DataFrame:
    """As :func:`quote_rows`, with ``quoted_at``, the epoch second of the quote."""
    return _quotes(quote_docs).withColumnRenamed("ts", "quoted_at")


def quote_rows(quote_docs: DataFrame) -> DataFrame:
    """One row per quoted currency of every successful rate-service response.

    ``currency`` drops the three-letter base (``USDEUR`` gives ``EUR``); ``rate``
    keeps the value's text as the response printed it; ``quote_date`` is the UTC
    day of the response's epoch-seconds timestamp. Failed responses give no rows.
    """
    return _quotes(quote_docs).drop("ts")


def _quotes(quote_docs: DataFrame) -> DataFrame:
    doc = F.from_json("body", QUOTE_DOC_SCHEMA)
    entries = quote_docs.select("doc_id", "body", doc.alias("d")).where(
        F.col("d.success") & F.col("d.quotes").isNotNull()
    ).select(
        "doc_id",
        "body",
        F.col("d.timestamp").alias("ts"),
        F.explode("d.quotes").alias("pair", "value"),
    )
    # The raw token keeps a number exactly as the response printed it.
    token = F.expr(r"""regexp_extract(body, concat('"', pair, '"\\s*:\\s*(-?[0-9][0-9.eE+\\-]*)'), 1)""")
    return entries.select(
        "doc_id",
        F.expr("substring(pair, 4)").alias("currency"),
        F.when(F.length(token) > 0, token).otherwise(F.col("value")).alias("rate"),
        F.to_date(F.timestamp_add("SECOND", F.col("ts"), epoch_ntz())).alias("quote_date"),
        "ts",
    )
