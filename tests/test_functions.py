"""Parsers, keys and feed readers on small made-up rows, odd ones included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shoplake.functions import click_time, order_time, rate_date, rate_decimal, surrogate_key
from shoplake.sources.feeds import click_array_records, invalid_click_files, quote_rows, rate_lines


def _one_col(spark, values, fn, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(fn("s")).collect()]


def test_order_time_formats(spark):
    values = [
        "2024-01-01 10:00:00",
        "2024-01-01T10:00:00.5",
        "2024-01-01 10:00:00.123456",
        "1704067200",  # epoch seconds
        "1704067200123",  # milliseconds
        "1704067200123456",  # microseconds
        "1704067200123456789",  # nanoseconds
        "",
        "null",
        "2024-02-30 10:00:00",
        "2024-01-01",
        "99999999999999999999999",
    ]
    got = _one_col(spark, values, order_time)
    assert got == [
        dt.datetime(2024, 1, 1, 10, 0),
        dt.datetime(2024, 1, 1, 10, 0, 0, 500000),
        dt.datetime(2024, 1, 1, 10, 0, 0, 123456),
        dt.datetime(2024, 1, 1, 0, 0),
        dt.datetime(2024, 1, 1, 0, 0, 0, 123000),
        dt.datetime(2024, 1, 1, 0, 0, 0, 123456),
        dt.datetime(2024, 1, 1, 0, 0, 0, 123456),
        None,
        None,
        None,
        None,
        None,
    ]


def test_click_time_drops_zone_without_shifting(spark):
    values = [
        "2024-01-01T20:27:32.372357Z",
        "2024-01-01T20:27:32Z",
        "2024-01-01T20:27:32+05:00",
        "2024-01-01T20:27:32",
        "2024-01-01 20:27:32",
        "NaN",
        "",
        "2024-13-01T00:00:00Z",
        None,
    ]
    got = _one_col(spark, values, click_time)
    assert got[:4] == [
        dt.datetime(2024, 1, 1, 20, 27, 32, 372357),
        dt.datetime(2024, 1, 1, 20, 27, 32),
        dt.datetime(2024, 1, 1, 20, 27, 32),
        dt.datetime(2024, 1, 1, 20, 27, 32),
    ]
    assert got[4:] == [None] * 5


def test_rate_parsing(spark):
    got = _one_col(spark, ["0.92", "0.00005", "2.3e-05", "n/a", "", "1e40", "148.5"], rate_decimal)
    assert got == [Decimal("0.9200"), Decimal("0.0001"), Decimal("0.0000"), None, None, None, Decimal("148.5000")]
    assert _one_col(spark, ["2024-01-02", "2024-01", "x", None], rate_date) == [dt.date(2024, 1, 2), None, None, None]


def test_surrogate_key_numeric_and_text_ids_hash_alike(spark):
    df = spark.createDataFrame([(42, "42", None)], "n bigint, s string, z string")
    r = df.select(
        surrogate_key("n").alias("a"), surrogate_key("s").alias("b"), surrogate_key("z").alias("c"),
        surrogate_key(F.lit("2024-01-01"), "z").alias("d"),
    ).first()
    import hashlib

    assert r.a == r.b == hashlib.md5(b"42").hexdigest()
    assert r.c == hashlib.md5(b"__null__").hexdigest()
    assert r.d == hashlib.md5(b"2024-01-01-__null__").hexdigest()


def test_rate_lines_bind_by_position(spark):
    # made-up rate file bodies: quoting, empty cells, a short line, CR LF ends and blank lines
    bodies = [
        (1, 'currency,rate,date\r\n"EUR",0.92,2024-01-01\r\nGBP,,2024-01-01\r\n'),
        (2, "currency,rate,date\nJPY,148.5\n\nchf,n/a,2024-01-01\n"),
        (3, "currency,rate,date\n"),
    ]
    files = spark.createDataFrame(
        [(fid, f"context_api/event_date=2024-01-01/f{fid}.csv", dt.date(2024, 1, 1), dt.datetime(2024, 1, 2), b) for fid, b in bodies],
        "file_id bigint, file_name string, event_date date, landed_at timestamp_ntz, body string",
    )
    rows = sorted(
        (r.file_id, r.raw_currency, r.raw_rate, r.raw_date) for r in rate_lines(files).collect()
    )
    assert rows == [
        (1, "EUR", "0.92", "2024-01-01"),
        (1, "GBP", None, "2024-01-01"),
        (2, "JPY", "148.5", None),
        (2, "chf", "n/a", "2024-01-01"),
    ]


def test_click_arrays_and_invalid_files(spark):
    # made-up app files: numbers as ids, an extra field, a missing device, empty and cut-off arrays, an object
    bodies = [
        (1, '[\n {"event_id": "event-1", "user_id": 216, "event_type": "login", "timestamp": "2024-01-01T00:00:00Z", '
            '"event_date": "2024-01-01", "device": "mobile", "app_version": "1.2"},\n'
            ' {"event_id": "event-2", "user_id": null, "event_type": "page_view", "timestamp": "2024-01-01T00:01:00Z", '
            '"event_date": "2024-01-01"}\n]'),
        (2, "[]"),
        (3, '[{"event_id": "event-3", "user_id": 1'),
        (4, '{"event_id": "event-4"}'),
    ]
    files = spark.createDataFrame(
        [(fid, f"clickstream/event_date=2024-01-01/app-{fid}.json", dt.date(2024, 1, 1), dt.datetime(2024, 1, 2), b) for fid, b in bodies],
        "file_id bigint, file_name string, event_date date, landed_at timestamp_ntz, body string",
    )
    recs = sorted((r.file_id, r.event_id, r.user_id, r.device) for r in click_array_records(files).collect())
    assert recs == [(1, "event-1", "216", "mobile"), (1, "event-2", None, None)]
    assert sorted(r.file_id for r in invalid_click_files(files).collect()) == [3, 4]


def test_quote_rows(spark):
    # made-up rate-service responses: a success, a failure, a string quote, a tiny exponent value
    docs = [
        (1, dt.datetime(2024, 1, 1), '{"success": true, "timestamp": 1704067432, "source": "USD", '
            '"quotes": {"USDEUR": 0.91476322, "USDJPY": "147.15766", "USDBTC": 2.29538e-05}}'),
        (2, dt.datetime(2024, 1, 1), '{"success": false, "error": {"code": 101}}'),
    ]
    df = spark.createDataFrame(docs, "doc_id bigint, fetched_at timestamp_ntz, body string")
    rows = sorted((r.doc_id, r.currency, r.rate, r.quote_date) for r in quote_rows(df).collect())
    assert rows == [
        (1, "BTC", "2.29538e-05", dt.date(2024, 1, 1)),
        (1, "EUR", "0.91476322", dt.date(2024, 1, 1)),
        (1, "JPY", "147.15766", dt.date(2024, 1, 1)),
    ]


def test_format_event_time(spark):
    from shoplake.functions.calendar import format_event_time

    df = spark.createDataFrame([(dt.datetime(2024, 1, 2, 3, 4, 5, 6),)], "t timestamp_ntz")
    r = df.select(*format_event_time("t")).first()
    assert (r.timestamp, r.event_date, r.day_stamp) == ("2024-01-02T03:04:05.000006Z", "2024-01-02", "20240102")


def test_folder_date_mismatches(spark):
    from shoplake.jobs.clicks import folder_date_mismatches

    # made-up records: one file carries the previous day, one record has no date of its own
    rows = [
        ("lines", "clickstream/event_date=2024-01-02/a.jsonl", dt.date(2024, 1, 2), "2024-01-02"),
        ("lines", "clickstream/event_date=2024-01-02/b.jsonl", dt.date(2024, 1, 2), "2024-01-01"),
        ("lines", "clickstream/event_date=2024-01-02/b.jsonl", dt.date(2024, 1, 2), "2024-01-01"),
        ("arrays", "clickstream/event_date=2024-01-03/app.json", dt.date(2024, 1, 3), None),
    ]
    df = spark.createDataFrame(rows, "source string, file_name string, event_date date, event_date_field string")
    got = sorted((r.file_name, r.record_date, r.records) for r in folder_date_mismatches(df).collect())
    assert got == [
        ("clickstream/event_date=2024-01-02/b.jsonl", "2024-01-01", 2),
        ("clickstream/event_date=2024-01-03/app.json", None, 1),
    ]
