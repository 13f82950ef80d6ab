"""Order export hygiene: source constraints, quarantine, status histories and point extracts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.functions.parsing import valid_order_time_text
from shoplake.operators.dedupe import latest_per_key
from shoplake.operators.sizing import set_aside
from shoplake.plans.revenue import current_orders
from shoplake.sources.tables import feeds

# Order statuses the operational system writes.
STATUSES = ("Pending", "Shipped", "Delivered", "Cancelled")
EXPORTED_COLUMNS = ("order_id", "customer_id", "order_date", "total_amount", "currency", "status", "payment_method")
UUID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"
AMOUNT_LIMIT = 100_000_000  # decimal(10,2) holds amounts below this


def check_order_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the source table's declared constraints, one row per rule, counted over every exported row.

    All rules but uniqueness are counted in one scan; uniqueness counts rows whose
    order_id repeats within one folder.
    """
    (order_feed,) = feeds(spark, root, "order_feed")
    rules: list[tuple[str, F.Column]] = [(f"not_null_{c}", F.col(c).isNull()) for c in EXPORTED_COLUMNS]
    rules += [
        ("order_id_format", F.col("order_id").isNotNull() & ~F.col("order_id").rlike(UUID_PATTERN)),
        ("order_date_format", ~valid_order_time_text("order_date")),
        ("currency_length", F.length("currency") > 3),
        ("status_length", F.length("status") > 50),
        ("payment_method_length", F.length("payment_method") > 50),
        ("amount_range", (F.col("total_amount") < 0) | (F.col("total_amount") >= AMOUNT_LIMIT)),
    ]
    scan = order_feed.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules])
    dup = (
        order_feed.where(F.col("order_id").isNotNull())
        .groupBy("event_date", "order_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("order_id_unique"))
    )
    names = [name for name, _ in rules]
    stacked = scan.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).alias("failures")) for n in names])).alias("r")
    ).select("r.*")
    unique = dup.select(F.lit("order_id_unique").alias("rule"), F.col("order_id_unique").alias("failures"))
    return stacked.unionByName(unique).select(
        "rule", F.col("failures").cast("bigint").alias("failures"), (F.col("failures") == 0).alias("passed")
    )


def order_quarantine_reasons() -> F.Column:
    """Array of the reasons an exported order row cannot be typed or carries invalid codes (empty if clean)."""
    reasons = F.array(
        F.when(~F.coalesce(valid_order_time_text("order_date"), F.lit(False)), F.lit("bad_order_date")),
        F.when(~F.coalesce(F.col("currency").rlike("^[A-Z]{3}$"), F.lit(False)), F.lit("bad_currency")),
        F.when(~F.coalesce(F.col("status").isin(list(STATUSES)), F.lit(False)), F.lit("bad_status")),
        F.when(F.col("payment_method").isNull(), F.lit("missing_payment_method")),
    )
    return F.filter(reasons, lambda r: r.isNotNull())


def quarantine_bad_orders(spark: SparkSession, root: str) -> DataFrame:
    """Exported order rows with at least one quarantine reason, each repeat its own row, written apart from clean rows."""
    (order_feed,) = feeds(spark, root, "order_feed")
    tagged = order_feed.withColumn("reasons", order_quarantine_reasons())
    bad = set_aside(tagged, F.size("reasons") > 0, "checked-orders")
    return bad.select("order_id", "event_date", "file_name", "reasons")


def _exports(order_feed: DataFrame) -> DataFrame:
    """The status of each order in each folder; within a folder the later arrival wins."""
    rows = order_feed.select("order_id", "event_date", "landed_at", "file_name", "status")
    return latest_per_key(rows, ["order_id", "event_date"], ["landed_at", "file_name"])


def order_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Per order: number of exports, first and last export date, the status sequence and the final status."""
    (order_feed,) = feeds(spark, root, "order_feed")
    ex = _exports(order_feed)
    grouped = ex.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("exports"),
        F.min("event_date").alias("first_export"),
        F.max("event_date").alias("last_export"),
        F.sort_array(F.collect_list(F.struct("event_date", "status"))).alias("_seq"),
    )
    statuses = F.transform("_seq", lambda s: s["status"])
    return grouped.select(
        "order_id", "exports", "first_export", "last_export", statuses.alias("statuses"),
        F.element_at(statuses, -1).alias("final_status"),
    )


def tidy_status(c: str) -> F.Column:
    """Status trimmed, first letter upper case and the rest lower case; NULL stays NULL."""
    s = F.trim(F.col(c))
    return F.concat(F.upper(F.substring(s, 1, 1)), F.lower(F.substring(s, F.lit(2), F.length(s))))


def status_transition_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often orders move from one status to the next between consecutive exports."""
    (order_feed,) = feeds(spark, root, "order_feed")
    ex = _exports(order_feed).select("order_id", "event_date", tidy_status("status").alias("status"))
    w = Window.partitionBy("order_id").orderBy("event_date")
    pairs = ex.select(
        "order_id",
        F.lag("status").over(w).alias("from_status"),
        F.col("status").alias("to_status"),
        (F.row_number().over(w) > 1).alias("_has_prev"),
    ).where("_has_prev")
    return pairs.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("order_id").alias("orders")
    )


def latest_order_day(spark: SparkSession, root: str) -> dt.date | None:
    """The latest order day among current orders, the default day of point extracts."""
    (order_feed,) = feeds(spark, root, "order_feed")
    return current_orders(order_feed, ("order_date",)).agg(F.max("order_day").alias("d")).first()["d"]


def extract_daily_orders(
    spark: SparkSession, root: str, day: dt.date | None = None, columns: str = "all"
) -> DataFrame:
    """Current orders whose order time falls on ``day`` (default: the latest order day).

    The day is a half-open time range, so it pushes down to a database or file
    source as a range predicate. ``columns="buyer_time"`` keeps only the buyer
    and the time; ``"all"`` keeps every exported column.
    """
    (order_feed,) = feeds(spark, root, "order_feed")
    if day is None:
        day = latest_order_day(spark, root)
    orders = current_orders(order_feed)
    start = F.lit(dt.datetime.combine(day, dt.time())).cast("timestamp_ntz")
    end = F.lit(dt.datetime.combine(day + dt.timedelta(days=1), dt.time())).cast("timestamp_ntz")
    picked = orders.where((F.col("order_time") >= start) & (F.col("order_time") < end))
    if columns == "buyer_time":
        return picked.select("customer_id", "order_time")
    if columns != "all":
        raise ValueError("columns must be 'all' or 'buyer_time'")
    return picked.select(
        "order_id", "customer_id", "order_time", "total_amount", "currency", "status", "payment_method"
    )


def unpivot_quote_docs(spark: SparkSession, root: str) -> DataFrame:
    """One row per quoted currency of every successful stored rate-service response."""
    from shoplake.sources.feeds import quote_rows

    (quote_docs,) = feeds(spark, root, "quote_docs")
    return quote_rows(quote_docs)


def order_backlog_daily(spark: SparkSession, root: str) -> DataFrame:
    """Orders in each status at the end of every day, and how many of them had just entered it.

    Only the days on which an order changes its status are counted, one order
    added to the new status and one taken from the old; running totals over days
    give the backlog. So the work grows with changes, not with orders times days.
    """
    (order_feed,) = feeds(spark, root, "order_feed")
    text = F.trim("status")
    status = F.concat(F.upper(F.substring(text, 1, 1)), F.lower(F.expr("substring(trim(status), 2)")))
    rows = order_feed.select("order_id", "event_date", "landed_at", status.alias("status"))
    by_day = Window.partitionBy("order_id").orderBy("event_date")
    changes = (
        latest_per_key(rows, ["order_id", "event_date"], ["landed_at"])
        .select("order_id", "event_date", "status", F.lag(F.struct("status")).over(by_day).alias("before"))
        .where(F.col("before").isNull() | ~F.col("before.status").eqNullSafe(F.col("status")))
    )
    entered = changes.select(F.col("event_date").alias("day"), "status", F.lit(1).alias("change"), F.lit(1).alias("new"))
    left = changes.where(F.col("before").isNotNull()).select("event_date", "before.status", F.lit(-1), F.lit(0))
    moved = entered.union(left).groupBy("status", "day").agg(F.sum("change").alias("change"), F.sum("new").alias("entered"))
    span = F.sequence(*[F.lit(d).cast("date") for d in order_feed.agg(F.min("event_date"), F.max("event_date")).first()])
    nothing = F.lit(0).cast("bigint")
    grid = moved.select("status").distinct().select("status", F.explode(span).alias("day"), nothing.alias("change"), nothing.alias("entered"))
    daily = moved.union(grid).groupBy("status", "day").agg(F.sum("change").alias("change"), F.sum("entered").alias("entered"))
    upto = Window.partitionBy("status").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("day", "status", F.sum("change").over(upto).alias("orders"), "entered").where("orders > 0")


# Reference SQL (DuckDB) stating the results of the order hygiene jobs above.
CHECK_ORDER_CONSTRAINTS_SQL = r"""
WITH rules AS (
    SELECT
        count(*) FILTER (WHERE order_id IS NULL) AS not_null_order_id,
        count(*) FILTER (WHERE customer_id IS NULL) AS not_null_customer_id,
        count(*) FILTER (WHERE order_date IS NULL) AS not_null_order_date,
        count(*) FILTER (WHERE total_amount IS NULL) AS not_null_total_amount,
        count(*) FILTER (WHERE currency IS NULL) AS not_null_currency,
        count(*) FILTER (WHERE status IS NULL) AS not_null_status,
        count(*) FILTER (WHERE payment_method IS NULL) AS not_null_payment_method,
        count(*) FILTER (WHERE NOT regexp_full_match(order_id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')) AS order_id_format,
        count(*) FILTER (WHERE order_date IS NOT NULL AND NOT regexp_full_match(order_date, '[0-9]+')
                         AND NOT (regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?')
                                  AND try_cast(order_date AS TIMESTAMP) IS NOT NULL)) AS order_date_format,
        count(*) FILTER (WHERE length(currency) > 3) AS currency_length,
        count(*) FILTER (WHERE length(status) > 50) AS status_length,
        count(*) FILTER (WHERE length(payment_method) > 50) AS payment_method_length,
        count(*) FILTER (WHERE total_amount < 0 OR total_amount >= 100000000) AS amount_range,
        (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM order_feed WHERE order_id IS NOT NULL
                                          GROUP BY event_date, order_id HAVING count(*) > 1)) AS order_id_unique
    FROM order_feed
)
SELECT rule, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed
FROM (UNPIVOT rules ON COLUMNS(*) INTO NAME rule VALUE failures)
"""

ORDER_STATUS_HISTORY_SQL = """
WITH ex AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, event_date ORDER BY landed_at DESC, file_name DESC) AS rn
        FROM order_feed)
    WHERE rn = 1
)
SELECT order_id, count(*) AS exports, min(event_date) AS first_export, max(event_date) AS last_export,
       list(status ORDER BY event_date) AS statuses, last(status ORDER BY event_date) AS final_status
FROM ex GROUP BY 1
"""

STATUS_TRANSITION_COUNTS_SQL = """
WITH ex AS (
    SELECT order_id, event_date,
           upper(substr(trim(status), 1, 1)) || lower(substr(trim(status), 2)) AS status
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id, event_date ORDER BY landed_at DESC, file_name DESC) AS rn
          FROM order_feed)
    WHERE rn = 1
), pairs AS (
    SELECT order_id, lag(status) OVER w AS from_status, status AS to_status, row_number() OVER w AS k
    FROM ex WINDOW w AS (PARTITION BY order_id ORDER BY event_date)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS orders
FROM pairs WHERE k > 1 GROUP BY ALL
"""

QUARANTINE_BAD_ORDERS_SQL = r"""
SELECT order_id, event_date, file_name, reasons FROM (
    SELECT order_id, event_date, file_name, list_filter([
        CASE WHEN NOT coalesce(regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?')
                               AND try_cast(left(order_date, 19) AS TIMESTAMP) IS NOT NULL
                               OR regexp_full_match(order_date, '[0-9]+'), false) THEN 'bad_order_date' END,
        CASE WHEN NOT coalesce(regexp_full_match(currency, '[A-Z]{3}'), false) THEN 'bad_currency' END,
        CASE WHEN status IS NULL OR status NOT IN ('Pending', 'Shipped', 'Delivered', 'Cancelled') THEN 'bad_status' END,
        CASE WHEN payment_method IS NULL THEN 'missing_payment_method' END], lambda x: x IS NOT NULL) AS reasons
    FROM order_feed)
WHERE len(reasons) > 0
"""
