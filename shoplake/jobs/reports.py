"""Order and rate reports in US dollars, over current orders and silver rates of every file."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.functions.calendar import monday_of
from shoplake.functions.parsing import rate_date, rate_decimal
from shoplake.operators.dedupe import latest_per_key
from shoplake.operators.sizing import with_known_size
from shoplake.plans.revenue import (
    MONEY,
    USD,
    current_orders,
    money_sum,
    orders_in_usd,
    rate_lookup,
    silver_rates_all,
)
from shoplake.plans.silver import RATE_PREFERENCE, latest_rates
from shoplake.sources.feeds import quote_entries, rate_lines
from shoplake.jobs.sql_fragments import CURRENT_ORDERS, PRICED_ORDERS, RATE_LINES, with_ctes
from shoplake.sources.tables import feeds

# The span of days the feeds cover.
SPAN_START = dt.date(2024, 1, 1)
SPAN_END = dt.date(2024, 3, 31)
# Currencies whose cross rates are reported by default.
CROSS_CURRENCIES = ("EUR", "GBP", "PLN", "CHF", "JPY")


def priced_orders(spark: SparkSession, root: str, fields: tuple[str, ...] = ()) -> DataFrame:
    """Current orders with their same-day rate and dollar value; ``fields`` adds columns beyond amount and currency."""
    order_feed, rate_files = feeds(spark, root, "order_feed", "rate_files")
    orders = current_orders(order_feed, ("order_date", "total_amount", "currency") + tuple(fields))
    return orders_in_usd(orders, silver_rates_all(rate_files))


def revenue_by_currency_day(spark: SparkSession, root: str) -> DataFrame:
    """Per order day and currency: orders, original-currency total, unconverted orders, dollar revenue."""
    return priced_orders(spark, root).groupBy("order_day", "currency").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").cast(MONEY).alias("amount_original"),
        F.count_if(F.col("usd").isNull()).alias("unconverted"),
        money_sum("usd").alias("revenue_usd"),
    )


def revenue_by_status_payment(spark: SparkSession, root: str) -> DataFrame:
    """Per order day, status and payment method: orders, unconverted orders, dollar revenue."""
    return priced_orders(spark, root, ("status", "payment_method")).groupBy("order_day", "status", "payment_method").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("usd").isNull()).alias("unconverted"),
        money_sum("usd").alias("revenue_usd"),
    )


def revenue_rollup_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Dollar revenue rolled up by month, quarter, year and overall (``rollup`` in one aggregate)."""
    dated = priced_orders(spark, root).where(F.col("order_day").isNotNull()).select(
        F.year("order_day").cast("int").alias("year"),
        F.quarter("order_day").cast("int").alias("quarter"),
        F.month("order_day").cast("int").alias("month"),
        "usd",
    )
    rolled = dated.rollup("year", "quarter", "month").agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).alias("orders"),
        money_sum("usd").alias("revenue_usd"),
    )
    level = (
        F.when(F.col("_g") == 0, "month")
        .when(F.col("_g") == 1, "quarter")
        .when(F.col("_g") == 3, "year")
        .otherwise("total")
    )
    return rolled.select(level.alias("level"), "year", "quarter", "month", "orders", "revenue_usd")


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: orders, dollar revenue, unconverted orders, first and last order time.

    A busy buyer is combined within each task before the shuffle (partial aggregation).
    """
    return priced_orders(spark, root, ("customer_id",)).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        money_sum("usd").alias("revenue_usd"),
        F.count_if(F.col("usd").isNull()).alias("unconverted"),
        F.min("order_time").alias("first_order"),
        F.max("order_time").alias("last_order"),
    )


def unconverted_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders that cannot be priced in dollars, with the first reason that applies."""
    order_feed, rate_files = feeds(spark, root, "order_feed", "rate_files")
    orders = current_orders(order_feed, ("order_date", "currency")).where(F.col("currency") != F.lit(USD))
    rates = with_known_size(
        rate_lookup(silver_rates_all(rate_files)).withColumn("_has_row", F.lit(True)), "rates"
    )
    joined = orders.join(
        rates,
        (orders["order_day"] == rates["rate_date"]) & (orders["currency"] == rates["currency"]),
        "left",
    ).drop(rates["currency"])
    reason = (
        F.when(F.col("order_day").isNull(), "null_date")
        .when(F.col("_has_row").isNull(), "no_rate")
        .when(F.col("rate").isNull(), "null_rate")
        .when(F.col("rate") == 0, "zero_rate")
    )
    return joined.select("order_id", "order_day", "currency", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def clean_currency(c: str) -> F.Column:
    """Currency code with quotes removed, trimmed and upper-cased."""
    return F.upper(F.trim(F.regexp_replace(F.col(c), '"', "")))


def day_span(start: dt.date, end: dt.date) -> F.Column:
    """Array of every day from ``start`` to ``end``, to explode beside a key."""
    return F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))


def rate_coverage_gaps(
    spark: SparkSession, root: str, start: dt.date = SPAN_START, end: dt.date = SPAN_END
) -> DataFrame:
    """Days and currencies without a usable rate: ``missing``, ``null_rate`` or ``zero_rate``.

    Each currency's days are generated by exploding a date sequence, so the grid
    needs no join between currencies and days.
    """
    (rate_files,) = feeds(spark, root, "rate_files")
    lines = rate_lines(rate_files).withColumn("raw_currency", clean_currency("raw_currency"))
    typed = lines.select(
        F.col("raw_currency").alias("currency"),
        rate_decimal("raw_rate").alias("exchange_rate_to_usd"),
        rate_date("raw_date").alias("rate_date"),
        "event_date",
        "landed_at",
        "line_no",
    )
    rates = rate_lookup(latest_rates(typed))
    currencies = lines.where(F.col("raw_currency").isNotNull() & (F.length("raw_currency") > 0)).select(
        F.col("raw_currency").alias("currency")
    ).distinct()
    grid = currencies.select("currency", F.explode(day_span(start, end)).alias("rate_date"))
    joined = grid.join(rates.withColumn("_has_row", F.lit(True)), ["rate_date", "currency"], "left")
    status = (
        F.when(F.col("_has_row").isNull(), "missing")
        .when(F.col("rate").isNull(), "null_rate")
        .when(F.col("rate") == 0, "zero_rate")
    )
    return joined.select("rate_date", "currency", status.alias("status")).where(F.col("status").isNotNull())


def restated_rates(spark: SparkSession, root: str) -> DataFrame:
    """Rates carried by lines of more than one file, with how many lines, the first and the final value."""
    (rate_files,) = feeds(spark, root, "rate_files")
    lines = rate_lines(rate_files).select(
        "file_id",
        F.col("raw_currency").alias("currency"),
        rate_decimal("raw_rate").alias("rate"),
        rate_date("raw_date").alias("rate_date"),
        F.struct("event_date", "landed_at", "line_no").alias("_pos"),
    ).where(F.col("rate_date").isNotNull() & F.col("currency").isNotNull())
    grouped = lines.groupBy("rate_date", "currency").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("file_id").alias("_files"),
        F.min_by("rate", "_pos").alias("first_rate"),
        F.max_by("rate", "_pos").alias("final_rate"),
    )
    return grouped.where(F.col("_files") > 1).drop("_files")


def revenue_usd_asof_rate(spark: SparkSession, root: str) -> DataFrame:
    """Daily dollar revenue where each order takes the latest usable rate of its currency on or before its day.

    The as-of lookup runs over distinct (currency, day) keys, not over orders:
    order days are merged with rate days per currency and the last known rate is
    carried forward, then orders join that small table by equality.
    """
    order_feed, rate_files = feeds(spark, root, "order_feed", "rate_files")
    orders = current_orders(order_feed, ("order_date", "total_amount", "currency"))
    rates = rate_lookup(silver_rates_all(rate_files)).where(F.col("rate").isNotNull() & (F.col("rate") != 0))
    wanted = orders.where(F.col("order_day").isNotNull()).select(
        F.col("order_day").alias("day"), "currency"
    ).distinct()
    keyed = wanted.select("currency", "day", F.lit(None).cast("decimal(15,4)").alias("rate"), F.lit(None).cast("date").alias("rate_date")).unionByName(
        rates.select("currency", F.col("rate_date").alias("day"), "rate", "rate_date")
    )
    # a rate day sorts before an order day that equals it
    w = Window.partitionBy("currency").orderBy("day", F.col("rate_date").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    asof = keyed.select(
        "currency",
        "day",
        F.col("rate_date").isNull().alias("_is_order"),
        F.last("rate", ignorenulls=True).over(w).alias("asof_rate"),
        F.last("rate_date", ignorenulls=True).over(w).alias("asof_date"),
    ).where("_is_order").drop("_is_order")
    asof = with_known_size(asof, "rates-as-of")
    joined = orders.join(
        asof, (orders["order_day"] == asof["day"]) & (orders["currency"] == asof["currency"]), "left"
    ).drop(asof["currency"])
    usd = (
        F.when(F.col("currency") == F.lit(USD), F.col("total_amount").cast(MONEY))
        .otherwise(F.round(F.col("total_amount") / F.col("asof_rate"), 2).cast(MONEY))
    )
    priced = joined.withColumn("usd", usd)
    return priced.groupBy("order_day").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("usd").isNull()).alias("unconverted"),
        money_sum("usd").alias("revenue_usd"),
        F.count_if(
            F.col("usd").isNotNull() & (F.col("currency") != USD) & (F.col("asof_date") < F.col("order_day"))
        ).alias("stale"),
    )


def recover_rates_from_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Daily rates of the feed, completed from stored service responses where the feed has no usable one.

    A usable rate is neither null nor zero. ``source`` names where a rate comes
    from: ``feed``, ``quotes``, or ``none`` if neither source has a usable one.
    """
    rate_files, quote_docs = feeds(spark, root, "rate_files", "quote_docs")
    usable = lambda c: F.when(F.col(c) != 0, F.col(c))
    key = ["rate_date", "currency"]
    named = F.col("rate_date").isNotNull() & (F.length("currency") > 0)
    lines = rate_lines(rate_files).select(
        rate_date("raw_date").alias("rate_date"), F.upper(F.trim(F.replace("raw_currency", F.lit('"')))).alias("currency"),
        rate_decimal("raw_rate").alias("feed_rate"), *RATE_PREFERENCE,
    )
    feed = latest_per_key(lines.where(named), key, list(RATE_PREFERENCE)).select(*key, usable("feed_rate").alias("feed_rate"))
    quotes = quote_entries(quote_docs).select(
        F.col("quote_date").alias("rate_date"), "currency", rate_decimal("rate").alias("rate"), "quoted_at"
    ).where(named)
    usable_rate = usable("rate")
    service = quotes.groupBy(*key).agg(
        F.max_by(usable_rate, F.when(usable_rate.isNotNull(), F.struct("quoted_at", "rate"))).alias("service_rate")
    )
    source = F.when(F.col("feed_rate").isNotNull(), "feed").when(F.col("service_rate").isNotNull(), "quotes").otherwise("none")
    return feed.join(service, key, "full_outer").select(
        *key, F.coalesce("feed_rate", "service_rate").alias("exchange_rate_to_usd"), source.alias("source")
    )


def cross_rates(spark: SparkSession, root: str, currencies: Sequence[str] = CROSS_CURRENCIES) -> DataFrame:
    """Daily cross rates between ordered pairs of ``currencies``: units of quote per one base.

    Pairs come from a small literal list joined by equality on each side's
    currency, so no day's rates are paired all-with-all.
    """
    (rate_files,) = feeds(spark, root, "rate_files")
    rates = rate_lookup(silver_rates_all(rate_files)).where(
        F.col("currency").isin(list(currencies)) & F.col("rate").isNotNull() & (F.col("rate") != 0)
    )
    pairs = spark.createDataFrame(
        [(b, q) for b in currencies for q in currencies if b != q], "base string, quote string"
    )
    base = rates.select("rate_date", F.col("currency").alias("base"), F.col("rate").alias("base_rate"))
    quote = rates.select("rate_date", F.col("currency").alias("quote"), F.col("rate").alias("quote_rate"))
    joined = base.join(F.broadcast(pairs), "base").join(quote, ["rate_date", "quote"])
    return joined.select(
        "rate_date",
        "base",
        "quote",
        (F.col("quote_rate").cast("double") / F.col("base_rate").cast("double")).alias("cross"),
    )


def top_customers_by_month(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` customers with the highest dollar revenue in each month.

    The rank filter lets Spark keep only the top rows per month within each task
    before the shuffle (window group limit).
    """
    converted = priced_orders(spark, root, ("customer_id",)).where(
        F.col("usd").isNotNull() & F.col("order_day").isNotNull()
    )
    per_customer = converted.groupBy(F.trunc("order_day", "month").alias("month"), "customer_id").agg(
        money_sum("usd").alias("revenue_usd"), F.count(F.lit(1)).alias("orders")
    )
    w = Window.partitionBy("month").orderBy(F.col("revenue_usd").desc(), F.col("customer_id").asc())
    ranked = per_customer.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("month", "rank", "customer_id", "revenue_usd", "orders")


def rolling_7day_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily dollar revenue and its trailing seven-day total over every day of the order span.

    Each day's revenue is spread to itself and the six following days and summed
    there, so no window has to hold the whole calendar in one partition.
    """
    converted = priced_orders(spark, root).where(F.col("order_day").isNotNull())
    daily = converted.groupBy(F.col("order_day").alias("day")).agg(money_sum("usd").alias("revenue_usd"))
    bounds = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day"))
    spread = daily.select(
        F.explode(F.sequence("day", F.date_add("day", 6), F.expr("INTERVAL 1 DAY"))).alias("day"), "revenue_usd"
    ).groupBy("day").agg(F.sum("revenue_usd").alias("revenue_7d"))
    return days.join(daily, "day", "left").join(spread, "day", "left").select(
        "day",
        F.coalesce("revenue_usd", F.lit(0)).cast(MONEY).alias("revenue_usd"),
        F.coalesce("revenue_7d", F.lit(0)).cast(MONEY).alias("revenue_7d"),
    )


def currency_mix_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Weekly (Monday-start) order counts per currency and their share of the week's orders."""
    (order_feed,) = feeds(spark, root, "order_feed")
    dated = current_orders(order_feed, ("order_date", "currency")).where(F.col("order_day").isNotNull())
    counts = dated.groupBy(monday_of("order_day").alias("week"), "currency").agg(F.count(F.lit(1)).alias("orders"))
    w = Window.partitionBy("week")
    return counts.select(
        "week", "currency", "orders", (F.col("orders") / F.sum("orders").over(w)).cast("double").alias("share")
    )


def hourly_order_profile(spark: SparkSession, root: str) -> DataFrame:
    """Order counts by weekday and hour, with how many distinct order dates fall on that weekday."""
    (order_feed,) = feeds(spark, root, "order_feed")
    timed = current_orders(order_feed, ("order_date",)).where(F.col("order_time").isNotNull())
    daily = timed.groupBy(
        "order_day", F.date_format("order_time", "EEE").alias("weekday"), F.hour("order_time").cast("int").alias("hour")
    ).agg(F.count(F.lit(1)).alias("orders"))
    days = daily.groupBy("weekday").agg(F.count_distinct("order_day").alias("days"))
    return daily.groupBy("weekday", "hour").agg(F.sum("orders").alias("orders")).join(days, "weekday").select(
        "weekday", "hour", "orders", "days"
    )


def revenue_anomaly_days(
    spark: SparkSession, root: str, start: dt.date = SPAN_START, end: dt.date = SPAN_END, threshold: float = 3.0
) -> DataFrame:
    """Currency-days whose order count lies more than ``threshold`` standard deviations from the currency's mean.

    Counts cover every day of the span, days without orders counting 0.
    """
    (order_feed,) = feeds(spark, root, "order_feed")
    current = current_orders(order_feed, ("order_date", "currency"))
    dated = current.where(F.col("order_day").between(F.lit(start), F.lit(end)))
    counts = dated.groupBy("currency", F.col("order_day").alias("day")).agg(F.count(F.lit(1)).alias("orders"))
    currencies = current.where(F.col("order_day").isNotNull()).select("currency").distinct()
    grid = currencies.select("currency", F.explode(day_span(start, end)).alias("day"))
    dense = grid.join(counts, ["currency", "day"], "left").withColumn("orders", F.coalesce("orders", F.lit(0)))
    stats = dense.groupBy("currency").agg(
        F.avg("orders").alias("mean"), F.stddev_pop(F.col("orders").cast("double")).alias("stddev")
    )
    scored = dense.join(stats, "currency").where(F.col("stddev") > 0).withColumn(
        "z", (F.col("orders") - F.col("mean")) / F.col("stddev")
    )
    return scored.where(F.abs("z") > threshold).select(
        "currency", "day", F.col("orders").cast("bigint").alias("orders"),
        F.col("mean").cast("double").alias("mean"), "stddev", "z"
    )


def approx_order_amount_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order amounts per currency.

    ``percentile_approx`` keeps a mergeable sketch per currency; its rank error is
    at most ``1 / accuracy`` of the currency's orders.
    """
    (order_feed,) = feeds(spark, root, "order_feed")
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    agg = current_orders(order_feed, ("total_amount", "currency")).groupBy("currency").agg(
        F.count(F.lit(1)).alias("orders"), q.alias("q")
    )
    return agg.select(
        "currency",
        "orders",
        F.col("q")[0].cast("decimal(10,2)").alias("p50"),
        F.col("q")[1].cast("decimal(10,2)").alias("p90"),
        F.col("q")[2].cast("decimal(10,2)").alias("p99"),
    )



# Reference SQL (DuckDB) stating the results of the reports above.

REVENUE_BY_CURRENCY_DAY_SQL = with_ctes(CURRENT_ORDERS, RATE_LINES, PRICED_ORDERS) + """
SELECT order_day, currency, count(*) AS orders,
       CAST(sum(total_amount) AS DECIMAL(38, 2)) AS amount_original,
       count(*) FILTER (WHERE usd_cents IS NULL) AS unconverted,
       CAST(coalesce(sum(usd_cents), 0) AS DECIMAL(38, 0)) * 0.01 AS revenue_usd
FROM priced GROUP BY ALL
"""

REVENUE_BY_STATUS_PAYMENT_SQL = with_ctes(CURRENT_ORDERS, RATE_LINES, PRICED_ORDERS) + """
SELECT order_day, status, payment_method, count(*) AS orders,
       count(*) FILTER (WHERE usd_cents IS NULL) AS unconverted,
       CAST(coalesce(sum(usd_cents), 0) AS DECIMAL(38, 0)) * 0.01 AS revenue_usd
FROM priced GROUP BY ALL
"""

CUSTOMER_LIFETIME_VALUE_SQL = with_ctes(CURRENT_ORDERS, RATE_LINES, PRICED_ORDERS) + """
SELECT customer_id, count(*) AS orders,
       CAST(coalesce(sum(usd_cents), 0) AS DECIMAL(38, 0)) * 0.01 AS revenue_usd,
       count(*) FILTER (WHERE usd_cents IS NULL) AS unconverted,
       min(order_time) AS first_order, max(order_time) AS last_order
FROM priced GROUP BY ALL
"""

UNCONVERTED_ORDERS_SQL = with_ctes(CURRENT_ORDERS, RATE_LINES) + """
SELECT o.order_id, o.order_day, o.currency,
       CASE WHEN o.order_day IS NULL THEN 'null_date'
            WHEN r.currency IS NULL THEN 'no_rate'
            WHEN r.exchange_rate_to_usd IS NULL THEN 'null_rate'
            ELSE 'zero_rate' END AS reason
FROM orders o
LEFT JOIN (SELECT * FROM silver_rates WHERE rate_date IS NOT NULL AND currency IS NOT NULL) r
  ON r.rate_date = o.order_day AND r.currency = o.currency
WHERE o.currency <> 'USD'
  AND (o.order_day IS NULL OR r.currency IS NULL OR r.exchange_rate_to_usd IS NULL OR r.exchange_rate_to_usd = 0)
"""

REVENUE_ROLLUP_CALENDAR_SQL = with_ctes(CURRENT_ORDERS, RATE_LINES, PRICED_ORDERS) + """
SELECT CASE grouping(year, quarter, month) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year'
            ELSE 'total' END AS level,
       year, quarter, month, count(*) AS orders,
       CAST(coalesce(sum(usd_cents), 0) AS DECIMAL(38, 0)) * 0.01 AS revenue_usd
FROM (SELECT CAST(year(order_day) AS INTEGER) AS year, CAST(quarter(order_day) AS INTEGER) AS quarter,
             CAST(month(order_day) AS INTEGER) AS month, usd_cents
      FROM priced WHERE order_day IS NOT NULL)
GROUP BY ROLLUP (year, quarter, month)
"""

TOP_CUSTOMERS_BY_MONTH_SQL = with_ctes(CURRENT_ORDERS, RATE_LINES, PRICED_ORDERS) + """
SELECT month, CAST(rank AS INTEGER) AS rank, customer_id, revenue_usd, orders FROM (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY revenue_usd DESC, customer_id) AS rank FROM (
        SELECT CAST(date_trunc('month', order_day) AS DATE) AS month, customer_id,
               CAST(sum(usd_cents) AS DECIMAL(38, 0)) * 0.01 AS revenue_usd, count(*) AS orders
        FROM priced WHERE usd_cents IS NOT NULL AND order_day IS NOT NULL GROUP BY ALL))
WHERE rank <= 5
"""

ROLLING_7DAY_REVENUE_SQL = with_ctes(CURRENT_ORDERS, RATE_LINES, PRICED_ORDERS) + """
, daily AS (
    SELECT order_day AS day, coalesce(sum(usd_cents), 0) AS cents FROM priced WHERE order_day IS NOT NULL GROUP BY 1
), days AS (
    SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM daily
)
SELECT d.day,
       CAST(coalesce(x.cents, 0) AS DECIMAL(38, 0)) * 0.01 AS revenue_usd,
       CAST(coalesce((SELECT sum(cents) FROM daily y WHERE y.day BETWEEN d.day - 6 AND d.day), 0)
            AS DECIMAL(38, 0)) * 0.01 AS revenue_7d
FROM days d LEFT JOIN daily x ON x.day = d.day
"""

CURRENCY_MIX_WEEKLY_SQL = with_ctes(CURRENT_ORDERS) + """
SELECT week, currency, orders, orders / sum(orders) OVER (PARTITION BY week) AS share FROM (
    SELECT CAST(date_trunc('week', order_day) AS DATE) AS week, currency, count(*) AS orders
    FROM orders WHERE order_day IS NOT NULL GROUP BY ALL)
"""

HOURLY_ORDER_PROFILE_SQL = with_ctes(CURRENT_ORDERS) + """
, days AS (
    SELECT strftime(order_day, '%a') AS weekday, count(DISTINCT order_day) AS days
    FROM orders WHERE order_time IS NOT NULL GROUP BY ALL
)
SELECT strftime(order_time, '%a') AS weekday, CAST(hour(order_time) AS INTEGER) AS hour,
       count(*) AS orders, any_value(days) AS days
FROM orders JOIN days ON days.weekday = strftime(order_time, '%a') GROUP BY ALL
"""

RESTATED_RATES_SQL = with_ctes(RATE_LINES) + """
SELECT rate_date, currency, count(*) AS versions,
       arg_min_null(exchange_rate_to_usd, (event_date, landed_at, line_no)) AS first_rate,
       arg_max_null(exchange_rate_to_usd, (event_date, landed_at, line_no)) AS final_rate
FROM typed_rates WHERE rate_date IS NOT NULL AND currency IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT file_id) > 1
"""

REVENUE_USD_ASOF_RATE_SQL = with_ctes(CURRENT_ORDERS, RATE_LINES) + """
, usable AS (
    SELECT rate_date, currency, exchange_rate_to_usd AS rate FROM silver_rates
    WHERE rate_date IS NOT NULL AND currency IS NOT NULL AND exchange_rate_to_usd IS NOT NULL
      AND exchange_rate_to_usd <> 0
), joined AS (
    SELECT o.order_day, o.currency, o.total_amount, r.rate, r.rate_date
    FROM orders o ASOF LEFT JOIN usable r ON o.currency = r.currency AND o.order_day >= r.rate_date
), priced AS (
    SELECT *, CASE WHEN currency = 'USD' THEN CAST(total_amount * 100 AS HUGEINT)
                   WHEN rate IS NULL THEN NULL
                   ELSE (2 * CAST(total_amount * 100 AS HUGEINT) * 10000 + CAST(rate * 10000 AS HUGEINT))
                        // (2 * CAST(rate * 10000 AS HUGEINT)) END AS usd_cents
    FROM joined
)
SELECT order_day, count(*) AS orders, count(*) FILTER (WHERE usd_cents IS NULL) AS unconverted,
       CAST(coalesce(sum(usd_cents), 0) AS DECIMAL(38, 0)) * 0.01 AS revenue_usd,
       count(*) FILTER (WHERE usd_cents IS NOT NULL AND currency <> 'USD' AND rate_date < order_day) AS stale
FROM priced GROUP BY 1
"""

CROSS_RATES_SQL = with_ctes(RATE_LINES) + """
, p AS (
    SELECT rate_date, currency, CAST(exchange_rate_to_usd AS DOUBLE) AS rate FROM silver_rates
    WHERE rate_date IS NOT NULL AND currency IN ('EUR', 'GBP', 'PLN', 'CHF', 'JPY')
      AND exchange_rate_to_usd IS NOT NULL AND exchange_rate_to_usd <> 0
)
SELECT b.rate_date, b.currency AS base, q.currency AS quote, q.rate / b.rate AS "cross"
FROM p b JOIN p q ON b.rate_date = q.rate_date AND b.currency <> q.currency
"""

RATE_COVERAGE_GAPS_SQL = with_ctes(RATE_LINES) + """
, clean AS (
    SELECT upper(trim(replace(raw_currency, '"', ''))) AS currency,
           try_cast(raw_rate AS DECIMAL(15, 4)) AS rate,
           CAST(try_strptime(raw_date, '%Y-%m-%d') AS DATE) AS rate_date, event_date, landed_at, line_no
    FROM rate_lines
), best AS (
    SELECT rate_date, currency, rate FROM (
        SELECT *, row_number() OVER (PARTITION BY rate_date, currency
                                     ORDER BY event_date DESC, landed_at DESC, line_no DESC) AS rn
        FROM clean WHERE rate_date IS NOT NULL AND currency IS NOT NULL)
    WHERE rn = 1
), codes AS (SELECT DISTINCT currency FROM clean WHERE currency IS NOT NULL AND length(currency) > 0),
grid AS (
    SELECT c.currency, CAST(d.day AS DATE) AS rate_date
    FROM codes c, generate_series(DATE '2024-01-01', DATE '2024-03-31', INTERVAL 1 DAY) d(day)
)
SELECT g.rate_date, g.currency,
       CASE WHEN b.currency IS NULL THEN 'missing' WHEN b.rate IS NULL THEN 'null_rate' ELSE 'zero_rate' END AS status
FROM grid g LEFT JOIN best b ON b.rate_date = g.rate_date AND b.currency = g.currency
WHERE b.currency IS NULL OR b.rate IS NULL OR b.rate = 0
"""
