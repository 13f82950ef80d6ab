"""Jobs that build the silver tables and the gold star from the landing tables.

Tables that follow the daily high-water-mark runs are stored, and returned as
they stand after the last landing day's run (:mod:`shoplake.plans.catch_up`); the
revenue report and the star joins use one first run over every folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.dedupe import earliest_per_key, latest_per_key
from shoplake.operators.sizing import with_known_size
from shoplake.plans.catch_up import refreshed
from shoplake.plans.gold import (
    click_fact_rows,
    dim_customer,
    dim_date,
    latest_rate_per_key,
    order_fact_rows,
    rate_dimension_rows,
)
from shoplake.plans.revenue import silver_rates_all, star_revenue_by_day, usd_value
from shoplake.plans.silver import latest_orders, readable_clicks, type_clicks, type_orders
from shoplake.sources.feeds import click_records
from shoplake.jobs.sql_fragments import CLICK_RECORDS, CURRENT_ORDERS, RATE_LINES, with_ctes
from shoplake.sources.tables import feeds


def load_silver_orders(spark: SparkSession, root: str) -> DataFrame:
    """Silver orders after every landing day's run, from the stored table upserted on order_id."""
    return refreshed(spark, root, ["silver_orders"]).read("silver_orders")


def load_silver_clickstream(spark: SparkSession, root: str) -> DataFrame:
    """Silver clickstream after every landing day's run, from the stored table that readable records are appended to."""
    return refreshed(spark, root, ["silver_clickstream"]).read("silver_clickstream")


def load_silver_exchange_rate(spark: SparkSession, root: str) -> DataFrame:
    """Silver rates after every landing day's run, from the stored table upserted on (rate_date, currency)."""
    return refreshed(spark, root, ["silver_exchange_rate"]).read("silver_exchange_rate")


def build_dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension after every landing day's run, which reads the stored prior state; flags never turn false."""
    return refreshed(spark, root, ["dim_customer"]).read("dim_customer")


def build_dim_exchange_rates(spark: SparkSession, root: str) -> DataFrame:
    """Append-only rate dimension after every landing day's run, from the stored table."""
    return refreshed(spark, root, ["dim_exchange_rates"]).read("dim_exchange_rates")


def build_fact_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order fact after every landing day's run, from the stored table upserted on order_id."""
    return refreshed(spark, root, ["fact_orders"]).read("fact_orders")


def build_fact_clickstream(spark: SparkSession, root: str) -> DataFrame:
    """Append-only click fact after every landing day's run, from the stored table."""
    return refreshed(spark, root, ["fact_clickstream"]).read("fact_clickstream")


def first_run_star(spark: SparkSession, root: str, stamp_run_date: bool = True) -> dict[str, DataFrame]:
    """Silver and gold tables of one first run over every landed folder, late ones included.

    The run date is the greatest event_date loaded, as a daily run would stamp
    it on the customer dimension; callers that never read ``loaded_at`` pass
    ``stamp_run_date=False`` and save the pass that finds it.
    """
    order_feed, click_events, click_payloads, rate_files = feeds(
        spark, root, "order_feed", "click_events", "click_payloads", "rate_files"
    )
    silver_orders = type_orders(latest_orders(order_feed))
    silver_clicks = type_clicks(readable_clicks(click_records(click_events, click_payloads)))
    silver_rates = silver_rates_all(rate_files)
    run_date = None
    if stamp_run_date:
        run_date = (
            silver_orders.select("event_date")
            .unionByName(silver_clicks.select("event_date"))
            .agg(F.max("event_date").alias("d"))
            .first()["d"]
        )
    return {
        "silver_orders": silver_orders,
        "silver_clickstream": silver_clicks,
        "silver_exchange_rate": silver_rates,
        "dim_customer": dim_customer(silver_orders, silver_clicks, None, run_date),
        "dim_date": dim_date(spark),
        "dim_exchange_rates": rate_dimension_rows(silver_rates),
        "fact_orders": order_fact_rows(silver_orders),
        "fact_clickstream": click_fact_rows(silver_clicks),
    }


def customer_lookup(dim: DataFrame) -> DataFrame:
    """One profile per customer_sk; only NULL ids can share a key, and they share a profile."""
    return latest_per_key(
        dim.select("customer_sk", "customer_profile", "loaded_at"), ["customer_sk"], ["loaded_at"]
    ).drop("loaded_at")


def daily_revenue_usd(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per order day in US dollars, with order and unconverted counts.

    Built on the star of one first run over every folder: the order fact joined
    to the latest rate of each rate_sk.
    """
    order_feed, rate_files = feeds(spark, root, "order_feed", "rate_files")
    fact = order_fact_rows(type_orders(latest_orders(order_feed)))
    dim_rates = rate_dimension_rows(silver_rates_all(rate_files))
    return star_revenue_by_day(fact, dim_rates).select("date_id", "order_count", "unconverted_count", "revenue_usd")


def orders_star(spark: SparkSession, root: str) -> DataFrame:
    """Each order fact row joined to its customer, calendar day and latest rate, with its dollar amount."""
    star = first_run_star(spark, root, stamp_run_date=False)
    fact = star["fact_orders"]
    customers = with_known_size(customer_lookup(star["dim_customer"]), "customers")
    # the calendar's size is its day-count parameter, so it is broadcast without a check
    dates = F.broadcast(star["dim_date"].select("date_id", "day_name", "month_name", "year", "quarter"))
    rates = with_known_size(
        latest_rate_per_key(star["dim_exchange_rates"]).select("rate_sk", "exchange_rate_to_usd"), "rates"
    )
    joined = fact.join(customers, "customer_sk", "left").join(dates, "date_id", "left").join(rates, "rate_sk", "left")
    return joined.select(
        "order_id",
        "date_id",
        "customer_id",
        "customer_profile",
        "day_name",
        "month_name",
        "year",
        "quarter",
        "status",
        "currency",
        "original_amount",
        "exchange_rate_to_usd",
        usd_value(F.col("original_amount"), F.col("exchange_rate_to_usd"), F.col("currency")).alias("amount_usd"),
    )


def clickstream_star(spark: SparkSession, root: str) -> DataFrame:
    """Each click fact row joined to its customer and calendar day; unmatched columns are NULL."""
    star = first_run_star(spark, root, stamp_run_date=False)
    customers = with_known_size(customer_lookup(star["dim_customer"]), "customers")
    dates = F.broadcast(star["dim_date"].select("date_id", "day_name"))
    joined = star["fact_clickstream"].join(customers, "customer_sk", "left").join(dates, "date_id", "left")
    return joined.select(
        "event_id",
        "customer_id",
        "customer_profile",
        "date_id",
        "day_name",
        "event_timestamp",
        "event_type",
        "device",
    )


def insert_orders_if_absent(spark: SparkSession, root: str) -> DataFrame:
    """Orders keyed on order_id where the first stored export always wins.

    Loading folder by folder in event_date order and inserting only new keys
    leaves, per order, the export of its earliest folder (then earliest arrival).
    That outcome does not depend on how the folders are batched, so it is one
    aggregate here; :func:`shoplake.operators.incremental.insert_if_absent` is
    the per-batch form used on stored tables.
    """
    (order_feed,) = feeds(spark, root, "order_feed")
    earliest = earliest_per_key(order_feed, ["order_id"], ["event_date", "landed_at", "file_name"])
    return earliest.select(
        "order_id", "customer_id", "order_date", "total_amount", "currency", "status", "payment_method", "event_date"
    )


# Reference SQL (DuckDB) stating the results of some jobs above.

DAILY_REVENUE_USD_SQL = with_ctes(CURRENT_ORDERS, RATE_LINES) + """
, fact AS (
    SELECT order_id, currency, total_amount, strftime(order_day, '%Y-%m-%d') AS date_id,
           md5(coalesce(strftime(order_day, '%Y-%m-%d'), '__null__') || '-' || coalesce(currency, '__null__')) AS rate_sk
    FROM orders
), dim AS (
    SELECT rate_sk, exchange_rate_to_usd FROM (
        SELECT *, row_number() OVER (PARTITION BY rate_sk ORDER BY event_date DESC, exchange_rate_to_usd DESC NULLS LAST) AS rn
        FROM (SELECT md5(coalesce(strftime(rate_date, '%Y-%m-%d'), '__null__') || '-' || coalesce(currency, '__null__')) AS rate_sk,
                     exchange_rate_to_usd, event_date FROM silver_rates))
    WHERE rn = 1
), priced AS (
    SELECT f.*, CASE WHEN f.currency = 'USD' THEN CAST(f.total_amount * 100 AS HUGEINT)
             WHEN d.exchange_rate_to_usd IS NULL OR d.exchange_rate_to_usd = 0 THEN NULL
             ELSE (2 * CAST(f.total_amount * 100 AS HUGEINT) * 10000 + CAST(d.exchange_rate_to_usd * 10000 AS HUGEINT))
                  // (2 * CAST(d.exchange_rate_to_usd * 10000 AS HUGEINT)) END AS usd_cents
    FROM fact f LEFT JOIN dim d USING (rate_sk)
)
SELECT date_id, count(*) AS order_count, count(*) FILTER (WHERE usd_cents IS NULL) AS unconverted_count,
       CAST(coalesce(sum(usd_cents), 0) AS DECIMAL(38, 0)) * 0.01 AS revenue_usd
FROM priced GROUP BY ALL
"""

INSERT_ORDERS_IF_ABSENT_SQL = """
SELECT order_id, customer_id, order_date, total_amount, currency, status, payment_method, event_date FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY event_date, landed_at, file_name) AS rn
    FROM order_feed)
WHERE rn = 1
"""

# Order time parse shared by the statements below.
_ORDER_TIME_SQL = r"""CASE
    WHEN regexp_full_match(order_date, '[0-9]+') THEN CASE
        WHEN length(order_date) <= 11 THEN make_timestamp(try_cast(order_date AS BIGINT) * 1000000)
        WHEN length(order_date) <= 14 THEN make_timestamp(try_cast(order_date AS BIGINT) * 1000)
        WHEN length(order_date) <= 17 THEN make_timestamp(try_cast(order_date AS BIGINT))
        ELSE make_timestamp(try_cast(order_date AS BIGINT) // 1000) END
    WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?')
        THEN try_cast(replace(order_date, 'T', ' ') AS TIMESTAMP)
    END"""

LOAD_SILVER_ORDERS_SQL = """
WITH per_day AS (
    SELECT CAST(landed_at AS DATE) AS d, max(event_date) AS m FROM order_feed GROUP BY 1
), marks AS (
    SELECT d, max(m) OVER (ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM per_day
), loaded AS (
    SELECT o.* FROM order_feed o JOIN marks k ON k.d = CAST(o.landed_at AS DATE)
    WHERE k.mark IS NULL OR o.event_date > k.mark
), latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY event_date DESC, landed_at DESC, file_name DESC) AS rn
        FROM loaded)
    WHERE rn = 1
)
SELECT order_id, customer_id, """ + _ORDER_TIME_SQL + """ AS order_date, total_amount, currency, status,
       payment_method, event_date
FROM latest
"""

BUILD_FACT_ORDERS_SQL = """
WITH silver AS (""" + LOAD_SILVER_ORDERS_SQL + """)
SELECT order_id, md5(CAST(customer_id AS VARCHAR)) AS customer_sk, strftime(order_date, '%Y-%m-%d') AS date_id,
       md5(coalesce(strftime(order_date, '%Y-%m-%d'), '__null__') || '-' || coalesce(currency, '__null__')) AS rate_sk,
       customer_id, order_date, status, payment_method, currency, total_amount AS original_amount, event_date
FROM silver
"""

LOAD_SILVER_CLICKSTREAM_SQL = with_ctes(CLICK_RECORDS) + r"""
, readable AS (
    SELECT *, CASE WHEN regexp_full_match("timestamp",
                    '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?')
                  THEN try_cast(regexp_extract("timestamp", '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?') AS TIMESTAMP)
                  END AS event_timestamp
    FROM click_records
), kept AS (SELECT * FROM readable WHERE "timestamp" IS NULL OR event_timestamp IS NOT NULL),
per_day AS (SELECT CAST(landed_at AS DATE) AS d, max(event_date) AS m FROM kept GROUP BY 1),
marks AS (SELECT d, max(m) OVER (ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM per_day)
SELECT event_id, user_id, event_type, event_timestamp, device, event_date
FROM kept JOIN marks k ON k.d = CAST(kept.landed_at AS DATE)
WHERE k.mark IS NULL OR kept.event_date > k.mark
"""

LOAD_SILVER_EXCHANGE_RATE_SQL = with_ctes(RATE_LINES) + """
, per_day AS (SELECT CAST(landed_at AS DATE) AS d, max(event_date) AS m FROM typed_rates GROUP BY 1),
marks AS (SELECT d, max(m) OVER (ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM per_day),
loaded AS (
    SELECT t.* FROM typed_rates t JOIN marks k ON k.d = CAST(t.landed_at AS DATE)
    WHERE k.mark IS NULL OR t.event_date > k.mark
)
SELECT currency, exchange_rate_to_usd, rate_date, event_date FROM (
    SELECT *, row_number() OVER (PARTITION BY rate_date, currency ORDER BY event_date DESC, landed_at DESC, line_no DESC) AS rn
    FROM loaded WHERE rate_date IS NOT NULL AND currency IS NOT NULL)
WHERE rn = 1
UNION ALL
SELECT currency, exchange_rate_to_usd, rate_date, event_date FROM loaded WHERE rate_date IS NULL OR currency IS NULL
"""

BUILD_FACT_CLICKSTREAM_SQL = "WITH silver AS (" + LOAD_SILVER_CLICKSTREAM_SQL + """)
SELECT event_id, md5(coalesce(user_id, '__null__')) AS customer_sk, user_id AS customer_id,
       strftime(event_date, '%Y-%m-%d') AS date_id, event_timestamp, event_type, device, event_date
FROM silver
"""

BUILD_DIM_EXCHANGE_RATES_SQL = with_ctes(RATE_LINES) + """
, per_day AS (SELECT CAST(landed_at AS DATE) AS d, max(event_date) AS m FROM typed_rates GROUP BY 1),
marks AS (SELECT d, max(m) OVER (ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM per_day),
loaded AS (
    SELECT t.*, k.d AS run FROM typed_rates t JOIN marks k ON k.d = CAST(t.landed_at AS DATE)
    WHERE k.mark IS NULL OR t.event_date > k.mark
), survivors AS (
    SELECT currency, exchange_rate_to_usd, rate_date, event_date FROM (
        SELECT *, row_number() OVER (PARTITION BY run, rate_date, currency
                                     ORDER BY event_date DESC, landed_at DESC, line_no DESC) AS rn
        FROM loaded WHERE rate_date IS NOT NULL AND currency IS NOT NULL)
    WHERE rn = 1
    UNION ALL
    SELECT currency, exchange_rate_to_usd, rate_date, event_date FROM loaded WHERE rate_date IS NULL OR currency IS NULL
)
SELECT md5(coalesce(strftime(rate_date, '%Y-%m-%d'), '__null__') || '-' || coalesce(currency, '__null__')) AS rate_sk,
       strftime(rate_date, '%Y-%m-%d') AS date_id, rate_date, currency, exchange_rate_to_usd, event_date
FROM survivors
"""

# The customer dimension after every landing day's run: the dimension's mark before
# each run follows a recursion over the run schedule, stated here as a recursive CTE.
BUILD_DIM_CUSTOMER_SQL = "WITH RECURSIVE " + with_ctes(CLICK_RECORDS)[len("WITH "):] + r"""
, o_days AS (SELECT CAST(landed_at AS DATE) AS d, max(event_date) AS m FROM order_feed GROUP BY 1),
o_marks AS (SELECT d, max(m) OVER (ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM o_days),
o_loaded AS (
    SELECT o.*, k.d AS run FROM order_feed o JOIN o_marks k ON k.d = CAST(o.landed_at AS DATE)
    WHERE k.mark IS NULL OR o.event_date > k.mark
),
o_surv AS (
    SELECT run, event_date, CAST(customer_id AS VARCHAR) AS cid, 'o' AS side FROM (
        SELECT *, row_number() OVER (PARTITION BY run, order_id ORDER BY event_date DESC, landed_at DESC, file_name DESC) AS rn
        FROM o_loaded)
    WHERE rn = 1
),
readable AS (
    SELECT * FROM click_records
    WHERE "timestamp" IS NULL OR (regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?')
          AND try_cast(regexp_extract("timestamp", '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?') AS TIMESTAMP) IS NOT NULL)
),
c_days AS (SELECT CAST(landed_at AS DATE) AS d, max(event_date) AS m FROM readable GROUP BY 1),
c_marks AS (SELECT d, max(m) OVER (ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM c_days),
c_loaded AS (
    SELECT k.d AS run, r.event_date, r.user_id AS cid, 'c' AS side
    FROM readable r JOIN c_marks k ON k.d = CAST(r.landed_at AS DATE)
    WHERE k.mark IS NULL OR r.event_date > k.mark
),
batch AS (SELECT * FROM o_surv UNION ALL SELECT * FROM c_loaded),
runs AS (
    SELECT run, max(event_date) AS batch_max,
           max(max(event_date)) OVER (ORDER BY run ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_date,
           row_number() OVER (ORDER BY run) AS k
    FROM batch GROUP BY run
),
thresholds AS (
    SELECT k, run, run_date, batch_max, CAST(NULL AS DATE) AS threshold FROM runs WHERE k = 1
    UNION ALL
    SELECT r.k, r.run, r.run_date, r.batch_max,
           CASE WHEN t.batch_max IS NOT NULL AND (t.threshold IS NULL OR t.batch_max > t.threshold)
                THEN t.run_date ELSE t.threshold END
    FROM thresholds t JOIN runs r ON r.k = t.k + 1
),
visible AS (
    SELECT b.*, t.run_date FROM batch b JOIN thresholds t USING (run)
    WHERE t.threshold IS NULL OR b.event_date > t.threshold
),
known AS (
    SELECT cid AS customer_id, bool_or(side = 'o') AS has_orders, bool_or(side = 'c') AS has_clickstream,
           max(run_date) AS loaded_at
    FROM visible WHERE cid IS NOT NULL GROUP BY 1
),
unknown AS (
    SELECT DISTINCT CAST(NULL AS VARCHAR) AS customer_id, false AS has_orders, false AS has_clickstream,
           run_date AS loaded_at, side
    FROM visible WHERE cid IS NULL
)
SELECT md5(coalesce(customer_id, '__null__')) AS customer_sk, customer_id, has_orders, has_clickstream,
       CASE WHEN has_orders AND has_clickstream THEN 'both_systems' WHEN has_orders THEN 'core_system_only'
            ELSE 'clickstream_only' END AS customer_profile, loaded_at
FROM (SELECT * FROM known UNION ALL SELECT customer_id, has_orders, has_clickstream, loaded_at FROM unknown)
"""
